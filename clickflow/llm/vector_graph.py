"""Nearest neighbours by largest inner product, through a navigable small-world graph per shard.

Vectors are dealt into shards of bounded size by a hash.  Each shard gets a
hierarchical graph, stored as one flat array of neighbour positions per
level: every vector is on level 0, and each level above holds a sixteenth of
the one below.  A vector's neighbours are chosen from its nearest ones on the
level, skipping those nearer to a chosen one than to it, so links also lead
out of clusters.  A search walks greedily down the levels and then widens to
a beam on level 0; many queries walk side by side.  Every query visits every
shard and the best results are merged.

Inner products are turned into distances by one more coordinate that brings
all vectors to equal length.  Equal vectors are indexed once and expanded
afterwards: of one vector, no more ids than a result can hold matter.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components take no part; vectors of different dimension never meet; ties go
to the smaller id; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import materialise

SHARD_ROWS = 4096
LEVEL_SHARE = 16
LINKS = 24
NEAREST = 64
BEAM = 96
QUERY_BLOCK = 512


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    size = F.aggregate(vector, F.lit(0.0), lambda a, x: a + F.abs(x.cast("double")))  # null or not finite if a component is
    return F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))


def _link(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Neighbours of each of ``rows`` among themselves, -1 where there are fewer than the level allows."""
    level = points[rows]
    out = np.full((len(rows), LINKS * 2), -1, np.int32)
    if len(rows) < 2:
        return out
    squares = np.square(level).sum(1)
    k = min(NEAREST, len(rows) - 1)
    for i in range(0, len(rows), 1024):
        part = level[i : i + 1024]
        distance = squares[None, :] - 2 * part @ level.T + squares[i : i + 1024, None]
        distance[np.arange(len(part)), np.arange(i, i + len(part))] = np.inf
        near = np.argpartition(distance, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(distance, near, 1), axis=1), 1)
        far = np.take_along_axis(distance, near, 1)
        between = squares[near][:, :, None] + squares[near][:, None, :] - 2 * level[near] @ level[near].transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for j in range(k):  # in order of distance, for all rows of the part at once
            hidden = (chosen & (between[:, j] < far[:, j, None])).any(1)
            chosen[:, j] = ~hidden & (chosen.sum(1) < LINKS)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        picked = np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(near, order, 1), -1)
        out[i : i + len(part), : picked.shape[1]] = picked
    # Links also lead back, as far as the other side has room.
    a, j = np.nonzero(out[:, :LINKS] >= 0)
    b = out[a, j]
    order = np.argsort(b, kind="stable")
    a, b = a[order], b[order]
    place = LINKS + np.arange(len(b)) - np.searchsorted(b, b)
    room = place < 2 * LINKS
    out[b[room], place[room]] = a[room]
    return np.where(out >= 0, rows[out], -1).astype(np.int32)


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and neighbour array of each level, level 0 first."""
    squares = np.square(vectors.astype(np.float64)).sum(1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)
    rows, levels = np.arange(len(vectors)), []
    while True:
        levels.append((rows.astype(np.int32), _link(points, rows)))
        if len(rows) <= LEVEL_SHARE * 2:
            return levels
        rows = rows[::LEVEL_SHARE]


def search(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of about the k best vectors for each query, best first; -1 fills up."""
    n, ask = len(vectors), np.arange(len(queries))
    top, _ = levels[-1]
    at = top[np.argmax(queries @ vectors[top].T, axis=1)]
    for rows, links in reversed(levels[1:]):
        while True:
            near = links[np.searchsorted(rows, at)]
            value = np.where(near >= 0, np.einsum("qld,qd->ql", vectors[near], queries), -np.inf)
            best = value.argmax(1)
            better = value[ask, best] > np.einsum("qd,qd->q", vectors[at], queries)
            if not better.any():
                break
            at = np.where(better, near[ask, best], at)
    width = min(max(BEAM, k), n)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[ask, at] = seen[:, n] = True
    beam, value = np.full((len(queries), width), n, np.int64), np.full((len(queries), width), -np.inf, np.float32)
    done = np.ones((len(queries), width), bool)
    beam[:, 0], value[:, 0], done[:, 0] = at, np.einsum("qd,qd->q", vectors[at], queries), False
    links = levels[0][1]
    active = ask
    while len(active):
        step = np.where(done[active], -np.inf, value[active]).argmax(1)
        done[active, step] = True
        near = links[beam[active, step]].astype(np.int64)
        near[near < 0] = n
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[active[:, None], near]] = n
        seen[active[:, None], near] = True
        new = np.where(near < n, np.einsum("qld,qd->ql", vectors[np.minimum(near, n - 1)], queries[active]), -np.inf)
        both = np.concatenate([value[active], new], 1)
        keep = np.argpartition(-both, width - 1, axis=1)[:, :width]
        value[active] = np.take_along_axis(both, keep, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], near], 1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], near == n], 1), keep, 1)
        active = active[~done[active].all(1)]
    order = np.argsort(-value, axis=1)[:, :k]
    found = np.take_along_axis(beam, order, 1)
    return np.where(found < n, found, -1), np.take_along_axis(value, order, 1)


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its vectors, their names and its graph, from distinct usable vectors."""
    rows = vectors.count()
    shards = max(1, -(-rows // shard_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        shard, dims = table.column(0).to_numpy(), table.column(1).to_numpy()
        for s, d in np.unique(np.stack([shard, dims], 1), axis=0):
            own = table.filter(pa.array((shard == s) & (dims == d))).sort_by("name")
            data = own.column(3).combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, d)
            levels = build(data)
            names = own.column(2).to_numpy()
            yield pa.record_batch([[s], [d], [names.tobytes()], [data.tobytes()], [[r.tobytes() for r, _ in levels]], [[x.tobytes() for _, x in levels]]], schema=pa.schema([("shard", pa.int32()), ("dims", pa.int32()), ("names", pa.binary()), ("vectors", pa.binary()), ("rows", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))]))

    # Float copies are enough to walk the graph; results are rated again in double precision.
    dealt = vectors.select(F.pmod(F.xxhash64(vector), F.lit(shards)).cast("int").alias("shard"), F.size(vector).alias("dims"), F.col(key).alias("name"), F.col(vector).cast("array<float>").alias("vector"))
    return dealt.repartitionById(shards, F.col("shard")).mapInArrow(run, "shard int, dims int, names binary, vectors binary, rows array<binary>, links array<binary>")


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors of each row that ``queries`` selects, its own id left out.

    Returns `query_id, rank, <key>, score`, with the score computed from the
    original vectors in double precision.
    """
    part = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    part = part.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    ranked = part.select("id", "vector", F.row_number().over(Window.partitionBy("vector").orderBy("id")).alias("copy"))
    copies = materialise(ranked.where(F.col("copy") <= k + 1))  # a result of k names never needs more ids of one vector
    distinct = copies.where("copy = 1").select("id", "vector")
    graphs = materialise(index(distinct, "id", "vector"))
    n_asks = part.where("asks").count()
    blocks = max(1, -(-n_asks // QUERY_BLOCK))
    asks = part.where("asks").select(F.size("vector").alias("ask_dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", F.col("vector").cast("array<float>").alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        dims = table.column(0).to_numpy()
        for d in np.unique(dims):
            own = table.filter(pa.array(dims == d))
            for i in range(0, len(own), QUERY_BLOCK):
                some = own.slice(i, QUERY_BLOCK)
                yield pa.record_batch([[d], [some.column(2).to_numpy().tobytes()], [some.column(3).combine_chunks().flatten().to_numpy().tobytes()]], schema=pa.schema([("ask_dims", pa.int32()), ("ids", pa.binary()), ("asked", pa.binary())]))

    packed = materialise(asks.repartitionById(blocks, F.col("block").cast("int")).mapInArrow(pack, "ask_dims int, ids binary, asked binary"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                read = lambda x, kind, d=row["dims"]: np.frombuffer(x, kind).reshape(-1, d)
                data, asked = read(row["vectors"], np.float32), read(row["asked"], np.float32)
                names, ids = np.frombuffer(row["names"], np.int64), np.frombuffer(row["ids"], np.int64)
                levels = [(np.frombuffer(r, np.int32), np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS)) for r, x in zip(row["rows"], row["links"], strict=True)]
                found, value = search(data, levels, asked, k + 1)
                ask, place = np.nonzero(found >= 0)
                yield pa.record_batch([pa.array(ids[ask]), pa.array(names[found[ask, place]]), pa.array(value[ask, place])], names=["query_id", "name", "near"])

    # Each block of queries goes to each shard of its dimension: the stated queries against all rows.
    shards = (graphs.agg(F.max("shard")).first()[0] or 0) + 1
    name = lambda dims, shard: F.concat_ws("/", F.col(dims).cast("string"), F.col(shard).cast("string"))
    sent = packed.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select("ids", "asked", name("ask_dims", "to").alias("place"))
    met = sent.repartition(shards, "place").join(graphs.withColumn("place", name("dims", "shard")).repartition(shards, "place"), "place")
    met = met.select("ids", "asked", "dims", "names", "vectors", "rows", "links")
    found = met.mapInArrow(walk, "query_id long, name long, near float")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "name"))).where(F.col("place") <= k + 1)
    product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    rated = best.join(copies.where("copy = 1").select(F.col("id").alias("name"), "vector"), "name").join(part.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
    rated = rated.select("query_id", "name", product.alias("score"))
    same = copies.alias("c").join(distinct.select(F.col("id").alias("name"), F.col("vector").alias("v")), F.col("vector") == F.col("v")).select("name", "id")
    expanded = rated.join(same, "name").where("id <> query_id")
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return expanded.withColumn("rank", ranks).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
