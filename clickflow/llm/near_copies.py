"""Exact Jaccard join of texts on word shingles, and the groups its links form.

Two sets whose similarity reaches the threshold differ in a bounded number H
of shingles.  The hash space is cut into segments, more or fewer by size
band, so that by the pigeonhole principle at least one segment has the same
content in both sets.  Some segments also index their content with any one
shingle left out; each of these saves a segment and makes the others larger.
A cost estimate from the number of documents divides every band's segments
between the two kinds.  Empty segments, which unrelated sets share by chance,
are only indexed for the few sets whose other segments could all differ from
those of a linked set.

Texts with equal sets are joined first and go on as one.  Documents that
share a segment meet in a bucket, where 1024-bit parity sketches, whose
distance never exceeds the true one, rule out most pairs.  The rest is
verified on the full sets: first each document with its smallest possible
partner, then every remaining pair between different groups.  No link between
groups is lost, while a group of thousands costs few checks per document.
Large buckets are cut into blocks that meet pairwise in separate tasks.

Defined cases: a text of fewer words than a shingle is one shingle; texts
without words, null ones and rows without an id link with nothing; repeated
rows link with each other.  Ids must be integers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import small_batches
from clickflow.llm.shared_files import new_folder
from clickflow.llm.words import hash_words, mix, shingles, text_slices
from clickflow.operators.components import connected_components
from clickflow.session import materialise, selecting

BAND_RATIO = 1.5
BLOCK = 4096
SKETCH_WORDS = 16
#: Cost of comparing two sketches, relative to storing and shuffling one index entry.
PAIR_COST = 0.005
#: Share of sets that have to index their empty segments.
KEEP_EMPTY = 0.05
#: Rows that can have near copies.
LINKABLE = "n > 0 and id is not null"


def bands(largest: int) -> list[int]:
    """First set size of each band, up to one that begins above ``largest``."""
    out = [1]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, math.ceil(out[-1] * BAND_RATIO)))
    return out


def most_different(total: int, percent: int) -> int:
    """Greatest symmetric difference of two linked sets with ``total`` elements together."""
    return (100 - percent) * total // (100 + percent)


@functools.cache
def allocate(first: int, end: int, percent: int, docs: int) -> tuple[int, int]:
    """Segments of the band of sizes ``first`` to ``end`` - 1, and how many index one-shingle deletions."""
    needed = most_different(2 * (end - 1), percent) + 1
    needed += round(2 * needed * math.exp(-(end - 1) / needed))  # makes up for segments that stay empty
    usual = (first + end) / 2

    def cost(deletions: int) -> float:
        segments = needed - deletions
        filled = usual / segments
        empty, nearly = math.exp(-filled), math.exp(-filled) * (1 + filled)
        entries = segments - deletions + deletions * (filled + 2)
        return entries + PAIR_COST * KEEP_EMPTY**2 * docs * ((segments - deletions) * empty**2 + deletions * nearly**2)

    deletions = min(range(0, needed // 2 + 1, max(1, needed // 64)), key=cost)
    return needed - deletions, deletions


def signatures(sets: np.ndarray, percent: int, docs: int) -> np.ndarray:
    """Index entries of one set (sorted hashes) in its own band and those of possible larger partners."""
    borders = bands(len(sets) * 100 // percent)
    mixed = mix(sets)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
    out = []
    for k, (first, end) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
        if end <= len(sets):
            continue
        segments, deletions = allocate(first, end, percent, docs)
        of = ((sets >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        at = np.searchsorted(of, np.arange(segments + 1, dtype=np.uint64))
        names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(k << 40))
        content = sums[at[1:]] - sums[at[:-1]] + names
        filled = np.diff(at)
        # So many differences can leave no segment with content in common; a linked set has at most `most`.
        enough = np.minimum(filled, 1).sum() + (filled[:deletions] > 1).sum()
        most = most_different(len(sets) + min(end - 1, len(sets) * 100 // percent), percent)
        least = 1 if enough > most else 0
        out.append(mix(content[filled >= least]))
        if deletions:
            inside = of[: at[deletions]].astype(np.int64)
            left = filled[inside] > least
            out.append(mix((content[inside] - mixed[: at[deletions]])[left]))
    return np.unique(np.concatenate(out))


def sketch(sets: np.ndarray) -> bytes:
    """Parity of the number of shingles that fall on each of 1024 bits."""
    counts = np.bincount((mix(sets ^ np.uint64(0x5BD1E995)) >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits(counts & 1).tobytes()


def set_hashes(sets: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return int(mix(sets).sum().view(np.int64)), int(mix(~sets).sum().view(np.int64))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for first, last, data, borders in text_slices(column):
        hashes, at = hash_words(data, borders)
        for i in range(last - first):
            yield shingles(hashes[at[i] : at[i + 1]], words)


def _prints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, 128-bit set hash, sketch and index entries."""
    n_docs = docs.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                rows = [(len(s), *set_hashes(s), sketch(s), signatures(s, percent, n_docs).tobytes() if len(s) else b"") for s in shingle_sets(b.column(1), words)]
                yield pa.record_batch([b.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())))], names=["id", "n", "h1", "h2", "sketch", "entries"])

    return docs.mapInArrow(run, "id long, n long, h1 long, h2 long, sketch binary, entries binary")


def _buckets(prints: DataFrame) -> DataFrame:
    """`bucket, set, members`: sets, named by their hash, that share an index entry; buckets with the same members count once.

    A shard's entries have their upper bits in common, so only the lower
    half is sent.  Should two entries of a shard agree in it by chance, their
    members are compared needlessly.
    """
    shards = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries go to their shard in packed arrays, which cost no row each; equal sets of a batch go once."""
        for whole in batches:
            for i in range(0, whole.num_rows, 5000):
                b = whole.slice(i, 5000)
                names, rows = np.unique(b.column(0).to_numpy(), return_index=True)
                parts = [np.frombuffer(x.as_py(), np.uint64) for x in b.column(1).take(pa.array(rows))]
                entries, sets = np.concatenate(parts), np.repeat(names, [len(p) for p in parts])
                shard = (((entries >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                at = np.searchsorted(shard[order], np.arange(shards + 1))
                entries, sets = entries[order].astype(np.uint32), sets[order]
                full = np.flatnonzero(np.diff(at))
                yield pa.record_batch([pa.array(full, pa.int32()), *(pa.array([x[at[s] : at[s + 1]].tobytes() for s in full], pa.binary()) for x in (entries, sets))], names=["shard", "entries", "sets"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(e.as_py(), np.uint32), np.frombuffer(s.as_py(), np.int64)) for b in batches for e, s in zip(b.column(1), b.column(2), strict=True)]
        if not parts:
            return
        entries, sets = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        parts.clear()
        order = np.lexsort((sets, entries))
        entries, sets = entries[order], sets[order]
        new = np.r_[True, (entries[1:] != entries[:-1]) | (sets[1:] != sets[:-1])]
        entries, sets = entries[new], sets[new]
        first = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
        members = np.diff(np.r_[first, len(entries)])
        name = np.repeat(np.add.reduceat(mix(sets), first).view(np.int64), members)  # the same members give the same name
        members = np.repeat(members, members)
        shared = np.flatnonzero(members > 1)
        shared = shared[np.lexsort((sets[shared], name[shared]))]
        new = np.r_[True, (np.diff(name[shared]) != 0) | (np.diff(sets[shared]) != 0)][: len(shared)]
        shared = shared[new]
        for i in range(0, len(shared), 1 << 16):
            s = shared[i : i + (1 << 16)]
            yield pa.record_batch([pa.array(name[s]), pa.array(sets[s]), pa.array(members[s])], names=["bucket", "set", "members"])

    dealt = prints.select("h1", "entries").mapInArrow(deal, "shard int, entries binary, sets binary")
    return dealt.repartitionById(shards, F.col("shard")).mapInArrow(meet, "bucket long, set long, members long").distinct()


def _possible_pairs(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs `a < b` of a bucket that the sketches allow.

    Without ``every``, only each document's smallest partner; with it, all
    pairs whose documents are in different groups so far.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(F.col("own"), x) * F.col("blocks") + F.greatest(F.col("own"), x))
    dealt = members.withColumn("blocks", blocks).withColumn("own", own).select("bucket", F.explode(cells).alias("cell"), "id", "n", "component", "sketch")
    shards = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bucket, cell, ids, n, component = (table.column(k).to_numpy() for k in range(5))
        bits = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
        order = np.lexsort((ids, cell, bucket))
        bucket, cell, ids, n, component, bits = (x[order] for x in (bucket, cell, ids, n, component, bits))
        first = np.flatnonzero(np.r_[True, (np.diff(bucket) != 0) | (np.diff(cell) != 0)])
        a, b = [], []

        def allowed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            near = np.bitwise_count(bits[x] ^ bits[y]).sum(-1) * (100 + percent) <= (100 - percent) * (n[x] + n[y])
            return near & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])) & (component[x] != component[y]) & (ids[x] != ids[y])

        size = np.diff(np.r_[first, len(ids)])
        two = first[size == 2]
        two = two[allowed(two, two + 1)]
        a.append(two)
        b.append(two + 1)
        for start, k in zip(first[size > 2], size[size > 2], strict=True):
            step = max(1, (1 << 18) // k)
            for i in range(start, start + k, step):
                later = np.arange(i, min(i + step, start + k))[:, None]
                pairs = allowed(later, np.arange(start, start + k)[None, :]) & (np.arange(start, start + k)[None, :] < later)
                if every:
                    x, y = np.nonzero(pairs)
                else:
                    x = np.flatnonzero(pairs.any(1))
                    y = pairs[x].argmax(1)
                a.append(start + y)
                b.append(i + x)
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return dealt.repartition(shards, "bucket", "cell").mapInArrow(compare, "a long, b long").distinct()


def fine_sketch(sets: np.ndarray) -> np.ndarray:
    """The set's size, then parities like those of `sketch` on at least four bits a shingle, up to a million bits."""
    bits = min(1 << 20, 64 << ((4 * len(sets) - 1) // 64).bit_length())
    counts = np.bincount((mix(sets ^ np.uint64(0x5BD1E995)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.r_[len(sets), np.packbits(counts & 1).view(np.int64)]


def sketches_allow(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets can be linked; the longer sketch is folded to the length of the other."""
    short, long = sorted((a[1:], b[1:]), key=len)
    distance = np.bitwise_count((short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).view(np.uint64)).sum()
    return int(distance) <= most_different(int(a[0] + b[0]), percent)


def _side_by_side(pairs: DataFrame, docs: DataFrame, words: int, describe: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """`a, b, a_items, b_items`: each pair with what ``describe`` makes of both shingle sets.

    That of `b` is sent to `a`, whose own goes there once for all its pairs.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                items = [describe(s) for s in shingle_sets(b.column(1), words)]
                borders = pa.array(np.cumsum([0, *map(len, items)]), pa.int32())
                yield pa.record_batch([b.column(0), pa.ListArray.from_arrays(borders, np.concatenate(items)), b.column(2)], names=["id", "items", "partners"])

    def sets(chosen: DataFrame) -> DataFrame:
        return docs.join(selecting(chosen), "id").select("id", "text", "partners").mapInArrow(described, "id long, items array<long>, partners array<long>")

    a = sets(pairs.select(F.col("a").alias("id")).distinct().withColumn("partners", F.lit(None).cast("array<long>")))
    b = sets(pairs.groupBy(F.col("b").alias("id")).agg(F.collect_list("a").alias("partners")))
    sent = b.select(F.explode("partners").alias("a"), F.col("id").alias("b"), F.col("items").alias("b_items"))
    return sent.join(a.select(F.col("id").alias("a"), F.col("items").alias("a_items")), "a").select("a", "b", "a_items", "b_items")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold.

    Full sets are larger than the texts, so finer sketches, a tenth of their
    size, first rule out nearly all pairs that fail.
    """

    def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left, right = b.column(2), b.column(3)
            keep = [sketches_allow(left[i].values.to_numpy(), right[i].values.to_numpy(), percent) for i in range(b.num_rows)]
            yield b.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    possible = materialise(_side_by_side(pairs, docs, words, fine_sketch).mapInArrow(allowed, "a long, b long").distinct())
    both = _side_by_side(possible, docs, words, lambda s: s.view(np.int64))
    same = F.size(F.array_intersect("a_items", "b_items"))
    return materialise(both.where(100 * same >= percent * (F.size("a_items") + F.size("b_items") - same)).select("a", "b"))


def groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, `n_shingles`, and `component_id`, the smallest id it is linked to in any number of steps."""
    small_batches(docs.sparkSession)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = materialise(_prints(plain, words, percent))
    return group_buckets(prints, _buckets(prints.where(LINKABLE)), plain, words, percent).withColumnRenamed("id", key)


def group_buckets(prints: DataFrame, buckets: DataFrame, plain: DataFrame, words: int, percent: int) -> DataFrame:
    """Verify what meets in ``buckets`` and follow the links: `id, n_shingles, component_id`.

    ``prints`` has each document's set size, set hash and sketch, ``buckets``
    the sets in each bucket by their hash `h1`, ``plain`` the texts.
    """
    linkable = prints.where(LINKABLE)
    # Rows that repeat an id can differ in text, so one id can lead several sets.
    same = materialise(linkable.groupBy("n", "h1", "h2").agg(F.min("id").alias("leader"), F.first("sketch").alias("sketch")))
    sketches = same.select(F.col("leader").alias("id"), "n", "sketch")
    buckets = buckets.join(same.select(F.col("h1").alias("set"), F.col("leader").alias("id")), "set")
    buckets = materialise(buckets.select("bucket", "id", "members").distinct())

    first = materialise(_possible_pairs(buckets.join(sketches, "id").withColumn("component", F.col("id")), percent, every=False))
    links = _verified(first, plain, words, percent)
    known = connected_components(links)
    joined = buckets.join(known, F.col("id") == F.col("node"), "left").select("bucket", "id", "members", F.coalesce("component", "id").alias("component"))
    apart = joined.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rest = _possible_pairs(joined.join(apart.select("bucket"), "bucket").join(sketches, "id"), percent, every=True)
    rest = materialise(rest.join(first, ["a", "b"], "left_anti"))
    more = _verified(rest, plain, words, percent)

    copies = linkable.join(same.drop("sketch"), ["n", "h1", "h2"]).where("id > leader").select("id", "leader")
    edges = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y"))))
    parts = [d.toDF("a", "b").select(edges.alias("e")).select("e.x", "e.y") for d in (known, more, copies)]
    found = connected_components(materialise(parts[0]).unionAll(materialise(parts[1])).unionAll(materialise(parts[2])))
    result = prints.select("id", F.col("n").alias("n_shingles")).join(found, F.col("id") == F.col("node"), "left")
    return result.select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: one row of each group stays, one with the smallest id.

    Rows are told apart by a stored number of their own, so repeated ids and
    rows without an id are grouped like all others.  The dropped rows are
    fewer than the kept ones, so the texts are only shuffled where even those
    are too many to broadcast.
    """
    spark, row = docs.sparkSession, "row_of_group"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    store = new_folder(spark, "numbered-documents")
    numbered.write.parquet(store)
    rows = spark.read.schema(numbered.schema).parquet(store)
    found = materialise(groups(rows, words, percent, row, text).select(row, "component_id"))
    order = F.struct(F.col(key).isNull().alias("without_id"), F.col(key).alias("id"), F.col(row).alias("row"))
    kept = found.join(rows.select(row, key), row).groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias(row))
    return rows.join(selecting(found.select(row).join(kept, row, "left_anti")), row, "left_anti").drop(row)
