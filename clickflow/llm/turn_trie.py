"""Prefix trie of conversations, with totals of every subtree.

A node stands for a distinct sequence of first turns; the conversations that
begin with it are its members.  Turns are hashed together with their place, so
a prefix is named by the exclusive-or of its turns' hashes.

Totals are rolled up by centroid decomposition of the forest of parent edges.
Weigh a node by its members.  A component whose top has 2**k to 2**(k+1)-1
members is split at its centroid, the deepest node that still has 2**k, over
half of the top's: the path from centroid to top is taken out, and each tree
that hung from it is a component of its own with fewer than 2**k members.  So
above any node lie at most log2(conversations) further paths.  Each path's own
total is aggregated first, then added to the paths above it at the place where
it hangs from them; running sums from centroid to top finish the totals.  The
number of Spark stages doesn't depend on the depth of the trie.

Defined cases: turns stand in order of their number, null first, then of role
and text; null roles and texts are empty; rows without a conversation id are
left out; a conversation can have no turns and then ends at the root; an empty
table has no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import materialise

#: Turns or nodes ordered within one task; longer runs are split and their totals carried over.
STRETCH = 4096
#: A node with more than this share of all turns is one of few, so these nodes can be broadcast.
HEAVY = 10_000
HASHES = ["hash_a", "hash_b"]


def running(rows: DataFrame, group: list[str], stretch: Column, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running totals within each group, which may be longer than a task can order.

    ``totals`` maps new columns to what they add up; names that begin with
    `hash` are combined by exclusive-or.
    """

    def total(name: str, value: Column) -> Column:
        return F.bit_xor(value) if name.startswith("hash") else F.sum(value)

    rows = materialise(rows.withColumn("stretch", stretch))
    sums = rows.groupBy(*group, "stretch").agg(*(total(n, c).alias(f"{n}_all") for n, c in totals.items()))
    before = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "stretch", *(F.coalesce(total(n, F.col(f"{n}_all")).over(before), F.lit(0)).alias(f"{n}_before") for n in totals))
    inside = Window.partitionBy(*group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.select("*", *(total(n, c).over(inside).alias(n) for n, c in totals.items()))
    both = own.join(sums.select(*(F.col(c).alias(f"of_{c}") for c in (*group, "stretch")), *(f"{n}_before" for n in totals)), [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*group, "stretch")])
    joined = {n: F.col(n).bitwiseXOR(F.col(f"{n}_before")) if n.startswith("hash") else F.col(n) + F.col(f"{n}_before") for n in totals}
    return both.select(*rows.drop("stretch").columns, *(c.alias(n) for n, c in joined.items()))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """`conv_id, place, role, text`: turns in order, counted from 1."""
    filled = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    return running(filled, ["conv_id"], F.floor(F.col("turn") / STRETCH), order, {"place": F.lit(1)}).select("conv_id", "place", "role", "text")


def _look_up(rows: DataFrame, keys: list[str], nodes: DataFrame, most: float, **columns: str) -> DataFrame:
    """``rows`` with columns of the node that ``keys`` name; nodes with over ``most`` members, which many rows share, are broadcast."""
    found = nodes.select(*(F.col(h).alias(f"of_{k}") for h, k in zip(HASHES, keys, strict=True)), *(F.col(c).alias(n) for n, c in columns.items()), F.col("n_convs").alias("weight"))
    same, drop = [F.col(k) == F.col(f"of_{k}") for k in keys], [f"of_{k}" for k in keys] + ["weight"]
    tried = rows.join(F.broadcast(found.where(F.col("weight") > most)), same, "left")
    rest = tried.where("weight is null").select(*rows.columns).join(found.where(F.col("weight") <= most), same, "left")
    return tried.where("weight is not null").unionByName(rest).drop(*drop)


def build_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has `conv_id, place, role, text`` with places from 1 without
    gaps, ``conversations`` every `conv_id` once, turnless ones included.

    Nodes: `conv_id`, the smallest member, which names a node together with
    its `depth`; `parent_conv_id`; `n_convs`, members; `n_children`;
    `n_leaves`, childless nodes in the subtree; `saved_tokens`, the code points
    that storing each turn of the subtree once saves.  Ends: `conv_id, depth`
    of the node that holds all turns of conversation `end_id`.
    """
    content = [F.xxhash64("place", "role", "text"), F.xxhash64("text", "place", "role")]
    hashed = turns.select("conv_id", "place", F.length("text").alias("size"), content[0].alias("a"), content[1].alias("b"))
    chained = running(hashed, ["conv_id"], F.floor(F.col("place") / STRETCH), [F.col("place")], {"hash_a": F.col("a"), "hash_b": F.col("b")})
    below = chained.select("conv_id", F.col("place").alias("depth"), "hash_a", "hash_b", F.col("hash_a").bitwiseXOR(F.col("a")).alias("up_a"), F.col("hash_b").bitwiseXOR(F.col("b")).alias("up_b"), "size")
    root = conversations.select("conv_id", *(F.lit(v).cast(t).alias(n) for n, v, t in (("depth", 0, "long"), ("hash_a", 0, "long"), ("hash_b", 0, "long"), ("up_a", None, "long"), ("up_b", None, "long"), ("size", 0, "int"))))
    prefixes = materialise(root.unionByName(below))

    nodes = prefixes.groupBy("hash_a", "hash_b").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("size").alias("size"))
    nodes = materialise(nodes)
    most = (nodes.agg(F.sum("n_convs")).first()[0] or 0) / HEAVY
    children = nodes.groupBy(F.col("up_a").alias("hash_a"), F.col("up_b").alias("hash_b")).agg(F.count(F.lit(1)).alias("n_children"))

    # Which component's path a conversation is on at each level, and at which depth it leaves it.
    level = F.length(F.bin("n_convs")).alias("level")
    placed = _look_up(prefixes.select("conv_id", "depth", *HASHES), HASHES, nodes, most, n_convs="n_convs").select("*", level)
    passed = placed.groupBy("conv_id", "level").agg(F.min(F.struct("depth", *HASHES)).alias("top"), F.max("depth").alias("exit"))
    passed = materialise(passed.select("conv_id", "level", F.col("top.hash_a").alias("path_a"), F.col("top.hash_b").alias("path_b"), "exit"))

    own = nodes.join(children, HASHES, "left").fillna(0, ["n_children"]).select("*", level)
    own = own.select("*", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    own = materialise(own.join(passed.drop("exit"), ["conv_id", "level"]))
    path, sums = ["path_a", "path_b"], [F.sum(c).alias(c) for c in ("leaves", "saved")]
    components = own.groupBy(*path).agg(F.min("conv_id").alias("conv_id"), F.min("level").alias("level"), *sums)
    above = passed.select("conv_id", F.col("level").alias("above"), *(F.col(p).alias(f"to_{p}") for p in path), "exit")
    hung = components.join(above, "conv_id").where("above > level")
    hung = hung.groupBy(*(F.col(f"to_{p}").alias(p) for p in path), F.col("exit").alias("depth")).agg(*sums).toDF(*path, "depth", "leaves_below", "saved_below")

    totals = {new: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for new, c in (("n_leaves", "leaves"), ("saved_tokens", "saved"))}
    rolled = running(own.join(hung, [*path, "depth"], "left"), path, -F.floor(F.col("depth") / STRETCH), [F.col("depth").desc()], totals)
    trie = _look_up(rolled, ["up_a", "up_b"], nodes, most, parent_conv_id="conv_id")
    last = prefixes.groupBy(F.col("conv_id").alias("end_id")).agg(F.max(F.struct("depth", *HASHES)).alias("last")).select("end_id", "last.*")
    ends = _look_up(last, HASHES, nodes, most, conv_id="conv_id").select("conv_id", "depth", "end_id")
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
