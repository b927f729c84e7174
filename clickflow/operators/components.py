"""Connected components of a graph given as a table of edges.

Two steps alternate until the edges stand still: every node hands its larger
neighbours over to its smallest one, then its smaller neighbours and itself.
Both keep the components as they are, and together they fold any graph,
long chains included, into one star per component within a number of rounds
that grows with the logarithm of its size.  Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import materialise


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node `a` with the smallest of itself and its neighbours `b`."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))


def _rows(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One row `a, b` for each of the given pairs of columns in each row."""
    both = F.explode(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs)))
    return edges.select(both.alias("pair")).select("pair.a", "pair.b")


def _large_star(edges: DataFrame) -> DataFrame:
    both = _rows(edges, ("a", "b"), ("b", "a"))
    joined = both.join(_smallest(both), F.col("a") == F.col("n"))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one."""
    joined = edges.join(_smallest(edges), F.col("a") == F.col("n"))
    return _rows(joined, ("b", "m"), ("a", "m")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node that has an edge to another one.

    ``edges`` has two columns of one ordered type; direction, repeats, loops
    and nulls do not matter.  A component is named after its smallest node.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(F.col(a), F.col(b)).alias("a"), F.least(F.col(a), F.col(b)).alias("b")).where("a > b")
    state = None
    current = materialise(pairs.where(F.col("a").isNotNull()).distinct())
    while True:
        current = materialise(_small_star(_large_star(current)))
        found = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            return _rows(current, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")
        state = found
