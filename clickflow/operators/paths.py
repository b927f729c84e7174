"""Page paths that many sessions follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.ingest import counted_actions
from clickflow.operators.pages import with_next_page
from clickflow.session import materialise, selecting


def _longer(places: DataFrame, length: int) -> DataFrame:
    """Paths of up to twice the length that begin and end with a frequent one of ``length`` pages."""
    begun = places.select("session_id", "seq", "path", F.explode(F.sequence(F.lit(1), F.lit(length))).alias("more"))
    begun = begun.withColumn("seq_end", F.col("seq") + F.col("more"))
    rest = places.select("session_id", F.col("seq").alias("seq_end"), F.col("path").alias("rest"))
    path = F.concat("path", F.slice("rest", length - F.col("more") + 1, F.col("more")))
    return begun.join(rest, ["session_id", "seq_end"]).select("session_id", "seq", path.alias("path"))


def frequent_page_paths(raw: DataFrame, min_percent: float = 1) -> DataFrame:
    """Paths of two or more consecutive pages in at least ``min_percent`` of all sessions: `path, length, sessions`.

    No path is frequent unless every shorter one inside it is.  So frequent
    pairs are found first, and each round joins the places of frequent paths
    to paths of up to twice their length.  Sessions go by 128-bit digests of
    their ids, since every round shuffles one per action.  The rounds grow with the logarithm
    of the longest frequent path, and rows are dealt by session and position,
    so a very long session is spread over many tasks.
    """
    actions = counted_actions(raw).withColumn("session_id", F.unhex(F.md5("session_id")))
    steps = materialise(with_next_page(actions))
    least = steps.where("seq = 1").count() * min_percent / 100
    places, length, found = steps.where("to_page is not null").select("session_id", "seq", F.array("from_page", "to_page").alias("path")), 2, []
    while True:
        once = places.groupBy("path", "session_id").agg(F.lit(1))
        found.append(materialise(once.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least)))
        longest = found[-1].where(F.size("path") == length).select("path")
        if longest.isEmpty():
            break
        places = _longer(materialise(places.where(F.size("path") == length).join(selecting(longest), "path", "left_semi")), length)
        length *= 2
    return reduce(DataFrame.unionAll, found).select(F.array_join("path", "_").alias("path"), F.size("path").alias("length"), "sessions")
