"""Search keyword counts, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import normalise_keyword
from clickflow.operators.ingest import counted_actions
from clickflow.session import materialise


def _searches_by_raw_text(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Search counts per (normalised keyword, session), normalising each spelling once.

    Search rows are first counted per (raw keyword, session), combined
    map-side.  Normalisation runs in Python, so it is applied only to the
    distinct raw spellings, and that small mapping is joined back; the
    optimizer broadcasts it when its measured size is small.
    """
    searches = counted_actions(raw, start, end).where(F.col("search_keyword").isNotNull())
    grouped = searches.groupBy("search_keyword", "session_id").agg(F.count(F.lit(1)).alias("n"))
    spellings = grouped.select("search_keyword").distinct()
    mapping = spellings.select("search_keyword", normalise_keyword("search_keyword").alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    return grouped.join(mapping, "search_keyword").select("keyword", "session_id", "n")


def keyword_search_counts(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Searches and searching sessions per normalised keyword."""
    per_session = _searches_by_raw_text(raw, start, end).groupBy("keyword", "session_id").agg(F.sum("n").alias("n"))
    return per_session.groupBy("keyword").agg(
        F.sum("n").cast("bigint").alias("searches"), F.count(F.lit(1)).alias("sessions")
    )


def approx_top_keywords(raw: DataFrame, support: float = 0.01, start=None, end=None) -> DataFrame:
    """Keywords whose searches reach about ``support`` of all searches, with counts.

    One pass over the log: counts per normalised keyword are combined
    map-side, so the shuffle carries at most one row per keyword and
    partition, and the per-keyword table is checkpointed.  The total is then
    read from that small table and keywords at or above three quarters of
    ``support`` are kept, which includes every keyword at ``support`` and
    none below half of it.  Counts are exact, well within the error bound.
    """
    per_keyword = materialise(
        _searches_by_raw_text(raw, start, end)
        .groupBy("keyword")
        .agg(F.sum("n").cast("bigint").alias("searches_est"))
    )
    total = per_keyword.agg(F.sum("searches_est")).first()[0] or 0
    cutoff = float(total) * support * 0.75
    return per_keyword.where(F.col("searches_est") >= F.lit(cutoff)).select("keyword", "searches_est")
