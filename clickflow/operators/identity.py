"""Identity stitching: user ids linked by sharing a session, transitively.

Every user of a session is linked to the session's smallest user id, so a
session with many users costs one link per user, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.components import connected_components
from clickflow.session import materialise


def user_session_links(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, session_id) pairs with a known user."""
    return (
        raw.where(F.col("user_id").isNotNull() & (F.col("user_id") != -1) & F.col("session_id").isNotNull())
        .select("user_id", "session_id")
        .distinct()
    )


def identity_groups(raw: DataFrame) -> DataFrame:
    """One row per known user id: ``group_id`` (smallest id in its component) and ``size``."""
    links = materialise(user_session_links(raw))
    shared = links.groupBy("session_id").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).where("first < last")
    edges = links.join(shared.select("session_id", "first"), "session_id").select("user_id", "first")
    groups = connected_components(edges).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    grouped = links.select("user_id").distinct().join(groups, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "size")
