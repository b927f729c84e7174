"""Session summaries, the user cohort and the session statistics report.

A session is every counted action sharing a ``session_id``; there is no
inactivity-gap rule.  Summaries are one aggregation over the log, planned
by Spark as partial plus final aggregation, so a session with very many
actions is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.buckets import STEP_BUCKETS, VISIT_BUCKETS, step_bucket, visit_bucket
from clickflow.functions.numeric import round_half_up_ratio
from clickflow.operators.cohort import Cohort
from clickflow.operators.ingest import counted_actions, distinct_users

SUMMARY_COLUMNS = [
    "session_id",
    "user_id",
    "start_time",
    "visit_length",
    "step_length",
    "search_keywords",
    "click_category_ids",
]
PROFILE_COLUMNS = ["age", "professional", "city", "sex"]


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """One row per session of typed, counted actions.

    ``user_id`` is that of the earliest action with a known user (equal
    times: the smallest id); ``visit_length`` is whole seconds from first to
    last action; ``step_length`` counts actions; keywords and clicked
    categories are distinct and sorted.
    """
    known_user = F.when(F.col("user_id").isNotNull(), F.struct("action_time", "user_id"))
    agg = actions.groupBy("session_id").agg(
        F.min(known_user).alias("_first_user"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("_end_time"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )
    return agg.select(
        "session_id",
        F.col("_first_user.user_id").alias("user_id"),
        "start_time",
        F.timestamp_diff("SECOND", F.col("start_time"), F.col("_end_time")).alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def session_summary(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Session summaries of the raw log, over load dates strictly between the bounds."""
    return summarise_sessions(counted_actions(raw, start, end))


def attach_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, occupation, home city and sex.

    Sessions whose user is null or unknown are dropped; identical repeated
    user rows count once.  The join is left to the optimizer: AQE broadcasts
    the user side when its measured size is small and otherwise plans a
    sort-merge join, splitting the crawler account's hot key if skewed.
    """
    profiles = distinct_users(users).select("user_id", *PROFILE_COLUMNS)
    return sessions.where(F.col("user_id").isNotNull()).join(profiles, "user_id", "inner").select(
        *SUMMARY_COLUMNS, *PROFILE_COLUMNS
    )


def sessions_with_users(raw: DataFrame, users: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return attach_users(session_summary(raw, start, end), users)


def filter_cohort(sessions_with_profiles: DataFrame, cohort: Cohort) -> DataFrame:
    """Sessions that pass every set filter of the cohort."""
    out = sessions_with_profiles
    user_pred = cohort.user_predicate()
    if user_pred is not None:
        out = out.where(user_pred)
    session_pred = cohort.session_predicate()
    if session_pred is not None:
        out = out.where(session_pred)
    return out


def cohort_sessions(raw: DataFrame, users: DataFrame, cohort: Cohort | None = None) -> DataFrame:
    """Sessions of the cohort, with user profiles."""
    cohort = cohort or Cohort()
    return filter_cohort(sessions_with_users(raw, users, cohort.start, cohort.end), cohort)


def session_buckets(sessions: DataFrame) -> DataFrame:
    """Each session with its duration and depth bucket labels."""
    return sessions.select(
        "session_id",
        "visit_length",
        "step_length",
        visit_bucket("visit_length").alias("visit_bucket"),
        step_bucket("step_length").alias("step_bucket"),
    )


def bucket_counts(sessions: DataFrame) -> DataFrame:
    """Fifteen rows, ``kind``/``bucket``/``sessions``, zeros included.

    One pass of fifteen conditional counts, then unpivoted; the fixed label
    list guarantees every bucket appears.
    """
    aggs = [F.count_if(F.col("visit_length").between(lo, hi) if hi else F.col("visit_length") >= lo).alias(f"visit|{label}") for label, lo, hi in VISIT_BUCKETS]
    aggs += [F.count_if(F.col("step_length").between(lo, hi) if hi else F.col("step_length") >= lo).alias(f"step|{label}") for label, lo, hi in STEP_BUCKETS]
    wide = sessions.agg(*aggs)
    stacked = F.stack(
        F.lit(len(aggs)),
        *[x for a in wide.columns for x in (F.lit(a.split("|")[0]), F.lit(a.split("|")[1]), F.col(f"`{a}`"))],
    ).alias("kind", "bucket", "sessions")
    return wide.select(stacked)


def _ratio_aggs() -> list:
    aggs = [F.count(F.lit(1)).alias("session_count")]
    for label, lo, hi in VISIT_BUCKETS:
        cond = F.col("visit_length").between(lo, hi) if hi else F.col("visit_length") >= lo
        aggs.append(F.count_if(cond).alias(f"_v_{label}"))
    for label, lo, hi in STEP_BUCKETS:
        cond = F.col("step_length").between(lo, hi) if hi else F.col("step_length") >= lo
        aggs.append(F.count_if(cond).alias(f"_s_{label}"))
    return aggs


def _ratio_columns() -> list:
    cols = [F.col("session_count")]
    for label, _, _ in VISIT_BUCKETS:
        cols.append(round_half_up_ratio(F.col(f"_v_{label}"), F.col("session_count")).alias(f"visit_length_{label}_ratio"))
    for label, _, _ in STEP_BUCKETS:
        cols.append(round_half_up_ratio(F.col(f"_s_{label}"), F.col("session_count")).alias(f"step_length_{label}_ratio"))
    return cols


def session_ratios(sessions: DataFrame) -> DataFrame:
    """One row: the session count and the share of sessions in each bucket.

    Ratios are rounded half up to two decimals; an empty input gives count
    0 and every ratio 0.0.  Zero-second sessions count in the total but in
    no duration bucket.
    """
    return sessions.agg(*_ratio_aggs()).select(*_ratio_columns())


def session_ratios_by(sessions: DataFrame, key: str) -> DataFrame:
    """The ratio report computed within each value of ``key`` (null is its own group)."""
    return sessions.groupBy(key).agg(*_ratio_aggs()).select(F.col(key), *_ratio_columns())


def daily_stats(sessions: DataFrame) -> DataFrame:
    """Per start day: sessions, total steps and average length and depth."""
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("step_length").cast("bigint").alias("total_steps"),
        F.avg("visit_length").alias("avg_visit_length"),
        F.avg("step_length").alias("avg_step_length"),
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions by the day and wall-clock hour in which they start."""
    return sessions.groupBy(
        F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def user_activity(sessions: DataFrame) -> DataFrame:
    """Per known user: sessions, actions, first and last start, total seconds."""
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("step_length").cast("bigint").alias("actions"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.sum("visit_length").cast("bigint").alias("total_visit_length"),
        )
    )


def length_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per start day, approximate quantiles of session duration and depth.

    ``percentile_approx`` keeps a bounded sketch per day, merged across
    partitions, with rank error about ``1 / accuracy`` of the day's sessions.
    """
    qs = [float(q) for q in quantiles]
    per_day = sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.percentile_approx("visit_length", qs, accuracy).alias("_v"),
        F.percentile_approx("step_length", qs, accuracy).alias("_s"),
    )
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("visit_length"), F.col("_s").alias("step_length"))
    return per_day.select("day", F.inline(zipped)).select(
        "day", F.col("quantile").cast("double"), F.col("visit_length").cast("bigint"), F.col("step_length").cast("bigint")
    )


def first_start_of(sessions: DataFrame) -> DataFrame:
    """Session id and its start day, for reports that group sessions by day."""
    return sessions.select("session_id", F.to_date("start_time").alias("day"))


def rank_within(df: DataFrame, partition: list[str], order: list) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("bigint"))
