"""Streaming reports over a folder of the shop's tables, run until caught up.

Each function streams the folder's action rows (or late rows) through its
job into fresh locations under the session's checkpoint folder, waits until
every available row is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from clickflow.plans import jobs as batch_jobs
from clickflow.plans import sql as q
from clickflow.schema import AD_CLICK_SCHEMA, CLEAN_ACTION_SCHEMA, RAW_ACTION_COLUMNS, RAW_ACTION_SCHEMA, SESSION_SUMMARY_SCHEMA
from clickflow.session import scratch_path
from clickflow.sources.tables import ShopTables, table_path
from clickflow.sources.versions import read_keyed
from clickflow.streaming import ad_clicks, jobs, visits
from clickflow.streaming.sources import read_action_stream

TOP_K = 10
PAGE_VIEWS_SCHEMA = StructType().add("window_start", "timestamp").add("page_id", "long").add("views", "long")
CATEGORY_COUNTS_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("category_id", "click_count", "order_count", "pay_count")]
)


def _workspace(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{batch_jobs.new_run_id()}")


def _actions_stream(spark: SparkSession, folder: str, name: str = "user_visit_action") -> DataFrame:
    return read_action_stream(spark, table_path(folder, name))


def stream_ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_ingest")
    jobs.stream_ingest(_actions_stream(spark, folder), f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.schema(CLEAN_ACTION_SCHEMA).parquet(f"{base}/clean").select(*[f.name for f in CLEAN_ACTION_SCHEMA.fields])


def stream_dedupe_actions(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_dedupe")
    jobs.stream_dedupe(_actions_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(RAW_ACTION_SCHEMA).parquet(f"{base}/table").select(*RAW_ACTION_COLUMNS)


STREAM_DEDUPE_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"


def stream_merge_late_actions(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_merge")
    batch_jobs.write_action_log(ShopTables(spark, folder).actions, f"{base}/log")
    jobs.stream_merge_late(_actions_stream(spark, folder, "late_visit_action"), f"{base}/log", f"{base}/checkpoint")
    return batch_jobs.read_action_log(spark, f"{base}/log")


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_category_counts")
    jobs.stream_category_counts(_actions_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    return read_keyed(spark, f"{base}/table", CATEGORY_COUNTS_SCHEMA)


def stream_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_top_categories")
    jobs.stream_top_categories(_actions_stream(spark, folder), f"{base}/table", f"{base}/checkpoint", TOP_K)
    return spark.read.parquet(f"{base}/table").select("rank", "category_id", "click_count", "order_count", "pay_count")


STREAM_TOP_CATEGORIES_SQL = f"""
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
               category_id, click_count, order_count, pay_count
        FROM ({q.kind_counts_sql(q.events_sql(), 'category_id')})
    ) WHERE rank <= {TOP_K}
"""


def stream_page_views_by_window(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_page_views")
    jobs.stream_page_views_by_window(_actions_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    return read_keyed(spark, f"{base}/table", PAGE_VIEWS_SCHEMA)


STREAM_PAGE_VIEWS_BY_WINDOW_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, t) AS window_start, page_id, CAST(count(*) AS BIGINT) AS views
    FROM (SELECT {q.TIME_SQL} AS t, page_id FROM user_visit_action WHERE session_id IS NOT NULL)
    WHERE t IS NOT NULL GROUP BY 1, 2
"""


def stream_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_sessions")
    jobs.stream_session_summary(_actions_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    return read_keyed(spark, f"{base}/table", SESSION_SUMMARY_SCHEMA)


def stream_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, city and ad, without users who clicked one ad over a hundred times in a day."""
    base = _workspace(spark, "stream_ad_clicks")
    ad_clicks.stream_ad_clicks(read_action_stream(spark, table_path(folder, "ad_click_log"), schema=AD_CLICK_SCHEMA), base)
    return ad_clicks.read_ad_clicks(spark, base)


STREAM_AD_CLICKS_SQL = f"""
    WITH click AS (
        SELECT DISTINCT click_id, CAST(t AS DATE) AS day, user_id, city_id, ad_id
        FROM (SELECT *, {q.TIME_SQL.replace("action_time", "click_time")} AS t FROM ad_click_log) WHERE t IS NOT NULL
    )
    SELECT day, city_id, ad_id, CAST(count(*) AS BIGINT) AS clicks FROM click
    WHERE user_id NOT IN (SELECT user_id FROM click WHERE user_id <> -1 GROUP BY user_id, day, ad_id HAVING count(*) > 100)
    GROUP BY ALL
"""


def stream_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits, which end after half an hour without an action."""
    base = _workspace(spark, "stream_user_visits")
    visits.stream_user_visits(_actions_stream(spark, folder), base)
    return visits.read_user_visits(spark, base)


STREAM_USER_VISITS_SQL = f"""
    WITH action AS (
        SELECT user_id, session_id, {q.TIME_SQL} AS t FROM user_visit_action WHERE user_id <> -1
    ), opening AS (
        SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, TRUE) AS opens FROM action WHERE t IS NOT NULL
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS visit FROM opening
    )
    SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, count(*) AS actions, count(DISTINCT session_id) AS sessions
    FROM numbered GROUP BY user_id, visit
"""


def stream_page_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = _workspace(spark, "stream_transitions")
    jobs.stream_page_transition_counts(_actions_stream(spark, folder), f"{base}/rows", f"{base}/pairs", f"{base}/checkpoint")
    return jobs.transition_totals(spark, f"{base}/pairs")

