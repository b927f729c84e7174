"""Ready-to-run reports over a folder of the shop's tables.

Each function takes a Spark session and the folder holding the tables
(`<folder>/<table>.parquet`) and returns the report as a DataFrame, with the
report's default parameters.  Reports that store results keep one table each
under the session's checkpoint folder and return what they stored.  Beside each report whose result SQL can state, a
``*_SQL`` constant gives that statement for DuckDB over the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.buckets import STEP_BUCKETS, VISIT_BUCKETS
from clickflow.functions.times import parse_action_time, time_keys
from clickflow.operators import ads, approx, audiences, behaviour, categories, demand, identity, ingest, keywords, learning, markov, pages, paths, sampling, sessions, shifts
from clickflow.operators.cohort import Cohort
from clickflow.plans import jobs, nightly, params
from clickflow.plans import sql as q
from clickflow.schema import RAW_ACTION_COLUMNS
from clickflow.session import scratch_path
from clickflow.sources import sinks, versions
from clickflow.sources.tables import ShopTables

TOP_K = 10
SAMPLE_TOTAL = 100
SAMPLE_SEED = 0
DEFAULT_COHORT = Cohort()
FLOW = (1, 2, 3, 4, 5, 6, 7)
FLOW_START, FLOW_END = "2019-08-01", "2019-09-30"


def run_id(job: str, **parameters) -> str:
    """A stable run id for a job and its parameters: 32 hex digits.

    Rerunning the same job with the same parameters reuses the id, which is
    what makes stored runs replace themselves instead of piling up.
    """
    text = job + "".join(f"|{k}={parameters[k]}" for k in sorted(parameters))
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _tables(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


def _workspace(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, f"{job}-{jobs.new_run_id()}")


def _results(spark: SparkSession, report: str) -> str:
    """The lasting results table of a report; every run is added to it or replaces its earlier self."""
    return scratch_path(spark, f"results/{report}")


# ---------------------------------------------------------------- categories


def category_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every category mention of the log: click, order token or payment token."""
    return categories.category_events(_tables(spark, folder).actions)


CATEGORY_EVENTS_SQL = q.events_sql()


def active_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories clicked, ordered or paid for at least once."""
    return categories.active_categories(_tables(spark, folder).actions)


ACTIVE_CATEGORIES_SQL = f"SELECT DISTINCT category_id FROM ({q.events_sql()})"


def category_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_click_counts(_tables(spark, folder).actions)


CATEGORY_CLICK_COUNTS_SQL = """
    SELECT click_category_id AS category_id, CAST(count(*) AS BIGINT) AS click_count
    FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    GROUP BY 1
"""


def category_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_order_counts(_tables(spark, folder).actions)


CATEGORY_ORDER_COUNTS_SQL = f"""
    SELECT category_id, CAST(count(*) AS BIGINT) AS order_count
    FROM (SELECT unnest({q.id_list_sql('order_category_ids')}) AS category_id FROM user_visit_action)
    GROUP BY 1
"""


def category_pay_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_pay_counts(_tables(spark, folder).actions)


CATEGORY_PAY_COUNTS_SQL = f"""
    SELECT category_id, CAST(count(*) AS BIGINT) AS pay_count
    FROM (SELECT unnest({q.id_list_sql('pay_category_ids')}) AS category_id FROM user_visit_action)
    GROUP BY 1
"""


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_action_counts(_tables(spark, folder).actions)


CATEGORY_ACTION_COUNTS_SQL = q.kind_counts_sql(q.events_sql(), "category_id")

_RANKED_CATEGORIES_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
           category_id, click_count, order_count, pay_count
    FROM ({CATEGORY_ACTION_COUNTS_SQL})
"""


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every active category ranked by clicks, orders, payments, with no cut-off."""
    return categories.category_ranking(_tables(spark, folder).actions)


CATEGORY_RANKING_SQL = _RANKED_CATEGORIES_SQL


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best categories, tagged with the run id and appended to the results table."""
    raw = _tables(spark, folder).actions
    task_id = run_id("top_categories", k=TOP_K)
    return jobs.store_top_categories_run(raw, _results(spark, "top_categories"), task_id, TOP_K, with_rank=True)


TOP_CATEGORIES_SQL = f"""
    SELECT '{run_id("top_categories", k=TOP_K)}' AS task_id, * FROM ({_RANKED_CATEGORIES_SQL}) WHERE rank <= {TOP_K}
"""


def store_top_categories_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store the top-category report under its task id, replacing an earlier copy of that run."""
    raw = _tables(spark, folder).actions
    task_id = run_id("store_top_categories_run", k=TOP_K)
    return jobs.store_top_categories_run(raw, _results(spark, "category_runs"), task_id, TOP_K)


STORE_TOP_CATEGORIES_RUN_SQL = f"""
    SELECT '{run_id("store_top_categories_run", k=TOP_K)}' AS task_id, category_id, click_count, order_count, pay_count
    FROM ({_RANKED_CATEGORIES_SQL}) WHERE rank <= {TOP_K}
"""


def top_categories_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return categories.top_categories_by_day(_tables(spark, folder).actions, TOP_K)


TOP_CATEGORIES_BY_DAY_SQL = f"""
    SELECT * FROM (
        SELECT CAST(date AS DATE) AS date,
               CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
               category_id, click_count, order_count, pay_count
        FROM ({q.kind_counts_sql(q.events_sql('date'), 'category_id', 'date')})
    ) WHERE rank <= {TOP_K}
"""


def category_session_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_session_clicks(_tables(spark, folder).actions)


CATEGORY_SESSION_CLICKS_SQL = """
    SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
    FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    GROUP BY 1, 2
"""

_TOP_SESSIONS_SQL = f"""
    SELECT category_id, session_id, click_count, rank FROM (
        SELECT c.category_id, c.session_id, c.click_count,
               CAST(row_number() OVER (PARTITION BY c.category_id ORDER BY c.click_count DESC, c.session_id) AS BIGINT) AS rank
        FROM ({CATEGORY_SESSION_CLICKS_SQL}) c
        WHERE c.category_id IN ({{categories}})
    ) WHERE rank <= {TOP_K}
"""


def top_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most clicking sessions of each top-ten category, with the run id."""
    raw = _tables(spark, folder).actions
    task_id = run_id("top_sessions_per_category", k=TOP_K)
    rows = categories.top_sessions_per_category(raw, TOP_K).select(F.lit(task_id).alias("task_id"), "*")
    return versions.replace_run(rows, _results(spark, "top_sessions"), task_id)


TOP_SESSIONS_PER_CATEGORY_SQL = (
    f"SELECT '{run_id('top_sessions_per_category', k=TOP_K)}' AS task_id, * FROM ("
    + _TOP_SESSIONS_SQL.format(categories=f"SELECT category_id FROM ({_RANKED_CATEGORIES_SQL}) WHERE rank <= {TOP_K}")
    + ")"
)


def _first_stored_task(runs: DataFrame) -> str | None:
    return runs.agg(F.min("task_id")).first()[0]


def read_stored_category_run(spark: SparkSession, folder: str) -> DataFrame:
    """The stored top-category run with the smallest task id, repeats collapsed."""
    runs = _tables(spark, folder).category_runs
    return jobs.read_stored_category_run(runs, _first_stored_task(runs) or "")


READ_STORED_CATEGORY_RUN_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
           category_id, click_count, order_count, pay_count
    FROM (SELECT DISTINCT * FROM category_top_runs WHERE task_id = (SELECT min(task_id) FROM category_top_runs))
"""


def top_sessions_for_stored_run(spark: SparkSession, folder: str) -> DataFrame:
    """Top sessions of the categories in the stored run with the smallest task id."""
    t = _tables(spark, folder)
    runs = t.category_runs
    return jobs.top_sessions_for_stored_run(t.actions, runs, _first_stored_task(runs) or "", TOP_K)


TOP_SESSIONS_FOR_STORED_RUN_SQL = _TOP_SESSIONS_SQL.format(
    categories="SELECT category_id FROM category_top_runs WHERE task_id = (SELECT min(task_id) FROM category_top_runs)"
)


def top_categories_for_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The top-category report over the actions of the default cohort's sessions."""
    t = _tables(spark, folder)
    chosen = sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT).select("session_id")
    in_range = t.actions.where((F.col("date") > DEFAULT_COHORT.start) & (F.col("date") < DEFAULT_COHORT.end))
    counted = in_range.where(F.col("session_id").isNotNull() & parse_action_time("action_time").isNotNull())
    return categories.top_categories(counted.join(chosen, "session_id", "left_semi"), TOP_K)


TOP_CATEGORIES_FOR_COHORT_SQL = f"""
    WITH raw AS (
        SELECT * FROM user_visit_action
        WHERE date > '{DEFAULT_COHORT.start}' AND date < '{DEFAULT_COHORT.end}' AND session_id IS NOT NULL
          AND ({q.TIME_SQL}) IS NOT NULL
          AND session_id IN (SELECT session_id FROM ({q.cohort_sql(DEFAULT_COHORT)}))
    ),
    ev AS (
        SELECT click_category_id AS category_id, 'click' AS kind FROM raw WHERE click_category_id IS NOT NULL AND click_category_id <> -1
        UNION ALL SELECT unnest({q.id_list_sql('order_category_ids')}), 'order' FROM raw
        UNION ALL SELECT unnest({q.id_list_sql('pay_category_ids')}), 'pay' FROM raw
    )
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
               category_id, click_count, order_count, pay_count
        FROM ({q.kind_counts_sql('SELECT * FROM ev', 'category_id')})
    ) WHERE rank <= {TOP_K}
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return categories.top_products(t.actions, t.products, TOP_K)


TOP_PRODUCTS_SQL = f"""
    WITH ev AS (
        SELECT click_product_id AS product_id, 'click' AS kind FROM user_visit_action WHERE click_product_id IS NOT NULL AND click_product_id <> -1
        UNION ALL SELECT unnest({q.id_list_sql('order_product_ids')}), 'order' FROM user_visit_action
        UNION ALL SELECT unnest({q.id_list_sql('pay_product_ids')}), 'pay' FROM user_visit_action
    ),
    ranked AS (
        SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id) AS BIGINT) AS rank, *
        FROM ({q.kind_counts_sql('SELECT * FROM ev', 'product_id')})
    )
    SELECT r.rank, r.product_id, p.product_name, r.click_count, r.order_count, r.pay_count
    FROM ranked r LEFT JOIN product_info p ON r.product_id = p.product_id
    WHERE r.rank <= {TOP_K}
"""


def approx_distinct_users_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users_per_category(_tables(spark, folder).actions)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_users(_tables(spark, folder).actions)


def category_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen categories per user from implicit-feedback ALS."""
    return learning.category_recommendations(_tables(spark, folder).actions, TOP_K)


# ------------------------------------------------------------------- ingest


def ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and type the log into a date-partitioned clean table; bad rows to quarantine."""
    raw = _tables(spark, folder).actions
    base = _workspace(spark, "ingest")
    return jobs.ingest_actions(raw, f"{base}/clean", f"{base}/quarantine")


_CLEAN_SELECT_SQL = f"""
    SELECT CAST(date AS DATE) AS date,
           CASE WHEN user_id <> -1 THEN user_id END AS user_id,
           session_id, page_id, {q.TIME_SQL} AS action_time,
           NULLIF(search_keyword, '') AS search_keyword,
           CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
           CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
           {q.strict_id_list_sql('order_category_ids')} AS order_category_ids,
           {q.strict_id_list_sql('order_product_ids')} AS order_product_ids,
           {q.strict_id_list_sql('pay_category_ids')} AS pay_category_ids,
           {q.strict_id_list_sql('pay_product_ids')} AS pay_product_ids,
           city_id
    FROM user_visit_action
    WHERE session_id IS NOT NULL AND ({q.TIME_SQL}) IS NOT NULL AND {q.lists_valid_sql()}
"""

INGEST_ACTIONS_SQL = _CLEAN_SELECT_SQL


def quarantine_bad_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows with their reason, as written by the ingest job."""
    path = f"{_workspace(spark, 'ingest')}/quarantine"
    jobs.write_quarantine(_tables(spark, folder).actions, path)
    return jobs.read_quarantine(spark, path)


QUARANTINE_BAD_ACTIONS_SQL = f"""
    SELECT * FROM (
        SELECT *, CASE WHEN session_id IS NULL THEN 'null_session'
                       WHEN ({q.TIME_SQL}) IS NULL THEN 'bad_time'
                       WHEN NOT ({q.lists_valid_sql()}) THEN 'bad_id_list' END AS reason
        FROM user_visit_action
    ) WHERE reason IS NOT NULL
"""


def dedupe_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw rows with their number of copies, written as a table."""
    raw = _tables(spark, folder).actions
    path = _workspace(spark, "dedupe")
    sinks.replace_table(ingest.dedupe_actions(raw), path)
    return spark.read.parquet(path)


_RAW_COLS_SQL = ", ".join(RAW_ACTION_COLUMNS)
DEDUPE_ACTIONS_SQL = f"SELECT {_RAW_COLS_SQL}, CAST(count(*) AS BIGINT) AS copies FROM user_visit_action GROUP BY ALL"


def merge_late_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The log with the late batch's new rows merged in, rewriting only touched dates."""
    t = _tables(spark, folder)
    path = _workspace(spark, "merged_log")
    jobs.write_action_log(t.actions, path)
    return jobs.merge_late_into(spark, path, t.late_actions)


MERGE_LATE_ACTIONS_SQL = f"""
    SELECT {_RAW_COLS_SQL}, 'log' AS source FROM user_visit_action
    UNION ALL
    SELECT {_RAW_COLS_SQL}, 'late' AS source FROM (
        SELECT DISTINCT * FROM late_visit_action l
        WHERE NOT EXISTS (
            SELECT 1 FROM user_visit_action v WHERE
            {' AND '.join(f'v.{c} IS NOT DISTINCT FROM l.{c}' for c in RAW_ACTION_COLUMNS)}
        )
    )
"""


def _reload_dates(raw: DataFrame) -> list[str]:
    first, last = raw.agg(F.min("date"), F.max("date")).first()
    return [d for d in (first, last) if d is not None]


def reload_action_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole log, then re-ingest its first and last load dates."""
    raw = _tables(spark, folder).actions
    base = _workspace(spark, "reload")
    jobs.ingest_actions(raw, f"{base}/clean", f"{base}/quarantine")
    return jobs.reload_action_dates(raw, _reload_dates(raw), f"{base}/clean", f"{base}/quarantine")


RELOAD_ACTION_DATES_SQL = f"""
    SELECT * FROM ({_CLEAN_SELECT_SQL})
    WHERE date IN (SELECT CAST(min(date) AS DATE) FROM user_visit_action UNION SELECT CAST(max(date) AS DATE) FROM user_visit_action)
"""


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    users = _tables(spark, folder).users
    path = _workspace(spark, "users")
    sinks.replace_table(ingest.distinct_users(users), path)
    return spark.read.parquet(path)


INGEST_USERS_SQL = "SELECT DISTINCT * FROM user_info"


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    products = _tables(spark, folder).products
    path = _workspace(spark, "products")
    sinks.replace_table(ingest.typed_products(products), path)
    return spark.read.parquet(path)


def parse_task_params(spark: SparkSession, folder: str) -> DataFrame:
    return params.parse_task_params(_tables(spark, folder).tasks)


def with_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting keys of every action with a valid time."""
    raw = _tables(spark, folder).actions
    ts = parse_action_time("action_time")
    rows = raw.where(F.col("session_id").isNotNull()).select("session_id", ts.alias("action_time")).where(
        F.col("action_time").isNotNull()
    )
    return rows.select("session_id", "action_time", *[c.alias(n) for n, c in time_keys("action_time").items()])


WITH_TIME_KEYS_SQL = f"""
    SELECT session_id, action_time,
           strftime(action_time, '%Y-%m-%d_%H') AS date_hour, strftime(action_time, '%Y-%m-%d') AS day,
           strftime(action_time, '%Y-%m-%d %H:%M:%S') AS time, strftime(action_time, '%Y%m%d') AS date_key,
           strftime(action_time, '%Y%m%d%H%M') AS minute_key
    FROM (SELECT session_id, {q.TIME_SQL} AS action_time FROM user_visit_action WHERE session_id IS NOT NULL)
    WHERE action_time IS NOT NULL
"""


# ----------------------------------------------------------------- sessions


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(_tables(spark, folder).actions)


SESSION_SUMMARY_SQL = q.summary_sql()


def sessions_with_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sessions.sessions_with_users(t.actions, t.users)


SESSIONS_WITH_USERS_SQL = q.with_users_sql()


def cohort_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT)


COHORT_SESSIONS_SQL = q.cohort_sql(DEFAULT_COHORT)


def session_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_buckets(sessions.session_summary(_tables(spark, folder).actions))


def _bucket_case(col: str, buckets) -> str:
    parts = []
    for label, lo, hi in buckets:
        cond = f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


SESSION_BUCKETS_SQL = f"""
    SELECT session_id, visit_length, step_length,
           {_bucket_case('visit_length', VISIT_BUCKETS)} AS visit_bucket,
           {_bucket_case('step_length', STEP_BUCKETS)} AS step_bucket
    FROM ({q.summary_sql()})
"""


def session_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.bucket_counts(sessions.session_summary(_tables(spark, folder).actions))


SESSION_BUCKET_COUNTS_SQL = " UNION ALL ".join(
    [
        f"SELECT 'visit' AS kind, '{label}' AS bucket, CAST(count(*) FILTER (WHERE visit_bucket = '{label}') AS BIGINT) AS sessions FROM ({SESSION_BUCKETS_SQL})"
        for label, _, _ in VISIT_BUCKETS
    ]
    + [
        f"SELECT 'step' AS kind, '{label}' AS bucket, CAST(count(*) FILTER (WHERE step_bucket = '{label}') AS BIGINT) AS sessions FROM ({SESSION_BUCKETS_SQL})"
        for label, _, _ in STEP_BUCKETS
    ]
)


def _ratio_select_sql(group: str = "") -> str:
    g = f"{group}, " if group else ""
    counts = ", ".join(
        [f"count(*) FILTER (WHERE visit_bucket = '{label}') AS v_{i}" for i, (label, _, _) in enumerate(VISIT_BUCKETS)]
        + [f"count(*) FILTER (WHERE step_bucket = '{label}') AS s_{i}" for i, (label, _, _) in enumerate(STEP_BUCKETS)]
    )
    ratios = ", ".join(
        [f"{q.ratio_sql(f'v_{i}')} AS visit_length_{label}_ratio" for i, (label, _, _) in enumerate(VISIT_BUCKETS)]
        + [f"{q.ratio_sql(f's_{i}')} AS step_length_{label}_ratio" for i, (label, _, _) in enumerate(STEP_BUCKETS)]
    )
    bucketed = f"""
        SELECT *, {_bucket_case('visit_length', VISIT_BUCKETS)} AS visit_bucket, {_bucket_case('step_length', STEP_BUCKETS)} AS step_bucket
        FROM ({q.cohort_sql(DEFAULT_COHORT)})
    """
    group_by = f" GROUP BY {group}" if group else ""
    return f"""
        SELECT {g}CAST(session_count AS BIGINT) AS session_count, {ratios} FROM (
            SELECT {g}count(*) AS session_count, {counts} FROM ({bucketed}){group_by}
        )
    """


def session_aggregate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort session count and bucket shares, one stored row per run."""
    t = _tables(spark, folder)
    task_id = run_id("session_aggregate_stats", cohort=DEFAULT_COHORT)
    return jobs.run_session_report(t.actions, t.users, DEFAULT_COHORT, task_id, _results(spark, "session_stats"))


SESSION_AGGREGATE_STATS_SQL = f"SELECT '{run_id('session_aggregate_stats', cohort=DEFAULT_COHORT)}' AS task_id, * FROM ({_ratio_select_sql()})"


def session_stats_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sessions.session_ratios_by(sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT), "city")


SESSION_STATS_BY_CITY_SQL = _ratio_select_sql("city")


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sessions.daily_stats(sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT))


DAILY_SESSION_STATS_SQL = f"""
    SELECT CAST(start_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(step_length) AS BIGINT) AS total_steps,
           avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
    FROM ({q.cohort_sql(DEFAULT_COHORT)}) GROUP BY 1
"""


def sessions_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sessions.sessions_per_hour(sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT))


SESSIONS_PER_HOUR_SQL = f"""
    SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS sessions
    FROM ({q.cohort_sql(DEFAULT_COHORT)}) GROUP BY 1, 2
"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.user_activity(sessions.session_summary(_tables(spark, folder).actions))


USER_ACTIVITY_SUMMARY_SQL = f"""
    SELECT user_id, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(step_length) AS BIGINT) AS actions,
           min(start_time) AS first_start, max(start_time) AS last_start, CAST(sum(visit_length) AS BIGINT) AS total_visit_length
    FROM ({q.summary_sql()}) WHERE user_id IS NOT NULL GROUP BY 1
"""


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.length_quantiles(sessions.session_summary(_tables(spark, folder).actions))


def hourly_quotas(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sampling.hourly_quotas(sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT), SAMPLE_TOTAL)


_HOURS_SQL = f"""
    SELECT day, hour, sessions, CAST(sum(sessions) OVER (PARTITION BY day) AS BIGINT) AS day_sessions,
           count(*) OVER (PARTITION BY day) AS hours_in_day
    FROM ({SESSIONS_PER_HOUR_SQL})
"""

HOURLY_QUOTAS_SQL = f"""
    WITH h AS ({_HOURS_SQL}), d AS (SELECT count(DISTINCT day) AS days FROM h)
    SELECT day, hour, sessions, day_sessions,
           CAST(least(sessions, (sessions * ({SAMPLE_TOTAL} // days)) // day_sessions) AS BIGINT) AS quota
    FROM h, d
"""


def session_random_extract(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of cohort sessions, exactly each hour's quota, stored with the run id."""
    t = _tables(spark, folder)
    chosen = sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT)
    task_id = run_id("session_random_extract", cohort=DEFAULT_COHORT, total=SAMPLE_TOTAL, seed=SAMPLE_SEED)
    rows = sampling.session_random_extract(chosen, SAMPLE_TOTAL, SAMPLE_SEED, task_id)
    return versions.replace_run(rows, _results(spark, "session_sample"), task_id)


SESSION_RANDOM_EXTRACT_SQL = f"""
    WITH s AS ({q.cohort_sql(DEFAULT_COHORT)}),
    quotas AS ({HOURLY_QUOTAS_SQL}),
    ranked AS (
        SELECT s.*, quotas.quota,
               row_number() OVER (PARTITION BY CAST(s.start_time AS DATE), hour(s.start_time)
                                  ORDER BY md5('{SAMPLE_SEED}' || ':' || s.session_id), s.session_id) AS r
        FROM s JOIN quotas ON CAST(s.start_time AS DATE) = quotas.day AND hour(s.start_time) = quotas.hour
    )
    SELECT '{run_id("session_random_extract", cohort=DEFAULT_COHORT, total=SAMPLE_TOTAL, seed=SAMPLE_SEED)}' AS task_id,
           session_id, start_time, array_to_string(search_keywords, ',') AS search_keywords,
           array_to_string(click_category_ids, ',') AS click_category_ids
    FROM ranked WHERE r <= quota
"""


def refresh_sessions_after_late(spark: SparkSession, folder: str) -> DataFrame:
    """Stored session summaries upserted with the late batch."""
    t = _tables(spark, folder)
    path = _workspace(spark, "session_table")
    jobs.write_session_table(sessions.session_summary(t.actions), path)
    return jobs.refresh_sessions_after_late(spark, t.actions, t.late_actions, path)


REFRESH_SESSIONS_AFTER_LATE_SQL = q.summary_sql(table=f"({MERGE_LATE_ACTIONS_SQL})")


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return learning.purchase_propensity(_tables(spark, folder).actions)


def user_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.identity_groups(_tables(spark, folder).actions)


# -------------------------------------------------------------------- pages


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_transitions(_tables(spark, folder).actions)


PAGE_TRANSITIONS_SQL = f"SELECT session_id, seq, from_page, to_page FROM ({q.transitions_sql()}) WHERE to_page IS NOT NULL"


def page_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_transition_counts(_tables(spark, folder).actions)


PAGE_TRANSITION_COUNTS_SQL = f"SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions FROM ({PAGE_TRANSITIONS_SQL}) GROUP BY 1, 2"


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_view_counts(_tables(spark, folder).actions)


PAGE_VIEW_COUNTS_SQL = f"""
    SELECT page_id, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
    FROM ({q.counted_sql()}) GROUP BY 1
"""


def _convert_sql(paths: str, group: str = "") -> str:
    steps = " UNION ALL ".join(
        f"SELECT {i + 1} AS step, {FLOW[i]} AS from_page, {FLOW[i + 1]} AS to_page" for i in range(len(FLOW) - 1)
    )
    g = f"{group}, " if group else ""
    on_group = f"p.{group} = g.{group} AND " if group else ""
    groups = f"SELECT DISTINCT {group} FROM ({paths})" if group else "SELECT 1 AS one"
    views_join = f"v.{group} = g.{group}" if group else "TRUE"
    return f"""
        WITH paths AS ({paths}),
        steps AS ({steps}),
        g AS ({groups}),
        pairs AS (SELECT {g}from_page, to_page, count(*) AS n FROM paths WHERE to_page IS NOT NULL GROUP BY ALL),
        views AS (SELECT {g}count(*) AS n FROM paths WHERE from_page = {FLOW[0]} {'GROUP BY ' + group if group else ''}),
        t AS (
            SELECT {'g.' + group + ', ' if group else ''}s.step, s.from_page, s.to_page, CAST(coalesce(p.n, 0) AS BIGINT) AS transitions
            FROM g CROSS JOIN steps s LEFT JOIN pairs p ON {on_group}p.from_page = s.from_page AND p.to_page = s.to_page
        ),
        d AS (
            SELECT t.*, CAST(CASE WHEN step = 1 THEN coalesce((SELECT v.n FROM views v WHERE {views_join.replace('g.', 't.')}), 0)
                             ELSE lag(transitions) OVER (PARTITION BY {group if group else '1'} ORDER BY step) END AS BIGINT) AS denominator
            FROM t
        )
        SELECT {g}CAST(step AS INTEGER) AS step, CAST(from_page AS BIGINT) AS from_page, CAST(to_page AS BIGINT) AS to_page,
               transitions, denominator,
               CASE WHEN denominator = 0 THEN NULL ELSE transitions / denominator END AS rate
        FROM d
    """


def page_convert_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion along the default flow, stored with the run id."""
    raw = _tables(spark, folder).actions
    task_id = run_id("page_convert_rate", flow=FLOW, start=FLOW_START, end=FLOW_END)
    stored = jobs.run_page_report(raw, FLOW, FLOW_START, FLOW_END, task_id, _results(spark, "page_convert"))
    return stored.select("step", "from_page", "to_page", "transitions", "denominator", "rate")


PAGE_CONVERT_RATE_SQL = _convert_sql(q.transitions_sql(FLOW_START, FLOW_END))


def page_convert_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_convert_rate_by_day(_tables(spark, folder).actions, FLOW, FLOW_START, FLOW_END)


PAGE_CONVERT_RATE_BY_DAY_SQL = _convert_sql(
    q.transitions_sql(FLOW_START, FLOW_END, extra="CAST(min(action_time) OVER (PARTITION BY session_id) AS DATE) AS day"), "day"
)


def page_convert_rate_for_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    chosen = sessions.cohort_sessions(t.actions, t.users, DEFAULT_COHORT)
    return pages.page_convert_rate_for_sessions(t.actions, chosen, FLOW, DEFAULT_COHORT.start, DEFAULT_COHORT.end)


PAGE_CONVERT_RATE_FOR_COHORT_SQL = _convert_sql(
    f"""SELECT * FROM ({q.transitions_sql(DEFAULT_COHORT.start, DEFAULT_COHORT.end)})
        WHERE session_id IN (SELECT session_id FROM ({q.cohort_sql(DEFAULT_COHORT)}))"""
)


def export_page_convert_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The default-flow conversion packed into one `from_to=rate|...` text, stored."""
    raw = _tables(spark, folder).actions
    task_id = run_id("export_page_convert_packed", flow=FLOW, start=FLOW_START, end=FLOW_END)
    packed = pages.pack_conversion(pages.page_convert_rate(raw, FLOW, FLOW_START, FLOW_END), task_id)
    return versions.replace_run(packed, _results(spark, "page_convert_packed"), task_id)


EXPORT_PAGE_CONVERT_PACKED_SQL = f"""
    SELECT '{run_id("export_page_convert_packed", flow=FLOW, start=FLOW_START, end=FLOW_END)}' AS task_id,
           coalesce(string_agg(from_page || '_' || to_page || '=' ||
               coalesce(CAST(round(CAST(rate AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2))::VARCHAR, ''), '|' ORDER BY step), '') AS convert
    FROM ({PAGE_CONVERT_RATE_SQL})
"""


def unpack_convert_records(spark: SparkSession, folder: str) -> DataFrame:
    return pages.unpack_convert_records(_tables(spark, folder).convert_runs)


UNPACK_CONVERT_RECORDS_SQL = """
    WITH pairs AS (
        SELECT task_id, pos, pair FROM (
            SELECT task_id, unnest(string_split(coalesce(convert, ''), '|')) AS pair,
                   generate_subscripts(string_split(coalesce(convert, ''), '|'), 1) AS pos
            FROM page_convert_runs
        )
        WHERE len(string_split(pair, '=')) = 2
          AND regexp_full_match(string_split(pair, '=')[1], '[0-9]+_[0-9]+')
          AND regexp_full_match(string_split(pair, '=')[2], '[0-9]+(\\.[0-9]+)?')
    )
    SELECT task_id, CAST(string_split(string_split(pair, '=')[1], '_')[1] AS BIGINT) AS from_page,
           CAST(string_split(string_split(pair, '=')[1], '_')[2] AS BIGINT) AS to_page,
           arg_min(CAST(string_split(pair, '=')[2] AS DOUBLE), pos) AS rate
    FROM pairs GROUP BY 1, 2, 3
"""


def keyword_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.keyword_search_counts(_tables(spark, folder).actions)


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.approx_top_keywords(_tables(spark, folder).actions)


def page_flow_stationary(spark: SparkSession, folder: str) -> DataFrame:
    return markov.page_flow_stationary(_tables(spark, folder).actions)


def category_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.category_funnel_by_day(_tables(spark, folder).actions)


def page_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.page_dwell_times(_tables(spark, folder).actions)


def session_keyword_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.session_keyword_affinity(_tables(spark, folder).actions)


# ------------------------------------------------------- demand and loyalty


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Basket analysis of the orders in the log."""
    return demand.products_bought_together(_tables(spark, folder).actions)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH baskets AS (
        SELECT row_number() OVER () AS basket, ids FROM (SELECT list_distinct({q.written_ids_sql('order_product_ids')}) AS ids FROM user_visit_action)
        WHERE len(ids) > 0
    ),
    items AS (SELECT basket, unnest(ids) AS product FROM baskets),
    alone AS (SELECT product, count(*) AS n FROM items GROUP BY 1),
    pairs AS (
        SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
        FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product GROUP BY 1, 2
    )
    SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
           orders::DOUBLE * (SELECT count(*) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
    FROM pairs JOIN alone a ON a.product = product_a JOIN alone b ON b.product = product_b
"""


def regional_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Products clicked more in one sales region than elsewhere."""
    t = _tables(spark, folder)
    return demand.regional_product_demand(t.actions, t.cities, ingest.typed_products(t.products))


def user_retention_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of new users and how many of them come back."""
    return demand.user_retention_by_week(_tables(spark, folder).actions)


USER_RETENTION_BY_WEEK_SQL = f"""
    WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM ({q.summary_sql()}) WHERE user_id IS NOT NULL),
    cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
    sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_users) AS cohort_users,
           count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
    FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""


def category_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Dead stock: the catalogue's categories with their products' use in the log."""
    t = _tables(spark, folder)
    return demand.category_sell_through(t.actions, t.product_categories)


CATEGORY_SELL_THROUGH_SQL = f"""
    SELECT category_id, count(*) AS products,
           count(*) FILTER (product_id IN (SELECT click_product_id FROM user_visit_action WHERE click_product_id IS NOT NULL)) AS clicked_products,
           count(*) FILTER (product_id IN (SELECT unnest({q.written_ids_sql('order_product_ids')}) FROM user_visit_action)) AS ordered_products,
           count(*) FILTER (product_id IN (SELECT unnest({q.written_ids_sql('pay_product_ids')}) FROM user_visit_action)) AS paid_products
    FROM (SELECT DISTINCT category_id, product_id FROM product_category WHERE category_id IS NOT NULL) GROUP BY 1
"""


# ------------------------------------------------------- advertising, buying


def ad_click_visits(spark: SparkSession, folder: str) -> DataFrame:
    """What the clicks on each advertisement led to within a day."""
    t = _tables(spark, folder)
    return ads.ad_click_visits(t.ad_clicks, t.actions)


AD_CLICK_VISITS_SQL = f"""
    WITH click AS (
        SELECT DISTINCT click_id, user_id, ad_id, {q.TIME_SQL.replace("action_time", "click_time")} AS moment
        FROM ad_click_log WHERE user_id <> -1
    ), session AS (
        SELECT session_id, (min({{'t': moment, 'u': user_id}}) FILTER (WHERE user_id <> -1)).u AS user_id, min(moment) AS start_time,
               bool_or(coalesce(order_category_ids, '') <> '') AS ordered, bool_or(coalesce(pay_category_ids, '') <> '') AS paid
        FROM (SELECT *, {q.TIME_SQL} AS moment FROM user_visit_action) WHERE session_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1
    ), visit AS (
        SELECT DISTINCT ON (user_id, start_time) * FROM session ORDER BY user_id, start_time, session_id
    ), led AS (
        SELECT ad_id, v.* FROM (SELECT * FROM click WHERE moment IS NOT NULL) c
        ASOF LEFT JOIN visit v ON c.user_id = v.user_id AND c.moment <= v.start_time
        WHERE v.start_time <= c.moment + INTERVAL 24 HOUR
        UNION ALL BY NAME SELECT ad_id FROM click WHERE moment IS NOT NULL
    )
    SELECT ad_id, count(*) - count(session_id) AS clicks, count(session_id) AS led_clicks, count(DISTINCT session_id) AS visits,
           count(DISTINCT session_id) FILTER (WHERE ordered) AS ordered_visits, count(DISTINCT session_id) FILTER (WHERE paid) AS paid_visits
    FROM led GROUP BY 1
"""


def remove_crawlers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with over a hundred actions within ten minutes; the log without them is written beside."""
    return jobs.remove_crawlers(_tables(spark, folder).actions, f"{_workspace(spark, 'without_crawlers')}/log")


REMOVE_CRAWLERS_SQL = f"""
    WITH span AS (
        SELECT user_id, moment, count(*) OVER (PARTITION BY user_id ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING) AS n
        FROM (SELECT *, {q.TIME_SQL} AS moment FROM (SELECT DISTINCT * FROM user_visit_action)) WHERE user_id <> -1 AND moment IS NOT NULL
    )
    SELECT user_id, count(*) AS actions, max(n) AS peak_actions, arg_min(moment, (-n, moment)) AS peak_start
    FROM span GROUP BY 1 HAVING max(n) > 100
"""


def category_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Users that any two categories share, from stored daily audiences."""
    path = _workspace(spark, "audiences")
    audiences.store_audiences(_tables(spark, folder).actions, path)
    return audiences.audience_overlap(spark, path)


#: Exact counts, which the estimates equal while no two audiences hold more users than a summary keeps.
CATEGORY_AUDIENCE_OVERLAP_SQL = """
    WITH member AS (
        SELECT DISTINCT click_category_id AS category, user_id FROM user_visit_action WHERE click_category_id <> -1 AND user_id <> -1
    ), size AS (SELECT category, count(*) AS n FROM member GROUP BY 1
    ), shared AS (
        SELECT a.category AS a, b.category AS b, count(*) AS n
        FROM member a JOIN member b ON a.user_id = b.user_id AND a.category < b.category GROUP BY ALL
    )
    SELECT x.category AS category_a, y.category AS category_b, coalesce(s.n, 0) AS common_users, x.n + y.n - coalesce(s.n, 0) AS all_users
    FROM size x JOIN size y ON x.category < y.category LEFT JOIN shared s ON s.a = x.category AND s.b = y.category
"""


def category_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which demand for a category rose or fell for good."""
    return shifts.category_demand_shifts(_tables(spark, folder).category_orders)


# -------------------------------------------------------------------- tasks


def run_stored_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid stored task and return what the lasting result tables hold for them."""
    return nightly.run_stored_tasks(_tables(spark, folder), scratch_path(spark, "task-results"))


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Page paths of any length that at least one session in a hundred follows."""
    return paths.frequent_page_paths(_tables(spark, folder).actions)


def run_task_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stored analysis task with the smallest valid id and return its stored report."""
    from clickflow.plans.tasks import run_task

    t = _tables(spark, folder)
    parsed = params.parse_task_params(t.tasks)
    first = parsed.where(F.col("valid")).agg(F.min("task_id")).first()[0]
    return run_task(t, first or "", _results(spark, "task_reports"))
