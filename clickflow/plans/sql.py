"""Shared fragments of the reference SQL that states what the reports return.

The reports are Spark jobs; these DuckDB statements restate their results
declaratively over the same tables (registered as views under their table
names) so tests can compare the two engines row for row.
"""

from __future__ import annotations

# An action time must have this exact shape and be a real calendar moment.
TIME_SQL = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"
)


def id_list_sql(column: str) -> str:
    """A comma list as a list of bigint, empty tokens dropped, malformed tokens dropped."""
    return (
        f"list_filter(list_transform(list_filter(string_split(coalesce({column}, ''), ','), lambda x: x <> ''), "
        f"lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)"
    )


def written_ids_sql(column: str) -> str:
    """The tokens of a comma list that are digits alone and fit a bigint."""
    return (
        f"list_filter(list_transform(list_filter(string_split(coalesce({column}, ''), ','), lambda x: regexp_full_match(x, '[0-9]+')), "
        f"lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)"
    )


def strict_id_list_sql(column: str) -> str:
    return f"list_transform(list_filter(string_split(coalesce({column}, ''), ','), lambda x: x <> ''), lambda x: CAST(x AS BIGINT))"


def lists_valid_sql() -> str:
    cols = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
    return " AND ".join(
        f"list_bool_and(list_transform(string_split(coalesce({c}, ''), ','), lambda x: x = '' OR regexp_full_match(x, '[0-9]+')))"
        for c in cols
    )


def counted_sql(start: str | None = None, end: str | None = None, table: str = "user_visit_action") -> str:
    """Typed rows counted by session and page reports, as a SELECT."""
    bounds = ""
    if start is not None:
        bounds += f" AND date > '{start}'"
    if end is not None:
        bounds += f" AND date < '{end}'"
    return f"""
        SELECT CAST(date AS DATE) AS date,
               CASE WHEN user_id <> -1 THEN user_id END AS user_id,
               session_id, page_id,
               {TIME_SQL} AS action_time,
               NULLIF(search_keyword, '') AS search_keyword,
               CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
               CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
               {id_list_sql('order_category_ids')} AS order_category_ids,
               {id_list_sql('order_product_ids')} AS order_product_ids,
               {id_list_sql('pay_category_ids')} AS pay_category_ids,
               {id_list_sql('pay_product_ids')} AS pay_product_ids,
               city_id
        FROM {table}
        WHERE session_id IS NOT NULL AND ({TIME_SQL}) IS NOT NULL{bounds}
    """


def summary_sql(start: str | None = None, end: str | None = None, table: str = "user_visit_action") -> str:
    """Session summaries as a SELECT."""
    return f"""
        SELECT session_id,
               (min({{'t': action_time, 'u': user_id}}) FILTER (WHERE user_id IS NOT NULL)).u AS user_id,
               min(action_time) AS start_time,
               CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
               CAST(count(*) AS BIGINT) AS step_length,
               coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []) AS search_keywords,
               coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []) AS click_category_ids
        FROM ({counted_sql(start, end, table)})
        GROUP BY session_id
    """


def with_users_sql(start: str | None = None, end: str | None = None) -> str:
    return f"""
        SELECT s.*, u.age, u.professional, u.city, u.sex
        FROM ({summary_sql(start, end)}) s
        JOIN (SELECT DISTINCT * FROM user_info) u ON s.user_id = u.user_id
    """


def _quote(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def cohort_sql(cohort) -> str:
    """Cohort sessions with profiles as a SELECT."""
    preds = ["TRUE"]
    if cohort.min_age is not None and cohort.max_age is not None:
        preds.append(f"age BETWEEN {int(cohort.min_age)} AND {int(cohort.max_age)}")
    if cohort.professionals:
        preds.append(f"professional IN ({_quote(cohort.professionals)})")
    if cohort.cities:
        preds.append(f"city IN ({_quote(cohort.cities)})")
    if cohort.sex:
        preds.append(f"sex = '{cohort.sex}'")
    if cohort.keywords:
        preds.append(f"len(list_intersect(search_keywords, [{_quote(cohort.keywords)}])) > 0")
    if cohort.category_ids:
        preds.append(f"len(list_intersect(click_category_ids, [{', '.join(str(int(c)) for c in cohort.category_ids)}]::BIGINT[])) > 0")
    return f"SELECT * FROM ({with_users_sql(cohort.start, cohort.end)}) WHERE {' AND '.join(preds)}"


def events_sql(extra: str = "") -> str:
    """One row per category mention: session_id, category_id, kind (plus extra columns)."""
    ex = f", {extra}" if extra else ""
    return f"""
        SELECT session_id, click_category_id AS category_id, 'click' AS kind{ex} FROM user_visit_action
            WHERE click_category_id IS NOT NULL AND click_category_id <> -1
        UNION ALL
        SELECT session_id, unnest({id_list_sql('order_category_ids')}) AS category_id, 'order' AS kind{ex} FROM user_visit_action
        UNION ALL
        SELECT session_id, unnest({id_list_sql('pay_category_ids')}) AS category_id, 'pay' AS kind{ex} FROM user_visit_action
    """


def kind_counts_sql(events: str, key: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""
        SELECT {g}{key},
               CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
               CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
               CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
        FROM ({events}) GROUP BY {g}{key}
    """


def ratio_sql(n: str, total: str = "session_count") -> str:
    """n / total rounded half up to two decimals, exactly; 0.0 for an empty total."""
    return f"CASE WHEN {total} = 0 THEN 0.0 ELSE CAST(((200 * {n} + {total}) // (2 * {total})) AS DOUBLE) / 100 END"


def transitions_sql(start: str | None = None, end: str | None = None, extra: str = "") -> str:
    ex = f", {extra}" if extra else ""
    return f"""
        SELECT session_id,
               CAST(row_number() OVER w AS BIGINT) AS seq,
               page_id AS from_page,
               lead(page_id) OVER w AS to_page{ex}
        FROM ({counted_sql(start, end)})
        WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
    """
