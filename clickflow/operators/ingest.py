"""Validation, typing and de-duplication of the raw action log and dimensions.

The raw log arrives as text columns.  Every row is either valid, and then
typed into the clean action table, or rejected with one reason into the
quarantine; no row is dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.lists import id_list_is_valid, parse_id_list, try_parse_id_list
from clickflow.functions.times import parse_action_time, parse_load_date
from clickflow.schema import CLEAN_ACTION_COLUMNS, ID_LIST_COLUMNS, RAW_ACTION_COLUMNS
from clickflow.session import BROADCAST_DIGESTS, materialise

# Rejection reasons, in the order they are tested; a row gets the first that applies.
REJECT_NULL_SESSION = "null_session"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_ID_LIST = "bad_id_list"


def rejection_reason() -> Column:
    """Why a raw action row is invalid, or null when it is valid."""
    lists_ok = reduce(lambda a, b: a & b, [id_list_is_valid(c) for c in ID_LIST_COLUMNS])
    return (
        F.when(F.col("session_id").isNull(), F.lit(REJECT_NULL_SESSION))
        .when(parse_action_time("action_time").isNull(), F.lit(REJECT_BAD_TIME))
        .when(~lists_ok, F.lit(REJECT_BAD_ID_LIST))
    )


def _none_if(c: str, sentinel) -> Column:
    return F.when(F.col(c) != sentinel, F.col(c))


def typed_columns(strict_lists: bool = True) -> list[Column]:
    """The clean-table projection of raw action columns.

    `-1` ids become null, an empty keyword becomes null, comma lists become
    arrays and the load date and action time are parsed; everything else
    is kept as it is.
    """
    parse = parse_id_list if strict_lists else try_parse_id_list
    return [
        parse_load_date("date").alias("date"),
        _none_if("user_id", -1).alias("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time("action_time").alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        _none_if("click_category_id", -1).alias("click_category_id"),
        _none_if("click_product_id", -1).alias("click_product_id"),
        *[parse(c).alias(c) for c in ID_LIST_COLUMNS],
        F.col("city_id"),
    ]


def clean_actions(raw: DataFrame) -> DataFrame:
    """Valid raw rows, typed; repeats stay repeated."""
    return raw.where(rejection_reason().isNull()).select(*typed_columns())


def quarantine_actions(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with the reason they were rejected."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).select(
        *RAW_ACTION_COLUMNS, "reason"
    )


def counted_actions(raw: DataFrame, start: str | None = None, end: str | None = None, inclusive: bool = False) -> DataFrame:
    """Rows that the session and page reports count, typed.

    A row counts when its session id is set and its action time parses; the
    optional bounds keep only load dates strictly between ``start`` and
    ``end``, or on them too if ``inclusive``.  Both bounds compare the zero-padded `yyyy-MM-dd` text, so the
    filter is pushed into the Parquet scan.  Malformed list tokens do not
    exclude a row here; they read as null ids.
    """
    rows = raw
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(str(start)) if inclusive else F.col("date") > F.lit(str(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(str(end)) if inclusive else F.col("date") < F.lit(str(end)))
    rows = rows.where(F.col("session_id").isNotNull())
    typed = rows.select(*typed_columns(strict_lists=False))
    return typed.where(F.col("action_time").isNotNull())


def _counted_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RAW_ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_actions(raw: DataFrame, most_repeated: int = BROADCAST_DIGESTS) -> DataFrame:
    """One row per distinct raw row with ``copies``, the number of equal input rows.

    Grouping compares nulls as equal and text exactly.  Few rows of a log are
    delivered twice, so 64-bit digests are counted first.  A row whose digest
    is the only one of its kind has no copy and stays where it is; the others
    are grouped by all their columns.  Where over ``most_repeated`` digests
    occur again, they would be too many to send to every task, and all rows are
    grouped.
    """
    digest = row_digest()[0]
    counts = raw.select(digest).groupBy("digest_a").agg(F.count(F.lit(1)).alias("n"))
    repeated = materialise(counts.where(F.col("n") > 1).select("digest_a"))
    if repeated.count() > most_repeated:
        return _counted_copies(raw)
    named, repeated = raw.select("*", digest), F.broadcast(repeated)
    single = named.join(repeated, "digest_a", "left_anti").select(*RAW_ACTION_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
    return single.unionByName(_counted_copies(named.join(repeated, "digest_a", "left_semi")))


def row_digest() -> list[Column]:
    """128 bits that name a raw row, as columns `digest_a` and `digest_b`."""
    # The hash passes over nulls, so their places are hashed too.
    parts = [*(F.col(c).isNull() for c in RAW_ACTION_COLUMNS), *RAW_ACTION_COLUMNS]
    return [F.xxhash64(*parts).alias("digest_a"), F.xxhash64(F.lit("b"), *parts).alias("digest_b")]


def new_late_rows(log: DataFrame, late: DataFrame) -> DataFrame:
    """Distinct late rows that equal no row of the log (all columns, nulls equal).

    Equal rows share their load date, so the log is first cut to the
    batch's dates (a semi-join on the partition column, which Spark prunes
    to those partitions).  Of its rows only 128-bit digests are shuffled,
    made distinct map-side, so a row re-delivered many times is one digest.
    They are merged in order and never broadcast: the log's files are so
    small for their rows that Spark would take its digests for few.
    """
    new = late.select(*RAW_ACTION_COLUMNS).distinct().select("*", *row_digest())
    dates = new.select("date").distinct()
    held = log.join(F.broadcast(dates), "date", "left_semi").select(*row_digest()).distinct()
    return new.join(held.hint("merge"), ["digest_a", "digest_b"], "left_anti").select(*RAW_ACTION_COLUMNS)


def merge_late_actions(log: DataFrame, late: DataFrame) -> DataFrame:
    """The log with every new late row added once, tagged by ``source``.

    Log rows keep their own repeats and get source 'log' (or keep the source
    they already carry, so merging the merged log again adds nothing).
    """
    base = log if "source" in log.columns else log.withColumn("source", F.lit("log"))
    added = new_late_rows(base, late).withColumn("source", F.lit("late"))
    return base.select(*RAW_ACTION_COLUMNS, "source").unionByName(added)


def distinct_users(users: DataFrame) -> DataFrame:
    """The user dimension with identical repeated rows collapsed, values unchanged."""
    return users.distinct()


def typed_products(products: DataFrame) -> DataFrame:
    """Products with the validity of their JSON extension and their status.

    ``extend_valid`` is true for a well-formed JSON object.  ``product_status``
    is 0 or 1 when the object's ``product_status`` key holds that number or
    that text, otherwise null.
    """
    parsed = F.try_parse_json(F.col("extend_info"))
    # The parser ignores what follows a value. Within brackets or braces, such text is an error in at least one of the two.
    alone = [F.try_parse_json(F.concat(F.lit(a), F.col("extend_info"), F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"a":', "}"))]
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT") & alone[0] & alone[1], F.lit(False))
    status_text = F.try_variant_get(parsed, "$.product_status", "string")
    status = F.when(is_object & status_text.isin("0", "1"), status_text.cast("int"))
    return products.select(
        "product_id",
        "product_name",
        is_object.alias("extend_valid"),
        status.alias("product_status"),
    )


__all__ = [
    "CLEAN_ACTION_COLUMNS",
    "clean_actions",
    "counted_actions",
    "dedupe_actions",
    "distinct_users",
    "merge_late_actions",
    "new_late_rows",
    "quarantine_actions",
    "rejection_reason",
    "typed_columns",
    "typed_products",
]
