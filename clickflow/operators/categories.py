"""Category popularity: clicks, orders and payments per category and session.

Each action row is exploded into one row per category it mentions (a
click, an order token or a payment token), so every count below comes from
a single scan of the log and a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.lists import try_parse_id_list
from clickflow.operators.ranking import rank_all, top_k, top_k_per_group

KIND_CLICK = "click"
KIND_ORDER = "order"
KIND_PAY = "pay"



def rank_order(key: str = "category_id") -> list[Column]:
    """Report order: clicks, orders, payments descending, then the id ascending."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col(key).asc(),
    ]


def _mentions(click_col: str, order_col: str, pay_col: str, key: str = "category_id") -> Column:
    """array<struct<key, kind>> of one action's mentions: its click, order and payment ids."""
    entry = f"array<struct<{key}:bigint,kind:string>>"
    click = F.when(
        F.col(click_col).isNotNull() & (F.col(click_col) != -1),
        F.array(F.struct(F.col(click_col).alias(key), F.lit(KIND_CLICK).alias("kind"))),
    ).otherwise(F.array().cast(entry))

    def tokens(list_col: str, kind: str) -> Column:
        ids = F.filter(try_parse_id_list(list_col), lambda x: x.isNotNull())
        return F.transform(ids, lambda x: F.struct(x.alias(key), F.lit(kind).alias("kind")))

    return F.concat(click, tokens(order_col, KIND_ORDER), tokens(pay_col, KIND_PAY))


def category_events(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per category an action mentions: ``session_id, category_id, kind``.

    Every row of the log counts whatever its date or time, and a category
    repeated in a list counts each time.  ``extra`` raw columns are carried
    along (for example ``date`` or ``user_id``).
    """
    extra = extra or []
    mentions = _mentions("click_category_id", "order_category_ids", "pay_category_ids")
    return raw.select("session_id", *extra, F.inline(mentions)).select("session_id", "category_id", "kind", *extra)


def product_events(raw: DataFrame) -> DataFrame:
    """One row per product an action mentions, like :func:`category_events`."""
    mentions = _mentions("click_product_id", "order_product_ids", "pay_product_ids", key="product_id")
    return raw.select(F.inline(mentions))


def active_categories(raw: DataFrame) -> DataFrame:
    return category_events(raw).select("category_id").distinct()


def _kind_counts(events: DataFrame, key: str, group: list[str] | None = None) -> DataFrame:
    group = group or []
    return events.groupBy(*group, key).agg(
        F.count_if(F.col("kind") == KIND_CLICK).alias("click_count"),
        F.count_if(F.col("kind") == KIND_ORDER).alias("order_count"),
        F.count_if(F.col("kind") == KIND_PAY).alias("pay_count"),
    )


def category_action_counts(raw: DataFrame) -> DataFrame:
    """Click, order and payment counts of every active category, zeros included.

    One grouped aggregation with three conditional counts replaces three
    separate counts and their outer joins: the log is scanned once.
    """
    return _kind_counts(category_events(raw), "category_id")


def category_click_counts(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _list_counts(raw: DataFrame, list_col: str, out: str) -> DataFrame:
    ids = F.filter(try_parse_id_list(list_col), lambda x: x.isNotNull())
    return (
        raw.where(F.col(list_col).isNotNull())
        .select(F.explode(ids).alias("category_id"))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias(out))
    )


def category_order_counts(raw: DataFrame) -> DataFrame:
    return _list_counts(raw, "order_category_ids", "order_count")


def category_pay_counts(raw: DataFrame) -> DataFrame:
    return _list_counts(raw, "pay_category_ids", "pay_count")


def category_ranking(raw: DataFrame) -> DataFrame:
    """Every active category with its rank, no cut-off; ranks never tie."""
    ranked = rank_all(category_action_counts(raw), rank_order())
    return ranked.select("rank", "category_id", "click_count", "order_count", "pay_count")


def top_categories(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best categories by clicks, orders, payments, then id."""
    return top_k(category_action_counts(raw), rank_order(), k).select(
        "rank", "category_id", "click_count", "order_count", "pay_count"
    )


def top_categories_by_day(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best categories of each load date."""
    counts = _kind_counts(category_events(raw, extra=["date"]), "category_id", group=["date"])
    ranked = top_k_per_group(counts, ["date"], rank_order(), k)
    return ranked.select(F.to_date("date").alias("date"), "rank", "category_id", "click_count", "order_count", "pay_count")


def category_session_clicks(raw: DataFrame) -> DataFrame:
    """Clicks per (category, session), from click rows only."""
    return (
        raw.where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions_in(raw: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with most clicks in each given category.

    Clicks on categories other than those in ``categories.category_id`` are
    dropped before the (category, session) aggregation; Spark broadcasts the
    ids where it finds them small.  A category without clicks gives no rows.
    """
    wanted = categories.select("category_id").distinct()
    clicks = raw.where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
    clicks = clicks.join(wanted, clicks["click_category_id"] == wanted["category_id"], "left_semi")
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    ranked = top_k_per_group(counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], k)
    return ranked.select("category_id", "session_id", "click_count", "rank")


def top_sessions_per_category(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` sessions of each of the top ``k`` categories, both steps in one plan."""
    return top_sessions_in(raw, top_categories(raw, k), k)


def top_products(raw: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products by clicks, orders, payments, with catalogue names.

    Names are looked up after the cut-off, so only ``k`` rows are joined.
    """
    counts = _kind_counts(product_events(raw), "product_id")
    best = top_k(counts, rank_order("product_id"), k)
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return best.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "click_count", "order_count", "pay_count"
    )
