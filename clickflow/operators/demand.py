"""What visitors buy together, where products sell, which stock is dead, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.lists import written_ids
from clickflow.operators.sessions import session_summary


def _is_click() -> Column:
    return F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1)


def products_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products in one order: how many orders hold both, each, and the lift over chance.

    Every log row that names a product is an order.  Pairs are formed inside
    the row, without a join, and counted before they are shuffled.
    """
    baskets = raw.select(F.array_sort(F.array_distinct(written_ids("order_product_ids"))).alias("ids")).where(F.size("ids") > 0)
    alone = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    first = baskets.select("ids", F.posexplode("ids").alias("at", "product_a"))
    after = F.slice("ids", F.col("at") + 2, F.size("ids"))
    pairs = first.select("product_a", F.explode(after).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    total = baskets.agg(F.count("*")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def regional_product_demand(raw: DataFrame, cities: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Clicks per sales region and product, with the product's share there over its share everywhere.

    ``catalogue`` holds product_id, product_name and product_status.  Clicks
    of unknown cities, and of cities without a region, form the region null.
    The log is reduced to one row per city and product before any join.
    """
    clicks = raw.where(_is_click()).groupBy("city_id", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("n"))
    regions = cities.select("city_id", "region").dropDuplicates(["city_id"])
    per_region = clicks.join(regions, "city_id", "left").groupBy("region", "product_id").agg(F.sum("n").alias("clicks"))
    in_region = per_region.groupBy(F.col("region").alias("of_region")).agg(F.sum("clicks").alias("region_clicks"))
    of_product = clicks.groupBy("product_id").agg(F.sum("n").alias("product_clicks"))
    total = clicks.agg(F.sum("n")).scalar()
    joined = per_region.join(in_region, F.col("region").eqNullSafe(F.col("of_region"))).join(of_product, "product_id")
    lift = F.col("clicks").cast("double") * total / (F.col("region_clicks").cast("double") * F.col("product_clicks"))
    named = joined.join(catalogue.select("product_id", "product_name", "product_status"), "product_id", "left")
    return named.select("region", "product_id", "product_name", "product_status", "clicks", lift.alias("lift"))


def user_retention_by_week(raw: DataFrame) -> DataFrame:
    """Share of the users first seen in a week who have a session in each later week."""
    visits = session_summary(raw).where(F.col("user_id").isNotNull())
    weeks = visits.select("user_id", F.to_date(F.date_trunc("week", "start_time")).alias("week")).distinct()
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = first.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # Everyone is active in their first week, which is also the cohort's largest count.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))
    counted = active.withColumn("cohort_users", everyone)
    return counted.select("cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def category_sell_through(raw: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Per catalogue category, its products and how many were ever clicked, ordered and paid for."""
    steps = ("clicked", "ordered", "paid")
    lists = (F.array("click_product_id"), written_ids("order_product_ids"), written_ids("pay_product_ids"))

    def mentions(step: str, ids: Column) -> Column:
        return F.transform(ids, lambda x: F.struct(x.alias("product_id"), F.lit(step).alias("step")))

    used = raw.select(F.inline(F.concat(*map(mentions, steps, lists)))).groupBy("product_id").agg(*[F.max(F.col("step") == s).alias(s) for s in steps])
    listed = product_categories.where(F.col("category_id").isNotNull()).select("category_id", "product_id").distinct()
    return listed.join(used, "product_id", "left").groupBy("category_id").agg(
        F.count("*").alias("products"), *[F.count_if(s).alias(f"{s}_products") for s in steps]
    )
