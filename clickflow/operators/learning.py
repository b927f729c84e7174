"""Learned reports: purchase propensity and category recommendations.

Both train with Spark ML on features that Spark aggregates from the log,
so training data is distributed and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.categories import category_events
from clickflow.operators.ingest import counted_actions
from clickflow.operators.ranking import rank_all
from clickflow.session import materialise

SCORED_DAYS = 14

FEATURES = [
    "steps",
    "duration",
    "clicks",
    "orders",
    "order_items",
    "searches",
    "pages",
    "start_hour",
    "has_order",
    "log_steps",
]


def session_features(raw: DataFrame) -> DataFrame:
    """Per session: the payment label and features from its non-payment rows only.

    ``label`` is 1 when the session has a row with a non-empty payment list.
    Features never read payment rows or payment columns.
    """
    actions = counted_actions(raw)
    is_pay = F.size(F.filter("pay_category_ids", lambda x: x.isNotNull())) > 0
    flagged = actions.withColumn("_pay", is_pay)
    browse = F.when(~F.col("_pay"), F.col("action_time"))
    agg = flagged.groupBy("session_id").agg(
        F.max(F.col("_pay").cast("int")).alias("label"),
        F.min("action_time").alias("start_time"),
        F.min(browse).alias("browse_start"),
        F.count_if(~F.col("_pay")).alias("steps"),
        F.timestamp_diff("SECOND", F.min(browse), F.max(browse)).alias("duration"),
        F.count_if(~F.col("_pay") & F.col("click_category_id").isNotNull()).alias("clicks"),
        F.count_if(~F.col("_pay") & (F.size("order_category_ids") > 0)).alias("orders"),
        F.sum(F.when(~F.col("_pay"), F.size("order_category_ids")).otherwise(0)).alias("order_items"),
        F.count_if(~F.col("_pay") & F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_distinct(F.when(~F.col("_pay"), F.col("page_id"))).alias("pages"),
    )
    return agg.select(
        "session_id",
        F.col("label").cast("double").alias("label"),
        "start_time",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ["steps", "duration", "clicks", "orders", "order_items", "searches", "pages"]],
        F.coalesce(F.hour("browse_start"), F.lit(0)).cast("double").alias("start_hour"),
        (F.col("orders") > 0).cast("double").alias("has_order"),
        F.log1p(F.col("steps").cast("double")).alias("log_steps"),
    )


def purchase_propensity(raw: DataFrame, scored_days: int = SCORED_DAYS) -> DataFrame:
    """Score sessions of the last ``scored_days`` days for ending in a payment.

    A logistic regression is trained on sessions that start before that
    window, with their labels, and applied to every session inside it.
    Returns ``session_id, score`` with score in [0, 1].  A log without
    earlier sessions has nothing to learn from; its sessions all score 0.5.
    """
    features = materialise(session_features(raw).withColumn("_day", F.to_date("start_time")))
    last_day = features.agg(F.max("_day")).first()[0]
    if last_day is None:
        return features.select("session_id", F.lit(0.0).alias("score")).limit(0)
    first_scored = F.date_sub(F.lit(last_day), scored_days - 1)
    train = features.where(F.col("_day") < first_scored)
    scored = features.where(F.col("_day") >= first_scored)
    if train.isEmpty():
        return scored.select("session_id", F.lit(0.5).alias("score"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    out = model.transform(scored)
    return out.select("session_id", vector_to_array(F.col("probability")).getItem(1).alias("score"))


# Implicit feedback weights of the mention kinds.
FEEDBACK_WEIGHTS = {"click": 1.0, "order": 3.0, "pay": 5.0}


def category_feedback(raw: DataFrame) -> DataFrame:
    """Implicit feedback strength per (user, category) from weighted mentions."""
    events = category_events(raw, extra=["user_id"]).where(F.col("user_id").isNotNull() & (F.col("user_id") != -1))
    weight = F.when(F.col("kind") == "click", FEEDBACK_WEIGHTS["click"]).when(
        F.col("kind") == "order", FEEDBACK_WEIGHTS["order"]
    ).otherwise(FEEDBACK_WEIGHTS["pay"])
    return events.groupBy("user_id", "category_id").agg(F.sum(weight).alias("strength"))


def category_recommendations(raw: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10, seed: int = 7) -> DataFrame:
    """Ten (``k``) categories per user that the user never clicked, ordered or paid for.

    Implicit-feedback ALS learns user and category factors.  A user who has
    already seen ``s`` categories needs ``k + s`` candidates so that ``k``
    unseen ones remain, so users are served in tiers of seen-count (powers
    of four) with a candidate list sized for the tier's largest ``s``; no
    user's list is cut short.  Seen categories are removed within the list.
    """
    raw_feedback = materialise(category_feedback(raw))
    # ALS needs int ids; user ids are bigint, so each user gets a dense index.
    user_index = materialise(
        rank_all(raw_feedback.select("user_id").distinct(), [F.col("user_id").asc()], "user").select(
            "user_id", F.col("user").cast("int").alias("user")
        )
    )
    feedback = materialise(
        raw_feedback.join(user_index, "user_id").select("user", F.col("category_id").cast("int").alias("item"), "strength")
    )
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=0.05,
        alpha=10.0,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(feedback)
    items = feedback.select("item").distinct().count()
    seen = feedback.groupBy("user").agg(F.count(F.lit(1)).alias("_seen"))
    tier = F.when(F.col("_seen") <= 4, F.lit(4)).otherwise(F.pow(F.lit(4), F.ceil(F.log(4.0, F.col("_seen")))).cast("int"))
    tiers = materialise(seen.withColumn("_tier", tier))
    parts = []
    for (cap,) in tiers.select("_tier").distinct().collect():
        users = tiers.where(F.col("_tier") == cap).select("user")
        recs = model.recommendForUserSubset(users, min(int(k + cap), items))
        parts.append(recs)
    if not parts:
        return raw.sparkSession.createDataFrame([], "user_id bigint, rank bigint, category_id bigint, score double")
    recs = parts[0]
    for extra in parts[1:]:
        recs = recs.unionByName(extra)
    known = feedback.groupBy("user").agg(F.collect_set("item").alias("known"))
    unseen = F.filter("recommendations", lambda r: ~F.array_contains("known", r["item"]))
    best = F.slice(F.array_sort(F.transform(unseen, lambda r: F.struct((-r["rating"]).alias("order"), r["item"].alias("item")))), 1, k)
    ranked = recs.join(known, "user").select("user", F.posexplode(best).alias("place", "best"))
    return ranked.join(user_index, "user").select(
        "user_id",
        (F.col("place") + 1).cast("bigint").alias("rank"),
        F.col("best.item").cast("bigint").alias("category_id"),
        (-F.col("best.order")).cast("double").alias("score"),
    )
