"""Long-run page shares of the page-to-page transition chain.

Transition probabilities come from the transition counts of all sessions.
A page with no outgoing transition moves to every occurring page with equal
probability, and with probability ``1 - damping`` every step jumps to a
uniformly chosen page, which makes the chain irreducible.

Both kinds of jump add the same amount to every page, so the shares are
proportional to the solution of ``y = 1 + damping * inflow(y)``.  That is
iterated on Spark: a round is one join of the values with the observed page
pairs and one aggregation by target page.  It starts from the observed
visits, which are close to the result.  Several rounds are planned between
checkpoints, and at each one the values are scaled to the sum they must have.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.pages import page_transition_counts
from clickflow.session import materialise

DAMPING = 0.85
ROUNDS_PER_CHECKPOINT = 4


def stationary_shares(counts: DataFrame, damping: float = DAMPING, tolerance: float = 1e-8) -> DataFrame:
    """Stationary shares of the chain given ``from_page, to_page, transitions``.

    Each round shrinks the error by ``damping`` at least, so the result is
    within ``tolerance`` (summed over pages) once a round changes the values
    by less than ``tolerance * (1 - damping)`` of their sum.
    """
    left = counts.groupBy("from_page").agg(F.sum("transitions").alias("_out"))
    moves = materialise(counts.join(left, "from_page").select("from_page", "to_page", (F.col("transitions") / F.col("_out")).alias("p"), "transitions"))
    ends = moves.select(F.col("from_page").alias("page_id"), F.lit(0).alias("n"), F.lit(1).alias("leads_on"))
    visits = ends.union(moves.select("to_page", "transitions", F.lit(0))).groupBy("page_id").agg(F.sum("n").alias("n"), F.max("leads_on").alias("leads_on"))
    totals = visits.agg(F.count("*").alias("pages"), F.sum("n").alias("visits")).first()
    if not totals.pages:
        return visits.select("page_id", F.lit(0.0).alias("share"))
    scale = totals.pages / (1 - damping) / totals.visits
    values = materialise(visits.select("page_id", "leads_on", (F.col("n") * scale).alias("y"), F.lit(0.0).alias("old")))
    limit = ROUNDS_PER_CHECKPOINT + math.ceil(math.log(tolerance * (1 - damping) ** 2 / 2) / math.log(damping))
    for _ in range(0, limit, ROUNDS_PER_CHECKPOINT):
        for _ in range(ROUNDS_PER_CHECKPOINT):
            inflow = (
                moves.join(values.select(F.col("page_id").alias("from_page"), "y"), "from_page")
                .groupBy(F.col("to_page").alias("page_id"))
                .agg(F.sum(F.col("y") * F.col("p")).alias("inflow"))
            )
            values = values.join(inflow, "page_id", "left").select(
                "page_id", "leads_on", (1 + damping * F.coalesce("inflow", F.lit(0.0))).alias("y"), F.col("y").alias("old")
            )
        values = materialise(values)
        total, passed_on, change = values.agg(F.sum("y"), F.sum(F.col("y") * F.col("leads_on")), F.sum(F.abs(F.col("y") - F.col("old")))).first()
        if change <= tolerance * (1 - damping) * total:
            return values.select("page_id", (F.col("y") / total).alias("share"))
        fit = totals.pages / (total - damping * passed_on)
        values = values.withColumn("y", F.col("y") * fit)
    raise RuntimeError("the page shares did not settle; the transition counts must be positive numbers")


def page_flow_stationary(raw: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Long-run share of page views per page implied by the transition chain."""
    return stationary_shares(page_transition_counts(raw), damping)
