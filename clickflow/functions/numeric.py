"""Exact rounding for report ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Computed in integer arithmetic on counts, so 29/200 gives 0.15 and 1/8
    gives 0.13 with no binary floating-point drift.  A zero denominator
    gives 0.0, the report's value for an empty cohort.
    """
    unit = 10**scale
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    scaled = F.floor((F.lit(2 * unit) * num + den) / (F.lit(2) * den))
    return F.when(den == 0, F.lit(0.0)).otherwise((scaled.cast("double") / F.lit(float(unit))))
