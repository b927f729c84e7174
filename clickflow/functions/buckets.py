"""Duration and depth buckets of the session statistics report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration buckets: label and inclusive bounds in whole seconds; the last is
# open-ended.  A zero-second session falls in none of them.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Depth buckets: label and inclusive bounds in actions; the last is open-ended.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def _label(value: Column, buckets: list[tuple[str, int, int | None]]) -> Column:
    expr = None
    for label, lo, hi in buckets:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def visit_bucket(c: str | Column = "visit_length") -> Column:
    """Duration label of a session length in seconds; null below one second."""
    return _label(F.col(c) if isinstance(c, str) else c, VISIT_BUCKETS)


def step_bucket(c: str | Column = "step_length") -> Column:
    """Depth label of a session's number of actions."""
    return _label(F.col(c) if isinstance(c, str) else c, STEP_BUCKETS)


def visit_ratio_columns() -> list[str]:
    return [f"visit_length_{label}_ratio" for label, _, _ in VISIT_BUCKETS]


def step_ratio_columns() -> list[str]:
    return [f"step_length_{label}_ratio" for label, _, _ in STEP_BUCKETS]
