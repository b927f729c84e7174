"""The flat `from_to=rate|...` text that older report consumers read and write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_SEPARATOR = "|"
PAIR_KEY_SHAPE = r"^[0-9]+_[0-9]+$"
RATE_SHAPE = r"^[0-9]+(\.[0-9]+)?$"


def packed_pairs(c: str | Column) -> Column:
    """The well-formed pairs of a packed record, in written order.

    Returns ``array<struct<pos:int, from_page:bigint, to_page:bigint, rate:double>>``.
    A pair is kept when it has exactly one `=`, a key of two decimal
    integers joined by `_` and a non-empty decimal value; others are skipped.
    """
    text = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.coalesce(text, F.lit("")), r"\|")
    indexed = F.transform(parts, lambda p, i: F.struct(i.alias("pos"), p.alias("pair")))
    good = F.filter(
        indexed,
        lambda s: (F.size(F.split(s["pair"], "=")) == 2)
        & F.split(s["pair"], "=").getItem(0).rlike(PAIR_KEY_SHAPE)
        & F.split(s["pair"], "=").getItem(1).rlike(RATE_SHAPE),
    )
    return F.transform(
        good,
        lambda s: F.struct(
            s["pos"].alias("pos"),
            F.split(F.split(s["pair"], "=").getItem(0), "_").getItem(0).cast("bigint").alias("from_page"),
            F.split(F.split(s["pair"], "=").getItem(0), "_").getItem(1).cast("bigint").alias("to_page"),
            F.split(s["pair"], "=").getItem(1).cast("double").alias("rate"),
        ),
    )


def format_rate(rate: Column) -> Column:
    """A rate rounded half up to two decimals with exactly two digits; null gives ''."""
    fixed = F.format_number(F.round(rate.cast("decimal(38,10)"), 2), 2)
    # format_number inserts thousands separators; rates above 999 must not carry them.
    return F.coalesce(F.regexp_replace(fixed, ",", ""), F.lit(""))


def pack_pair(from_page: Column, to_page: Column, rate: Column) -> Column:
    """`<from>_<to>=<rate>` with the rate as in :func:`format_rate`."""
    return F.concat(from_page.cast("string"), F.lit("_"), to_page.cast("string"), F.lit("="), format_rate(rate))
