"""Comma-separated id lists as stored in the raw log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_list_is_valid(c: str | Column) -> Column:
    """True when every token of the list is empty or a decimal integer that fits a bigint.

    Tokens are separated by commas, so the text has nothing but digits and
    commas; only tokens of 19 digits or more are read to see whether they
    fit.  Null text is an empty list.
    """
    digits = F.coalesce(_col(c).rlike(r"^[0-9,]*$"), F.lit(True))
    long = F.coalesce(_col(c).rlike("[1-9][0-9]{18}"), F.lit(False))
    return digits & (~long | ~F.exists(try_parse_id_list(c), lambda x: x.isNull()))


def _as_array(c: str | Column, element: str, strict: bool) -> Column:
    tokens = F.array_remove(F.split(F.coalesce(_col(c), F.lit("")), ","), "")
    return tokens.cast(f"array<{element}>") if strict else tokens.try_cast(f"array<{element}>")


def parse_id_list(c: str | Column) -> Column:
    """The list as ``array<bigint>`` in written order, repeats kept.

    Empty tokens are dropped, and null or empty text gives an empty array.
    Tokens must already be valid (see :func:`id_list_is_valid`); an invalid
    token fails the job under ANSI mode rather than vanishing silently.
    Split, ``array_remove`` and an array cast keep the generated code of
    the stage small enough for the JIT to compile.
    """
    return _as_array(c, "bigint", strict=True)


def try_parse_id_list(c: str | Column) -> Column:
    """Like :func:`parse_id_list` but a malformed token becomes a null element."""
    return _as_array(c, "bigint", strict=False)


def written_ids(c: str | Column) -> Column:
    """The list's tokens of digits alone that fit a bigint; all others, signed or spaced ones too, are left out."""
    tokens = F.filter(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: x.rlike(r"^[0-9]+\z"))
    return F.filter(tokens.try_cast("array<bigint>"), lambda x: x.isNotNull())
