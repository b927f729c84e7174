"""Normalisation of free-text search keywords."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _normalise(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = " ".join(text.split())
    text = unicodedata.normalize("NFC", text.lower())
    return text or None


def _normalise_batch(values: pd.Series) -> pd.Series:
    return values.map(_normalise, na_action="ignore")


_normalise_udf = None


def _udf():
    global _normalise_udf
    if _normalise_udf is None:
        _normalise_udf = pandas_udf(_normalise_batch, StringType())
    return _normalise_udf


def normalise_keyword(c: str | Column = "search_keyword") -> Column:
    """One spelling per keyword: NFC, trimmed, inner white space collapsed, lower case.

    Spark has no Unicode normalisation, so this runs as an Arrow-batched
    pandas UDF.  Callers apply it after pre-aggregating by the raw text, so
    it sees each distinct raw value a handful of times, not once per row.
    Empty results become null.
    """
    return _udf()(F.col(c) if isinstance(c, str) else c)
