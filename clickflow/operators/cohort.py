"""The user cohort that the session, sampling and conversion reports select."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = "2019-08-01"
DEFAULT_END = "2019-09-30"
DEFAULT_MIN_AGE = 20
DEFAULT_MAX_AGE = 50


@dataclass(frozen=True)
class Cohort:
    """Which sessions a report covers.

    ``start`` and ``end`` bound the load date, both exclusive.  The age band
    applies only when both bounds are set.  Every other filter is unset when
    empty; a set filter fails a session whose attribute is null.  Text
    compares exactly, case-sensitive.  ``keywords`` and ``category_ids``
    match a whole entry of the session's lists.
    """

    start: str | None = DEFAULT_START
    end: str | None = DEFAULT_END
    min_age: int | None = DEFAULT_MIN_AGE
    max_age: int | None = DEFAULT_MAX_AGE
    professionals: tuple[str, ...] = field(default_factory=tuple)
    cities: tuple[str, ...] = field(default_factory=tuple)
    sex: str | None = None
    keywords: tuple[str, ...] = field(default_factory=tuple)
    category_ids: tuple[int, ...] = field(default_factory=tuple)

    def user_predicate(self) -> Column | None:
        """Filters on user attributes; Catalyst pushes them below the user join."""
        preds = []
        if self.min_age is not None and self.max_age is not None:
            preds.append(F.col("age").between(int(self.min_age), int(self.max_age)))
        if self.professionals:
            preds.append(F.col("professional").isin(list(self.professionals)))
        if self.cities:
            preds.append(F.col("city").isin(list(self.cities)))
        if self.sex:
            preds.append(F.col("sex") == F.lit(self.sex))
        return _all(preds)

    def session_predicate(self) -> Column | None:
        """Filters on what the session did: a listed keyword or clicked category."""
        preds = []
        if self.keywords:
            wanted = F.array(*[F.lit(k) for k in self.keywords])
            preds.append(F.coalesce(F.arrays_overlap(F.col("search_keywords"), wanted), F.lit(False)))
        if self.category_ids:
            wanted = F.array(*[F.lit(int(c)).cast("bigint") for c in self.category_ids])
            preds.append(F.coalesce(F.arrays_overlap(F.col("click_category_ids"), wanted), F.lit(False)))
        return _all(preds)


def _all(preds: list[Column]) -> Column | None:
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
