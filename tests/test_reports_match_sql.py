"""Each report with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from clickflow.plans import reports
from compare import assert_same

REPORTS_WITH_SQL = sorted(
    name
    for name in dir(reports)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(reports, name[:-4].lower(), None))
)


@pytest.mark.parametrize("constant", REPORTS_WITH_SQL)
@pytest.mark.parametrize("size", ["medium", "odd"])
def test_report_matches_sql(spark, folders, constant, size):
    if size not in folders:
        pytest.skip("no such table folder")
    folder = folders[size]
    report = getattr(reports, constant[:-4].lower())
    assert_same(report(spark, folder), folder, getattr(reports, constant))
