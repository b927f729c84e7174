"""Streaming reports, run until caught up, equal the batch reports' reference SQL."""

from __future__ import annotations

import pytest

from clickflow.plans import reports
from clickflow.streaming import reports as streams
from compare import assert_same

STREAM_SQL = {
    "stream_ingest_actions": reports.INGEST_ACTIONS_SQL,
    "stream_dedupe_actions": streams.STREAM_DEDUPE_ACTIONS_SQL,
    "stream_merge_late_actions": reports.MERGE_LATE_ACTIONS_SQL,
    "stream_category_counts": reports.CATEGORY_ACTION_COUNTS_SQL,
    "stream_top_categories": streams.STREAM_TOP_CATEGORIES_SQL,
    "stream_page_views_by_window": streams.STREAM_PAGE_VIEWS_BY_WINDOW_SQL,
    "stream_ad_clicks": streams.STREAM_AD_CLICKS_SQL,
    "stream_user_visits": streams.STREAM_USER_VISITS_SQL,
    "stream_session_summary": reports.SESSION_SUMMARY_SQL,
    "stream_page_transition_counts": reports.PAGE_TRANSITION_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(STREAM_SQL))
def test_stream_matches_sql(spark, folders, name):
    folder = folders.get("odd", folders["small"])
    assert_same(getattr(streams, name)(spark, folder), folder, STREAM_SQL[name])
