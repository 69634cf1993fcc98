"""Results do not depend on the session time zone: date-heavy jobs under other zones equal their SQL."""

from __future__ import annotations

import pytest

from tests.frames import assert_same, duck
from tickerflow.plans import board, companies, feeds, news, quotes

CASES = [(quotes, "daily_symbol_summary"), (quotes, "minute_bars"), (quotes, "spread_stats_daily"),
         (board, "snapshot_gaps"), (board, "late_arrivals"), (board, "land_board_snapshots"),
         (companies, "stale_company_check"), (companies, "company_refresh"),
         (news, "article_ingest"), (news, "ticker_mentions_daily"), (feeds, "page_fetch_health")]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Ho_Chi_Minh"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_jobs_ignore_session_zone(spark, sf001, zone, module, name):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(getattr(module, name)(spark, sf001), duck(sf001), getattr(module, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
