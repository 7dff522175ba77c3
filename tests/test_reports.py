"""Silver-based reports agree with their reference SQL on the sf0.01 lake."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from weblake.jobs import reference_sql as ref
from weblake.jobs import reports

CASES = [
    ("daily_metrics", reports.daily_metrics, ref.DAILY_METRICS_SQL),
    ("session_metrics", reports.session_metrics, ref.SESSION_METRICS_SQL),
    ("hourly_traffic", reports.hourly_traffic, ref.HOURLY_TRAFFIC_SQL),
    ("status_code_daily", reports.status_code_daily, ref.STATUS_CODE_DAILY_SQL),
    ("edge_cache_daily", reports.edge_cache_daily, ref.EDGE_CACHE_DAILY_SQL),
    ("top_pages_daily", reports.top_pages_daily, ref.TOP_PAGES_DAILY_SQL),
    ("user_daily_activity", reports.user_daily_activity, ref.USER_DAILY_ACTIVITY_SQL),
    ("silver_rows", reports.silver_rows, ref.SILVER_ROWS_SQL),
    ("bot_traffic_daily", reports.bot_traffic_daily, ref.BOT_TRAFFIC_DAILY_SQL),
    ("referrer_sources_daily", reports.referrer_sources_daily, ref.REFERRER_SOURCES_DAILY_SQL),
    ("session_length_distribution", reports.session_length_distribution, ref.SESSION_LENGTH_DISTRIBUTION_SQL),
    ("server_health_daily", reports.server_health_daily, ref.SERVER_HEALTH_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert assert_same(job(spark, root), sql, root) > 0
