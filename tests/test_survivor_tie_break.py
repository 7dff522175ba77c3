"""Leaving the long-text tie-break out of de-duplication keeps every other field of silver."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from weblake.plans.silver import HEAVY_FIELDS, bronze_to_silver

AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _light(df):
    return df.drop(*HEAVY_FIELDS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_light_fields_do_not_depend_on_the_text_tie_break(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "request_logs.parquet"))
    full = _light(bronze_to_silver(lines, AT))
    light = _light(bronze_to_silver(lines, AT, tie_break_on_text=False))
    assert full.count() == light.count()
    assert full.exceptAll(light).isEmpty() and light.exceptAll(full).isEmpty()


def test_copies_differing_only_in_text_collapse_to_one(spark):
    # Made-up request lines: two copies of one event that differ only in long text fields.
    base = {
        "event_id": "e1", "event_ts": "2025-03-01T10:00:00Z", "session_id": "s", "client_ip": "10.0.0.1",
        "method": "GET", "path": "/a", "status": "200", "bytes_sent": "10", "response_time_ms": "50",
        "referrer": None, "user_agent": "agent-one", "user_id": "u", "cache_status": "HIT",
        "cdn_edge": "x", "db_query_time_ms": "1", "request_id": "r", "log_level": "INFO",
        "log_message": "first", "server_name": "s1", "datacenter": "d", "request_headers": "{}",
        "response_headers": "{}", "trace_id": "t",
    }
    other = dict(base, user_agent="agent-two", log_message="second")
    cols = list(base)
    lines = spark.createDataFrame([tuple(base[c] for c in cols), tuple(other[c] for c in cols)],
                                  ", ".join(f"{c} string" for c in cols))
    full = bronze_to_silver(lines, AT).collect()
    light = bronze_to_silver(lines, AT, tie_break_on_text=False).collect()
    assert len(full) == len(light) == 1
    assert _light(spark.createDataFrame(full)).collect() == _light(spark.createDataFrame(light)).collect()


def _scanned_fields(df) -> list[list[str]]:
    """Field names each Parquet scan of ``df``'s physical plan reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [list(scan.requiredSchema().fieldNames()) for scan in scans if scan.nodeName().startswith("Scan")]


@pytest.mark.parametrize("report", ["daily_metrics", "session_metrics", "server_health_daily"])
def test_light_reports_do_not_read_long_text(spark, data_dir, report):
    from weblake.jobs import reports

    scans = _scanned_fields(getattr(reports, report)(spark, os.path.join(data_dir, "sf0.01")))
    assert scans
    for fields in scans:
        assert "event_ts" in fields
        assert not set(HEAVY_FIELDS) & set(fields), (report, fields)


def test_reports_reading_long_text_still_scan_it(spark, data_dir):
    from weblake.jobs import reports

    scans = _scanned_fields(reports.bot_traffic_daily(spark, os.path.join(data_dir, "sf0.01")))
    assert any("user_agent" in fields for fields in scans)
