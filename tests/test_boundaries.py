"""Boundary rows for every threshold and rule, built by the test itself.

The request lines below are made up for the test; addresses come from the
documentation range 192.0.2.0/24.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblake.operators import clean, metrics
from weblake.plans.silver import bronze_to_silver
from weblake.schema import BRONZE_FIELDS

AT = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
FIELDS = (*BRONZE_FIELDS, "_corrupt_record", "source_file")


def lines(spark, *rows):
    """Bronze lines from partial dicts: client_ip 192.0.2.1, method GET, everything else NULL."""
    full = []
    for r in rows:
        base = {"client_ip": "192.0.2.1", "method": "GET", "source_file": "bronze/logs_20240305_000000.json"}
        base.update(r)
        full.append(tuple(base.get(f) for f in FIELDS))
    schema = ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(full, schema)


G = [
    dict(event_id="g1", event_ts="2024-03-01T10:00:00", user_id="u1", path="/a", status="200", response_time_ms="99", bytes_sent="999"),
    dict(event_id="g2", event_ts="2024-03-01T10:59:59", user_id="u1", path="/a", status="304", response_time_ms="100", bytes_sent="1000"),
    dict(event_id="g3", event_ts="2024-03-01T11:00:00", user_id="u1", path="/b", status="499", response_time_ms="1000", bytes_sent="100000"),
    dict(event_id="g4", event_ts="2024-03-01T11:10:00", user_id=None, path="/a", status="599", response_time_ms="1001", bytes_sent="100001"),
    dict(event_id="g5", event_ts="2024-03-01T11:20:00", user_id=None, path="/b", status="100", response_time_ms="1", bytes_sent="0"),
    dict(event_id="g6", event_ts="2024-03-01T11:30:00", user_id="", path="/a", status="299", response_time_ms="799", bytes_sent="5000"),
    dict(event_id="g7", event_ts="2024-03-02T00:00:00", user_id=None, path="/a", status="500", response_time_ms="30000", bytes_sent="10000000"),
]

FLAGS = {
    "g1": {"is_success", "is_fast", "is_small_response"},
    "g2": {"is_redirect"},
    "g3": {"is_client_error"},
    "g4": {"is_server_error", "is_slow", "is_large_response"},
    "g5": {"is_fast", "is_small_response"},
    "g6": {"is_success"},
    "g7": {"is_server_error", "is_slow", "is_large_response"},
}
ALL_FLAGS = ("is_client_error", "is_server_error", "is_success", "is_redirect", "is_slow", "is_fast",
             "is_large_response", "is_small_response")


def test_flags_on_boundaries(spark):
    silver = bronze_to_silver(lines(spark, *G), AT).collect()
    assert len(silver) == 7
    for r in silver:
        on = {f for f in ALL_FLAGS if r[f] == 1}
        assert on == FLAGS[r.event_id], r.event_id


def test_daily_rows(spark):
    daily = {r.event_date: r for r in metrics.daily_metrics(bronze_to_silver(lines(spark, *G), AT)).collect()}
    d1, d2 = daily[dt.date(2024, 3, 1)], daily[dt.date(2024, 3, 2)]
    assert (d1.total_requests, d1.unique_users, d1.avg_response_time, d1.total_bytes_sent) == (6, 2, 500.0, 207000)
    assert (d1.error_rate, d1.success_rate, d1.performance_grade, d1.availability_score) == (33.33, 33.33, "Fair", 33.33)
    assert (d2.total_requests, d2.unique_users, d2.avg_response_time, d2.total_bytes_sent) == (1, 0, 30000.0, 10000000)
    assert (d2.error_rate, d2.success_rate, d2.performance_grade) == (100.0, 0.0, "Poor")
    assert (d1.year, d1.month, d1.day) == (2024, 3, 1)
    assert d1.processing_timestamp.replace(tzinfo=dt.timezone.utc) == AT


def test_session_rows(spark):
    got = {
        r.user_session: (r.page_views, r.unique_pages, r.total_response_time)
        for r in metrics.session_metrics(bronze_to_silver(lines(spark, *G), AT)).collect()
    }
    assert got == {
        "u1_2024-03-01-10": (2, 1, 199),
        "u1_2024-03-01-11": (1, 1, 1000),
        "anonymous_2024-03-01-11": (2, 2, 1002),
        "_2024-03-01-11": (1, 1, 799),
        "anonymous_2024-03-02-00": (1, 1, 30000),
    }


ONE_FIELD = [
    ("status", ["99", "600", None, "abc", "4294967496"], ["200", " 200 "]),
    ("method", ["get", "TRACE", None, " GET"], ["PATCH"]),
    ("response_time_ms", ["0", "30001", None, "1e3"], ["12.7"]),
    ("bytes_sent", ["-1", "10000001", None], ["0"]),
    ("event_ts", [None], ["junk", ""]),
    ("path", [None, "", "//"], ["///", " "]),
    ("client_ip", [None, ""], ["invalid_ip"]),
    ("db_query_time_ms", [], ["-1", "n/a"]),
]


@pytest.mark.parametrize("field,rejected,kept", ONE_FIELD, ids=[c[0] for c in ONE_FIELD])
def test_one_field_changes(spark, field, rejected, kept):
    base = G[0]
    for value in rejected:
        assert bronze_to_silver(lines(spark, {**base, field: value}), AT).count() == 0, value
    for value in kept:
        assert bronze_to_silver(lines(spark, {**base, field: value}), AT).count() == 1, value


def test_coercion_values(spark):
    out = clean.coerce_types(lines(spark, {**G[0], "status": "+200", "response_time_ms": "12.7",
                                           "db_query_time_ms": "n/a", "bytes_sent": "200.0"})).first()
    assert (out.status, out.response_time_ms, out.db_query_time_ms, out.bytes_sent) == (200, 12, None, 200)


def test_junk_time_keeps_row_without_date(spark):
    r = bronze_to_silver(lines(spark, {**G[0], "event_ts": "junk"}), AT).first()
    assert r.event_date is None and r.user_session is None and r.year is None


def test_offset_time_is_converted_to_utc(spark):
    r = bronze_to_silver(lines(spark, {**G[0], "event_ts": "2024-03-01T23:30:00-05:00"}), AT).first()
    assert (r.event_date, r.session_hour, r.user_session) == (dt.date(2024, 3, 2), 4, "u1_2024-03-02-04")


def test_duplicates(spark):
    assert bronze_to_silver(lines(spark, G[0], G[0]), AT).count() == 1
    bad = {**G[0], "response_time_ms": "0"}
    only = bronze_to_silver(lines(spark, bad, G[0]), AT).collect()
    assert len(only) == 1 and only[0].response_time_ms == 99
    assert bronze_to_silver(lines(spark, {**G[0], "event_id": None}, {**G[1], "event_id": None}), AT).count() == 1


def test_referrer_default(spark):
    got = {r.event_id: r.referrer for r in bronze_to_silver(
        lines(spark, G[0], {**G[1], "referrer": "-"}, {**G[2], "referrer": ""}), AT).collect()}
    assert got == {"g1": "direct", "g2": "-", "g3": ""}


def test_missing_client_ip_fails_clearly(spark):
    df = lines(spark, G[0]).drop("client_ip")
    with pytest.raises(clean.MissingFieldError, match="client_ip"):
        bronze_to_silver(df, AT)


def test_missing_contract_fields_are_added(spark):
    df = lines(spark, G[0]).drop("user_agent", "cdn_edge")
    out = clean.conform_schema(df)
    assert {"user_agent", "cdn_edge"} <= set(out.columns)
    assert out.filter(F.col("user_agent").isNull()).count() == 1


def test_silver_has_no_client_address(spark):
    assert "client_ip" not in bronze_to_silver(lines(spark, *G), AT).columns
