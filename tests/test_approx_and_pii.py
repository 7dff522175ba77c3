"""Approximate reports stay within their stated bounds; the address scan equals a brute-force search."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import duckdb_frame, rows
from weblake.jobs import reference_sql as ref
from weblake.jobs import reports
from weblake.operators.pii import pii_scan


@pytest.fixture(scope="module")
def exact_silver(sf001):
    return duckdb_frame(ref.SILVER_ROWS_SQL, sf001)


def test_approx_unique_users_within_five_percent(spark, sf001, exact_silver):
    got = {r.event_date: r.approx_unique_users for r in reports.approx_daily_unique_users(spark, sf001).collect()}
    exact = exact_silver.groupby(exact_silver["event_date"].astype(str), dropna=False)["user_id"].nunique()
    assert len(got) == len(exact)
    for day, n in exact.items():
        key = None if day in ("NaT", "None") else __import__("datetime").date.fromisoformat(day[:10])
        est = got[key]
        assert (n == 0 and est == 0) or abs(est - n) <= 0.05 * n, (day, n, est)


def test_latency_percentiles_within_one_percent_of_rank(spark, sf001, exact_silver):
    dated = exact_silver[exact_silver["event_date"].notna()]
    got = reports.latency_percentiles_daily(spark, sf001).toPandas()
    assert len(got) == dated["event_date"].nunique()
    for r in got.itertuples(index=False):
        values = sorted(dated[dated["event_date"].astype(str).str[:10] == str(r.event_date)]["response_time_ms"])
        n = len(values)
        assert r.requests == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9


def test_top_paths_are_the_heavy_hitters(spark, sf001, exact_silver):
    dated = exact_silver[exact_silver["event_date"].notna()]
    counts = dated.groupby([dated["event_date"].astype(str).str[:10], "path"]).size()
    totals = dated.groupby(dated["event_date"].astype(str).str[:10]).size()
    got = {(str(r.event_date), r.path): r.approx_requests for r in reports.approx_top_paths(spark, sf001).collect()}
    for (day, path), c in counts.items():
        n = totals[day]
        if c >= 0.01 * n:
            assert (day, path) in got
        if (day, path) in got:
            assert c >= 0.005 * n and abs(got[(day, path)] - c) <= 0.005 * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = reports.sample_requests(spark, sf001, fraction=0.1, seed=7)
    b = reports.sample_requests(spark, sf001, fraction=0.1, seed=7)
    ids_a = sorted(str(r.event_id) for r in a.select("event_id").collect())
    assert ids_a == sorted(str(r.event_id) for r in b.select("event_id").collect())
    n = reports.silver_rows(spark, sf001).count()
    k = len(ids_a)
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert len(set(ids_a)) == k


def test_pii_scan_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = reports.pii_scan(spark, root)
    names = ["column_name", "client_ip", "rows"]
    assert rows(got.toPandas(), names) == rows(duckdb_frame(ref.PII_SCAN_SQL, root), names)


def test_slow_paths_p95_within_one_percent_of_rank(spark, sf001):
    got = reports.slow_paths_daily(spark, sf001).toPandas()
    silver = reports.silver_rows(spark, sf001)
    from weblake.operators.metrics import path_family

    exact = silver.filter("event_date IS NOT NULL").select(
        "event_date", path_family().alias("path_family"), "response_time_ms"
    ).toPandas()
    groups = exact.groupby([exact["event_date"].astype(str), "path_family"])["response_time_ms"]
    assert len(got) == groups.ngroups
    for r in got.itertuples(index=False):
        values = sorted(groups.get_group((str(r.event_date), r.path_family)))
        n = len(values)
        assert r.requests == n
        pos = [i + 1 for i, x in enumerate(values) if x == r.p95_ms]
        assert pos and min(abs(p - math.ceil(0.95 * n)) for p in pos) <= 0.01 * n + 1


@pytest.mark.parametrize("max_literals", [256, 0])
def test_pii_scan_finds_every_address_shape(spark, max_literals):
    from weblake.operators import pii

    # Made-up silver text with leaked addresses of every shape, clock times and near misses.
    silver_rows = [
        ("e1", "GET /a?ip=10.1.2.3 from 10.1.2.3", "2025-03-01T10:00:00Z"),
        ("e2", "peer 2001:db8::1 said hi", "host fe80:0:0:0:0:0:0:7 up"),
        ("e3", "user invalid_ip at 10:00:00", "10.1.2.30"),
        ("e4", "::1 and 110.1.2.3", None),
        (None, "null id with 2001:db8::1", "unknown-host"),
        ("e6", "no address here 127.0.0.1", "0.0.0.0"),
    ]
    silver = spark.createDataFrame(silver_rows, "event_id string, log_message string, referrer string")
    found = ["10.1.2.3", "10.1.2.30", "2001:db8::1", "fe80:0:0:0:0:0:0:7", "::1", "invalid_ip",
             "unknown-host", "127.0.0.1", "0.0.0.0", "192.168.0.9", "abc::def"]
    addresses = spark.createDataFrame([(a,) for a in found], "client_ip string")
    ignored = {"127.0.0.1", "0.0.0.0"}
    want = {}
    for row in silver_rows:
        for name, value in (("event_id", row[0]), ("log_message", row[1]), ("referrer", row[2])):
            for a in found:
                if a not in ignored and value is not None and a in value:
                    want[(name, a)] = want.get((name, a), 0) + 1
    scan = pii.pii_scan(silver, pii.client_addresses(addresses), max_literals=max_literals)
    got = {(r["column_name"], r["client_ip"]): r["rows"] for r in scan.collect()}
    assert got == want


@pytest.mark.parametrize("literals", [256, 0])
def test_an_address_longer_than_any_real_one_is_found(spark, literals):
    # Made-up addresses: 49 characters in the shape of an IPv6 address, and a usual one.
    long = "2001:db8::" + "0123:" * 7 + "abcd"
    silver = spark.createDataFrame([("e1", f"from {long} on"), ("e2", "from 2001:db8::7 on")], "event_id string, path string")
    addresses = spark.createDataFrame([(long,), ("2001:db8::7",)], "client_ip string")
    found = {tuple(r) for r in pii_scan(silver, addresses, max_literals=literals).collect()}
    assert found == {("path", long, 1), ("path", "2001:db8::7", 1)}
