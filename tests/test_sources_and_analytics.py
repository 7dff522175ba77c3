"""Bronze file reading, layer helpers, and the anomaly and forecast analytics.

File contents and traffic series below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from weblake.operators import analytics
from weblake.operators.operations import batch_time
from weblake.plans.pipeline import ingest_lines
from weblake.sources.layers import read_evolved, write_silver


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _lake(scratch):
    bronze = os.path.join(scratch, "bronze")
    _write(os.path.join(bronze, "logs_20240301_100000.json"), '{"event_id": "a", "status": 200, "client_ip": "192.0.2.9"}\nnot json at all\n')
    _write(os.path.join(bronze, "logs_20240301_110000.json"), '{"event_id": "b", "trace_id": "t1"}\n')
    _write(os.path.join(bronze, "other.json"), '{"event_id": "c"}\n')
    _write(os.path.join(bronze, "sub", "logs_20240302_000000.json"), '{"event_id": "d"}\n')
    _write(os.path.join(bronze, "Übersicht März.json"), '{"event_id": "e", "path": "/ä"}\n')
    return bronze


def test_batch_time_parsing(spark):
    df = spark.createDataFrame(
        [("bronze/logs_20250307_140012.json",), ("bronze/logs_20251301_000000.json",), ("bronze/logs_20250301_240000.json",)],
        "key string",
    )
    got = [r[0] for r in df.select(batch_time("key")).collect()]
    assert got[0] == dt.datetime(2025, 3, 7, 14, 0, 12) and got[1] is None and got[2] is None


def test_evolved_schema_reads_new_column_as_null(spark, scratch):
    path = os.path.join(scratch, "silver")
    a = spark.createDataFrame([("x", 2024, 3, 1)], "event_id string, year int, month int, day int")
    b = spark.createDataFrame([("y", "t", 2024, 3, 2)], "event_id string, trace_id string, year int, month int, day int")
    write_silver(a, path)
    write_silver(b, path)
    got = {r.event_id: r.trace_id for r in read_evolved(spark, path).collect()}
    assert got == {"x": None, "y": "t"}


def _hourly_silver(spark, counts):
    """Silver-like rows: ``counts[h]`` requests in hour ``h`` from 2025-03-01T00:00Z, no errors."""
    start = dt.datetime(2025, 3, 1)
    rows = []
    for h, n in enumerate(counts):
        ts = (start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%S")
        rows += [(ts, 0, 0, 100)] * n
    return spark.createDataFrame(rows, "event_ts string, is_client_error int, is_server_error int, response_time_ms int")


def test_anomalies_match_brute_force(spark):
    days = 10
    counts = [10 + (h % 24) for h in range(24 * days)]
    counts = [c + (1 if (h // 24) % 2 else 0) for h, c in enumerate(counts)]
    counts[24 * 8 + 5] = 200
    got = analytics.traffic_anomalies(_hourly_silver(spark, counts)).toPandas()
    series = pd.Series(counts)
    flagged = set()
    for h in range(len(counts)):
        past = [series[h - 24 * k] for k in range(1, 8) if h - 24 * k >= 0]
        if len(past) >= 3:
            s = pd.Series(past)
            if s.std() > 0 and abs(series[h] - s.mean()) / s.std() > 3:
                flagged.add(h)
    start = pd.Timestamp("2025-03-01")
    got_flagged = {int((r.hour - start) / pd.Timedelta(hours=1)) for r in got.itertuples() if r.requests_anomaly}
    assert got_flagged == flagged and (24 * 8 + 5) in flagged


def test_forecast_beats_a_flat_day_on_held_out_days(spark):
    days = 16
    profile = [5 + 20 * (8 <= (h % 24) <= 20) for h in range(24)]
    counts = [profile[h % 24] + (h // 24) for h in range(24 * days)]
    train = counts[: 24 * 13 + 1]
    fc = analytics.request_volume_forecast(_hourly_silver(spark, train), horizon_days=2).toPandas()
    start = pd.Timestamp("2025-03-01")
    fc["h"] = ((fc["forecast_hour"] - start) / pd.Timedelta(hours=1)).astype(int)
    actual = {h: counts[h] for h in range(len(counts))}
    err = sum(abs(r.forecast_requests - actual[r.h]) for r in fc.itertuples())
    flat = sum(abs(sum(actual[r.h - r.h % 24 + k] for k in range(24)) / 24 - actual[r.h]) for r in fc.itertuples())
    assert len(fc) == 48 and err < 0.5 * flat


def test_forecast_reads_each_silver_row_once(spark):
    rows = [(f"2025-03-{day:02d}T{hour:02d}:10:00", 0, 0, 100) for day in range(1, 6) for hour in (0, 3, 9)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    silver = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(counted),
        "event_ts string, is_client_error int, is_server_error int, response_time_ms int", verifySchema=False,
    )
    forecast = analytics.request_volume_forecast(silver, horizon_days=1).collect()
    assert len(forecast) == 24 and read.value == len(rows)
