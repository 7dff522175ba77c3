"""Writing jobs: silver ingestion, gold append/refresh/rebuild, full runs and the batch replay."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_frame, rows
from weblake.jobs import bronze, pipelines
from weblake.jobs import reference_sql as ref
from weblake.jobs.common import load
from weblake.operators.quality import batch_stamps
from weblake.plans.pipeline import ingest_lines, lake_paths, run_pipeline
from weblake.schema import DAILY_COLUMNS
from weblake.sources.layers import gold_paths, read_layer

CASES = [
    ("bronze_to_silver", pipelines.bronze_to_silver, ref.SILVER_ROWS_SQL),
    ("register_silver_table", pipelines.register_silver_table, ref.REGISTER_SILVER_TABLE_SQL),
    ("rebuild_gold", pipelines.rebuild_gold, ref.REBUILD_GOLD_SQL),
    ("bronze_to_gold_run", pipelines.bronze_to_gold_run, ref.BRONZE_TO_GOLD_RUN_SQL),
    ("silver_to_gold_append", pipelines.silver_to_gold_append, ref.SILVER_TO_GOLD_APPEND_SQL),
    ("high_water_mark", pipelines.high_water_mark, ref.HIGH_WATER_MARK_SQL),
    ("latest_batch_to_silver", pipelines.latest_batch_to_silver, ref.LATEST_BATCH_TO_SILVER_SQL),
    ("layer_counts", pipelines.layer_counts, ref.LAYER_COUNTS_SQL),
    ("gold_consistency_check", pipelines.gold_consistency_check, ref.GOLD_CONSISTENCY_CHECK_SQL),
]

NO_STAMP = [c for c in DAILY_COLUMNS if c != "processing_timestamp"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_writing_job_matches_reference(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _daily_without_stamp(df):
    return rows(df.select(*NO_STAMP).toPandas(), NO_STAMP)


def test_refresh_gold_equals_daily_metrics_but_for_the_stamp(spark, sf001):
    got = pipelines.refresh_gold(spark, sf001)
    want = duckdb_frame(ref.DAILY_METRICS_SQL, sf001)
    assert _daily_without_stamp(got) == rows(want, NO_STAMP)
    stamps = {r[0] for r in load(spark, sf001, "storage_objects").select("last_modified").collect()}
    assert {r[0] for r in got.select("processing_timestamp").collect()} <= stamps


def _batches(spark, root):
    lines = pipelines.stamped_lines(spark, root)
    files = [r[0] for r in lines.select("source_file", "stamp").distinct().orderBy("stamp", "source_file").collect()]
    return lines, files


def test_rerun_without_new_files_changes_nothing(spark, sf0001, scratch):
    at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    lines = load(spark, sf0001, "request_logs")
    first = run_pipeline(spark, lines, scratch, at, table="silver_rerun_test")
    assert first.files > 0 and first.kept_rows > 0
    assert first.input_lines == lines.count()
    silver_path, gold_root = lake_paths(scratch)
    before = _daily_without_stamp(read_layer(spark, gold_paths(gold_root)[0]))
    silver_rows = read_layer(spark, silver_path).count()
    second = run_pipeline(spark, lines, scratch, at, table="silver_rerun_test")
    assert second.files == 0 and second.input_lines == 0
    assert read_layer(spark, silver_path).count() == silver_rows
    assert _daily_without_stamp(read_layer(spark, gold_paths(gold_root)[0])) == before


def test_batch_replay_matches_a_brute_force_replay(spark, sf001):
    got = pipelines.batch_replay_gold(spark, sf001).toPandas()
    stamps = duckdb_frame(
        "SELECT DISTINCT l.source_file, o.last_modified FROM request_logs l "
        "LEFT JOIN storage_objects o ON o.key = l.source_file ORDER BY 2 NULLS FIRST, 1",
        sf001,
    )
    order = list(stamps["source_file"])
    expected = []
    for i, f in enumerate(order):
        seen = ", ".join("'" + x.replace("'", "''") + "'" for x in order[: i + 1])
        source = f"(SELECT * FROM request_logs WHERE source_file IN ({seen}))"
        daily = duckdb_frame(
            f"WITH d AS ({ref.daily_metrics_sql(ref.silver_sql(source))}), "
            f"t AS (SELECT DISTINCT event_date FROM ({ref.silver_sql(source.replace(seen, chr(39) + f.replace(chr(39), chr(39) * 2) + chr(39)), 'source_file, event_id')})) "
            "SELECT d.event_date, d.total_requests, d.unique_users FROM d JOIN t ON d.event_date IS NOT DISTINCT FROM t.event_date",
            sf001,
        )
        for rec in daily.itertuples(index=False):
            expected.append((f, rec.event_date, rec.total_requests, rec.unique_users))
    want = pd.DataFrame(expected, columns=["source_file", "event_date", "total_requests", "unique_users"])
    cols = list(want.columns)
    assert rows(got, cols) == rows(want, cols)


def test_batch_replay_ends_at_daily_metrics(spark, sf001):
    got = pipelines.batch_replay_gold(spark, sf001)
    last = got.groupBy("event_date").agg(
        F.max_by(F.struct("total_requests", "unique_users"), "source_file").alias("x")
    )
    assert last.count() > 0
    daily = duckdb_frame(ref.DAILY_METRICS_SQL, sf001)
    want = {(r.event_date, r.total_requests) for r in daily.itertuples(index=False)}
    final = pipelines.batch_replay_gold(spark, sf001).toPandas()
    ranks = {f: i for i, f in enumerate(
        duckdb_frame(
            "SELECT DISTINCT l.source_file, o.last_modified FROM request_logs l LEFT JOIN storage_objects o "
            "ON o.key = l.source_file ORDER BY 2 NULLS FIRST, 1",
            sf001,
        )["source_file"]
    )}
    final["r"] = final["source_file"].map(ranks)
    latest = final.sort_values("r").groupby(final["event_date"].astype(str), dropna=False).tail(1)
    got_pairs = set(rows(latest[["event_date", "total_requests"]], ["event_date", "total_requests"]))
    want_pairs = set(rows(daily[["event_date", "total_requests"]], ["event_date", "total_requests"]))
    assert got_pairs == want_pairs and len(want) == len(want_pairs)


def test_empty_input_writes_nothing(spark, sf0001, scratch):
    lines = load(spark, sf0001, "request_logs").limit(0)
    silver_path, _ = lake_paths(scratch)
    report = ingest_lines(lines, silver_path, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc))
    assert report.input_lines == 0 and report.kept_rows == 0
    assert not os.path.exists(silver_path)


# Made-up request lines for the cases below.
LINE = {
    "event_id": "e1", "event_ts": "2025-03-01T10:00:00Z", "session_id": "s", "client_ip": "10.0.0.1", "method": "GET",
    "path": "/a", "status": "200", "bytes_sent": "10", "response_time_ms": "50", "referrer": None, "user_agent": "agent",
    "user_id": "u", "cache_status": "HIT", "cdn_edge": "x", "db_query_time_ms": "1", "request_id": "r",
    "log_level": "INFO", "log_message": "m", "server_name": "s1", "datacenter": "d", "request_headers": "{}",
    "response_headers": "{}", "trace_id": "t", "_corrupt_record": None, "source_file": "bronze/a.json",
}
AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _made_up(spark, *changes):
    rows_ = [tuple({**LINE, **change}.values()) for change in changes]
    return spark.createDataFrame(rows_, ", ".join(f"{c} string" for c in LINE))


def test_a_retry_after_gold_failed_does_not_repeat_silver(spark, scratch, monkeypatch):
    from weblake.plans import pipeline

    lines = _made_up(spark, {}, {"event_id": "e2"})
    with monkeypatch.context() as m:
        m.setattr(pipeline, "refresh_gold", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_pipeline(spark, lines, scratch, AT, table="silver_retry_test")
    run_pipeline(spark, lines, scratch, AT, table="silver_retry_test")
    more = _made_up(spark, {"event_id": "e3", "source_file": "bronze/b.json"})
    run_pipeline(spark, lines.union(more), scratch, AT, table="silver_retry_test")
    assert spark.table("silver_retry_test").count() == 3
    reports = spark.read.parquet(os.path.join(scratch, "_reports")).orderBy("batch_id").drop("batch_id")
    assert [tuple(r) for r in reports.collect()] == [(2, 2, 0), (1, 1, 0)]


@pytest.mark.parametrize("kind", ["no lines", "rejected lines only"])
def test_writing_jobs_accept_input_without_valid_lines(spark, scratch, sf0001, kind):
    lines = _made_up(spark, {"status": "none"})
    (lines if kind == "rejected lines only" else lines.limit(0)).write.parquet(os.path.join(scratch, "request_logs.parquet"))
    load(spark, sf0001, "storage_objects").write.parquet(os.path.join(scratch, "storage_objects.parquet"))
    for job in (
        pipelines.bronze_to_silver, pipelines.register_silver_table, pipelines.silver_to_gold_append, pipelines.refresh_gold,
        pipelines.rebuild_gold, pipelines.bronze_to_gold_run, pipelines.latest_batch_to_silver,
    ):
        assert job(spark, scratch).isEmpty(), job.__name__
    assert pipelines.high_water_mark(spark, scratch).collect()[0][0] is None
    assert [r["total_rows"] for r in pipelines.layer_counts(spark, scratch).collect()] == [0, 0, 0]
    assert pipelines.gold_consistency_check(spark, scratch).collect()[0]["consistent"]
    assert bronze.quarantine_rejects(spark, scratch).count() == (kind == "rejected lines only")


def test_quarantine_without_rejects_is_empty(spark, scratch):
    _made_up(spark, {}).write.parquet(os.path.join(scratch, "request_logs.parquet"))
    assert bronze.quarantine_rejects(spark, scratch).isEmpty()
