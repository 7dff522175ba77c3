"""Line-level and operational jobs agree with their reference SQL on the sf0.01 lake."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from weblake.jobs import bronze, operations
from weblake.jobs import reference_sql as ref

CASES = [
    ("coerce_types", bronze.coerce_types, ref.COERCE_TYPES_SQL),
    ("conform_schema", bronze.conform_schema, ref.CONFORM_SCHEMA_SQL),
    ("enrich_requests", bronze.enrich_requests, ref.ENRICH_REQUESTS_SQL),
    ("quarantine_rejects", bronze.quarantine_rejects, ref.QUARANTINE_REJECTS_SQL),
    ("input_has_rows", bronze.input_has_rows, ref.INPUT_HAS_ROWS_SQL),
    ("null_profile", bronze.null_profile, ref.NULL_PROFILE_SQL),
    ("recent_invocations", operations.recent_invocations, ref.RECENT_INVOCATIONS_SQL),
    ("validate_requests", bronze.validate_requests, ref.VALIDATE_REQUESTS_SQL),
    ("reject_reasons", bronze.reject_reasons, ref.REJECT_REASONS_SQL),
    ("validation_summary", bronze.validation_summary, ref.VALIDATION_SUMMARY_SQL),
    ("duplicate_events", bronze.duplicate_events, ref.DUPLICATE_EVENTS_SQL),
    ("late_arrivals", bronze.late_arrivals, ref.LATE_ARRIVALS_SQL),
    ("batch_file_inventory", bronze.batch_file_inventory, ref.BATCH_FILE_INVENTORY_SQL),
    ("metric_rollup_5min", operations.metric_rollup_5min, ref.METRIC_ROLLUP_5MIN_SQL),
    ("low_volume_alarm", operations.low_volume_alarm, ref.LOW_VOLUME_ALARM_SQL),
    ("duration_alarm", operations.duration_alarm, ref.DURATION_ALARM_SQL),
    ("failure_alarm", operations.failure_alarm, ref.FAILURE_ALARM_SQL),
    ("success_rate_alarm", operations.success_rate_alarm, ref.SUCCESS_RATE_ALARM_SQL),
    ("evaluate_alarm_rules", operations.evaluate_alarm_rules, ref.EVALUATE_ALARM_RULES_SQL),
    ("log_level_counts", operations.log_level_counts, ref.LOG_LEVEL_COUNTS_SQL),
    ("storage_summary", operations.storage_summary, ref.STORAGE_SUMMARY_SQL),
    ("recent_uploads", operations.recent_uploads, ref.RECENT_UPLOADS_SQL),
    ("latest_job_status", operations.latest_job_status, ref.LATEST_JOB_STATUS_SQL),
    ("job_run_daily", operations.job_run_daily, ref.JOB_RUN_DAILY_SQL),
    ("failed_run_errors", operations.failed_run_errors, ref.FAILED_RUN_ERRORS_SQL),
    ("run_log_reconciliation", operations.run_log_reconciliation, ref.RUN_LOG_RECONCILIATION_SQL),
    ("batch_file_names", operations.batch_file_names, ref.BATCH_FILE_NAMES_SQL),
    ("newest_batch_file", operations.newest_batch_file, ref.NEWEST_BATCH_FILE_SQL),
    ("lake_status_report", operations.lake_status_report, ref.LAKE_STATUS_REPORT_SQL),
    ("retention_report", operations.retention_report, ref.RETENTION_REPORT_SQL),
    ("parse_notifications", operations.parse_notifications, ref.PARSE_NOTIFICATIONS_SQL),
    ("file_arrival_trigger", operations.file_arrival_trigger, ref.FILE_ARRIVAL_TRIGGER_SQL),
    ("unnotified_objects", operations.unnotified_objects, ref.UNNOTIFIED_OBJECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_dir, folder, name, job, sql):
    import os

    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_report_join_path_matches_reference(spark, data_dir, folder):
    import os

    from weblake.jobs.operations import DEFAULT_AS_OF
    from weblake.operators import operations as ops

    root = os.path.join(data_dir, folder)
    objects = spark.read.parquet(os.path.join(root, "storage_objects.parquet"))
    rules = spark.read.parquet(os.path.join(root, "retention_rules.parquet"))
    joined = ops.retention_report(objects, rules, DEFAULT_AS_OF, max_inline_rules=0)
    assert_same(joined, ref.RETENTION_REPORT_SQL, root)


def test_retention_report_paths_agree_with_brute_force(spark):
    import datetime as dt

    from weblake.operators import operations as ops

    as_of = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    # Made-up listing: nested prefixes, a prefix longer than some keys,
    # a folder marker, an age exactly at a threshold and one beyond the cap.
    listing = [
        ("bronze/a.json", 10, 40), ("bronze/2025/b.json", 20, 100), ("bronze/2025/c.json", 30, 500),
        ("bronze/", 0, 900), ("temp/x", 5, 7), ("temp/y", 6, 6), ("gold/g.parquet", 7, 365),
        ("gold/h.parquet", 8, 364), ("b", 9, 1000), ("other/z", 11, 3000),
    ]
    rules = [
        ("bronze/", "transition", 30, "STANDARD_IA"),
        ("bronze/2025/", "transition", 90, "GLACIER"),
        ("bronze/2025/", "transition", 90, "DEEP_ARCHIVE"),
        ("gold/", "transition", 400, "GLACIER"),
        ("temp/", "expire", 7, None),
        ("other/", "transition", 10, None),
        ("bronze/2025/c.json.extra", "expire", 1, None),
        ("gold/", "transition", None, "GLACIER"),
        (None, "expire", 1, None),
    ]
    rows = [
        (key, size, as_of - dt.timedelta(days=age)) for key, size, age in listing
    ]
    objects = spark.createDataFrame(rows, "key string, size bigint, last_modified timestamp")
    rules_df = spark.createDataFrame(rules, "prefix string, action string, days int, storage_class string")

    def tier(key, age):
        applying = [r for r in rules if r[0] is not None and r[2] is not None and key.startswith(r[0])]
        if any(r[1] == "expire" and age >= r[2] for r in applying):
            return "EXPIRE"
        moves = [r for r in applying if r[1] != "expire" and age >= min(r[2], 365)]
        if not moves:
            return "STANDARD"
        return max(moves, key=lambda r: (r[2], r[3] or ""))[3]

    want = {}
    for key, size, age in listing:
        if key.endswith("/"):
            continue
        k = (key.split("/")[0], tier(key, age))
        n, b = want.get(k, (0, 0))
        want[k] = (n + 1, b + size)
    for bound in (0, 100):
        got = ops.retention_report(objects, rules_df, as_of, max_inline_rules=bound).collect()
        assert {(r["layer"], r["due_tier"]): (r["objects"], r["total_bytes"]) for r in got} == want, bound


def test_alarm_rules_shuffle_join_matches_reference(spark, data_dir):
    import os

    from weblake.operators import alarms

    root = os.path.join(data_dir, "sf0.01")
    points = spark.read.parquet(os.path.join(root, "metric_points.parquet"))
    rules = spark.read.parquet(os.path.join(root, "alarm_rules.parquet"))
    assert_same(alarms.evaluate_alarm_rules(points, rules, max_broadcast=0), ref.EVALUATE_ALARM_RULES_SQL, root)


def test_repeated_events_are_compared_without_sorting_whole_lines(spark):
    from tests.test_pipelines import _made_up
    from weblake.operators.quality import duplicate_events

    lines = _made_up(  # request lines made up for the test
        spark,
        {"event_id": "same"}, {"event_id": "same"},
        {"event_id": "agent"}, {"event_id": "agent", "client_ip": "10.0.0.9"},
        {"event_id": "invalid"}, {"event_id": "invalid", "status": "9999"},
        {"event_id": None}, {"event_id": None, "path": "/other"},
        {"event_id": "once"},
    )
    found = duplicate_events(lines)
    assert {(r.event_id, r.valid_lines, r.conflicting) for r in found.collect()} == {
        ("same", 2, False), ("agent", 2, True), ("invalid", 1, False), (None, 2, True),
    }
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
