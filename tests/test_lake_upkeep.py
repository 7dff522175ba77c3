"""Batch runs with reports, rejected notifications, compaction, retries, and reports on time and place."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_pipelines import AT
from weblake.jobs import operations, pipelines, reports
from weblake.jobs import reference_sql as ref
from weblake.operators.operations import rejected_notifications
from weblake.plans.silver import bronze_to_silver
from weblake.sources.layers import write_partitioned

CASES = [
    (pipelines.batch_run_report, ref.BATCH_RUN_REPORT_SQL),
    (pipelines.backfill_skipped_batches, ref.BACKFILL_SKIPPED_BATCHES_SQL),
    (reports.checkout_funnel_daily, ref.CHECKOUT_FUNNEL_DAILY_SQL),
    (operations.bronze_to_gold_time, ref.BRONZE_TO_GOLD_TIME_SQL),
    (reports.country_traffic_daily, ref.COUNTRY_TRAFFIC_DAILY_SQL),
    (reports.user_retention_weekly, ref.USER_RETENTION_WEEKLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_their_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


# Payloads made up for the test, each with the reason it is rejected for.
RECORD = '{"s3": {"bucket": {"name": "b"}, "object": {"key": "bronze/a.json"}}}'
PAYLOADS = {
    "": "not_json", " ": "not_json", "{": "not_json", "{}}": "not_json", "{} {}": "not_json", "1]": "not_json", "1,2": "not_json",
    "{'Records': []}": "not_json", '{"Records": [NaN]}': "not_json", '{"a": 01}': "not_json", '{"Records": [' + RECORD: "not_json",
    "{}": "missing_records", "[]": "missing_records", "null": "missing_records", '{"records": [1]}': "missing_records",
    json.dumps('{"Records": []}'): "missing_records",
    '{"Records": null}': "bad_record", '{"Records": []}': "bad_record", '{"Records": {}}': "bad_record", '{"Records": [5]}': "bad_record",
    '{"Records": [{"s3": {"bucket": {"name": 7}, "object": {"key": "k"}}}]}': "bad_record",
    f'{{"Records": [{RECORD}, {{}}]}}': "bad_record", f'{{"Records": [{RECORD}, null]}}': "bad_record",
    f' {{"Records": [{RECORD}]}}\n': None, f'{{"a": 1, "a": 2, "Records": [{RECORD}, {RECORD}]}}': None,
}


def test_notifications_are_rejected_for_the_first_reason(spark):
    events = spark.createDataFrame([(str(i), AT, x) for i, x in enumerate(PAYLOADS)], "message_id string, received_at timestamp, payload string")
    found = {x["payload"]: x["reason"] for x in rejected_notifications(events).collect()}
    assert {x: found.get(x) for x in PAYLOADS} == PAYLOADS


def test_rejections_are_stored_once(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.1"), os.path.join(scratch, "rejected")
    first = operations.rejected_notifications(spark, root, out).collect()
    assert first and len({x["message_id"] for x in first}) == len(first)
    assert sorted(operations.rejected_notifications(spark, root, out).collect()) == sorted(first)


def _silver_of_many_batches(spark, sf0001, path):
    silver = reports.silver_rows(spark, sf0001)
    for part in range(3):
        write_partitioned(silver.filter(F.pmod(F.xxhash64("request_id"), F.lit(3)) == part), path)
    write_partitioned(silver.limit(50), path)  # copies from another batch stay
