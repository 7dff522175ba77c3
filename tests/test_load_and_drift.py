"""Simultaneous requests, accounts that change country, the batches behind a day, and batches of odd quality."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_pipelines import _made_up
from weblake.jobs import bronze, reports
from weblake.jobs import reference_sql as ref
from weblake.operators.drift import batch_quality, batch_quality_drift
from weblake.operators.geography import account_country_hops
from weblake.operators.load import peak_load_daily

CASES = [
    (reports.peak_load_daily, ref.PEAK_LOAD_DAILY_SQL),
    (reports.account_country_hops, ref.ACCOUNT_COUNTRY_HOPS_SQL),
    (bronze.day_source_batches, ref.DAY_SOURCE_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_their_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_peaks_count_requests_from_the_day_before_and_those_without_length(spark):
    times = [("23:59:59", 5, 3000), ("23:59:59", 5, 0), ("00:00:01", 6, 500), ("00:00:02", 6, 10), ("09:00:00", 6, 0), ("09:00:00", 6, 0)]
    rows = [(None, "s", dt.date(2025, 3, day), f"2025-03-0{day}T{time}Z", ms) for time, day, ms in times]
    silver = spark.createDataFrame(rows, "datacenter string, server_name string, event_date date, event_ts string, response_time_ms int")
    found = peak_load_daily(silver).withColumn("peak_at", F.date_format("peak_at", "dd HH:mm:ss")).orderBy("event_date").collect()
    assert [tuple(x)[3:] for x in found] == [(2, 2, "05 23:59:59"), (4, 2, "06 00:00:01")]


def test_hops_count_up_to_the_limit_and_within_a_moment(spark):
    minute = 60_000_000
    seen = [("a", 0, 1), ("a", 60, 2), ("a", 121, 1), ("b", 5, 1), ("b", 5, 2), ("c", 1, 1), ("c", 2, 1), ("c", 3, 9), (None, 1, 1), (None, 2, 2)]
    requests = spark.createDataFrame([(u, m * minute, a) for u, m, a in seen], "user_id string, at bigint, address bigint")
    ranges = spark.createDataFrame([("x", 1, 1, "AT", ""), ("y", 2, 2, "BE", "")], "range_id string, first_address bigint, last_address bigint, country string, region string")
    found = account_country_hops(requests, ranges).select("user_id", F.unix_seconds("at") / 60, "previous_country", "country").collect()
    assert sorted(tuple(x) for x in found) == [("a", 60, "AT", "BE"), ("b", 5, "AT", "BE")]


def test_only_batches_of_odd_quality_are_flagged(spark):
    # Made-up batches of 200 lines: about 5 % are rejected, but 40 % in the ninth; the tenth repeats each event.
    lines, stamps = [], []
    for batch in range(12):
        file = f"bronze/{batch:02}.json"
        stamps.append((file, dt.datetime(2025, 3, 1 + batch, tzinfo=dt.timezone.utc)))
        rejected = 80 if batch == 8 else 8 + batch % 4
        for i in range(200):
            event = f"{batch}-{i // 2 if batch == 9 else i}"
            lines.append({"event_id": event, "source_file": file, "status": "none" if i < rejected else "200"})
    stamps = spark.createDataFrame(stamps, "source_file string, stamp timestamp")
    found = batch_quality_drift(batch_quality(_made_up(spark, *lines)), stamps)
    flagged = found.filter("flagged").select("source_file", "measure").collect()
    assert found.count() == 36
    assert sorted(tuple(x) for x in flagged) == [("bronze/08.json", "rejected_share"), ("bronze/09.json", "duplicate_share")]
