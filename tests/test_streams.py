"""How streams keep their checkpoints, and what a micro-batch writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from weblake.plans import pipeline
from weblake.schema import BRONZE_SCHEMA
from weblake.sources.layers import read_layer
from weblake.streaming import sinks


@pytest.fixture()
def settings(spark):
    """Forget the stream settings of other tests, and bring them back afterwards."""
    names = (sinks.CHECKPOINT_FILES_SETTING, sinks.STATE_CHANGELOG_SETTING)
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.unset(name)
    yield spark.conf
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_a_session_may_choose_how_checkpoints_are_written(spark, settings):
    settings.set(sinks.CHECKPOINT_FILES_SETTING, "some.other.Manager")
    sinks.write_local_checkpoints_directly(spark, "/tmp/checkpoint")
    assert settings.get(sinks.CHECKPOINT_FILES_SETTING) == "some.other.Manager"


def test_only_a_repeated_run_searches_silver_for_dates_it_left(spark, scratch, monkeypatch):
    silver = os.path.join(scratch, "silver")
    fields = {name: None for name in BRONZE_SCHEMA.names}
    line = {"event_id": "a", "status": "200", "response_time_ms": "10", "bytes_sent": "1", "method": "GET", "path": "/", "client_ip": "192.0.2.1"}

    def lines(day):  # a request made up for this test
        row = {**fields, **line, "event_ts": f"2025-03-{day:02}T10:00:00Z"}
        return spark.createDataFrame([tuple(row.values())], BRONZE_SCHEMA)

    at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    with monkeypatch.context() as first:
        first.setattr(pipeline, "clear_stale_dates", lambda *_: pytest.fail("a new run has left nothing"))
        for run in (0, 1):
            pipeline.ingest_lines(lines(1), silver, at, run=run)
    report = pipeline.ingest_lines(lines(2), silver, at, run=1)
    assert sorted(report.dates) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert sorted((r.batch_id, r.day) for r in read_layer(spark, silver).collect()) == [(0, 1), (1, 2)]
