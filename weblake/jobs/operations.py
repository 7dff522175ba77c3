"""Jobs over the lake's operational tables: listing, notifications, runs, logs, metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weblake.functions.time import utc_date
from weblake.jobs.common import fresh_folder, load
from weblake.operators import alarms, operations
from weblake.schema import RETENTION_CAP_DAYS
from weblake.sources.layers import append_new, read_layer

# Reference time of the monitoring views (the end of the lake's month).
DEFAULT_AS_OF = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Default log group and message pattern of the trigger's invocations.
DEFAULT_LOG_GROUP = "/fn/weblog-trigger"
DEFAULT_PATTERN = "START"


def metric_rollup_5min(spark: SparkSession, root: str) -> DataFrame:
    """Metric points rolled up into five-minute periods."""
    return alarms.metric_rollup(load(spark, root, "metric_points"))


def low_volume_alarm(spark: SparkSession, root: str, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Low-volume alarm periods per job."""
    return alarms.low_volume_alarm(load(spark, root, "metric_points"), thresholds)


def duration_alarm(spark: SparkSession, root: str, threshold: float = alarms.SLOW_RUN_MS) -> DataFrame:
    """Slow-run alarm periods of the workflow."""
    return alarms.duration_alarm(load(spark, root, "metric_points"), threshold)


def failure_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Failure alarm periods of the workflow."""
    return alarms.failure_alarm(load(spark, root, "metric_points"))


def success_rate_alarm(spark: SparkSession, root: str, threshold: float = alarms.MIN_SUCCESS_RATE) -> DataFrame:
    """Success-rate alarm periods of the workflow."""
    return alarms.success_rate_alarm(load(spark, root, "metric_points"), threshold)


def evaluate_alarm_rules(spark: SparkSession, root: str) -> DataFrame:
    """Firing periods of every alarm definition in the rules table."""
    return alarms.evaluate_alarm_rules(load(spark, root, "metric_points"), load(spark, root, "alarm_rules"))


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per group, hour and severity."""
    return operations.log_level_counts(load(spark, root, "log_lines"))


def recent_invocations(
    spark: SparkSession,
    root: str,
    log_group: str = DEFAULT_LOG_GROUP,
    pattern: str = DEFAULT_PATTERN,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Matching log lines in the five minutes before ``as_of``."""
    return operations.recent_invocations(load(spark, root, "log_lines"), log_group, pattern, as_of)


def storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Storage per top-level folder."""
    return operations.storage_summary(load(spark, root, "storage_objects"))


def recent_uploads(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Newest files per top-level folder."""
    return operations.recent_uploads(load(spark, root, "storage_objects"), k)


def retention_report(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, cap: int = RETENTION_CAP_DAYS
) -> DataFrame:
    """Due storage tier per folder under the lifecycle rules."""
    return operations.retention_report(
        load(spark, root, "storage_objects"), load(spark, root, "retention_rules"), as_of, cap
    )


def latest_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Each job's latest run."""
    return operations.latest_job_status(load(spark, root, "job_runs"))


def job_run_daily(spark: SparkSession, root: str) -> DataFrame:
    """Job reliability per day."""
    return operations.job_run_daily(load(spark, root, "job_runs"))


def failed_run_errors(spark: SparkSession, root: str) -> DataFrame:
    """Most common failure causes per job."""
    return operations.failed_run_errors(load(spark, root, "job_runs"))


def run_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Runs' records read against the counts in their log lines."""
    return operations.run_log_reconciliation(load(spark, root, "job_runs"), load(spark, root, "log_lines"))


def parse_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Records of every object-created notification."""
    return operations.parse_notifications(load(spark, root, "file_events"))


def file_arrival_trigger(spark: SparkSession, root: str) -> DataFrame:
    """New bronze batch files that start a run, one per key."""
    return operations.file_arrival_trigger(operations.parse_notifications(load(spark, root, "file_events")))


def rejected_notifications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Faulty notifications, stored once each under ``out`` (default: a new folder) and read back."""
    out = out or fresh_folder(spark, "rejected-notifications")
    rejected = operations.rejected_notifications(load(spark, root, "file_events"))
    append_new(rejected, out, "message_id", utc_date("received_at"))
    return read_layer(spark, out, rejected.schema)


def bronze_to_gold_time(spark: SparkSession, root: str) -> DataFrame:
    """Time from arrival to silver and gold of every bronze batch file."""
    return operations.bronze_to_gold_time(load(spark, root, "storage_objects"), load(spark, root, "job_runs"))


def unnotified_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing and notifications reconciled."""
    notes = operations.parse_notifications(load(spark, root, "file_events"))
    return operations.unnotified_objects(load(spark, root, "storage_objects"), notes)


def lake_status_report(spark: SparkSession, root: str) -> DataFrame:
    """One status line per lake layer."""
    return operations.lake_status_report(load(spark, root, "storage_objects"), load(spark, root, "job_runs"))


def batch_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Bronze batch files and the times in their names."""
    return operations.batch_file_names(load(spark, root, "storage_objects"))


def newest_batch_file(spark: SparkSession, root: str) -> DataFrame:
    """The newest bronze batch file by name time."""
    return operations.newest_batch_file(operations.batch_file_names(load(spark, root, "storage_objects")))
