"""Line-level jobs over the raw request lines of the lake.

They explain what happens to each bronze line on its way to silver: how its
numbers parse, which rules it passes, why it was rejected, and how the
batches compare with the object listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from weblake.jobs.common import DEFAULT_AT, fresh_folder, load
from weblake.jobs.reports import silver_rows
from weblake.operators import clean, drift, enrich, quality
from weblake.schema import BRONZE_FIELDS, CORRUPT_COLUMN, RULE_NAMES, SOURCE_COLUMN
from weblake.sources.layers import read_layer


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "request_logs")


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Numeric text fields of every line parsed into integers (NULL when unreadable)."""
    typed = clean.coerce_types(_lines(spark, root))
    return typed.select("event_id", "source_file", "status", "bytes_sent", "response_time_ms", "db_query_time_ms")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Lines brought to the input contract; refuses input without ``client_ip``."""
    conformed = clean.conform_schema(_lines(spark, root))
    known = [*BRONZE_FIELDS, CORRUPT_COLUMN, SOURCE_COLUMN]
    ordered = [c for c in known if c in conformed.columns]
    extras = [c for c in conformed.columns if c not in known]
    return conformed.select(*ordered, *extras)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every line with the outcome of each validity rule and overall validity."""
    checked = clean.validate_requests(_lines(spark, root))
    flags = [f"{name}_ok" for name in RULE_NAMES]
    return checked.select("event_id", "source_file", *flags, "is_valid")


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """Silver flags, dates, session key and referrer default for each valid line (repeats kept)."""
    valid = clean.valid_lines(clean.coerce_types(_lines(spark, root)), typed=True)
    enriched = enrich.enrich(valid)
    return enriched.select(
        "event_id", "source_file", "is_success", "is_redirect", "is_client_error", "is_server_error",
        "is_slow", "is_fast", "is_large_response", "is_small_response",
        "event_date", "year", "month", "day", "session_date", "session_hour", "user_session", "referrer",
    )


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failed lines per batch file and rule."""
    return quality.reject_reasons(_lines(spark, root))


def quarantine_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected lines with their failed rules, written by batch file and read back.

    The quarantine keeps neither client addresses nor the raw text of
    malformed lines.
    """
    out = out or fresh_folder(spark, "quarantine")
    rejects = clean.quarantine_rejects(_lines(spark, root))
    write_quarantine(rejects, out)
    back = read_layer(spark, out, rejects.schema)
    return back.select(
        "source_file", "event_id", "event_ts", "method", "path", "status", "response_time_ms",
        "bytes_sent", "failed_rules", "is_malformed",
    )


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected lines under ``path``, one folder per batch file."""
    (
        rejects.hint("rebalance", "source_file")
        .write.mode("append")
        .partitionBy("source_file")
        .parquet(path)
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines in, valid, kept and rejected per batch file."""
    return quality.validation_summary(_lines(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids occurring on several lines, with copies, files and conflicts."""
    return quality.duplicate_events(_lines(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines that arrived on a later UTC day than their event."""
    return quality.late_arrivals(_lines(spark, root), load(spark, root, "storage_objects"))


def null_profile(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """NULL counts and types of every silver column; fails on empty silver."""
    return quality.null_profile(spark, silver_rows(spark, root, at))


def input_has_rows(spark: SparkSession, root: str, prefix: str = "bronze/") -> DataFrame:
    """Whether any line comes from a file under ``prefix``."""
    return quality.has_rows(_lines(spark, root), prefix)


def batch_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each listed bronze file with its listed size and line counts."""
    return quality.batch_file_inventory(load(spark, root, "storage_objects"), _lines(spark, root))


def day_source_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch files behind each day, with the new events that each one brought."""
    return quality.day_source_batches(_lines(spark, root), load(spark, root, "storage_objects"))


def batch_quality_drift(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose rejects, missing values or repeats depart from the batches before them."""
    stamps = quality.batch_stamps(load(spark, root, "storage_objects"))
    return drift.batch_quality_drift(drift.batch_quality(_lines(spark, root)), stamps)
