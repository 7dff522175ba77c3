"""Jobs that write the lake: silver ingestion, gold append, refresh and rebuild, full runs.

Each job treats the raw request lines of ``root`` as newly arrived bronze
batches, writes into a fresh lake folder below the session's checkpoint
folder, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.jobs.common import DEFAULT_AT, fresh_folder, load
from weblake.operators.operations import BATCH_KEY_PATTERN, batch_time
from weblake.operators.quality import batch_stamps
from weblake.plans import backfill, compaction, erasure
from weblake.plans import gold as gold_plan
from weblake.plans.pipeline import RunReport, ingest_lines, lake_paths, run_pipeline, save_report
from weblake.plans.replay import replay_daily_totals
from weblake.plans.runs import run_every_batch
from weblake.plans.silver import bronze_to_silver as bronze_to_silver_rows
from weblake.plans.silver import read_silver
from weblake.schema import DAILY_COLUMNS, PARTITION_COLUMNS, SILVER_COLUMNS
from weblake.sources.layers import register_layer


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "request_logs")


def stamped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Request lines with their batch's arrival time (``stamp``) from the object listing.

    The listing has a row for each file, so it goes to the lines; these aren't shuffled.
    """
    stamps = F.broadcast(batch_stamps(load(spark, root, "storage_objects")))
    return _lines(spark, root).join(stamps, "source_file", "left")


def _silver(spark: SparkSession, path: str) -> DataFrame:
    return read_silver(spark, path).select(*SILVER_COLUMNS)


def _daily(spark: SparkSession, gold_root: str) -> DataFrame:
    return gold_plan.read_gold(spark, gold_root)[0].select(*DAILY_COLUMNS)


def bronze_to_silver(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Silver written for all request lines (one run stamped ``at``) and registered, read back.

    The run's counts are logged and stored beside silver.
    """
    lake = fresh_folder(spark, "lake")
    silver_path, _ = lake_paths(lake)
    report = ingest_lines(_lines(spark, root), silver_path, at)
    if report.input_lines:
        save_report(spark, lake, 0, report)
    if report.kept_rows:
        register_layer(spark, _table_name(), silver_path)
    return _silver(spark, silver_path)


def write_batched_silver(spark: SparkSession, root: str, silver_path: str) -> RunReport:
    """Silver written as if every batch file had its own run, stamped with its arrival time."""
    return ingest_lines(stamped_lines(spark, root), silver_path, F.col("stamp"), batch_col="source_file")


def silver_to_gold_append(spark: SparkSession, root: str, mark: dt.datetime | None = None) -> DataFrame:
    """Daily gold rows appended for silver newer than ``mark`` (all silver when None)."""
    silver_path, gold_root = lake_paths(fresh_folder(spark, "lake"))
    write_batched_silver(spark, root, silver_path)
    out = gold_plan.silver_to_gold_append(
        spark, read_silver(spark, silver_path), gold_root, mark=mark, use_recorded=False
    )
    if out is None:
        return _daily(spark, gold_root)
    return out.select(*DAILY_COLUMNS)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The processing time up to which gold holds silver after appending every batch."""
    silver_path, gold_root = lake_paths(fresh_folder(spark, "lake"))
    write_batched_silver(spark, root, silver_path)
    gold_plan.silver_to_gold_append(spark, read_silver(spark, silver_path), gold_root)
    return gold_plan.high_water_mark(_daily(spark, gold_root))


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Daily gold kept exact by recomputing the days the batches touch."""
    silver_path, gold_root = lake_paths(fresh_folder(spark, "lake"))
    report = write_batched_silver(spark, root, silver_path)
    gold_plan.refresh_gold(spark, silver_path, gold_root, dates=report.dates)
    return _daily(spark, gold_root)


def rebuild_gold(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Both gold tables recomputed from the whole silver layer; the new daily gold."""
    silver_path, gold_root = lake_paths(fresh_folder(spark, "lake"))
    ingest_lines(_lines(spark, root), silver_path, at)
    gold_plan.rebuild_gold(spark, silver_path, gold_root)
    return _daily(spark, gold_root)


def _table_name() -> str:
    return f"silver_{uuid.uuid4().hex[:12]}"


def bronze_to_gold_run(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """One full run over empty layers: silver, catalog, gold; the resulting daily gold."""
    lake = fresh_folder(spark, "lake")
    run_pipeline(spark, _lines(spark, root), lake, at, table=_table_name())
    return _daily(spark, lake_paths(lake)[1])


def _full_run(spark: SparkSession, root: str, at: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    lake = fresh_folder(spark, "lake")
    run_pipeline(spark, _lines(spark, root), lake, at, table=_table_name())
    silver_path, gold_root = lake_paths(lake)
    return read_silver(spark, silver_path), *gold_plan.read_gold(spark, gold_root)


def layer_counts(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Row counts of silver and both gold tables after a full run."""
    silver, daily, sessions = _full_run(spark, root, at)
    return (
        silver.agg(F.lit("silver").alias("layer"), F.count(F.lit(1)).alias("total_rows"))
        .unionByName(daily.agg(F.lit("gold_daily").alias("layer"), F.count(F.lit(1)).alias("total_rows")))
        .unionByName(sessions.agg(F.lit("gold_session").alias("layer"), F.count(F.lit(1)).alias("total_rows")))
    )


def gold_consistency_check(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Silver rows, daily requests and session page views after a run, and whether they agree."""
    silver, daily, sessions = _full_run(spark, root, at)
    parts = (
        silver.select(F.lit("silver").alias("part"), F.lit(1).cast("bigint").alias("n"))
        .unionByName(daily.select(F.lit("daily").alias("part"), F.col("total_requests").alias("n")))
        .unionByName(sessions.select(F.lit("session").alias("part"), F.col("page_views").alias("n")))
    )

    def total(part: str):
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).cast("bigint")

    counts = parts.agg(
        total("silver").alias("silver_rows"),
        total("daily").alias("daily_requests"),
        total("session").alias("session_page_views"),
    )
    return counts.withColumn(
        "consistent",
        (F.col("silver_rows") == F.col("daily_requests")) & (F.col("daily_requests") == F.col("session_page_views")),
    )


def register_silver_table(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Silver written, registered under a table name and read back by that name."""
    silver_path, _ = lake_paths(fresh_folder(spark, "lake"))
    if not ingest_lines(_lines(spark, root), silver_path, at).kept_rows:
        return _silver(spark, silver_path)
    return register_layer(spark, _table_name(), silver_path).select(*SILVER_COLUMNS)


def latest_batch_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest batch by the time in its name, or every line when a name is invalid.

    Files not named like a batch directly under bronze/ are never chosen;
    with no such file there are no lines.
    """
    names = (
        lines.select("source_file").distinct()
        .filter(F.col("source_file").rlike(BATCH_KEY_PATTERN))
        .withColumn("batch_time", batch_time("source_file"))
    )
    pick = names.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.bool_or(F.col("batch_time").isNull()).alias("any_invalid"),
        F.max_by("source_file", F.struct("batch_time", "source_file")).alias("newest"),
    ).first()
    if pick["candidates"] == 0:
        return lines.limit(0)
    if pick["any_invalid"]:
        return lines
    return lines.filter(F.col("source_file") == pick["newest"])


def latest_batch_to_silver(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Silver written for the newest batch file only, read back."""
    silver_path, _ = lake_paths(fresh_folder(spark, "lake"))
    ingest_lines(latest_batch_lines(_lines(spark, root)), silver_path, at)
    return _silver(spark, silver_path)


def batch_replay_gold(spark: SparkSession, root: str) -> DataFrame:
    """Each touched day's totals in daily gold right after every batch, in arrival order."""
    return replay_daily_totals(_lines(spark, root), batch_stamps(load(spark, root, "storage_objects")))


def batch_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Every batch run through silver and gold in order of arrival, and the stored report of each run."""
    return run_every_batch(_lines(spark, root), batch_stamps(load(spark, root, "storage_objects")), fresh_folder(spark, "lake"))


def compact_silver(spark: SparkSession, root: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Silver appended batch by batch, then compacted; rows and files of each date."""
    silver_path, _ = lake_paths(fresh_folder(spark, "lake"))
    # Appended batch by batch and not gathered by date, as runs of their own leave them. A
    # batch stays in one task from the first shuffle on, which also serves the de-duplication.
    lines = _lines(spark, root).repartition("source_file")
    stamped = lines.join(batch_stamps(load(spark, root, "storage_objects")), "source_file", "left")
    silver = bronze_to_silver_rows(stamped, F.col("stamp"), batch_col="source_file", keep_extras=True).drop("stamp")
    silver.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(silver_path)
    return compaction.compact_silver(spark, silver_path, target_bytes)


def backfill_skipped_batches(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, lake: str | None = None) -> DataFrame:
    """Load the batches that newest-file runs never read into silver and gold, and report what each one brought.

    ``lake`` (default: a new folder) is first brought up to what those runs
    read. Files are loaded once, so a second backfill adds nothing.
    """
    lake = lake or fresh_folder(spark, "lake")
    lines, table = _lines(spark, root), _table_name()
    read = backfill.batches_read(load(spark, root, "storage_objects"), load(spark, root, "job_runs")).persist()
    keys = read.withColumnRenamed("key", "source_file")
    run_pipeline(spark, lines.join(keys, "source_file", "left_semi"), lake, at, table=table)
    run_pipeline(spark, lines.join(keys, "source_file", "left_anti"), lake, at, table=table)
    return backfill.skipped_batches(lines, read)


def erase_users(
    spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, user_ids: tuple[str, ...] = ("user_424242",)
) -> DataFrame:
    """Daily gold of a lake after all requests of the given users were erased from it."""
    lake = fresh_folder(spark, "lake")
    erasure.store_bronze(_lines(spark, root), lake)
    run_pipeline(spark, erasure.read_bronze_table(spark, lake).drop(erasure.FILE_COLUMN), lake, at, table=_table_name())
    erasure.erase_users(spark, lake, list(user_ids))
    return _daily(spark, lake_paths(lake)[1])
