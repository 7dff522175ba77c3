"""Erasing all requests of given users from every layer of a lake.

The users are put on the lake's list first; from then on no ingest takes their
lines. What has to change is then noted, and only after that are bronze files
replaced and the runs that hold the users' rows repeated without them. An
erasure that was stopped is carried out in full by the next call.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.plans.gold import refresh_gold
from weblake.plans.pipeline import ERASED_USERS, PROCESSED_FILES, STATE_DIR, ingest_lines, lake_paths, without_erased
from weblake.plans.silver import empty_silver, read_silver
from weblake.schema import SOURCE_COLUMN
from weblake.sources.layers import RUN_COLUMN, clear_stale_dates, exists, read_layer

BRONZE_DIR = "bronze"
# Partition column of stored bronze: one of few buckets by the batch file's name.
FILE_COLUMN = "file"
FILE_BUCKETS = 64
ERASURES = os.path.join(STATE_DIR, "erasures")


def store_bronze(lines: DataFrame, lake_root: str) -> None:
    """Add raw lines to the lake's bronze table.

    Batch files share ``FILE_BUCKETS`` partitions, so that the number of stored
    files follows the size of the data, not the number of batches.
    """
    keyed = lines.withColumn(FILE_COLUMN, F.pmod(F.xxhash64(SOURCE_COLUMN), F.lit(FILE_BUCKETS)).cast("int"))
    keyed.hint("rebalance", FILE_COLUMN).write.mode("append").partitionBy(FILE_COLUMN).parquet(os.path.join(lake_root, BRONZE_DIR))


def read_bronze_table(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's stored raw lines."""
    return read_layer(spark, os.path.join(lake_root, BRONZE_DIR))


def _note(spark: SparkSession, path: str, erasure: str) -> None:
    spark.createDataFrame([(erasure,)], "erasure string").coalesce(1).write.mode("append").parquet(path)


def _erase_from_bronze(spark: SparkSession, lake_root: str, copy: str) -> None:
    """Replace the bronze partitions that hold lines of erased users by a copy without them.

    The copy is complete before the first file is replaced, so this can be repeated.
    """
    path = os.path.join(lake_root, BRONZE_DIR)
    if not exists(spark, os.path.join(copy, "_SUCCESS")):
        bronze = read_bronze_table(spark, lake_root)
        erased = spark.read.parquet(os.path.join(lake_root, STATE_DIR, ERASED_USERS))
        files = bronze.join(erased, "user_id", "left_semi").select(FILE_COLUMN).distinct()
        files.coalesce(1).write.mode("overwrite").parquet(f"{copy}_files")
        held = bronze.join(spark.read.parquet(f"{copy}_files"), FILE_COLUMN, "left_semi")
        without_erased(spark, held, lake_root).write.mode("overwrite").parquet(copy)
    kept = spark.read.parquet(copy)
    kept.hint("rebalance", FILE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_COLUMN).parquet(path)
    emptied = spark.read.parquet(f"{copy}_files").join(kept.select(FILE_COLUMN).distinct(), FILE_COLUMN, "left_anti")
    for row in emptied.collect():  # partitions of erased users alone
        kept.drop(FILE_COLUMN).limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{FILE_COLUMN}={row[0]}"))


def _lines_of_run(spark: SparkSession, lake_root: str, run: int) -> DataFrame:
    """Stored lines of the batch files that ``run`` read; stored files with other names only are skipped."""
    files = spark.read.parquet(os.path.join(lake_root, STATE_DIR, PROCESSED_FILES)).filter(F.col("run") == run).select(SOURCE_COLUMN)
    span = files.agg(F.min(SOURCE_COLUMN), F.max(SOURCE_COLUMN)).first()
    bronze = read_bronze_table(spark, lake_root).filter(F.col(SOURCE_COLUMN).between(*span))
    return bronze.join(files, SOURCE_COLUMN, "left_semi").drop(FILE_COLUMN)


def _carry_out(spark: SparkSession, lake_root: str, folder: str) -> None:
    """Bring every layer to what the noted runs give without the erased users' lines."""
    silver_path, gold_root = lake_paths(lake_root)
    _erase_from_bronze(spark, lake_root, os.path.join(folder, "bronze"))
    touched = spark.read.parquet(os.path.join(folder, "touched"))
    runs = touched.groupBy("run").agg(F.max("at").alias("at"), F.collect_set("event_date").alias("dates"), F.bool_or(F.col("event_date").isNull()).alias("undated"))
    dates = set()
    for row in runs.collect():  # one row for each run that held the users
        lines = _lines_of_run(spark, lake_root, row["run"])
        report = ingest_lines(lines, silver_path, row["at"], run=row["run"])
        if not report.input_lines:
            clear_stale_dates(spark, empty_silver(spark), silver_path, row["run"], [])
        dates.update(report.dates, row["dates"], [None] if row["undated"] else [])
    if dates:
        refresh_gold(spark, silver_path, gold_root, dates=list(dates))


def erase_users(spark: SparkSession, lake_root: str, user_ids: list[str]) -> None:
    """Erase all requests of the users whose id is exactly one of ``user_ids``, and correct gold.

    The lake must have been filled by numbered runs from its stored bronze.
    Afterwards its layers hold what the same runs give without the users' lines:
    where an event's counted copy was theirs, a remaining valid copy counts.
    Ids that occur nowhere, repeated ids and repeated calls change nothing.
    """
    silver_path, _ = lake_paths(lake_root)
    listed = os.path.join(lake_root, STATE_DIR, ERASED_USERS)
    spark.createDataFrame([(u,) for u in sorted(set(user_ids))], "user_id string").coalesce(1).write.mode("append").parquet(listed)
    begun, done = (os.path.join(lake_root, ERASURES, name) for name in ("begun", "done"))
    name = uuid.uuid4().hex
    silver = read_silver(spark, silver_path)
    if RUN_COLUMN in silver.columns:
        held = silver.join(spark.read.parquet(listed), "user_id", "left_semi")
        touched = held.groupBy(F.col(RUN_COLUMN).cast("bigint").alias("run"), "event_date").agg(F.max("processing_timestamp").alias("at"))
    else:
        touched = spark.createDataFrame([], "run bigint, event_date date, at timestamp")
    touched.write.parquet(os.path.join(lake_root, ERASURES, name, "touched"))
    _note(spark, begun, name)
    open_ = spark.read.parquet(begun)
    if exists(spark, done):
        open_ = open_.join(spark.read.parquet(done), "erasure", "left_anti")
    for row in open_.collect():  # this one, and those that were stopped
        _carry_out(spark, lake_root, os.path.join(lake_root, ERASURES, row["erasure"]))
        _note(spark, done, row["erasure"])
