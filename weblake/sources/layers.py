"""Silver and gold storage: date-partitioned Parquet, catalog registration, schema merging."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.schema import DAILY_DIR, PARTITION_COLUMNS, SESSION_DIR


RUN_COLUMN = "batch_id"


def write_partitioned(df: DataFrame, path: str, mode: str = "append", extra: tuple[str, ...] = ()) -> None:
    """Write Snappy Parquet partitioned by year/month/day, then by the ``extra`` columns.

    ``mode`` is 'append', 'overwrite' (replace everything) or 'dynamic'
    (replace only the partitions present in ``df``). Rows are rebalanced on
    the partition columns first so each date gets few, evenly sized files;
    adaptive execution splits a date that is much larger than the rest.
    NULL dates land in the default partition.
    """
    writer = df.hint("rebalance", *PARTITION_COLUMNS).write.option("compression", "snappy")
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*PARTITION_COLUMNS, *extra).parquet(path)


def write_silver(silver: DataFrame, path: str, run: int | None = None) -> None:
    """Add silver rows; rows of earlier runs are never overwritten.

    With a ``run`` number the rows get partitions of their own, so repeating
    that run over the same input replaces its rows instead of adding them again.
    """
    if run is None:
        write_partitioned(silver, path, "append")
    else:
        write_partitioned(silver.withColumn(RUN_COLUMN, F.lit(run).cast("bigint")), path, "dynamic", (RUN_COLUMN,))


def gold_paths(gold_root: str) -> tuple[str, str]:
    """Folders of the daily and the session gold tables below ``gold_root``."""
    return os.path.join(gold_root, DAILY_DIR), os.path.join(gold_root, SESSION_DIR)


def write_gold(daily: DataFrame, sessions: DataFrame, gold_root: str, mode: str) -> None:
    """Write both gold tables, daily first, with the same ``mode`` (see ``write_partitioned``)."""
    daily_path, session_path = gold_paths(gold_root)
    write_partitioned(daily, daily_path, mode)
    write_partitioned(sessions, session_path, mode)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def wrote_before(spark: SparkSession, path: str, run: int) -> bool:
    """Whether a numbered ``run`` has folders in silver already; no file is read or listed for it."""
    if not exists(spark, path):
        return False
    folders = os.path.join(path, *[f"{name}=*" for name in PARTITION_COLUMNS], f"{RUN_COLUMN}={run}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders)
    return len(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)) > 0


def clear_partition(spark: SparkSession, like: DataFrame, path: str, date: dt.date | None, run: int | None = None) -> None:
    """Leave the partition of ``date`` (or only what ``run`` wrote there) without rows; ``like`` gives the columns."""
    values = (date.year, date.month, date.day) if date else ("__HIVE_DEFAULT_PARTITION__",) * 3
    parts = [f"{name}={value}" for name, value in zip(PARTITION_COLUMNS, values, strict=True)]
    folder = os.path.join(path, *parts, *([f"{RUN_COLUMN}={run}"] if run is not None else []))
    if exists(spark, folder):
        like.limit(0).drop(*PARTITION_COLUMNS, RUN_COLUMN).write.mode("overwrite").parquet(folder)


def read_run(spark: SparkSession, schema: T.StructType, path: str, run: int) -> DataFrame:
    """What a numbered ``run`` wrote to silver; only its partitions are read."""
    fields = [f for f in schema.fields if f.name != RUN_COLUMN]
    written = read_layer(spark, path, T.StructType([*fields, T.StructField(RUN_COLUMN, T.LongType())]))
    return written.filter(F.col(RUN_COLUMN) == run)


def clear_stale_dates(spark: SparkSession, silver: DataFrame, path: str, run: int, dates: list[dt.date | None]) -> list[dt.date | None]:
    """Drop what an earlier try of ``run`` left on dates that it no longer has; returns these dates."""
    found = read_run(spark, silver.schema, path, run).select(F.make_date(*PARTITION_COLUMNS)).distinct().collect()
    stale = [r[0] for r in found if r[0] not in dates]
    for date in stale:
        clear_partition(spark, silver, path, date, run)
    return stale


def append_new(rows: DataFrame, path: str, key: str, day: Column) -> None:
    """Store rows whose ``key`` is not stored yet, in folders by ``day``.

    ``day`` must not change when the same row comes again: only the days of
    ``rows`` are searched for their keys. Repeating a call adds nothing.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", day)
    if exists(spark, path):
        known = read_layer(spark, path)
        span = rows.agg(F.min("day"), F.max("day")).first()
        known = known.filter(F.col("day").between(*span) | F.col("day").isNull())
        rows = rows.join(known.select(key), key, "left_anti")
    rows.dropDuplicates([key]).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A partitioned Parquet layer with its partition columns discovered.

    With a ``schema``, a layer that has no files or was never written has no rows.
    """
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """A layer written over time with added fields: schemas are merged, missing values are NULL."""
    return spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path)


def register_layer(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a partitioned Parquet folder as an external table and discover its partitions.

    Registering again is harmless: the table is kept and its partitions are
    refreshed, so partitions written since appear without duplicates.
    """
    if not spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
