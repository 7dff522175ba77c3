"""Batch-by-batch runs with a report of what each one read, kept, rejected and wrote.

Every batch file is a run of its own, in order of arrival: its silver rows are
appended, then the daily and session gold rows of just these. All runs are
written in one pass over the lines; the report counts what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.time import utc_date
from weblake.operators.metrics import daily_metrics, session_metrics
from weblake.operators.quality import validation_summary
from weblake.plans.pipeline import REPORTS_DIR, lake_paths
from weblake.plans.silver import bronze_to_silver
from weblake.schema import SOURCE_COLUMN
from weblake.sources.layers import append_new, gold_paths, read_layer, write_gold, write_partitioned

LAYERS = ("silver", "daily", "session")
REPORT_COLUMNS = (
    SOURCE_COLUMN, "run_order", "input_lines", "valid_lines", "silver_rows", "rejected_rows", "daily_rows", "session_rows",
    "silver_total", "daily_total", "session_total",
)


def running_totals(runs: DataFrame, amounts: dict[str, Column], day: str, order: list[Column]) -> DataFrame:
    """Add sums of ``amounts`` over all rows up to each one.

    Rows are summed within their day, and days among themselves, so no task
    sees more than one day's rows (or one row for each day).
    """
    runs = runs.withColumns({f"_{name}": value for name, value in amounts.items()})
    names = [f"_{name}" for name in amounts]
    days = Window.orderBy(F.col(day).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = runs.groupBy(day).agg(*[F.sum(x).alias(f"{x}_day") for x in names])
    before = before.select(F.col(day).alias("_of"), *[F.coalesce(F.sum(f"{x}_day").over(days), F.lit(0)).alias(f"{x}_before") for x in names])
    own = Window.partitionBy(day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = runs.withColumns({x: F.sum(x).over(own) for x in names}).join(before, F.col(day).eqNullSafe(F.col("_of")))
    totals = {name: F.col(f"_{name}") + F.col(f"_{name}_before") for name in amounts}
    return joined.withColumns(totals).drop("_of", *names, *[f"{x}_before" for x in names])


def run_every_batch(lines: DataFrame, stamps: DataFrame, lake_root: str) -> DataFrame:
    """Append each batch's rows to silver and both gold tables, and store a report for each.

    ``stamps`` maps ``source_file`` to its arrival ``stamp``; batches without
    one come last. Reports of batches that already have one are kept. A count
    in a report is taken from the written layer, never assumed.
    """
    spark = lines.sparkSession
    silver_path, gold_root = lake_paths(lake_root)
    stamped = lines.join(stamps, SOURCE_COLUMN, "left").withColumn("run_file", F.col(SOURCE_COLUMN))
    silver = bronze_to_silver(stamped, F.col("stamp"), batch_col=SOURCE_COLUMN, keep_extras=True)
    write_partitioned(silver.drop("stamp"), silver_path)
    written = read_layer(spark, silver_path, silver.drop("stamp").schema)
    daily, sessions = daily_metrics(written, ("run_file",)), session_metrics(written, ("run_file",))
    write_gold(daily, sessions, gold_root, "append")

    counts = validation_summary(lines).select(SOURCE_COLUMN, "input_lines", "valid_lines").join(stamps, SOURCE_COLUMN, "left")
    for name, path, rows in zip(LAYERS, (silver_path, *gold_paths(gold_root)), (written, daily, sessions), strict=True):
        layer = read_layer(spark, path, rows.schema).groupBy(F.col("run_file").alias(SOURCE_COLUMN)).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        # The layer was read as a whole: a batch that isn't in it wrote no rows.
        counts = counts.join(layer, SOURCE_COLUMN, "left").fillna(0, [f"{name}_rows"])
    counts = counts.withColumns({"rejected_rows": F.col("input_lines") - F.col("silver_rows"), "arrived": utc_date("stamp")})
    sums = {"run_order": F.lit(1), **{f"{name}_total": F.col(f"{name}_rows") for name in LAYERS}}
    report = running_totals(counts, sums, "arrived", [F.col("stamp").asc_nulls_last(), F.col(SOURCE_COLUMN)])
    report = report.withColumn("run_order", F.col("run_order").cast("int"))
    path = os.path.join(lake_root, REPORTS_DIR)
    report = report.select(*REPORT_COLUMNS, "arrived")
    append_new(report, path, SOURCE_COLUMN, F.col("arrived"))
    return read_layer(spark, path, report.schema).select(*REPORT_COLUMNS)
