"""The whole flow in one application: new raw lines to silver, catalog, then gold.

Each step is a blocking action that finishes before the next starts. Counts
and the dates a batch touches are gathered with ``observe`` while silver is
written, so no extra pass over the data is needed to report the run or to
decide which gold partitions to refresh. Which batch files are done is
recorded only after both gold tables are written. A rerun after a failure
repeats the whole run: it replaces that run's silver rows and recomputes whole
gold days, so it ends in the same state as a clean run.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weblake.plans.gold import refresh_gold
from weblake.plans.silver import bronze_to_silver, silver_of_run
from weblake.schema import GOLD_DIR, SILVER_DIR, SOURCE_COLUMN
from weblake.sources.layers import RUN_COLUMN, clear_stale_dates, exists, register_layer, write_silver, wrote_before

log = logging.getLogger(__name__)

REPORTS_DIR = "_reports"
STATE_DIR = "_state"
PROCESSED_FILES = "processed_files"
ERASED_USERS = "erased_users"
# Most new files one run lists for a direct filter; more are matched with a join.
MAX_LISTED_FILES = 10_000
_NULL_DATE = "NULL"


@dataclass
class RunReport:
    """What one run read, kept and touched."""

    files: int = 0
    input_lines: int = 0
    kept_rows: int = 0
    dates: list[dt.date | None] = field(default_factory=list)

    @property
    def rejected_rows(self) -> int:
        return self.input_lines - self.kept_rows


def lake_paths(lake_root: str) -> tuple[str, str]:
    """Silver folder and gold root of a lake."""
    return os.path.join(lake_root, SILVER_DIR), os.path.join(lake_root, GOLD_DIR)


def _state_path(lake_root: str) -> str:
    return os.path.join(lake_root, STATE_DIR, PROCESSED_FILES)


def new_files(spark: SparkSession, lines: DataFrame, lake_root: str) -> DataFrame:
    """Batch files among ``lines`` that no completed run has processed."""
    files = lines.select(SOURCE_COLUMN).distinct()
    state = _state_path(lake_root)
    if exists(spark, state):
        files = files.join(spark.read.parquet(state), SOURCE_COLUMN, "left_anti")
    return files


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files: a literal filter for a listable set, else a semi join."""
    keys = [r[0] for r in files.limit(MAX_LISTED_FILES + 1).collect()]
    if len(keys) <= MAX_LISTED_FILES:
        return lines.filter(F.col(SOURCE_COLUMN).isin(keys)) if keys else lines.limit(0)
    return lines.join(files, SOURCE_COLUMN, "left_semi")


def without_erased(spark: SparkSession, lines: DataFrame, lake_root: str) -> DataFrame:
    """Lines except those of users whose requests were erased from this lake."""
    path = os.path.join(lake_root, STATE_DIR, ERASED_USERS)
    return lines.join(spark.read.parquet(path), "user_id", "left_anti").select(*lines.columns) if exists(spark, path) else lines


def next_run(spark: SparkSession, lake_root: str) -> int:
    """Number of the coming run; one that failed is given its number again."""
    state = _state_path(lake_root)
    last = spark.read.parquet(state).agg(F.max("run")).first()[0] if exists(spark, state) else None
    return 0 if last is None else last + 1


def record_files(lake_root: str, files: DataFrame, run: int) -> None:
    """Remember processed batch files (called after gold is complete)."""
    files.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(_state_path(lake_root))


def save_report(spark: SparkSession, lake_root: str, run: int, report: RunReport) -> None:
    """Log what a run read, kept and rejected, and store it in the lake's ``_reports``."""
    counts = (report.input_lines, report.kept_rows, report.rejected_rows)
    log.info("run %s: %s lines in, %s rows kept, %s rejected", run, *counts)
    names = ("input_lines", "kept_rows", "rejected_rows")
    row = spark.range(0, 1, 1, 1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in zip(names, counts, strict=True)])
    row.write.mode("overwrite").parquet(os.path.join(lake_root, REPORTS_DIR, f"{RUN_COLUMN}={run}"))


def _parse_dates(values: list[str]) -> list[dt.date | None]:
    return [None if v == _NULL_DATE else dt.date.fromisoformat(v) for v in values]


def ingest_lines(
    lines: DataFrame,
    silver_path: str,
    at: dt.datetime | Column,
    batch_col: str | None = None,
    fill_optional: bool = True,
    run: int | None = None,
) -> RunReport:
    """Write silver for ``lines`` and report input, kept and rejected counts and touched dates.

    Input without lines is a successful no-op that writes nothing. Repeating a
    numbered ``run`` replaces its rows, also on dates that it no longer has; these
    count as touched.
    """
    if lines.isEmpty():
        return RunReport()
    seen = Observation("bronze_lines")
    kept = Observation("silver_rows")
    count = F.count(F.lit(1)).alias("n")
    found_dates = F.collect_set(F.coalesce(F.col("event_date").cast("string"), F.lit(_NULL_DATE))).alias("dates")
    silver = bronze_to_silver(lines.observe(seen, count), at, batch_col, fill_optional=fill_optional)
    repeated = run is not None and wrote_before(lines.sparkSession, silver_path, run)
    write_silver(silver.observe(kept, count, found_dates), silver_path, run)

    def count_again() -> dict:
        return bronze_to_silver(lines, at, batch_col, fill_optional=fill_optional).agg(count, found_dates).first().asDict()

    out = _observed(kept, count_again)
    dates = _parse_dates(out["dates"])
    if repeated:
        dates += clear_stale_dates(lines.sparkSession, silver, silver_path, run, dates)
    return RunReport(input_lines=_observed(seen, lambda: {"n": lines.count()})["n"], kept_rows=out["n"], dates=dates)


def _observed(observation: Observation, count_again: Callable[[], dict]) -> dict:
    """Metrics of an observation; computed anew when Spark does not report them.

    Spark occasionally fails to return metrics observed below a window on a
    JSON source that reads file metadata. Missing metrics never mean no rows.
    """
    try:
        found = observation.get
    except Exception:
        found = {}
    return found or count_again()


def run_pipeline(
    spark: SparkSession,
    lines: DataFrame,
    lake_root: str,
    at: dt.datetime,
    table: str = "silver",
) -> RunReport:
    """New batch files to silver, silver registered as ``table``, then gold refreshed.

    Input with no new files is a successful no-op that writes nothing.
    """
    silver_path, gold_root = lake_paths(lake_root)
    files = new_files(spark, lines, lake_root).persist()
    try:
        n_files = files.count()
        if n_files == 0:
            return RunReport()
        run = next_run(spark, lake_root)
        report = ingest_lines(without_erased(spark, lines_of(lines, files), lake_root), silver_path, at, run=run)
        report.files = n_files
        if report.dates:
            register_layer(spark, table, silver_path)
            refresh_gold(spark, silver_path, gold_root, silver_of_run(spark, silver_path, run), report.dates)
        save_report(spark, lake_root, run, report)
        record_files(lake_root, files, run)
    finally:
        files.unpersist()
    return report
