"""Batches that runs of the newest-file mode never read, and what they would add."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.time import utc_date
from weblake.operators.clean import all_rules
from weblake.operators.operations import batch_file_names, bronze_batch_key
from weblake.schema import LAYER_JOBS, SOURCE_COLUMN


def newest_as_of(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Key of the newest batch by name among those that had arrived when each run started.

    Files and runs meet within their UTC day; earlier days offer one file each.
    """
    arrived = files.select(F.col("last_modified").alias("time"), F.struct("batch_time", "key").alias("file"), F.lit(False).alias("run"))
    both = arrived.unionByName(runs.select(F.col("started_on").alias("time"), F.lit(True).alias("run")), allowMissingColumns=True)
    both = both.withColumn("day", utc_date("time"))
    so_far = Window.partitionBy("day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("day").agg(F.max("file").alias("best")).withColumn("before", F.max("best").over(earlier)).drop("best")
    met = both.withColumn("today", F.max("file").over(so_far)).filter("run").join(days, "day")
    return met.select(F.greatest("today", "before").alias("file")).filter("file is not null").select("file.key").distinct()


def batches_read(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Keys of all batch files that some successful silver run has read.

    A run reads the newest batch by name. Once a name with an impossible time
    has arrived, runs read every bronze batch file there is instead.
    """
    runs = runs.filter((F.col("state") == "SUCCEEDED") & (F.col("job_name") == LAYER_JOBS["silver"]))
    files = batch_file_names(objects)
    odd = files.filter("batch_time is null").agg(F.min("last_modified")).first()[0]
    if odd is None:
        return newest_as_of(files, runs)
    last = runs.filter(F.col("started_on") >= F.lit(odd)).agg(F.max("started_on")).first()[0]
    one_by_one = newest_as_of(files.filter("batch_time is not null"), runs.filter(F.col("started_on") < F.lit(odd)))
    every = objects.filter(bronze_batch_key("key") & (F.col("last_modified") <= F.lit(last))).select("key")
    return one_by_one.union(every).distinct()


def skipped_batches(lines: DataFrame, read: DataFrame) -> DataFrame:
    """Per batch file that wasn't ``read``: its lines, valid lines and events found in no batch that was."""
    marked = lines.join(read.select(F.col("key").alias(SOURCE_COLUMN), F.lit(True).alias("read")), SOURCE_COLUMN, "left")
    marked = marked.select(SOURCE_COLUMN, "event_id", all_rules().alias("valid"), F.coalesce("read", F.lit(False)).alias("read"))
    counts = marked.filter("not read").groupBy(SOURCE_COLUMN).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines")
    )
    # All lines without an id are one event. A line for each event and file is left.
    identity = F.coalesce("event_id", F.lit("")).alias("id"), F.col("event_id").isNull().alias("none")
    events = marked.filter("valid").select(SOURCE_COLUMN, "read", *identity).distinct()
    known = events.filter("read").select("id", "none").distinct()
    new = events.filter("not read").join(known, ["id", "none"], "left_anti").groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("recovered_events"))
    return counts.join(new, SOURCE_COLUMN, "left").fillna(0, ["recovered_events"])
