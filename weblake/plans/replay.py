"""Replay of bronze batches through the incremental gold refresh, as one set-based plan.

Instead of running the refresh once per batch, the plan derives what daily
gold holds after every batch:

* batches are ranked by arrival (stamp, then file name);
* each event's surviving copy after batch ``r`` is the first copy (in the
  refresh's cross-batch order) among its copies in batches up to ``r`` - a
  running minimum over the event's batches;
* every change of survivor adds +1 to the new (date, user) and -1 to the old
  one at that rank, so a date's request count and its distinct users after
  batch ``r`` are running sums of these changes over the ranks.

Every step is an aggregation or a window over keys with at most one row per
batch (per event, per date and user, per date), so a hot key never gathers
raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.operators.clean import all_rules
from weblake.operators.enrich import date_parts
from weblake.plans.silver import DIGEST_COLUMN, SURVIVOR_ORDER, bronze_to_silver, heavy_digest


def batch_ranks(lines: DataFrame, stamps: DataFrame) -> DataFrame:
    """Rank of each batch file by (stamp, file name); one row per file."""
    files = lines.select("source_file").distinct().join(stamps, "source_file", "left")
    order = Window.orderBy(F.col("stamp").asc_nulls_first(), F.col("source_file"))
    return files.withColumn("rank", F.row_number().over(order))


def replay_daily_totals(lines: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per batch and touched event date: requests and distinct users in daily gold after that batch.

    ``stamps`` maps ``source_file`` to its arrival ``stamp``.
    """
    ranks = batch_ranks(lines, stamps)
    ranked = lines.join(ranks, "source_file")
    silver = bronze_to_silver(ranked, F.col("stamp"), batch_col="source_file", keep_extras=True)

    silver = silver.withColumn(DIGEST_COLUMN, heavy_digest())
    survivor = F.struct(*SURVIVOR_ORDER, "event_date")
    by_event = Window.partitionBy("event_id").orderBy("rank")
    events = (
        silver.select("event_id", "rank", survivor.alias("_copy"))
        .withColumn("_best", F.min("_copy").over(by_event.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.lead("rank").over(by_event))
        .select(
            "event_id", "rank", "_until",
            F.col("_best.event_date").alias("event_date"),
            F.col("_best.user_id").alias("user_id"),
        )
    )

    def changes(df: DataFrame, keys: list[str]) -> DataFrame:
        opened = df.select(*keys, "rank", F.lit(1).alias("delta"))
        closed = df.filter(F.col("_until").isNotNull()).select(*keys, F.col("_until").alias("rank"), F.lit(-1).alias("delta"))
        return opened.unionByName(closed).groupBy(*keys, "rank").agg(F.sum("delta").alias("delta"))

    request_changes = changes(events, ["event_date"]).withColumnRenamed("delta", "d_requests")

    per_user = changes(events.filter(F.col("user_id").isNotNull()), ["event_date", "user_id"])
    by_user = Window.partitionBy("event_date", "user_id").orderBy("rank")
    present = per_user.withColumn(
        "_active", F.sum("delta").over(by_user.rowsBetween(Window.unboundedPreceding, 0)) > 0
    ).withColumn("_was", F.coalesce(F.lag("_active").over(by_user), F.lit(False)))
    user_changes = (
        present.filter(F.col("_active") != F.col("_was"))
        .groupBy("event_date", "rank")
        .agg(F.sum(F.when(F.col("_active"), 1).otherwise(-1)).alias("d_users"))
    )

    touched = (
        lines.filter(all_rules())
        .select("source_file", "event_ts")
        .transform(date_parts)
        .select("source_file", "event_date")
        .distinct()
        .join(ranks.select("source_file", "rank"), "source_file")
    )

    steps = (
        request_changes.select("event_date", "rank", "d_requests", F.lit(0).alias("d_users"), F.lit(None).cast("string").alias("source_file"))
        .unionByName(user_changes.select("event_date", "rank", F.lit(0).alias("d_requests"), "d_users", F.lit(None).cast("string").alias("source_file")))
        .unionByName(touched.select("event_date", "rank", F.lit(0).alias("d_requests"), F.lit(0).alias("d_users"), "source_file"))
    )
    by_date = Window.partitionBy("event_date").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    totals = steps.withColumn("total_requests", F.sum("d_requests").over(by_date)).withColumn(
        "unique_users", F.sum("d_users").over(by_date)
    )
    return totals.filter(F.col("source_file").isNotNull()).select(
        "source_file", "event_date",
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
    )
