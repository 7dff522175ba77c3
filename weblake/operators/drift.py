"""Batches whose data quality departs from that of the batches before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblake.functions.time import utc_date
from weblake.operators.clean import all_rules
from weblake.schema import CONTRACT_FIELDS

MEASURES = ("rejected_share", "missing_share", "duplicate_share")


def batch_quality(bronze: DataFrame) -> DataFrame:
    """Per batch file: lines and the shares of rejected lines, missing contract values and repeated events.

    Repeats are counted among the valid lines that have an event id.
    """
    named = all_rules() & F.col("event_id").isNotNull()
    missing = sum((F.col(c).isNull().cast("int") for c in CONTRACT_FIELDS), F.lit(0))
    sums = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.coalesce(all_rules(), F.lit(False))).alias("rejected"),
        F.sum(missing).alias("missing"),
        F.count_if(named).alias("named"),
        F.count_distinct(F.when(named, F.col("event_id"))).alias("events"),
    )
    return sums.select(
        "source_file", "lines",
        (F.col("rejected") / F.col("lines")).alias("rejected_share"),
        (F.col("missing") / (F.col("lines") * len(CONTRACT_FIELDS))).alias("missing_share"),
        F.coalesce(1 - F.try_divide("events", "named"), F.lit(0.0)).alias("duplicate_share"),
    )


def batch_quality_drift(
    quality: DataFrame, stamps: DataFrame, days: int = 14, least: int = 5, most_distance: float = 4.0
) -> DataFrame:
    """Each batch's measures beside what the batches of the ``days`` before it had, and whether they depart.

    ``expected`` is the median of the earlier batches. ``distance`` counts
    standard deviations from it: the spread of the earlier batches (from their
    quartiles, so that single bad batches don't widen it) and the chance
    variation of a share over this batch's lines, together. Above
    ``most_distance`` a measure is ``flagged``. With fewer than ``least``
    earlier batches, or without an arrival time, nothing is expected or flagged.
    """
    batches = quality.join(stamps, "source_file", "left").unpivot(
        ["source_file", "stamp", "lines"], list(MEASURES), "measure", "value"
    )
    # An earlier batch is met on each day on which it still counts.
    past = batches.filter("stamp is not null").select(
        "measure", F.col("stamp").alias("past_stamp"), F.col("value").alias("past_value"),
        F.explode(F.sequence(F.lit(0), F.lit(days))).alias("age"),
    )
    past = past.withColumn("day", F.date_add(utc_date("past_stamp"), F.col("age"))).drop("age")
    met = batches.withColumn("day", utc_date("stamp")).join(past, ["measure", "day"]).filter(
        (F.col("past_stamp") < F.col("stamp")) & (F.col("past_stamp") >= F.col("stamp") - F.expr(f"interval {days} days"))
    )
    usual = met.groupBy("source_file", "measure").agg(
        F.count(F.lit(1)).alias("earlier_batches"), F.percentile("past_value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    joined = batches.join(usual, ["source_file", "measure"], "left")
    known = F.col("earlier_batches") >= least
    expected = F.when(known, F.col("q")[1])
    spread = (F.col("q")[2] - F.col("q")[0]) / 1.349  # quartile distance of a normal distribution
    # One line more than expected is never a departure by itself.
    chance = (expected * (1 - expected) + 1 / F.col("lines")) / F.col("lines")
    distance = F.abs(F.col("value") - expected) / F.sqrt(spread * spread + chance)
    return joined.select(
        "source_file", F.col("stamp").alias("arrived_at"), "measure", "value", expected.alias("expected"), distance.alias("distance"),
        F.coalesce("earlier_batches", F.lit(0)).alias("earlier_batches"), F.coalesce(distance > most_distance, F.lit(False)).alias("flagged"),
    )
