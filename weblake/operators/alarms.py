"""Metric alarms over fixed periods, with runs of consecutive breaching periods.

Points are bucketed into periods aligned to UTC epoch multiples and reduced
per period first, so the run detection only sees one row per period. A run
is a gaps-and-islands computation: among breaching periods, consecutive
period numbers share ``index - row_number``; a period without points or
without a breach leaves a gap and ends the run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.time import floor_to_period
from weblake.schema import (
    ALARM_PERIOD_SECONDS,
    LOW_VOLUME_THRESHOLDS,
    MIN_SUCCESS_RATE,
    SLOW_RUN_MS,
    WORKFLOW_ENTITY,
)

_COMPARISONS = {
    "LessThan": lambda v, t: v < t,
    "GreaterThan": lambda v, t: v > t,
    "LessThanOrEqualToThreshold": lambda v, t: v <= t,
    "GreaterThanOrEqualToThreshold": lambda v, t: v >= t,
}


def metric_rollup(points: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Points, sum, mean, min and max per entity, metric and period (repeats count each time)."""
    return (
        points.withColumn("period_start", floor_to_period("ts", period_seconds))
        .groupBy("entity", "metric", "period_start")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("value").alias("sum_value"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _statistic(name: str | Column) -> Column:
    if isinstance(name, str):
        return F.sum("value") if name == "Sum" else F.avg("value")
    return F.when(name == "Sum", F.sum("value")).otherwise(F.avg("value"))


def breach_runs(periods: DataFrame, keys: list[str], period_seconds: int | Column) -> DataFrame:
    """Add ``breaches``: the length of the unbroken run of breaching periods ending at each row.

    ``periods`` holds only breaching periods, one row per key and
    ``period_start``; runs break wherever a period is missing.
    """
    step = F.lit(period_seconds) if isinstance(period_seconds, int) else period_seconds
    index = F.floor(F.unix_seconds("period_start") / step)
    order = Window.partitionBy(*keys).orderBy("period_start")
    with_island = periods.withColumn("_island", index - F.row_number().over(order))
    run = Window.partitionBy(*keys, "_island").orderBy("period_start")
    return with_island.withColumn("breaches", F.row_number().over(run).cast("int")).drop("_island")


def alarm_periods(
    points: DataFrame,
    statistic: str,
    comparison: str,
    threshold: float | Column,
    period_seconds: int = ALARM_PERIOD_SECONDS,
    periods: int = 1,
) -> DataFrame:
    """Periods where an alarm fires: the period and the ``periods - 1`` before it all breach.

    ``threshold`` may be a column (for example a per-entity lookup).
    Returns ``entity``, ``period_start``, ``value`` and ``breaches`` (the run
    length ending there).
    """
    per_period = (
        points.withColumn("period_start", floor_to_period("ts", period_seconds))
        .withColumn("_threshold", threshold if isinstance(threshold, Column) else F.lit(float(threshold)))
        .groupBy("entity", "period_start")
        .agg(_statistic(statistic).alias("value"), F.first("_threshold").alias("_threshold"))
    )
    breaching = per_period.filter(_COMPARISONS[comparison](F.col("value"), F.col("_threshold")))
    runs = breach_runs(breaching, ["entity"], period_seconds)
    return runs.filter(F.col("breaches") >= periods).select("entity", "period_start", "value", "breaches")


def low_volume_alarm(points: DataFrame, thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """Jobs reading fewer records than their threshold in two consecutive five-minute periods."""
    thresholds = dict(thresholds or LOW_VOLUME_THRESHOLDS)
    lookup = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    scoped = points.filter((F.col("metric") == "records_read") & F.col("entity").isin(*thresholds))
    return alarm_periods(scoped, "Sum", "LessThan", lookup[F.col("entity")], ALARM_PERIOD_SECONDS, 2)


def _single_period_alarm(points: DataFrame, metric: str, statistic: str, comparison: str, threshold: float) -> DataFrame:
    scoped = points.filter((F.col("entity") == WORKFLOW_ENTITY) & (F.col("metric") == metric))
    fired = alarm_periods(scoped, statistic, comparison, threshold, ALARM_PERIOD_SECONDS, 1)
    return fired.withColumn("breaches", F.lit(1))


def duration_alarm(points: DataFrame, threshold: float = SLOW_RUN_MS) -> DataFrame:
    """Five-minute periods whose mean workflow execution time exceeds ``threshold`` ms."""
    return _single_period_alarm(points, "execution_time_ms", "Average", "GreaterThan", threshold)


def failure_alarm(points: DataFrame) -> DataFrame:
    """Five-minute periods with at least one failed workflow execution."""
    return _single_period_alarm(points, "executions_failed", "Sum", "GreaterThan", 0.0)


def success_rate_alarm(points: DataFrame, threshold: float = MIN_SUCCESS_RATE) -> DataFrame:
    """Five-minute periods whose mean workflow success rate is below ``threshold``."""
    return _single_period_alarm(points, "success_rate", "Average", "LessThan", threshold)


BROADCAST_RULES = 10_000  # alarm definitions up to this count are broadcast to the points


def evaluate_alarm_rules(points: DataFrame, rules: DataFrame, max_broadcast: int = BROADCAST_RULES) -> DataFrame:
    """Every firing period of every alarm definition.

    Each point is bucketed by its matching rule's own period length. An
    alarm configuration is normally a few definitions: after a count check
    it is broadcast, so the points are never shuffled for the join and a
    metric holding most points cannot skew it. A larger rule table is
    joined by shuffle, where adaptive skew handling splits hot metrics.
    The per-period reduction then combines map-side before its shuffle.
    """
    small = rules.limit(max_broadcast + 1).count() <= max_broadcast
    matched = points.join(F.broadcast(rules) if small else rules, ["entity", "metric"])
    per_period = (
        matched.withColumn("period_start", floor_to_period("ts", F.col("period_seconds")))
        .groupBy("alarm_name", "period_start")
        .agg(
            F.first("statistic").alias("statistic"),
            F.first("comparison").alias("comparison"),
            F.first("threshold").alias("threshold"),
            F.first("period_seconds").alias("period_seconds"),
            F.first("periods").alias("periods"),
            F.sum("value").alias("_sum"),
            F.avg("value").alias("_avg"),
        )
        .withColumn("value", F.when(F.col("statistic") == "Sum", F.col("_sum")).otherwise(F.col("_avg")))
    )
    v, t, cmp = F.col("value"), F.col("threshold"), F.col("comparison")
    breach = (
        F.when(cmp == "LessThan", v < t)
        .when(cmp == "GreaterThan", v > t)
        .when(cmp == "LessThanOrEqualToThreshold", v <= t)
        .when(cmp == "GreaterThanOrEqualToThreshold", v >= t)
        .otherwise(F.lit(False))
    )
    runs = breach_runs(per_period.filter(breach), ["alarm_name"], F.col("period_seconds"))
    return runs.filter(F.col("breaches") >= F.col("periods")).select("alarm_name", "period_start", "value", "breaches")
