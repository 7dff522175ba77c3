"""Data-quality reports over bronze lines and silver rows.

Each report is a single aggregation, so per-file or per-event counts shrink
on the map side before any shuffle; lookups of the object listing are joins
that Spark's adaptive execution turns into broadcasts once the listing is
measured to be small, and skew-split otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblake.functions.time import utc_date
from weblake.operators.clean import all_rules, rule_columns
from weblake.operators.enrich import date_parts
from weblake.schema import BRONZE_FIELDS, CORRUPT_COLUMN, RULE_NAMES


# Hexadecimal digits of a digest that fit a 64-bit number with its sign.
DIGEST_PIECE = 15


class EmptyInputError(ValueError):
    """A step that needs rows received none."""


def _corrupt(df: DataFrame):
    return F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in df.columns else F.lit(None).cast("string")


def validation_summary(bronze: DataFrame) -> DataFrame:
    """Per batch file: lines in, valid lines, rows kept after de-duplication, rejected rows.

    ``kept_rows`` counts distinct event ids among the file's valid lines,
    with all NULL ids counting as one; ``rejected_rows`` includes duplicates.
    """
    valid = all_rules()
    agg = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(valid).alias("valid_lines"),
        (
            F.count_distinct(F.when(valid, F.col("event_id")))
            + F.max(F.when(valid & F.col("event_id").isNull(), 1).otherwise(0))
        ).alias("kept_rows"),
    )
    return agg.withColumn("rejected_rows", F.col("input_lines") - F.col("kept_rows"))


def reject_reasons(bronze: DataFrame) -> DataFrame:
    """Per batch file and rule, the number of lines failing that rule (only counts above zero).

    The seven counts are summed per file in one aggregation and only the
    small per-file result is unpivoted.
    """
    rules = rule_columns()
    per_file = bronze.groupBy("source_file").agg(
        *[F.count_if(~c).alias(name) for name, c in rules.items()]
    )
    long = per_file.unpivot("source_file", list(RULE_NAMES), "rule", "failed_lines")
    return long.filter(F.col("failed_lines") > 0)


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Event ids on two or more (JSON) lines: copies, valid copies, files, and conflicts.

    ``conflicting`` is true when the valid copies differ in any field other
    than the file name. Each valid content is reduced to its digest before the
    grouping, in pieces that fit a number. Only the smallest and largest value of
    each piece are kept: numbers can be updated in place, so Spark aggregates in a
    hash table instead of sorting whole lines, and an id on very many lines takes
    no more than any other.
    """
    fields = [c for c in BRONZE_FIELDS if c in bronze.columns and c != "event_id"]
    lines = bronze.filter(_corrupt(bronze).isNull()).select("event_id", "source_file", all_rules().alias("_valid"), F.to_json(F.struct(*fields)).alias("_text"))
    lines = lines.select("event_id", "source_file", "_valid", F.when(F.col("_valid"), F.sha2("_text", 256)).alias("_digest"))
    starts = range(1, 65, DIGEST_PIECE)
    pieces = {f"_piece_{i}": F.conv(F.substring("_digest", i, DIGEST_PIECE), 16, 10).cast("bigint") for i in starts}
    agg = lines.select("event_id", "source_file", "_valid", *[c.alias(name) for name, c in pieces.items()]).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_valid").alias("valid_lines"),
        F.count_distinct("source_file").alias("files"),
        *[F.min(name).alias(f"{name}_min") for name in pieces],
        *[F.max(name).alias(f"{name}_max") for name in pieces],
    )
    differs = F.lit(False)
    for name in pieces:
        differs = differs | (F.col(f"{name}_min") != F.col(f"{name}_max"))
    return agg.filter(F.col("lines") >= 2).select(
        "event_id", "lines", "valid_lines", "files", F.coalesce(differs, F.lit(False)).alias("conflicting")
    )


def batch_stamps(objects: DataFrame) -> DataFrame:
    """Arrival time (``last_modified``) of each listed object, keyed by ``source_file``."""
    return objects.select(F.col("key").alias("source_file"), F.col("last_modified").alias("stamp"))


def late_arrivals(bronze: DataFrame, objects: DataFrame) -> DataFrame:
    """Valid lines whose UTC event date is before the UTC date their batch arrived."""
    lines = (
        bronze.filter(all_rules())
        .select("event_id", "source_file", "event_ts")
        .transform(lambda d: date_parts(d))
        .filter(F.col("event_date").isNotNull())
    )
    joined = lines.join(batch_stamps(objects), "source_file")
    late = joined.withColumn("batch_date", utc_date("stamp")).filter(
        F.col("event_date") < F.col("batch_date")
    )
    return late.select(
        "event_id", "source_file", "event_date", "batch_date",
        F.datediff("batch_date", "event_date").alias("days_late"),
    )


def day_source_batches(bronze: DataFrame, objects: DataFrame) -> DataFrame:
    """Per event date and batch file: valid lines, events, and the events that no earlier batch brought.

    Each event is new once: in the batch that arrived first (unlisted ones
    last), of several in the file first by name, there on its earliest date.
    All lines without an event id are one event. Lines are counted per event,
    file and date first, so an id on many lines stays small.
    """
    lines = bronze.filter(all_rules()).select("event_id", "source_file", "event_ts").transform(lambda d: date_parts(d))
    counted = lines.groupBy("event_id", "event_date", "source_file").agg(F.count(F.lit(1)).alias("n"))
    placed = counted.join(batch_stamps(objects), "source_file", "left")
    first = Window.partitionBy("event_id").orderBy(
        F.col("stamp").asc_nulls_last(), "source_file", F.col("event_date").asc_nulls_last()
    )
    ranked = placed.withColumn("place", F.row_number().over(first))
    return ranked.groupBy("event_date", "source_file", F.col("stamp").alias("arrived_at")).agg(
        F.sum("n").alias("valid_lines"), F.count(F.lit(1)).alias("events"), F.count_if(F.col("place") == 1).alias("new_events")
    ).select("event_date", "source_file", "arrived_at", "valid_lines", "events", "new_events")


def null_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column name, Spark type, NULL count and row count for every column.

    One aggregation computes all counts; its single row is small (two
    numbers per column), so it is fetched to check for empty input.
    Raises ``EmptyInputError`` when there are no rows.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    counts = df.agg(*exprs).first()
    if counts["_rows"] == 0:
        raise EmptyInputError("null profile of an empty input: no rows to aggregate")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, types[c], counts[f"_n{i}"], counts["_rows"]) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, null_count bigint, row_count bigint"
    )


def has_rows(bronze: DataFrame, prefix: str) -> DataFrame:
    """One row: whether any line (malformed ones included) comes from a file under ``prefix``.

    Reads at most one matching row per partition.
    """
    spark = bronze.sparkSession
    found = bronze.filter(F.col("source_file").startswith(prefix)).select(F.lit(True).alias("has_rows")).limit(1)
    default = spark.range(1).select(F.lit(False).alias("has_rows"))
    return found.unionByName(default).agg(F.max("has_rows").alias("has_rows"))


def batch_file_inventory(objects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every listed bronze ``.json`` object with its line, malformed and valid line counts.

    Lines are counted per file first, so the join only meets one row per file.
    """
    listed = objects.filter(F.col("key").startswith("bronze/") & F.col("key").endswith(".json")).select(
        "key", "size", "last_modified"
    )
    per_file = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_corrupt(bronze).isNotNull()).alias("malformed_lines"),
        F.count_if(all_rules()).alias("valid_lines"),
    )
    joined = listed.join(per_file, listed["key"] == per_file["source_file"], "left")
    return joined.select(
        "key", "size", "last_modified",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        (F.col("size") == 0).alias("empty"),
    )
