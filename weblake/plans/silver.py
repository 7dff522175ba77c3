"""Bronze to silver: validate, de-duplicate, drop client addresses, enrich.

The whole step is one lazy plan with a single shuffle (the de-duplication),
so Catalyst can merge the projections and push the rule filter below it.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.functions.parsing import built_once
from weblake.operators.clean import coerce_types, conform_schema, dedup_events, valid_lines
from weblake.operators.enrich import default_referrer, enrich, stamp_batch
from weblake.schema import BRONZE_FIELDS, BRONZE_SCHEMA, CONTRACT_FIELDS, SILVER_COLUMNS, SOURCE_COLUMN
from weblake.sources.layers import read_layer, read_run

# Columns that never reach silver: the client address, the raw text of
# unparseable lines (which can hold an address) and the batch file name.
PRIVATE_COLUMNS = ("client_ip", "_corrupt_record", "source_file")

# Fields outside the input contract that silver carries when bronze has them.
OPTIONAL_FIELDS = tuple(c for c in BRONZE_FIELDS if c not in CONTRACT_FIELDS and c != "client_ip")

# Long text fields; copies are ordered by a digest of them instead of the
# text itself, so a de-duplication shuffles 32 characters, not kilobytes.
HEAVY_FIELDS = ("user_agent", "log_message", "request_headers", "response_headers")
DIGEST_COLUMN = "_heavy_digest"

# Among valid copies of one event the survivor is the first by these fields,
# then by the digest of the long text fields. Silver has them all, so copies
# within a batch and across batches are ordered alike.
SURVIVOR_ORDER = tuple(
    name for name in BRONZE_FIELDS if name not in ("event_id", "client_ip", *HEAVY_FIELDS)
) + (DIGEST_COLUMN,)


@built_once
def heavy_digest(fields: tuple[str, ...] = HEAVY_FIELDS) -> Column:
    """MD5 of the long text fields (NULL written as a marker), a cheap final tie-break."""
    return F.md5(F.concat_ws("\u001f", *[F.coalesce(F.col(c), F.lit("\u0001")) for c in fields]))


def bronze_to_silver(
    bronze: DataFrame,
    at: dt.datetime | Column,
    batch_col: str | None = None,
    keep_extras: bool = False,
    fill_optional: bool = True,
    tie_break_on_text: bool = True,
) -> DataFrame:
    """Silver rows for bronze lines.

    ``at`` is the processing time stamped on every row; it may be a column
    (for example each batch's arrival time). With ``batch_col`` each batch is
    de-duplicated on its own, as when every batch is a separate run;
    otherwise one row per ``event_id`` remains over the whole input. With
    ``keep_extras`` unknown bronze fields follow the silver columns. Optional
    fields the input lacks (``trace_id``, the log and header fields) are added
    as NULL; with ``fill_optional=False`` they are left out instead, as a
    file without them would write.

    The digest of the long text fields only orders copies that agree on
    every other field. A caller that reads none of the long text fields gets
    the same answer whichever of such copies survives, so with
    ``tie_break_on_text=False`` the digest is left out and the Parquet scan
    does not read those columns at all.
    """
    keys = (batch_col, "event_id") if batch_col else ("event_id",)
    conformed = conform_schema(bronze)
    absent = [c for c in OPTIONAL_FIELDS if c not in conformed.columns]
    if absent:
        conformed = conformed.withColumns({c: F.lit(None).cast("string") for c in absent})
    if tie_break_on_text:
        conformed = conformed.withColumn(DIGEST_COLUMN, heavy_digest())
    order = tuple(c for c in SURVIVOR_ORDER if c in conformed.columns)
    kept = (
        conformed.transform(coerce_types)
        .transform(lambda d: valid_lines(d, typed=True))
        .transform(default_referrer)
        .transform(lambda d: dedup_events(d, keys, order))
    )
    kept = kept.drop(DIGEST_COLUMN)
    silver = stamp_batch(kept, at).transform(enrich)
    known = set(SILVER_COLUMNS) | set(PRIVATE_COLUMNS)
    extras = [c for c in bronze.columns if c not in known] if keep_extras else []
    columns = [c for c in SILVER_COLUMNS if fill_optional or c not in absent]
    return silver.select(*columns, *extras)


def empty_silver(spark: SparkSession) -> DataFrame:
    """Silver without rows, typed like any other."""
    schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(SOURCE_COLUMN, T.StringType())])
    return bronze_to_silver(spark.createDataFrame([], schema), F.lit(None))


@functools.lru_cache(maxsize=1)
def silver_schema(spark: SparkSession) -> T.StructType:
    """Columns of silver; worked out once a session, as small batches ask for them again and again."""
    return empty_silver(spark).schema


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver layer; without rows if nothing was written yet."""
    return read_layer(spark, path, silver_schema(spark))


def silver_of_run(spark: SparkSession, path: str, run: int) -> DataFrame:
    """The silver rows that a numbered run wrote."""
    return read_run(spark, silver_schema(spark), path, run)
