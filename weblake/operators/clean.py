"""Bronze cleaning: contract conforming, numeric coercion, validity rules, de-duplication.

All operators are ``DataFrame -> DataFrame`` and compose with
``DataFrame.transform``. The rules are plain named ``Column`` predicates so a
team can add its own without touching the pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.parsing import built_once, parse_int_text
from weblake.schema import (
    CONTRACT_FIELDS,
    CORRUPT_COLUMN,
    INVALID_PATHS,
    LATENCY_RANGE,
    NUMERIC_FIELDS,
    RULE_NAMES,
    SIZE_RANGE,
    STATUS_RANGE,
    VALID_METHODS,
)


class MissingFieldError(ValueError):
    """The input lacks a field that validation needs."""


def conform_schema(df: DataFrame, required: str = "client_ip") -> DataFrame:
    """Add absent contract fields as NULL text; keep every other column as it is.

    Raises ``MissingFieldError`` when ``required`` (the client address, which
    the rules check but the contract does not list) is missing: filling it
    with NULL would silently reject every line.
    """
    if required not in df.columns:
        raise MissingFieldError(
            f"input has no '{required}' column; every line would fail the {required} rule"
        )
    missing = {name: F.lit(None).cast("string") for name in CONTRACT_FIELDS if name not in df.columns}
    return df.withColumns(missing) if missing else df


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse the numeric text fields (status, latencies, bytes) into integers.

    Unparseable or out-of-range values become NULL (see ``parse_int_text``).
    """
    return df.withColumns({name: parse_int_text(name, t) for name, t in NUMERIC_FIELDS.items()})


def _typed(name: str) -> Column:
    """A numeric field as parsed integer, whether or not ``coerce_types`` ran."""
    return parse_int_text(name, NUMERIC_FIELDS[name])


def valid_status(typed: bool = True) -> Column:
    """100 <= status <= 599."""
    status = F.col("status") if typed else _typed("status")
    return F.coalesce(status.between(*STATUS_RANGE), F.lit(False))


def valid_method() -> Column:
    """Method exactly one of GET, POST, PUT, DELETE, PATCH, HEAD, OPTIONS."""
    return F.coalesce(F.col("method").isin(*VALID_METHODS), F.lit(False))


def valid_latency(typed: bool = True) -> Column:
    """0 < response_time_ms <= 30,000."""
    latency = F.col("response_time_ms") if typed else _typed("response_time_ms")
    return F.coalesce(latency.between(*LATENCY_RANGE), F.lit(False))


def valid_size(typed: bool = True) -> Column:
    """0 <= bytes_sent <= 10,000,000."""
    size = F.col("bytes_sent") if typed else _typed("bytes_sent")
    return F.coalesce(size.between(*SIZE_RANGE), F.lit(False))


def valid_timestamp() -> Column:
    """An event time is present (its format is not checked here)."""
    return F.col("event_ts").isNotNull()


def valid_path() -> Column:
    """A path other than '' and '//'."""
    path = F.col("path")
    return F.coalesce(path.isNotNull() & ~path.isin(*INVALID_PATHS), F.lit(False))


def valid_client_ip() -> Column:
    """A non-empty client address (its format is not checked)."""
    ip = F.col("client_ip")
    return F.coalesce(ip.isNotNull() & (ip != ""), F.lit(False))


def rule_columns(typed: bool = False) -> dict[str, Column]:
    """The seven validity rules as named boolean columns (NULL counts as failing).

    With ``typed=False`` the numeric fields are parsed from text on the fly;
    with ``typed=True`` they are expected to be integers already.
    """
    return {
        "status": valid_status(typed),
        "method": valid_method(),
        "latency": valid_latency(typed),
        "size": valid_size(typed),
        "timestamp": valid_timestamp(),
        "path": valid_path(),
        "client_ip": valid_client_ip(),
    }


def all_rules(rules: Mapping[str, Column] | None = None, typed: bool = False) -> Column:
    """One predicate that holds when every rule passes."""
    rules = rules if rules is not None else rule_columns(typed)
    out = None
    for c in rules.values():
        out = c if out is None else out & c
    return out


def validate_requests(df: DataFrame) -> DataFrame:
    """Per line: ``<rule>_ok`` for each rule and ``is_valid`` for all of them."""
    rules = rule_columns()
    flags = {f"{name}_ok": c for name, c in rules.items()}
    return df.withColumns(flags).withColumn("is_valid", all_rules({k: F.col(k) for k in flags}))


@built_once
def _every_rule(typed: bool) -> Column:
    return all_rules(typed=typed)


def valid_lines(df: DataFrame, typed: bool = False) -> DataFrame:
    """Lines passing every rule, in one filter."""
    return df.filter(_every_rule(typed))


def failed_rules(rules: Mapping[str, Column] | None = None) -> Column:
    """Array of the names of the failing rules, in rule order."""
    rules = rules if rules is not None else rule_columns()
    names = [F.when(~c, F.lit(name)) for name, c in rules.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def dedup_events(
    df: DataFrame,
    keys: tuple[str, ...] = ("event_id",),
    order: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per key; NULL keys count as one key.

    The survivor is the first copy by ``order`` (default: every other
    column, NULLs first), so reruns and retried tasks keep the same row.
    Planned as ``row_number() = 1``: Spark limits each key to one row on
    the map side before the shuffle, so a hot key (for example the NULL id)
    costs one row per input partition, not one task holding all its copies.
    """
    order = order if order is not None else tuple(c for c in df.columns if c not in keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def drop_pii(df: DataFrame, cols: tuple[str, ...] = ("client_ip", CORRUPT_COLUMN)) -> DataFrame:
    """Remove the client address and the raw text of unparseable lines (which can hold one)."""
    return df.drop(*cols)


def quarantine_rejects(df: DataFrame) -> DataFrame:
    """Rejected lines with the rules they failed; no client address or raw text.

    ``is_malformed`` marks lines that were not JSON. Numeric fields stay raw
    text so the reason for rejection stays visible.
    """
    rules = rule_columns()
    failed = failed_rules(rules)
    corrupt = F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in df.columns else F.lit(None).cast("string")
    return df.filter(F.size(failed) > 0).select(
        "source_file", "event_id", "event_ts", "method", "path", "status",
        "response_time_ms", "bytes_sent",
        failed.alias("failed_rules"),
        corrupt.isNotNull().alias("is_malformed"),
    )
