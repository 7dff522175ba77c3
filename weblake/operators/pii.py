"""Scan silver for client network addresses that survived the removal of the address column.

Substring search for a large, growing set of addresses is done without
pairing every row with every address:

* IPv4-shaped addresses: every IPv4-shaped substring of every text value is
  generated (digit-and-dot runs, windows of 7 to 15 characters) and matched
  against the address set with an equi-join on the text itself;
* IPv6-shaped addresses (hex digits, colons and dots with a '::' or six
  colons): the same, over runs of those characters, windows of 2 to 45
  characters;
* any other address text (rare junk such as 'invalid_ip'): up to
  ``LITERAL_ADDRESSES`` distinct values become one literal array that every
  row filters with ``contains``, after a count check; a larger junk set is
  matched exactly by an equi-join of every substring of each value at the
  junk lengths (costly, but linear in the data and never driver-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IPV4_PATTERN = r"^[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}$"
# IPv6 text: hex digits, colons and dots, with a '::' or at least six colons
# (clock times such as 10:00:00 have neither). Longer values are matched as junk.
IPV6_MAX_LENGTH = 45
IPV6_PATTERN = r"^(?=[0-9A-Fa-f:.]{1,%d}$)(?:.*::.*|(?:[^:]*:){6}.*)$" % IPV6_MAX_LENGTH
IPV6_RUN = r"([0-9A-Fa-f:.]*(?:::|(?::[0-9A-Fa-f.]*){6})[0-9A-Fa-f:.]*)"
# Addresses ignored by the scan: the unspecified and the loopback address.
IGNORED_ADDRESSES = ("0.0.0.0", "127.0.0.1")
LITERAL_ADDRESSES = 256  # junk addresses up to this count are matched as literals


def client_addresses(bronze: DataFrame) -> DataFrame:
    """Distinct non-empty client addresses of bronze lines, without the ignored ones."""
    ip = F.col("client_ip")
    return (
        bronze.filter(ip.isNotNull() & (ip != "") & ~ip.isin(*IGNORED_ADDRESSES))
        .select(ip.alias("client_ip"))
        .distinct()
    )


def _text_columns(silver: DataFrame) -> list[str]:
    return [f.name for f in silver.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_values(silver: DataFrame) -> DataFrame:
    """One row per silver row and text column: (event_id, column_name, value)."""
    cols = _text_columns(silver)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return silver.select("event_id", F.explode(pairs).alias("p")).select(
        "event_id", "p.column_name", "p.value"
    ).filter(F.col("value").isNotNull())


def _windows(runs: Column, min_len: int, max_len: int) -> Column:
    """All substrings of the given runs whose length is between ``min_len`` and ``max_len``."""
    return F.flatten(
        F.transform(
            runs,
            lambda r: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(r) - (min_len - 1), F.lit(1))),
                    lambda i: F.transform(
                        F.sequence(F.lit(min_len), F.greatest(F.least(F.lit(max_len), F.length(r) - i + 1), F.lit(min_len))),
                        lambda n: F.substring(r, i, n),
                    ),
                )
            ),
        )
    )


def _ipv4_candidates(value: Column) -> Column:
    """All distinct IPv4-shaped substrings of a text value."""
    runs = F.filter(
        F.regexp_extract_all(value, F.lit(r"([0-9.]{7,})"), 1), lambda r: r.contains(".")
    )
    return F.array_distinct(F.filter(_windows(runs, 7, 15), lambda w: w.rlike(IPV4_PATTERN)))


def _ipv6_candidates(value: Column) -> Column:
    """All distinct IPv6-shaped substrings of a text value."""
    runs = F.regexp_extract_all(value, F.lit(IPV6_RUN), 1)
    return F.array_distinct(F.filter(_windows(runs, 2, IPV6_MAX_LENGTH), lambda w: w.rlike(IPV6_PATTERN)))


def _substrings(value: Column, lengths: list[int]) -> Column:
    """All distinct substrings of a text value with one of the given lengths."""

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(value) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(value, i, n))

    return F.array_distinct(F.flatten(F.array(*[of_length(n) for n in lengths])))


IPV4_SCREEN = r"[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}"
IPV6_SCREEN = r"::|(?::[0-9A-Fa-f.]*){6}"


def pii_scan(silver: DataFrame, addresses: DataFrame, max_literals: int = LITERAL_ADDRESSES) -> DataFrame:
    """Per silver text column and address found: the number of rows containing the address.

    Each text value yields, in one pass, every piece of it that could be an
    address (IPv4- and IPv6-shaped substrings, literal junk hits or junk
    length substrings); one equi-join with the address set keeps the pieces
    that are addresses. A value only offers an IPv6 or junk piece when such
    addresses exist, which one bounded look at them decides.
    """
    value = F.col("value")
    ip = F.col("client_ip")
    head = addresses.filter(~ip.rlike(IPV4_PATTERN)).select(
        "client_ip", ip.rlike(IPV6_PATTERN).alias("v6")
    ).limit(max_literals + 1).collect()
    complete = len(head) <= max_literals
    parts = [F.when(value.rlike(IPV4_SCREEN), _ipv4_candidates(value))]
    if any(r["v6"] for r in head) or not complete:
        parts.append(F.when(value.rlike(IPV6_SCREEN), _ipv6_candidates(value)))
    other = addresses.filter(~ip.rlike(IPV4_PATTERN) & ~ip.rlike(IPV6_PATTERN))
    if complete:
        listed = [r["client_ip"] for r in head if not r["v6"]]
    else:
        listed = [r[0] for r in other.limit(max_literals + 1).collect()]
    if len(listed) <= max_literals:
        if listed:
            parts.append(_literal_hits(value, listed))
    else:
        lengths = sorted(r[0] for r in other.select(F.length("client_ip")).distinct().collect())
        parts.append(_substrings(value, lengths))
    none = F.array().cast("array<string>")
    pieces = F.array_distinct(F.flatten(F.array(*[F.coalesce(p, none) for p in parts])))
    found = (
        _long_values(silver)
        .select("event_id", "column_name", F.explode(pieces).alias("client_ip"))
        .join(addresses, "client_ip")
    )
    return found.groupBy("column_name", "client_ip").agg(
        F.count_distinct(F.coalesce(F.col("event_id"), F.lit("\u0000null"))).alias("rows")
    )


def _literal_hits(value: Column, addresses: list[str]) -> Column:
    """The listed addresses that a text value contains."""
    return F.filter(F.array(*[F.lit(a) for a in addresses]), lambda a: value.contains(a))
