"""Column functions agree with plain-Python statements of the same rules on random inputs."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from weblake.functions.kpis import half_up_percent, half_up_ratio, size_label
from weblake.functions.parsing import event_time_utc, parse_int_text


def python_size_label(n: int) -> str:
    if n == 0:
        return "0 B"
    value = float(n)
    for unit in ("B", "KB", "MB", "GB"):
        if value < 1024:
            return f"{value:.1f} {unit}"
        value /= 1024
    return f"{value:.1f} TB"


def python_half_up(num: int, den: int, scale: int, factor: int) -> float | None:
    if den == 0:
        return None
    q = Fraction(factor * num, den) * 10**scale
    return float(int(q + Fraction(1, 2))) / 10**scale


INT_TEXT = re.compile(r"^([+-]?[0-9]+)([.][0-9]+)?$")


def python_parse_int(text: str | None, bits: int) -> int | None:
    if text is None:
        return None
    m = INT_TEXT.fullmatch(text.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2**40), st.integers(0, 2**62), st.sampled_from([0, 1023, 1024, 1280, 1792, 1536, 2**50 + 2**48])), min_size=1, max_size=40))
def test_size_label(spark, sizes):
    df = spark.createDataFrame([(s,) for s in sizes], "b bigint")
    got = [r[0] for r in df.select(size_label("b")).collect()]
    assert got == [python_size_label(s) for s in sizes]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=40))
def test_half_up_rates(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select(half_up_percent("n", "d"), half_up_ratio("n", "d", 3)).collect()
    for (n, d), (pct, ratio) in zip(pairs, got):
        assert pct == python_half_up(n, d, 2, 100)
        assert ratio == python_half_up(n, d, 3, 1)


NUMERIC_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{1,12}([.][0-9]{0,3})? *\Z"),
    st.sampled_from([
        "abc", "1e3", "", "n/a", "4294967496", "-2147483648", "2147483648", " 200 ", "200.0", "12.",
        "\t200", "200\n", "+-5", "0007", "9223372036854775808", "+", "-", "1 2", ".5",
    ]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(NUMERIC_TEXT, min_size=1, max_size=40))
def test_parse_int_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_int_text("t", "int"), parse_int_text("t", "bigint")).collect()
    for t, (i32, i64) in zip(texts, got):
        assert i32 == python_parse_int(t, 32), t
        assert i64 == python_parse_int(t, 64), t


def python_event_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = re.fullmatch(
        r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$", text
    )
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{m.group(3) or ''}")
    except ValueError:
        return None
    zone = m.group(4)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


TIMES = st.one_of(
    st.none(),
    st.builds(
        lambda d, sep, frac, zone: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + zone,
        st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 12, 31)),
        st.sampled_from(["T", " "]),
        st.sampled_from(["", ".250", ".5", ".123456"]),
        st.sampled_from(["", "Z", "+05:30", "-05:00", "+00:00"]),
    ),
    st.sampled_from(["junk", "", "1741234567", "2025-02-30T00:00:00", "2025-03-01T24:00:00", "2025-03-01T10:00"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=30))
def test_event_time_utc(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time_utc("t")).collect()]
    assert got == [python_event_time(t) for t in texts]
