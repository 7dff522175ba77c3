"""KPI expressions with exact decimal rounding.

Rates are computed from integer counts so that the rounding is exact: a
quotient that lies exactly on a half rounds up, as the published KPIs do,
and no floating-point error can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblake.schema import GRADE_LIMITS, GRADE_OTHERWISE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` decimals.

    Both inputs are non-negative integers; a zero or NULL denominator gives
    NULL. Computed as ``(2 * f * n * 10^scale + d) div (2 * d) / 10^scale``.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    unit = 10**scale
    return F.when(d > 0, integer_divide(n * (2 * factor * unit) + d, d * 2).cast("double") / unit)


def integer_divide(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals (the remainder is removed first)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def half_up_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Percentage ``numerator * 100 / denominator`` rounded half up to 2 decimals."""
    return half_up_ratio(numerator, denominator, 2, factor=100)


def performance_grade(total_ms: str | Column, requests: str | Column) -> Column:
    """Grade of the unrounded mean latency ``total_ms / requests``.

    Compared exactly as ``total_ms < limit * requests``; no requests or no
    latency gives the lowest grade.
    """
    total = _col(total_ms)
    n = _col(requests)
    expr = None
    for limit, grade in GRADE_LIMITS:
        cond = (n > 0) & (total < n * limit)
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr.otherwise(F.lit(GRADE_OTHERWISE))


# Size units in steps of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def size_label(total_bytes: str | Column) -> Column:
    """Readable size: '0 B', '512.0 B', '1.5 KB', ... up to TB.

    The unit is the largest one (at most TB) whose value is at least 1; the
    value is rounded to one decimal, ties to even, using exact integer
    arithmetic on the byte count.
    """
    b = _col(total_bytes).cast("decimal(38,0)")
    unit_index = F.lit(0)
    for i in range(1, len(SIZE_UNITS)):
        unit_index = F.when(b >= F.lit(1024**i).cast("decimal(38,0)"), F.lit(i)).otherwise(unit_index)
    divisor = F.pow(F.lit(1024), unit_index).cast("decimal(38,0)")
    tenths = b * 10
    quotient = integer_divide(tenths, divisor)
    remainder2 = F.pmod(tenths, divisor) * 2
    rounded = (
        F.when(remainder2 > divisor, quotient + 1)
        .when((remainder2 == divisor) & (F.pmod(quotient, F.lit(2)) == 1), quotient + 1)
        .otherwise(quotient)
    ).cast("decimal(38,0)")
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    text = F.concat(
        integer_divide(rounded, F.lit(10)).cast("string"),
        F.lit("."),
        F.pmod(rounded, F.lit(10)).cast("int").cast("string"),
        F.lit(" "),
        F.element_at(units, unit_index + 1),
    )
    return F.when(b == 0, F.lit("0 B")).otherwise(text)
