"""Numeric column expressions: exact means and ratios, rounding modes, binning.

Report figures are rounded from the *exact* mean or ratio, not from a binary
floating-point approximation of it.  Means are therefore summed as decimals
and divided with enough scale (18 digits) that rounding to a few decimals can
never be pushed across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used to hold a single input value exactly (ten decimal places).
VALUE_DECIMAL = "decimal(30,10)"
# Decimal used for counts and integer numerators.
COUNT_DECIMAL = "decimal(19,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Aggregate: the mean of the non-null values as a decimal with 18 decimals.

    Null when there are no values.
    """
    total = F.sum(_col(c).cast(VALUE_DECIMAL)).cast(VALUE_DECIMAL)
    return F.try_divide(total, F.count(_col(c)).cast(COUNT_DECIMAL))


def exact_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``scale * num / den`` for integer columns, as an exact decimal; null when den is 0."""
    n = (_col(num).cast("decimal(20,0)") * F.lit(scale).cast("decimal(4,0)")).cast(
        "decimal(24,0)"
    )
    return F.try_divide(n, _col(den).cast(COUNT_DECIMAL))


def exact_quotient(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` for decimal-valued columns, for totals below 10^18; null when den is 0."""
    n = (num.cast("decimal(26,8)") * F.lit(scale).cast("decimal(4,0)")).cast("decimal(29,8)")
    return F.try_divide(n, den.cast("decimal(26,8)"))


def round_half_up(c: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, digits).cast("double")


def round_half_even(c: Column, digits: int) -> Column:
    """Round an exact decimal half to even and return a double."""
    return F.bround(c, digits).cast("double")


def rint_round(c: str | Column, digits: int) -> Column:
    """Round a double half to even the way NumPy does: ``rint(x * 10^d) / 10^d``."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating-point NaN into null; other values are unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, is_float: bool) -> Column:
    """True where a value is null, or NaN for floating-point columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_float else col.isNull()


def bin_right_closed(c: str | Column, edges: list, labels: list[str]) -> Column:
    """Label right-closed bins ``(edges[i], edges[i+1]]``; outside values and null give null."""
    col = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def bin_by_edges(c: str | Column, upper_edges: list[float], labels: list[str]) -> Column:
    """Quantile bins: the first label whose upper edge is not below the value.

    ``upper_edges`` holds the inner edges (one fewer than labels); values above
    the last edge get the last label.  Ties share a bin; null stays null.
    """
    col = _col(c)
    expr = None
    for edge, label in zip(upper_edges, labels):
        cond = col <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(labels[-1])).otherwise(
        F.lit(None).cast("string")
    )


def check_distinct_edges(edges: list, what: str) -> None:
    """Fail when quantile edges repeat, since ties would make bins ambiguous."""
    if any(e is None for e in edges):
        return
    for a, b in zip(edges[:-1], edges[1:]):
        if a == b:
            raise ValueError(f"repeated quantile edges for {what}: {edges}")


def minmax_scale(c: str | Column, lo, hi) -> Column:
    """Scale to [0, 1] as ``x * s - lo * s`` with ``s = 1 / (hi - lo)``, or 1 when hi == lo; NaN is missing.

    The bounds are numbers, or double columns.
    """
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    value = F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))
    if isinstance(lo, Column):
        scale = F.when(hi == lo, 1.0).otherwise(F.try_divide(F.lit(1.0), hi - lo))
        return value * scale - lo * scale
    s = 1.0 if hi == lo else 1.0 / (float(hi) - float(lo))
    return value * F.lit(s) - F.lit(float(lo) * s)
