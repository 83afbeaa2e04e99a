"""Builders for the DuckDB reference SQL that states what each query returns.

The reference SQL is an independent statement of every query over the
delivered tables, used to test the Spark plans.  Rounded figures are computed
from exact integers (sums scaled by 10^10 and counts), so the statement of
half-away and half-even rounding is exact and does not depend on binary
floating point.
"""

from __future__ import annotations

_SCALE = "10000000000"  # 10^10: input values are held with ten decimals.


def rounded_units(num: str, den: str, digits: int, mode: str = "half_up") -> str:
    """``num / den`` rounded to ``digits`` decimals, as an integer count of 10^-digits."""
    p = 10**digits
    n = f"(CAST({num} AS HUGEINT) * {p})"
    d = f"CAST({den} AS HUGEINT)"
    if mode == "half_up":
        q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    else:
        q0 = f"(abs({n}) // {d})"
        r = f"(abs({n}) - {q0} * {d})"
        q = f"({q0} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * {q} END)"


def round_ratio(num: str, den: str, digits: int, mode: str = "half_up") -> str:
    """Round the rational ``num / den`` of two integer expressions (den >= 0)."""
    p = 10**digits
    n = f"(CAST({num} AS HUGEINT) * {p})"
    d = f"CAST({den} AS HUGEINT)"
    if mode == "half_up":
        q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    elif mode == "half_even":
        q0 = f"(abs({n}) // {d})"
        r = f"(abs({n}) - {q0} * {d})"
        q = f"({q0} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    else:
        raise ValueError(mode)
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * {q} AS DOUBLE) / {p} END)"


def scaled_sum(x: str) -> str:
    """Sum of ``x`` as an integer count of 10^-10 units."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38,10))) * {_SCALE} AS HUGEINT)"


def mean_rounded(x: str, digits: int = 2, mode: str = "half_up") -> str:
    """Exact mean of the non-null values of ``x``, rounded."""
    return round_ratio(scaled_sum(x), f"(count({x}) * {_SCALE})", digits, mode)


def pct_rounded(num: str, den: str, digits: int = 1, mode: str = "half_up") -> str:
    """``100 * num / den`` for integer expressions, rounded."""
    return round_ratio(f"(100 * ({num}))", den, digits, mode)


def sum_rounded(x: str, digits: int = 2) -> str:
    """Exact sum of ``x`` rounded half away from zero."""
    return round_ratio(scaled_sum(x), _SCALE, digits)


def standardized(col: str) -> str:
    """Strip Unicode white space at both ends and title-case every run of letters."""
    stripped = f"regexp_replace({col}, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g')"
    runs = f"regexp_extract_all({stripped}, '\\p{{L}}+|\\P{{L}}+')"
    titled = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    )
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string({titled}, '') END"


def case_map(col: str, mapping: dict, cast: str | None = None) -> str:
    """``CASE col WHEN k THEN v ... END`` for a literal dictionary."""
    whens = " ".join(
        f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in mapping.items()
    )
    expr = f"(CASE {col} {whens} END)"
    return f"CAST({expr} AS {cast})" if cast else expr


def _lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


def with_ctes(ctes: str, query: str) -> str:
    """Prefix a query with a chain of common table expressions.

    A query that opens with its own ``WITH`` has its expressions appended to
    the chain.
    """
    body = query.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{query}"
