"""Data-quality checks on the snapshot: stated domains, quarantine of failing customers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.sources.tables import workspace, write_version


def _outside(c: str, allowed: list[str]) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(*allowed)


def domain_rules() -> dict[str, Column]:
    """Rule name (the column it checks) to the condition that breaks it."""
    age = F.col("age")
    amount = F.col("purchase_amount")
    rating = F.col("review_rating")
    return {
        "age": age.isNull() | (age < 18) | (age > 70),
        "category": _outside("category", S.CATEGORIES),
        "discount_applied": _outside("discount_applied", S.YES_NO),
        "gender": _outside("gender", S.GENDERS),
        "previous_purchases": F.col("previous_purchases").isNull() | (F.col("previous_purchases") < 0),
        "promo_code_used": _outside("promo_code_used", S.YES_NO),
        "purchase_amount": amount.isNull() | F.isnan(amount) | (amount <= 0),
        "purchase_frequency": _outside("purchase_frequency", S.FREQUENCY_ORDER),
        "review_rating": rating.isNotNull() & ((rating < 1) | (rating > 5)),
        "season": _outside("season", S.SEASONS),
        "shipping_type": _outside("shipping_type", list(S.URGENCY_SCORES)),
        "subscription_status": _outside("subscription_status", S.YES_NO),
    }


def with_reasons(cleaned: DataFrame) -> DataFrame:
    """Every cleaned row with ``reasons``: the sorted names of the rules it breaks."""
    rules = domain_rules()
    flags = [F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]
    return cleaned.withColumn("reasons", F.array_compact(F.array(*flags)))


def validate_snapshot(cleaned: DataFrame) -> DataFrame:
    """Customers breaking at least one domain rule, with the rules they break."""
    return with_reasons(cleaned).where(F.size("reasons") > 0).select("customer_id", "reasons")


@dataclass(frozen=True)
class ValidationTables:
    quarantine_path: str
    passing_path: str


def write_validation(spark: SparkSession, cleaned: DataFrame, base: str | None = None) -> ValidationTables:
    """Write failing customers (with reasons) and passing customers as separate tables."""
    base = base or workspace(spark)
    checked = with_reasons(cleaned)
    quarantine = write_version(
        checked.where(F.size("reasons") > 0).select("customer_id", "reasons"), base, "snapshot_quarantine"
    )
    passing = write_version(
        checked.where(F.size("reasons") == 0).drop("reasons"), base, "snapshot_validated"
    )
    return ValidationTables(quarantine, passing)


def _statements() -> dict[str, str]:
    from loyalist.plans.sql_text import in_list

    def outside(c: str, allowed: list[str]) -> str:
        return f"({c} IS NULL OR {c} NOT IN {in_list(allowed)})"

    rules = {
        "age": "(age IS NULL OR age < 18 OR age > 70)",
        "category": outside("category", S.CATEGORIES),
        "discount_applied": outside("discount_applied", S.YES_NO),
        "gender": outside("gender", S.GENDERS),
        "previous_purchases": "(previous_purchases IS NULL OR previous_purchases < 0)",
        "promo_code_used": outside("promo_code_used", S.YES_NO),
        "purchase_amount": "(purchase_amount IS NULL OR isnan(purchase_amount) OR purchase_amount <= 0)",
        "purchase_frequency": outside("purchase_frequency", S.FREQUENCY_ORDER),
        "review_rating": "(review_rating IS NOT NULL AND (review_rating < 1 OR review_rating > 5))",
        "season": outside("season", S.SEASONS),
        "shipping_type": outside("shipping_type", list(S.URGENCY_SCORES)),
        "subscription_status": outside("subscription_status", S.YES_NO),
    }
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(rules.items()))
    return {
        "validate_snapshot": f"""
SELECT customer_id, reasons FROM (
  SELECT customer_id, list_filter([{items}], lambda x: x IS NOT NULL) AS reasons FROM cleaned)
WHERE len(reasons) > 0""",
    }


# Reference statements over the feature CTE chain (``cleaned`` is the clean snapshot).
QUALITY_SQL = _statements()


# ---------------------------------------------------------------- profiling the snapshot and features

def label_columns_after_cleaning(f: DataFrame) -> list[str]:
    """String columns of the feature table whose labels are checked after cleaning."""
    from loyalist.operators.profile import string_columns

    return string_columns(f, exclude=("location",))


def promo_discount_crosstab(f: DataFrame) -> DataFrame:
    from loyalist.operators.profile import crosstab_margins

    return crosstab_margins(f, "discount_applied", "promo_code_used")


def loyalty_crosstab(f: DataFrame) -> DataFrame:
    from loyalist.operators.profile import binary_crosstab

    return binary_crosstab(f, "is_loyal_behavioral", "is_loyal_commercial")


def _profile_statements() -> dict[str, str]:
    from loyalist.plans.sql_text import round_ratio

    raw_cols = [*S.SNAPSHOT_COLUMNS, "source_file", "loaded_at", "remarks"]
    floats = {"purchase_amount", "review_rating", "prev_norm", "spend_norm", "rating_norm",
              "freq_norm", "ltv_score", "commitment_score"}

    def missing(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in floats else f"{c} IS NULL"

    overview = " + ".join(f"count(*) FILTER (WHERE {missing(c)})" for c in raw_cols)
    numeric = [c for c in S.FEATURE_COLUMNS if c not in ("customer_id",) and c in _NUMERIC]
    summary = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM f"
        for c in numeric
    )
    strings = [c for c in S.FEATURE_COLUMNS if c not in _NUMERIC]
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS customers FROM f "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in strings
    )
    raw_missing = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c)}) AS n FROM snapshot" for c in raw_cols
    )
    feature_missing = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c)}) AS n FROM f" for c in S.FEATURE_COLUMNS
    )
    labels = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS INTEGER) AS n_labels, "
        f"coalesce(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL))), []) AS labels FROM f"
        for c in strings if c != "location"
    )
    return {
        "table_overview": f"""
SELECT count(*) AS rows, CAST({len(raw_cols)} AS INTEGER) AS columns,
  CAST({overview} AS BIGINT) AS missing_cells FROM snapshot""",
        "numeric_summary": summary,
        "value_counts": f"""
SELECT column_name, value, customers,
  {round_ratio('100 * customers', 'sum(customers) OVER (PARTITION BY column_name)', 2, 'half_even')} AS pct
FROM ({counts})""",
        "null_counts": f"""
SELECT column_name, r.n AS raw_nulls, x.n AS feature_nulls
FROM ({raw_missing}) r FULL OUTER JOIN ({feature_missing}) x USING (column_name)""",
        "duplicate_rows": """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper_rows)) AS duplicate_rows
FROM shopper_rows""",
        "duplicate_keys": """
WITH k AS (SELECT customer_id, count(*) AS c FROM shopper_rows GROUP BY customer_id)
SELECT count(*) AS distinct_customers, CAST(sum(c) - count(*) AS BIGINT) AS duplicate_keys,
  count(*) FILTER (WHERE c > 1) AS customers_repeated FROM k""",
        "distinct_labels": labels,
        "promo_discount_crosstab": """
WITH kept AS (SELECT discount_applied AS a, promo_code_used AS b FROM f
              WHERE discount_applied IS NOT NULL AND promo_code_used IS NOT NULL),
grid AS (SELECT a, b FROM (SELECT DISTINCT a FROM kept) CROSS JOIN (SELECT DISTINCT b FROM kept)),
cells AS (SELECT grid.a, grid.b, count(kept.a) AS c FROM grid LEFT JOIN kept USING (a, b) GROUP BY ALL)
SELECT CASE WHEN grouping(a) = 1 THEN 'Total' ELSE a END AS discount_applied,
       CASE WHEN grouping(b) = 1 THEN 'Total' ELSE b END AS promo_code_used,
       CAST(sum(c) AS BIGINT) AS customers
FROM cells GROUP BY CUBE (a, b)""",
        "loyalty_crosstab": """
WITH grid AS (SELECT a, b FROM (VALUES (0), (1)) x(a) CROSS JOIN (VALUES (0), (1)) y(b)),
cells AS (SELECT a, b, count(f.customer_id) AS c FROM grid
          LEFT JOIN f ON f.is_loyal_behavioral = a AND f.is_loyal_commercial = b GROUP BY ALL)
SELECT CASE WHEN grouping(a) = 1 THEN 'Total' ELSE CAST(a AS VARCHAR) END AS is_loyal_behavioral,
       CASE WHEN grouping(b) = 1 THEN 'Total' ELSE CAST(b AS VARCHAR) END AS is_loyal_commercial,
       CAST(sum(c) AS BIGINT) AS customers
FROM cells GROUP BY CUBE (a, b)""",
    }


_NUMERIC = {
    "customer_id", "age", "purchase_amount", "review_rating", "previous_purchases", "discount_flag",
    "promo_flag", "subscription_flag", "freq_score", "prev_norm", "spend_norm", "rating_norm",
    "freq_norm", "ltv_score", "satisfaction_flag", "urgency_score", "is_loyal_behavioral",
    "is_loyal_commercial", "commitment_score",
}

PROFILE_SQL = {**_profile_statements(), **QUALITY_SQL}
