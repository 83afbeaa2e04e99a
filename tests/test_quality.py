"""Profiling and data-quality queries against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from loyalist import jobs
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.quality import PROFILE_SQL
from loyalist.plans.sql_text import with_ctes
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(PROFILE_SQL))
def test_matches_reference_sql(spark, medium_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, medium_dir), medium_dir, with_ctes(CUSTOMER_FEATURES_CTES, PROFILE_SQL[name]))


def test_column_roles(spark, small_dir):
    rows = jobs.column_roles(spark, small_dir).collect()
    f = jobs.build_customer_features(spark, small_dir)
    assert [r["column_name"] for r in rows] == f.columns
    roles = {r["column_name"]: r["role"] for r in rows}
    assert roles["customer_id"] == "id"
    assert roles["ltv_score"] == "numeric" and roles["segment"] == "categorical"
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["customer_id"] == "bigint" and types["age"] == "int"


def test_duplicates_on_built_rows(spark):
    from loyalist.operators.profile import duplicate_keys, duplicate_rows

    # made-up rows: one exact copy, one repeated key with a different age, NaN twice
    rows = spark.createDataFrame(
        [(1, 18, float("nan")), (1, 18, float("nan")), (2, 29, None), (2, 30, None), (3, None, 1.0)],
        "customer_id long, age int, rating double",
    )
    assert duplicate_rows(rows).first().asDict() == {"rows": 5, "duplicate_rows": 1}
    assert duplicate_keys(rows).first().asDict() == {
        "distinct_customers": 3, "duplicate_keys": 2, "customers_repeated": 2,
    }
