"""Statistical summaries against DuckDB, brute force and closed forms."""

from __future__ import annotations

import math

import pytest

from loyalist import jobs
from loyalist.operators import stats
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.sql_text import with_ctes
from loyalist.plans.statistics import STATISTICS_SQL, VALUE_COLUMNS
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(STATISTICS_SQL))
def test_matches_reference_sql(spark, medium_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, medium_dir), medium_dir, with_ctes(CUSTOMER_FEATURES_CTES, STATISTICS_SQL[name]), rel=1e-7)


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    f = jobs.build_customer_features(spark, medium_dir)
    approx = {(r["column_name"], r["p"]): r["value"] for r in jobs.approx_value_quantiles(spark, medium_dir).collect()}
    for col in VALUE_COLUMNS:
        values = sorted(r[0] for r in f.select(col).where(f[col].isNotNull()).collect())
        n = len(values)
        for (c, p), v in approx.items():
            if c != col:
                continue
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_shape_on_built_values(spark):
    # made-up values with known pandas skewness and kurtosis
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 5, 8, 20]], "purchase_amount double")
    row = stats.distribution_shape(df, "purchase_amount").first()
    assert row["median"] == 2.5
    assert abs(row["skewness"] - 2.210345) < 1e-6
    assert abs(row["kurtosis"] - 5.091230) < 1e-6


def test_t_distribution_closed_form(spark):
    df = spark.createDataFrame([(2.0, 2.0)], "t double, dof double")
    p = df.select(stats.student_t_two_sided_p(df.t, df.dof).alias("p")).first()["p"]
    assert abs(p - (1 - 2 / math.sqrt(6))) < 1e-12


def test_ttest_matches_direct_computation(spark, medium_dir):
    f = jobs.build_customer_features(spark, medium_dir)
    rows = f.select("promo_flag", "purchase_amount").where("purchase_amount IS NOT NULL").collect()
    g = {0: [r[1] for r in rows if r[0] == 0], 1: [r[1] for r in rows if r[0] == 1]}
    n0, n1 = len(g[0]), len(g[1])
    m0, m1 = sum(g[0]) / n0, sum(g[1]) / n1
    v0 = sum((x - m0) ** 2 for x in g[0]) / (n0 - 1)
    v1 = sum((x - m1) ** 2 for x in g[1]) / (n1 - 1)
    dof = n0 + n1 - 2
    t = (m0 - m1) / math.sqrt(((n0 - 1) * v0 + (n1 - 1) * v1) / dof * (1 / n0 + 1 / n1))
    out = jobs.promo_spend_ttest(spark, medium_dir).first()
    assert out["dof"] == dof and abs(out["t"] - t) < 1e-9
    assert 0.0 <= out["p"] <= 1.0


def test_constant_column_correlation_is_null(spark):
    # made-up rows: the flag never varies
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 1)], "a double, b int")
    row = stats.correlation_pairs(df, ["a", "b"]).first()
    assert row["r"] is None


def test_grouped_quantiles_and_preview(spark):
    from loyalist.operators.transforms import preview

    # made-up values in two groups
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 10.0), ("b", 20.0)], "g string, v double")
    out = {(r["g"], r["p"]): r["value"] for r in stats.quantiles(df, ["v"], [0.5], by=["g"]).collect()}
    assert out == {("a", 0.5): 2.0, ("b", 0.5): 15.0}
    ids = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2]], "customer_id long")
    assert [r[0] for r in preview(ids, 3).collect()] == [1, 2, 3]


def _brute_force_kde(values, points, pad):
    import numpy as np

    v = np.asarray(values, dtype="float64")
    n, s = len(v), v.std(ddof=1)
    h = s * n ** -0.2
    lo, hi = v.min(), v.max()
    start, stop = (lo - (hi - lo) / 2, hi + (hi - lo) / 2) if pad == "half_range" else (lo - 2 * h, hi + 2 * h)
    x = start + (np.arange(1, points + 1) - 1) * (stop - start) / (points - 1)
    dens = np.exp(-(((x[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return x, dens


@pytest.mark.parametrize("pad", ["half_range", "two_h"])
def test_kde_matches_brute_force_when_values_reach_few_grid_points(spark, pad):
    # made-up values: a tight cluster with repeats and far outliers, so most
    # values reach only a few dozen of the grid points; plus a constant group
    # and a single-value group, which give no curve
    cluster = [i * 0.01 for i in range(3000)] + [5.0] * 500
    far = [1000.0, 1000.25, -400.0]
    rows = [("a", v) for v in cluster + far] + [("a", None)]
    rows += [("b", 7.0)] * 20 + [("c", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    points = 1000
    got = stats.gaussian_kde(df, "v", ["g"], points, pad=pad).collect()
    assert {r["g"] for r in got} == {"a"}
    got = sorted(got, key=lambda r: r["point"])
    assert [r["point"] for r in got] == list(range(1, points + 1))
    x, dens = _brute_force_kde(cluster + far, points, pad)
    for r, xe, de in zip(got, x, dens):
        assert abs(r["x"] - xe) <= 1e-9 * max(1.0, abs(xe))
        assert abs(r["density"] - de) <= 1e-9 * max(de, 1e-300) + 1e-300


def test_histograms_of_several_series_in_one_pass(spark):
    # made-up rows: a spread column, a constant column and an all-null column
    rows = [(float(i), 2.0, None) for i in range(10)] + [(None, 2.0, None)]
    df = spark.createDataFrame(rows, "a double, c double, z double")
    got = stats.histograms(df, {"a5": ("a", 5), "c2": ("c", 2), "z3": ("z", 3)}).collect()
    by = {}
    for r in got:
        by.setdefault(r["series"], []).append(r)
    assert set(by) == {"a5", "c2"}
    a = sorted(by["a5"], key=lambda r: r["bin"])
    assert [r["customers"] for r in a] == [2, 2, 2, 2, 2]
    assert a[0]["lower"] == 0.0 and a[-1]["upper"] == 9.0
    assert all(abs(r["density"] - 2 / (10 * 1.8)) < 1e-12 for r in a)
    c = sorted(by["c2"], key=lambda r: r["bin"])
    assert [(r["lower"], r["upper"], r["customers"]) for r in c] == [(1.5, 2.0, 0), (2.0, 2.5, 11)]
