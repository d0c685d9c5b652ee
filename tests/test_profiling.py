"""Profiling: reference SQL, brute-force checks with pandas/numpy, and bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.plans import profile_jobs as J
from tests.oracle import assert_matches

CASES = [
    ("describe_table", J.DESCRIBE_TABLE_SQL),
    ("null_profile", J.NULL_PROFILE_SQL),
    ("period_rollup", J.PERIOD_ROLLUP_SQL),
    ("correlation_matrix", J.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, small_dir, name, sql):
    assert_matches(getattr(J, name)(spark, small_dir), small_dir, sql, digits=5)


def test_quartiles_hand_computed(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = profiling.describe(df).first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)


def test_yates_hand_computed():
    assert profiling.yates_chi2(10, 20, 30, 25) == pytest.approx(2.706155, abs=1e-6)
    assert profiling.yates_chi2(0, 0, 5, 5) == 0.0


def _perf_pandas(data_dir):
    return pd.read_parquet(f"{data_dir}/loan_performance.parquet")


def test_missingness_dependence_brute_force(spark, small_dir):
    pdf = _perf_pandas(small_dir)
    got = {(r[0], r[1]): r[2] for r in J.missingness_dependence(spark, small_dir).collect()}
    miss = pdf.isna()
    cands = [c for c in pdf.columns if miss[c].any()]
    assert len(got) == len(cands) * (len(cands) - 1) // 2
    for i, a in enumerate(cands):
        for b in cands[i + 1:]:
            ma, mb = miss[a].to_numpy(), miss[b].to_numpy()
            t = [int((ma & mb).sum()), int((ma & ~mb).sum()), int((~ma & mb).sum()), int((~ma & ~mb).sum())]
            assert got[(a, b)] == pytest.approx(profiling.yates_chi2(*t), rel=1e-9, abs=1e-12)


def test_imputation_shift_brute_force(spark, small_dir):
    import pyarrow.parquet as pq

    path = f"{small_dir}/loan_performance.parquet"
    doubles = [f.name for f in pq.read_schema(path) if str(f.type) == "double"]
    pdf = pd.read_parquet(path, columns=doubles).replace([np.inf, -np.inf], np.nan)
    got = {r[0]: (r[1], r[2]) for r in J.imputation_shift(spark, small_dir).collect()}
    cols = [c for c in pdf.columns if pdf[c].isna().any()]
    assert set(got) == set(cols)
    filled = pdf.fillna(pdf.mean())
    for c in cols:
        pair = pd.DataFrame({"x": pdf[c], "t": pdf["net_sales_proceeds"]}).dropna()
        exp_b = pair["x"].corr(pair["t"]) if len(pair) >= 2 else float("nan")
        exp_a = filled[c].corr(filled["net_sales_proceeds"])
        for g, e in zip(got[c], (exp_b, exp_a)):
            if e is None or (isinstance(e, float) and math.isnan(e)):
                assert g is None
            else:
                assert g == pytest.approx(e, abs=1e-6)


def test_histogram_against_numpy(spark, small_dir):
    s = pd.read_parquet(f"{small_dir}/loan_origination.parquet")["credit_score"].dropna()
    s = s[s != 9999].astype(float).to_numpy()
    counts, edges = np.histogram(s, bins="auto")
    got = J.histogram(spark, small_dir).orderBy("bin").collect()
    assert [r["count"] for r in got] == list(counts)
    assert [r["lower"] for r in got] == pytest.approx(list(edges[:-1]))


def test_kernel_density_brute_force(spark, small_dir):
    s = pd.read_parquet(f"{small_dir}/loan_origination.parquet")["credit_score"].dropna()
    v = s[s != 9999].astype(float).to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min(), v.max(), 200)
    exp = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    got = [r["density"] for r in J.kernel_density(spark, small_dir).orderBy("point").collect()]
    assert got == pytest.approx(list(exp), rel=1e-9)


def test_approx_quartiles_rank_bound(spark, small_dir):
    pdf = _perf_pandas(small_dir)
    for r in J.approx_quartiles(spark, small_dir).collect():
        v = pdf[r["column_name"]].astype(float).replace([np.inf, -np.inf], np.nan).dropna().to_numpy()
        assert r["count"] == len(v)
        for q, val in zip((0.25, 0.5, 0.75), (r["p25"], r["p50"], r["p75"])):
            if len(v) == 0:
                assert val is None
                continue
            assert (v < val).sum() <= (q + 0.01) * len(v)
            assert (v <= val).sum() >= (q - 0.01) * len(v)


def test_sample_rows_properties(spark, mid_dir):
    perf = spark.read.parquet(f"{mid_dir}/loan_performance.parquet")
    a = profiling.sample_rows(perf, 0.1, 42)
    b = profiling.sample_rows(perf.repartition(7, F.rand(5)), 0.1, 42)
    n, k = perf.count(), a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(perf).count() == 0
    assert 0.09 * n <= k <= 0.11 * n


def test_approx_distinct_levels_close_to_exact(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/loan_origination.parquet")
    for r in J.approx_distinct_levels(spark, small_dir).collect():
        exact = pdf[r["column_name"]].dropna().nunique()
        assert abs(r["levels"] - exact) <= 0.05 * exact
        assert r["nulls_present"] == bool(pdf[r["column_name"]].isna().any())


def test_profile_reports_run(spark, small_dir):
    for job in (J.profile_performance_table, J.profile_origination_table):
        out = job(spark, small_dir)
        assert out.filter("section = 'shape'").first()["value"] > 0


def test_histogram_given_edges(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.5, 3.0, 9999.0, None]], "x double")
    got = [tuple(r) for r in profiling.histogram(df, "x", edges=[1, 2, 3], exclude=[9999]).orderBy("bin").collect()]
    assert got == [(0, 1.0, 2.0, 1), (1, 2.0, 3.0, 3)]


def test_preset_report_sections(spark, small_dir):
    loans = spark.read.parquet(f"{small_dir}/loan_origination.parquet")
    rows = J.profile_origination_table(spark, small_dir).collect()
    n = loans.count()
    assert [r["value"] for r in rows if r["section"] == "shape"] == [n]
    assert sum(r["section"] == "preview" for r in rows) == 5 * (len(loans.columns) - 1)
    counts = {r["item"]: r["value"] for r in rows if r["section"] == "summary" and r["metric"] == "count"}
    assert set(counts) == set(profiling.numeric_columns(loans))
    for column, count in counts.items():
        bins = [r["value"] for r in rows if r["section"] == "histogram" and r["metric"] == "count" and r["item"].startswith(column + "|")]
        assert sum(bins) == count


def test_histograms_equal_single_histogram(spark):
    df = spark.createDataFrame([(float(i * i % 37), 5) for i in range(200)] + [(float("nan"), None)], "a double, b int")
    many = profiling.histograms(df, profiling.describe(df)).collect()
    for column in ("a", "b"):
        want = {tuple(r) for r in profiling.histogram(df, column).filter("count > 0").collect()}
        assert {tuple(r)[1:] for r in many if r["column_name"] == column} == want


def test_correlation_does_not_depend_on_other_columns(spark):
    from riskloom.operators.statistics import pairwise_pearson

    df = spark.range(50).select(
        (F.col("id") % 7).cast("double").alias("x"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 11).cast("double").alias("y"),
        F.lit(0.1).alias("k"),
        *[(F.col("id") * i % 13).cast("double").alias(f"z{i}") for i in range(15)],
    )
    wide = {r[:2]: r[2:] for r in pairwise_pearson(df, df.columns)}
    for x, y, pairs, corr in pairwise_pearson(df, ["x", "y", "k"]):
        assert wide[(x, y)] == (pairs, pytest.approx(corr) if corr is not None else None)
    assert wide[("x", "k")] == (50, None)


def test_imputing_a_constant_column_leaves_no_correlation(spark):
    rows = [(0.1 if i % 3 else None, float(i)) for i in range(50)]
    got = profiling.imputation_shift(spark.createDataFrame(rows, "flat double, target double"), "target", ["flat", "target"]).collect()
    assert [tuple(r) for r in got] == [("flat", None, None, None)]
