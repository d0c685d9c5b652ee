"""Profiling jobs over the monthly and origination tables, and preset reports.

``*_SQL`` constants restate exact results in plain SQL (DuckDB dialect) and
serve as test oracles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import profiling
from riskloom.operators.cleaning import numeric_sentinels
from riskloom.schemas import LOAN_KEY, NUMERIC_SENTINELS, PERFORMANCE_FIELDS, PERIOD, TIME_KEY
from riskloom.sources.tables import origination, performance

CREDIT_SCORE = "credit_score"
NET_SALES = "net_sales_proceeds"
PERFORMANCE_NUMERIC = [n for n, t in PERFORMANCE_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit scores with the not-available code and nulls excluded."""
    return numeric_sentinels(origination(spark, data_dir).select(CREDIT_SCORE), {CREDIT_SCORE: NUMERIC_SENTINELS[CREDIT_SCORE]})


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(performance(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quartiles(performance(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sample_rows(performance(spark, data_dir), 0.1, 42)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(performance(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_scores(spark, data_dir), CREDIT_SCORE)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.kernel_density(_scores(spark, data_dir), CREDIT_SCORE)


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.period_rollup(origination(spark, data_dir), TIME_KEY)


def missingness_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missingness_dependence(performance(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(performance(spark, data_dir))


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.imputation_shift(performance(spark, data_dir), NET_SALES)


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_levels(origination(spark, data_dir))


SUMMARY_METRICS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _section(df: DataFrame, section: str, item: str | Column, metrics: list[str]) -> DataFrame:
    """(section, item, metric, value, text): one row per row of ``df`` and metric."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.expr(f"try_cast(`{m}` AS double)").alias("value"), F.col(m).cast("string").alias("text"))
        for m in metrics
    ])
    name = F.col(item) if isinstance(item, str) else item
    return df.select(F.lit(section).alias("section"), name.cast("string").alias("item"), F.inline(pairs))


def _common_sections(table: DataFrame, cleaned: DataFrame) -> list[DataFrame]:
    """Preview, row count, summary, null ratios and distributions of every numeric column."""
    summary = profiling.describe(cleaned)
    return [
        _section(profiling.preview(table), "preview", LOAN_KEY, [c for c in table.columns if c != LOAN_KEY]),
        _section(table.agg(F.count(F.lit(1)).alias("rows")), "shape", F.lit("table"), ["rows"]),
        _section(summary, "summary", "column_name", SUMMARY_METRICS),
        _section(profiling.null_profile(table), "nulls", "column_name", ["missing", "null_ratio"]),
        _section(
            profiling.histograms(cleaned, summary), "histogram", F.concat_ws("|", "column_name", "bin"), ["lower", "upper", "count"]
        ),
    ]


def profile_performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset report of the monthly table in one long table.

    Sections: preview, row count, summary, null ratios and histograms of all
    numeric columns, rows per reporting year, missingness tests and
    correlations.
    """
    perf = performance(spark, data_dir)
    pair = F.concat_ws("|", "column_1", "column_2")
    parts = _common_sections(perf, perf) + [
        _section(profiling.period_rollup(perf, PERIOD, "year", "rows"), "rows_per_year", "year", ["rows"]),
        _section(
            profiling.missingness_dependence(perf).withColumn("dependent", F.col("dependent").cast("int")),
            "missingness", pair, ["statistic", "dependent"],
        ),
        _section(profiling.correlation_matrix(perf), "correlation", pair, ["pairs", "corr"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_origination_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset report of the origination table: preview, row count, summary, null
    ratios and histograms of all numeric columns, with not-available codes excluded."""
    loans = origination(spark, data_dir)
    return reduce(DataFrame.unionByName, _common_sections(loans, numeric_sentinels(loans)))


# ---------------------------------------------------------------- reference SQL


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"


DESCRIBE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS table_rows, count({_fin(c)}) AS count, avg({_fin(c)}) AS mean, "
    f"stddev_samp({_fin(c)}) AS std, min({_fin(c)}) AS min, quantile_cont({_fin(c)}, 0.25) AS p25, "
    f"quantile_cont({_fin(c)}, 0.5) AS p50, quantile_cont({_fin(c)}, 0.75) AS p75, max({_fin(c)}) AS max "
    f"FROM loan_performance"
    for c in PERFORMANCE_NUMERIC
)


def _miss(c: str, t: T.DataType) -> str:
    return f"({c} IS NULL OR isnan({c}))" if isinstance(t, T.DoubleType) else f"({c} IS NULL)"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss(c, t)}) AS missing, "
    f"count(*) FILTER (WHERE {_miss(c, t)})::DOUBLE / count(*) AS null_ratio, "
    f"count(*) FILTER (WHERE {_miss(c, t)}) > 0 AS has_missing FROM loan_performance"
    for c, t in PERFORMANCE_FIELDS
)

PERIOD_ROLLUP_SQL = """
SELECT (first_payment_date // 100)::INTEGER AS year, count(*) AS loans FROM loan_origination GROUP BY 1
"""


def _corr_sql() -> str:
    parts = []
    cols = PERFORMANCE_NUMERIC
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = _fin(a), _fin(b)
            parts.append(
                f"SELECT '{a}' AS column_1, '{b}' AS column_2, regr_count({y}, {x}) AS pairs, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS corr "
                f"FROM loan_performance"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()
