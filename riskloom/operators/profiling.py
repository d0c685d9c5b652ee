"""Table profiling: summaries, quantiles, nulls, histograms, densities,
missingness dependence, correlations and approximate distinct counts.

Every statistic is an aggregate over the distributed table; only a few
numbers per column (or per column pair) reach the driver, and the results
are returned as small DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import finite_or_null
from riskloom.operators.statistics import REL_TOL, exact_quantiles, finite_view, pairwise_pearson, pearson_from_moments
from riskloom.session import materialize

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
_FLOATING = (T.DoubleType, T.FloatType)

# Upper critical value of chi-square with one degree of freedom at p = 0.05.
CHI2_1DF_CRITICAL_05 = 3.841458820694124


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _missing(df: DataFrame, c: str):
    """Null, or NaN for floating columns."""
    col = F.col(c)
    if c in floating_columns(df):
        return col.isNull() | F.isnan(col)
    return col.isNull()


DESCRIBE_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("table_rows", T.LongType()),
     T.StructField("count", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ["mean", "std", "min", "p25", "p50", "p75", "max"]]
)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of finite values."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    view = finite_view(df, cols)
    row = view.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    qs = exact_quantiles(df, cols)
    out = []
    for i, c in enumerate(cols):
        cnt = row[f"c{i}"]
        std = row[f"s{i}"] if cnt >= 2 else None
        q = qs[c]
        out.append((c, row["__n"], cnt, row[f"m{i}"], std, row[f"lo{i}"], q[0], q[1], q[2], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(out, DESCRIBE_SCHEMA)


def approx_quartiles(df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.01) -> DataFrame:
    """Quartiles within ``rank_error`` of the exact rank, from mergeable sketches."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    accuracy = int(math.ceil(10.0 / rank_error))
    view = finite_view(df, cols)
    row = view.agg(
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}") for i, c in enumerate(cols)],
    ).first()
    out = []
    for i, c in enumerate(cols):
        q = row[f"q{i}"] or [None, None, None]
        out.append((c, row[f"c{i}"], *[None if v is None else float(v) for v in q]))
    schema = "column_name string, count bigint, p25 double, p50 double, p75 double"
    return df.sparkSession.createDataFrame(out, schema)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep a row when a seeded hash of all its values falls below ``fraction``.

    The decision depends only on the seed and the row's own values, so
    identical rows are kept together and partitioning cannot change it.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)
    return df.filter(u < fraction)


def null_profile(df: DataFrame) -> DataFrame:
    """missing (null or NaN), null_ratio and has_missing per column."""
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    ).first()
    n = row["__n"]
    out = [(c, row[f"n{i}"], (row[f"n{i}"] / n) if n else None, row[f"n{i}"] > 0) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(out, "column_name string, missing bigint, null_ratio double, has_missing boolean")


def histogram(
    values: DataFrame, column: str, edges: Sequence[float] | None = None, exclude: Sequence[float] = ()
) -> DataFrame:
    """Histogram with automatic width, or with given ``edges``.

    Automatic width is min(Sturges, Freedman-Diaconis); Freedman-Diaconis is
    skipped when the IQR is 0, and a constant column gets one bin
    [v - 0.5, v + 0.5].  Bins are [lower, upper) with the last closed.
    Values in ``exclude`` (not-available codes) are left out.
    """
    spark = values.sparkSession
    v = values.select(finite_or_null(F.col(column).cast("double")).alias("v")).filter(F.col("v").isNotNull())
    if exclude:
        v = v.filter(~F.col("v").isin(*[float(x) for x in exclude]))
    if edges is not None:
        return _histogram_given(v, sorted(float(e) for e in edges))
    st = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    schema = "bin int, lower double, upper double, count bigint"
    if not n:
        return spark.createDataFrame([], schema)
    q25, _, q75 = exact_quantiles(v, ["v"])["v"]
    lo, hi, bins = _automatic_bins(n, lo, hi, q75 - q25)
    step = (hi - lo) / bins
    counts = v.groupBy(_bin_of(F.col("v"), lo, step, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(step)).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(step)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def _automatic_bins(n: int, lo: float, hi: float, iqr: float) -> tuple[float, float, int]:
    """(lowest edge, highest edge, number of bins) of an automatic histogram."""
    if hi == lo:
        return lo - 0.5, hi + 0.5, 1
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    fd = 2.0 * iqr / n ** (1.0 / 3.0)
    width = min(sturges, fd) if fd > 0 else sturges
    return lo, hi, max(1, math.ceil((hi - lo) / width))


def _bin_of(v: Column, lo: float, step: float, bins: int) -> Column:
    """Number of the bin [lower, upper) that holds ``v``, corrected for floating error at the edges."""
    idx = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(step)).cast("int"), F.lit(0)), F.lit(bins - 1))
    lower_of = lambda i: F.lit(lo) + i.cast("double") * F.lit(step)
    idx = F.when((v < lower_of(idx)) & (idx > 0), idx - 1).otherwise(idx)
    return F.when((v >= lower_of(idx + 1)) & (idx < bins - 1), idx + 1).otherwise(idx)


def histograms(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Automatic histograms of all columns of a ``describe`` summary, counted in one scan.

    Returns (column_name, bin, lower, upper, count) for bins that hold a value.
    """
    edges = {
        r["column_name"]: _automatic_bins(r["count"], r["min"], r["max"], r["p75"] - r["p25"])
        for r in summary.collect() if r["count"]
    }
    view = finite_view(df, list(edges))
    tagged = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(c).isNotNull(), _bin_of(F.col(c), lo, (hi - lo) / bins, bins)).alias("bin"),
        )
        for c, (lo, hi, bins) in edges.items()
    ]
    empty = F.array().cast("array<struct<column_name:string,bin:int>>")
    counts = view.select(F.inline(F.array(*tagged) if tagged else empty)).filter(F.col("bin").isNotNull())
    counts = counts.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.createDataFrame(
        [(c, lo, hi, bins) for c, (lo, hi, bins) in edges.items()], "column_name string, lo double, hi double, bins int"
    )
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    return counts.join(grid, "column_name").select(
        "column_name", "bin", (F.col("lo") + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * step).alias("upper"),
        "count",
    )


def _histogram_given(v: DataFrame, edges: list[float]) -> DataFrame:
    """Counts per given bin [e_i, e_{i+1}), the last bin closed; values outside are not counted."""
    from riskloom.operators.ordering import range_tag

    spark = v.sparkSession
    bins = len(edges) - 1
    if bins < 1:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    tag = range_tag([F.col("v")], [(e,) for e in edges[1:-1]], [T.DoubleType()])
    inside = v.filter((F.col("v") >= edges[0]) & (F.col("v") <= edges[-1]))
    counts = inside.groupBy(tag.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double")
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def kernel_density(values: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, h = s * n^(-1/5).  Repeated values are counted
    once with their multiplicity, then all grid points are summed in one
    aggregate, so the work is one pass over the distinct values.
    """
    spark = values.sparkSession
    v = values.select(finite_or_null(F.col(column).cast("double")).alias("v")).filter(F.col("v").isNotNull())
    st = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s = st["n"], st["s"]
    schema = "point int, x double, density double"
    if not n or n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    lo, hi = st["lo"], st["hi"]
    grid = [lo + (hi - lo) * k / (points - 1) for k in range(points)]
    distinct = v.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    aggs = [
        F.sum(F.col("w") * F.exp(-F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2) / 2.0)).alias(f"d{k}")
        for k, x in enumerate(grid)
    ]
    row = distinct.agg(*aggs).first()
    return spark.createDataFrame([(k, x, row[f"d{k}"] * norm) for k, x in enumerate(grid)], schema)


def period_rollup(df: DataFrame, period: str, name: str = "year", count_name: str = "loans") -> DataFrame:
    """Rows per year of a YYYYMM column, every year present."""
    return df.groupBy(F.floor(F.col(period) / 100).cast("int").alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def missingness_dependence(df: DataFrame) -> DataFrame:
    """Yates-corrected chi-square on the missing indicators of every pair of columns with missing values.

    Rows are counted by the set of columns missing in them, and pairs from
    those sets: one pass over the table, and one expression per column in it.
    """
    patterns = df.groupBy(F.array_compact(F.array(*[F.when(_missing(df, c), i) for i, c in enumerate(df.columns)])).alias("columns")).count()
    patterns = materialize(patterns, "missing_patterns")
    one = F.explode("columns").alias("i")
    singles = {r["i"]: r["n"] for r in patterns.select(one, "count").groupBy("i").agg(F.sum("count").alias("n")).collect()}
    both = patterns.select(one, "columns", "count").select("i", F.explode("columns").alias("j"), "count").filter("i < j")
    pairs = {(r["i"], r["j"]): r["n"] for r in both.groupBy("i", "j").agg(F.sum("count").alias("n")).collect()}
    n = patterns.agg(F.sum("count")).first()[0]
    out = []
    for i, j in combinations(sorted(singles), 2):
        a = pairs.get((i, j), 0)
        b, c = singles[i] - a, singles[j] - a
        stat = yates_chi2(a, b, c, n - a - b - c)
        out.append((df.columns[i], df.columns[j], stat, stat > CHI2_1DF_CRITICAL_05))
    return df.sparkSession.createDataFrame(out, "column_1 string, column_2 string, statistic double, dependent boolean")


def yates_chi2(a: int, b: int, c: int, d: int) -> float:
    """Chi-square with continuity correction of the 2x2 table [[a, b], [c, d]]."""
    n = a + b + c + d
    den = (a + b) * (c + d) * (a + c) * (b + d)
    if den == 0:
        return 0.0
    return n * max(abs(a * d - b * c) - n / 2.0, 0.0) ** 2 / den


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson of every column pair on pairwise-complete rows, with the pair count."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    rows = pairwise_pearson(df, cols)
    return df.sparkSession.createDataFrame(rows, "column_1 string, column_2 string, pairs bigint, corr double")


def imputation_shift(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Correlation with ``target`` before and after mean imputation of each column.

    Missing means null, NaN or infinite.  Columns are the floating columns
    with a missing value (the target included).
    """
    spark = df.sparkSession
    floats = list(columns) if columns is not None else floating_columns(df)
    view = finite_view(df, floats)
    st = view.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(floats)],
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(floats)],
    ).first()
    n = st["__n"]
    cols = [c for i, c in enumerate(floats) if st[f"c{i}"] < n]
    means = {c: st[f"m{floats.index(c)}"] for c in floats}
    schema = "column_name string, corr_before double, corr_after double, change double"
    if not cols:
        return spark.createDataFrame([], schema)
    before = _corr_with(view, target, cols)
    imputed = view.select(
        *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if means[c] is not None else F.col(c) for c in floats]
    )
    after = _corr_with(imputed, target, cols)
    out = []
    for c in cols:
        b, a = before[c], after[c]
        out.append((c, b, a, None if a is None or b is None else a - b))
    return spark.createDataFrame(out, schema)


def _corr_with(view: DataFrame, target: str, cols: Sequence[str]) -> dict:
    """Pearson of each column with ``target`` on pairwise-complete rows, in one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        y, x = F.col(c), F.col(target)
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_avgx(y, x).alias(f"mx{i}"),
            F.regr_avgy(y, x).alias(f"my{i}"),
        ]
    row = view.agg(*aggs).first()

    def spread(i: int, side: str) -> float | None:
        """Squared deviations of one side; none where they are only the rounding of a constant."""
        found, mean = row[f"s{side}{side}{i}"], row[f"m{side}{i}"]
        return found if found is None or found > REL_TOL * (found + row[f"n{i}"] * mean**2) else 0.0

    return {c: pearson_from_moments(row[f"n{i}"], spread(i, "x"), spread(i, "y"), row[f"sxy{i}"]) for i, c in enumerate(cols)}


def approx_distinct_levels(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of string columns, with an exact null flag.

    The columns are stacked into (column, value) rows and grouped by column,
    so the plan holds one sketch buffer instead of one per column.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])))
    got = {
        r["column_name"]: (r["levels"], bool(r["n"]))
        for r in long.groupBy("column_name").agg(
            F.approx_count_distinct("v", rsd).alias("levels"), F.max(F.col("v").isNull().cast("int")).alias("n")
        ).collect()
    }
    out = [(c, *got.get(c, (0, False))) for c in cols]
    return df.sparkSession.createDataFrame(out, "column_name string, levels bigint, nulls_present boolean")


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    return df.limit(rows)
