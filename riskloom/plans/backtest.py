"""Test the default model as it would have been used, year by year.

For each first-payment year a model is trained on the loans of earlier years,
with the labels known when the year began, and scores the loans of that year.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.labels import DEFAULT_HORIZON, labels_known_by
from riskloom.operators.metrics import roc_auc
from riskloom.operators.training import TreeParams, fit_and_score_groups
from riskloom.plans.features import fit_preparation
from riskloom.plans.model_jobs import LOGGED_BEST
from riskloom.schemas import FLAG, LABEL, LOAN_KEY, MODEL_COLUMNS, PROGRESS_LABEL, TIME_KEY
from riskloom.session import materialize
from riskloom.sources.tables import label_inputs, origination

YEAR = "test_year"
#: After every possible reporting year.
_ALL_ROWS = 10_000
#: Preparations fitted at the same time; each is a series of short jobs.
_PARALLEL = 4


def backtest_loans(loans: DataFrame, perf: DataFrame, years: list[int], horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Train and test loans of each year: ``test_year``, key, both labels, and a flag 'train' or 'test'.

    Loans without a healthy row in their window are left out.
    """
    first_year = F.floor(F.col(TIME_KEY) / 100).cast("int")
    labels = labels_known_by(perf, [*years, _ALL_ROWS], horizon).filter("healthy_rows > 0")
    known = loans.select(LOAN_KEY, first_year.alias("first_year")).join(labels, LOAN_KEY)
    is_test = F.col("known_by") == _ALL_ROWS
    used = F.when(is_test, F.col("first_year").isin(years)).otherwise(F.col("first_year") < F.col("known_by"))
    return known.filter(used).select(
        F.when(is_test, F.col("first_year")).otherwise(F.col("known_by")).alias(YEAR),
        LOAN_KEY, LABEL, PROGRESS_LABEL, F.when(is_test, "test").otherwise("train").alias(FLAG),
    )


def walk_forward(loans: DataFrame, perf: DataFrame, params: TreeParams = LOGGED_BEST, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """One row per first-payment year but the earliest: sizes, and how the year's loans were scored."""
    spark = loans.sparkSession
    years = [r[0] for r in loans.select(F.floor(F.col(TIME_KEY) / 100).cast("int").alias(YEAR)).distinct().orderBy(YEAR).collect()][1:]
    cases = materialize(backtest_loans(loans, perf, years, horizon), "backtest_loans")
    counts = cases.groupBy(YEAR).agg(*[
        value.alias(f"{flag}_{name}")
        for flag in ("train", "test")
        for name, value in (("loans", F.count_if(F.col(FLAG) == flag)), ("defaults", F.count_if((F.col(FLAG) == flag) & (F.col(LABEL) == 1))))
    ])
    counts = materialize(counts, "backtest_counts")
    can_fit = counts.filter("train_defaults between 1 and train_loans - 1 and test_loans > 0")

    def prepared(year: int) -> DataFrame:
        dataset = loans.select(*MODEL_COLUMNS).join(cases.filter(F.col(YEAR) == year).drop(YEAR), LOAN_KEY)
        preparation = fit_preparation(dataset)
        wide = preparation.transform(dataset, keep=[LOAN_KEY, FLAG, LABEL])
        features = F.array(*[F.col(c).cast("double") for c in preparation.features]).cast("array<double>")
        rows = wide.select(F.lit(year).alias(YEAR), LOAN_KEY, LABEL, (F.col(FLAG) == "train").alias("train"), features.alias("x"))
        return materialize(rows, "backtest_features")

    table = spark.createDataFrame([(year,) for year in years], f"{YEAR} int").join(counts, YEAR, "left").fillna(0)
    with ThreadPoolExecutor(_PARALLEL) as pool:
        by_year = list(pool.map(prepared, [r[YEAR] for r in can_fit.collect()]))
    if not by_year:
        return table.select("*", F.lit(None).cast("double").alias("auc"), F.lit(None).cast("double").alias("mean_score"))
    rows = by_year[0]
    for more in by_year[1:]:
        rows = rows.unionByName(more)
    scored = materialize(fit_and_score_groups(rows, params, YEAR), "backtest_scores")
    results = roc_auc(scored, group=YEAR).select(YEAR, "auc").join(scored.groupBy(YEAR).agg(F.avg("score").alias("mean_score")), YEAR)
    return table.join(results, YEAR, "left")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(origination(spark, data_dir), label_inputs(spark, data_dir))
