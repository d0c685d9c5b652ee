"""Model jobs: cross-validation, parameter search, training, scoring,
comparison of variants, persistence and scoring of new deliveries.

The full run (``run_training``) fits every preparation stage on train rows,
searches tree parameters by cross-validated AUC, fits the final model, scores
every loan and saves all artifacts.  Jobs that need "the saved result" load
it from the artifact folder instead of repeating the search.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import training as T
from riskloom.operators.cleaning import cast_types, categorical_sentinels, numeric_sentinels
from riskloom.operators.drift import band_profile, stability_index
from riskloom.operators.explanations import explain_scores, model_leaves
from riskloom.operators.ingest import latest_lines
from riskloom.operators.metrics import evaluate_scores, roc_auc
from riskloom.plans.features import Preparation, fit_preparation
from riskloom.plans.split_jobs import model_dataset
from riskloom.schemas import CATEGORICAL_FEATURES, FLAG, LABEL, LOAN_KEY, NUMERIC_FEATURES, ORIGINATION_FIELDS
from riskloom.session import artifact_dir, materialize, path_exists
from riskloom.sources.delivery import ORIGINATION_LAYOUT, annotate, valid_rows
from riskloom.sources.tables import origination, origination_lines

KEEP = [LOAN_KEY, FLAG, LABEL]
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000
# Parameters of the best logged run, used where a job fixes them.
LOGGED_BEST = T.TreeParams(eta=0.072, rounds=89, max_depth=7, subsample=1.0, colsample_bytree=1.0, min_child_weight=3)


def sized(df: DataFrame) -> DataFrame:
    """Repartition to one partition a core, if each gets enough rows, and keep in memory.

    Tree fits run several stages per boosting round, and every partition adds
    its own sums to each.  Small tables therefore get fewer partitions than
    there are cores, and large ones more only beyond a million rows each.
    """
    return df.repartition(partitions_for(df.count(), df.sparkSession.sparkContext.defaultParallelism)).persist()


def partitions_for(rows: int, cores: int) -> int:
    return max(1, min(cores, math.ceil(rows / MIN_PARTITION_ROWS)), math.ceil(rows / MAX_PARTITION_ROWS))


@dataclass
class PreparedData:
    preparation: Preparation
    data: DataFrame  # KEEP + features vector, all rows
    train: DataFrame

    @property
    def features(self) -> list[str]:
        return self.preparation.features


def prepare(dataset: DataFrame, derived: bool = False, only: list[str] | None = None) -> PreparedData:
    prep = fit_preparation(dataset, derived, only)
    wide = materialize(prep.transform(dataset, keep=KEEP), "prepared_wide")
    data = sized(T.assemble(wide, prep.features, keep=KEEP))
    train = sized(data.filter(F.col(FLAG) == "train"))
    return PreparedData(prep, data, train)


def _folded(p: PreparedData, k: int = 5) -> DataFrame:
    return sized(materialize(T.assign_folds(p.train, k), "folds"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(model_dataset(spark, data_dir))
    return T.cross_validate(_folded(p), LOGGED_BEST)


def choose_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(model_dataset(spark, data_dir))
    return T.choose_boosting_rounds(_folded(p), LOGGED_BEST)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials of the search: the full run performs exactly this search (same
    data, folds and seed) and saves its trials, so they are read from there."""
    saved_default_run(spark, data_dir)
    return spark.read.parquet(os.path.join(artifact_dir(spark, data_dir, "default_model"), "trials"))


@dataclass
class FittedRun:
    prepared: PreparedData
    model: GBTClassificationModel
    params: T.TreeParams
    train_auc: float | None
    minutes: float


def fit_fixed(p: PreparedData, params: T.TreeParams = LOGGED_BEST) -> FittedRun:
    clock = T.Stopwatch()
    model = T.fit(p.train, params)
    minutes = clock.minutes()
    train_scores = T.score(model, p.train, [FLAG, LABEL])
    auc = roc_auc(train_scores).first()["auc"]
    return FittedRun(p, model, params, auc, minutes)


def _train_and_score(spark: SparkSession, data_dir: str) -> FittedRun:
    """The fit with the fixed parameters, saved once per data folder and reused."""
    path = artifact_dir(spark, data_dir, "fixed_model")
    if _complete(spark, path):
        prep = Preparation.load(spark, os.path.join(path, "preparation"))
        ds = model_dataset(spark, data_dir)
        wide = materialize(prep.transform(ds, keep=KEEP), "prepared_wide")
        data = sized(T.assemble(wide, prep.features, keep=KEEP))
        p = PreparedData(prep, data, sized(data.filter(F.col(FLAG) == "train")))
        info = json.loads(spark.read.text(os.path.join(path, "summary")).first()[0])
        model = GBTClassificationModel.load(os.path.join(path, "model"))
        return FittedRun(p, model, LOGGED_BEST, info["train_auc"], info["training_minutes"])
    run = fit_fixed(prepare(model_dataset(spark, data_dir)))
    run.prepared.preparation.save(spark, os.path.join(path, "preparation"))
    run.model.write().overwrite().save(os.path.join(path, "model"))
    summary = {"train_auc": run.train_auc, "training_minutes": run.minutes}
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "summary")
    )
    return run


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _train_and_score(spark, data_dir)
    info = spark.createDataFrame([(run.train_auc, run.minutes)], "train_auc double, training_minutes double")
    materialize(info, "train_and_score_info")
    return T.score(run.model, run.prepared.data, KEEP)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _train_and_score(spark, data_dir)
    rows = T.feature_importance(run.model, run.prepared.features)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _train_and_score(spark, data_dir)
    val = run.prepared.data.filter(F.col(FLAG) == "val")
    rows = T.validation_curve(run.model, run.prepared.train, val)
    return spark.createDataFrame(rows, "round int, train_logloss double, val_logloss double")


# ---------------------------------------------------------------- full run and artifacts


@dataclass
class SavedRun:
    """A finished training run as stored: preparation, model and parameters."""

    preparation: Preparation
    model: GBTClassificationModel
    path: str

    def score(self, loans: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or [LOAN_KEY]
        wide = self.preparation.transform(loans, keep=keep)
        data = T.assemble(wide, self.preparation.features, keep=[c for c in keep if c in wide.columns])
        return T.score(self.model, data, [c for c in keep if c in wide.columns])

    def explain(self, loans: DataFrame) -> DataFrame:
        """What every feature adds to each loan's log-odds of default, largest first."""
        data = T.assemble(self.preparation.transform(loans), self.preparation.features, keep=[LOAN_KEY])
        scored = T.score(self.model, data, [LOAN_KEY, vector_to_array(T.FEATURES).alias("x")])
        leaves = model_leaves(loans.sparkSession, os.path.join(self.path, "model"))
        return explain_scores(scored, LOAN_KEY, self.preparation.features, leaves)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedRun":
        return cls(
            Preparation.load(spark, os.path.join(path, "preparation")),
            GBTClassificationModel.load(os.path.join(path, "model")),
            path,
        )


def run_training(
    spark: SparkSession,
    dataset: DataFrame,
    out_dir: str,
    derived: bool = False,
    only: list[str] | None = None,
    n_random: int = 50,
    n_guided: int = 5,
    folds: int = 5,
    seed: int = 42,
    space: dict | None = None,
) -> tuple[SavedRun, DataFrame, float]:
    """Fit, search, train, score, evaluate and save; returns (run, scores, minutes).

    Writes under ``out_dir``: preparation state, model, trials, per-split
    metrics, scores and a run summary; the summary is written last and marks
    the run complete.
    """
    clock = T.Stopwatch()
    p = prepare(dataset, derived, only)
    trials, best = T.tune(_folded(p, folds), n_random, n_guided, folds, seed=seed, space=space)
    trials.write.mode("overwrite").parquet(os.path.join(out_dir, "trials"))
    model = T.fit(p.train, best, seed=seed)
    minutes = clock.minutes()
    scores = materialize(T.score(model, p.data, KEEP), "scores", os.path.join(out_dir, "scores"))
    evaluate_scores(scores).write.mode("overwrite").parquet(os.path.join(out_dir, "metrics"))
    p.preparation.save(spark, os.path.join(out_dir, "preparation"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    summary = {"params": asdict(best), "training_minutes": minutes, "features": p.features}
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out_dir, "summary")
    )
    return SavedRun(p.preparation, model, out_dir), scores, minutes


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "summary", "_SUCCESS"))


def saved_default_run(spark: SparkSession, data_dir: str) -> tuple[SavedRun, DataFrame]:
    """The saved result of the full run over ``data_dir``, training it first if absent."""
    path = artifact_dir(spark, data_dir, "default_model")
    if not _complete(spark, path):
        run_training(spark, model_dataset(spark, data_dir), path)
    return SavedRun.load(spark, path), spark.read.parquet(os.path.join(path, "scores"))


def saved_default_minutes(spark: SparkSession, data_dir: str) -> float:
    path = artifact_dir(spark, data_dir, "default_model")
    return json.loads(spark.read.text(os.path.join(path, "summary")).first()[0])["training_minutes"]


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = saved_default_run(spark, data_dir)
    return scores.select(LOAN_KEY, FLAG, LABEL, "score")


def compare_variants(
    spark: SparkSession,
    raw_dataset: DataFrame,
    parquet_dataset: DataFrame,
    out_dir: str,
    n_random: int = 50,
    n_guided: int = 5,
    reuse: tuple[DataFrame, float] | None = None,
    **search,
) -> DataFrame:
    """Four variants: score only, all features from the raw files, all
    features from Parquet, and Parquet plus derived calendar features.

    ``reuse`` passes (scores, minutes) of an already saved full run over the
    Parquet modelling table, which is the 'original with parquet' variant.
    """
    variants = [
        ("credit score", parquet_dataset, dict(only=["credit_score"])),
        ("original", raw_dataset, {}),
        ("original with parquet", parquet_dataset, {}),
        ("feature eng with parquet", parquet_dataset, dict(derived=True)),
    ]
    rows = []
    for name, ds, kw in variants:
        path = os.path.join(out_dir, name.replace(" ", "_"))
        if name == "original with parquet" and reuse is not None:
            scores, minutes = reuse
        else:
            _, scores, minutes = run_training(spark, ds, path, n_random=n_random, n_guided=n_guided, **kw, **search)
        m = evaluate_scores(scores).filter(F.col(FLAG) == "test").first()
        rows.append((name, m["auc"] if m else None, m["average_precision"] if m else None, minutes))
    return spark.createDataFrame(rows, "model string, auc double, prs double, times double")


def run_pipeline(
    spark: SparkSession,
    dataset: DataFrame,
    out_dir: str,
    derived: bool = False,
    baseline: bool = False,
    n_random: int = 50,
    n_guided: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """The whole modelling flow with its switches; returns (scores, per-split metrics).

    ``baseline`` keeps only the credit score as a feature; ``derived`` adds
    calendar features.  The modelling table may come from Parquet tables or
    from text files read with :mod:`riskloom.sources.text`.
    """
    only = ["credit_score"] if baseline else None
    _, scores, _ = run_training(spark, dataset, out_dir, derived=derived, only=only, n_random=n_random, n_guided=n_guided)
    return scores, evaluate_scores(scores)


def persist_and_reload_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the saved run, reload every artifact in a new session, score again.

    The labels table is written too and read back in the new session; a
    reloaded table that differs from the written one is an error.
    """
    from riskloom.operators.labels import label_loans
    from riskloom.plans.dataset import build_labels
    from riskloom.sources.tables import label_inputs

    run, _ = saved_default_run(spark, data_dir)
    labels_path = os.path.join(run.path, "labels")
    build_labels(label_inputs(spark, data_dir), path=labels_path)
    ds = model_dataset(spark, data_dir)
    before = run.score(ds, [LOAN_KEY, FLAG]).withColumnRenamed("score", "score_saved")
    fresh = spark.newSession()
    reloaded_labels = fresh.read.parquet(labels_path)
    labels_now = label_loans(label_inputs(spark, data_dir))
    if reloaded_labels.exceptAll(labels_now).count() or labels_now.exceptAll(reloaded_labels).count():
        raise RuntimeError("reloaded labels differ from the written labels")
    reloaded = SavedRun.load(fresh, run.path)
    ds2 = fresh.read.parquet(*ds.inputFiles())
    after = reloaded.score(ds2, [LOAN_KEY]).withColumnRenamed("score", "score_reloaded")
    from riskloom.session import scratch_path

    path = scratch_path(spark, "reloaded_scores")
    after.write.mode("overwrite").parquet(path)
    after = spark.read.parquet(path)
    return before.join(after, LOAN_KEY).select(LOAN_KEY, FLAG, "score_saved", "score_reloaded")


def delivered_loans(lines: DataFrame) -> DataFrame:
    """Latest valid origination line per loan key, as loan rows."""
    rows = valid_rows(annotate(lines, ORIGINATION_LAYOUT), ORIGINATION_LAYOUT, keep_delivery=True)
    return latest_lines(rows, [LOAN_KEY], [n for n, _ in ORIGINATION_FIELDS])


def score_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    run, _ = saved_default_run(spark, data_dir)
    return run.score(delivered_loans(origination_lines(spark, data_dir)), [LOAN_KEY])


def explain_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    run, _ = saved_default_run(spark, data_dir)
    return run.explain(delivered_loans(origination_lines(spark, data_dir)))


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of every model feature: newly delivered loans against the train rows."""

    def known_values(loans: DataFrame) -> DataFrame:
        return categorical_sentinels(numeric_sentinels(cast_types(loans))).select(LOAN_KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

    base = known_values(model_dataset(spark, data_dir).filter(F.col(FLAG) == "train"))
    delivered = delivered_loans(origination_lines(spark, data_dir))
    new = known_values(delivered.join(origination(spark, data_dir).select(LOAN_KEY), LOAN_KEY, "left_anti"))
    profile = band_profile(base, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return stability_index(profile, materialize(new, "new_loans"), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
