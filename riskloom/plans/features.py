"""Model feature preparation: clean, encode, filter and scale, fitted on train rows.

``fit_preparation`` learns every stage from rows with flag 'train' only, so
changing validation or test rows never changes the fitted state.  The fitted
``Preparation`` applies to any table with the origination columns (the
modelling table, or newly delivered loans) and can be saved and reloaded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import long_form
from riskloom.operators.cleaning import (
    cast_types,
    categorical_sentinels,
    impute_categorical,
    impute_numeric,
    infinity_to_null,
    numeric_sentinels,
    seller_servicer_match,
)
from riskloom.operators.encoders import (
    OrdinalEncoding,
    TargetEncoding,
    encode,
    fit_ordinal,
    fit_target,
    train_rows,
)
from riskloom.operators.features import derive_calendar_features
from riskloom.operators.selection import FeatureFilter, MinMaxScaling, fit_feature_filter, fit_minmax
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    FLAG,
    LABEL,
    LOAN_KEY,
    NUMERIC_FEATURES,
    PROGRESS_LABEL,
    TIME_KEY,
)
from riskloom.session import materialize

NEVER_FEATURES = (LOAN_KEY, FLAG, LABEL, PROGRESS_LABEL)
DERIVED_FEATURES = ["first_payment_year", "first_payment_month", "first_payment_day", "first_payment_weekday"]


def candidate_features(derived: bool = False) -> list[str]:
    """Candidate feature columns in the order the correlation rule sees them."""
    cands = (
        [TIME_KEY]
        + NUMERIC_FEATURES
        + ["seller_servicer_match"]
        + [f"was_missing_{c}" for c in CATEGORICAL_FEATURES]
        + [f"{c}_ord_enc" for c in CATEGORICAL_FEATURES]
        + [f"{c}_enc" for c in CATEGORICAL_FEATURES]
        + [f"was_missing_{c}" for c in NUMERIC_FEATURES]
    )
    return cands + (DERIVED_FEATURES if derived else [])


def clean(df: DataFrame) -> DataFrame:
    """Types, not-available codes, infinities, match flag and missing indicators."""
    out = cast_types(df)
    out = numeric_sentinels(out)
    out = categorical_sentinels(out)
    out = infinity_to_null(out)
    out = seller_servicer_match(out)
    out = impute_categorical(out)
    return impute_numeric(out)


@dataclass
class Preparation:
    """Fitted preparation: encoders, filter decision and scaler bounds."""

    ordinal: OrdinalEncoding
    target: TargetEncoding
    filter: FeatureFilter
    scaler: MinMaxScaling
    derived: bool = False
    only: list[str] | None = None

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def transform(self, df: DataFrame, keep: Sequence[str] = (LOAN_KEY,)) -> DataFrame:
        """Wide table: ``keep`` columns plus one scaled column per kept feature."""
        out = clean(df)
        if self.derived:
            out = out.join(derive_calendar_features(out), LOAN_KEY)
        out = encode(out, [self.ordinal, self.target])
        scaled = dict(self.scaler.expressions())
        keep = [c for c in keep if c in out.columns]
        return out.select(*keep, *[scaled[c].alias(c) for c in self.features])

    def transform_long(self, df: DataFrame, keep: Sequence[str] = (LOAN_KEY, FLAG)) -> DataFrame:
        wide = self.transform(df, keep)
        keep = [c for c in keep if c in wide.columns]
        return long_form(wide, keep, [(c, F.col(c)) for c in self.features])

    def save(self, spark: SparkSession, path: str) -> None:
        self.ordinal.save(os.path.join(path, "ordinal"))
        self.target.save(os.path.join(path, "target"))
        self.scaler.save(spark, os.path.join(path, "scaler"))
        meta = {
            "filter_report": self.filter.report,
            "kept": self.filter.kept,
            "dropped": self.filter.dropped,
            "derived": self.derived,
            "only": self.only,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "filter")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        meta = json.loads(spark.read.text(os.path.join(path, "filter")).first()[0])
        return cls(
            OrdinalEncoding.load(spark, os.path.join(path, "ordinal")),
            TargetEncoding.load(spark, os.path.join(path, "target")),
            FeatureFilter([tuple(r) for r in meta["filter_report"]], meta["kept"], meta["dropped"]),
            MinMaxScaling.load(spark, os.path.join(path, "scaler")),
            meta["derived"],
            meta["only"],
        )


def fit_preparation(dataset: DataFrame, derived: bool = False, only: Sequence[str] | None = None) -> Preparation:
    """Fit every stage on the 'train' rows of ``dataset``.

    ``only`` restricts the features (for example ``["credit_score"]`` for a
    score-only baseline); ``derived`` adds calendar features of the first
    payment month.
    """
    cleaned = clean(dataset)
    if derived:
        cleaned = cleaned.join(derive_calendar_features(cleaned), LOAN_KEY)
    train = materialize(train_rows(cleaned), "prep_train")
    ordinal = fit_ordinal(train)
    target = fit_target(train)
    encoded = encode(train, [ordinal, target])
    cands = list(only) if only else candidate_features(derived)
    encoded = materialize(encoded.select(*[c for c in encoded.columns if c in cands or c in NEVER_FEATURES]), "prep_encoded")
    ff = fit_feature_filter(encoded, cands)
    scaler = fit_minmax(encoded, ff.kept)
    return Preparation(ordinal, target, ff, scaler, derived, list(only) if only else None)
