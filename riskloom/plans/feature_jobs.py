"""Jobs for cleaning, encoding, selecting, scaling and deriving features.

Encoders, the feature filter and the scaler are fitted on rows of the
modelling table flagged 'train' and applied to every row.  ``*_SQL``
constants restate the results in plain SQL (DuckDB dialect) as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.operators.encoders import fit_one_hot, fit_ordinal, fit_target, train_rows
from riskloom.operators.features import derive_calendar_features
from riskloom.operators.features import derive_features_by_type as features_by_type
from riskloom.operators.features import merge_feature_sets as merge
from riskloom.operators.selection import fit_feature_filter, fit_minmax
from riskloom.plans.features import fit_preparation
from riskloom.plans.split_jobs import MODEL_DATASET_SQL, model_dataset
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    CATEGORICAL_SENTINELS,
    FLAG,
    LABEL,
    LOAN_KEY,
    NUMERIC_FEATURES,
    NUMERIC_SENTINELS,
    ONE_HOT_FEATURES,
    TIME_KEY,
)
from riskloom.session import scratch_path
from riskloom.sources.tables import origination, performance, read_table

# Order of the categorical missing indicators in the imputation report.
IMPUTE_REPORT_ORDER = [
    "channel",
    "first_time_homebuyer",
    "occupancy_status",
    "property_type",
    "loan_purpose",
    "prepayment_penalty_mortgage",
    "product_type",
    "seller_name",
    "servicer_name",
    "super_conforming_flag",
]
FILTER_CANDIDATES = [TIME_KEY, *NUMERIC_FEATURES]


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = model_dataset(spark, data_dir)
    return cleaning.cast_types(ds).select(LOAN_KEY, FLAG, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def numeric_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.numeric_sentinels(origination(spark, data_dir)).select(LOAN_KEY, *NUMERIC_FEATURES)


def categorical_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.categorical_sentinels(origination(spark, data_dir)).select(LOAN_KEY, *CATEGORICAL_SENTINELS)


def infinity_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.infinity_to_null(performance(spark, data_dir))


def seller_servicer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cleaning.seller_servicer_match(origination(spark, data_dir))
    return out.select(LOAN_KEY, "seller_name", "servicer_name", "seller_servicer_match")


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = cleaning.categorical_sentinels(origination(spark, data_dir))
    out = cleaning.impute_categorical(loans, IMPUTE_REPORT_ORDER)
    return out.select(LOAN_KEY, "channel", *[f"was_missing_{c}" for c in IMPUTE_REPORT_ORDER])


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = cleaning.numeric_sentinels(origination(spark, data_dir))
    out = cleaning.impute_numeric(loans, NUMERIC_FEATURES)
    return out.select(LOAN_KEY, *NUMERIC_FEATURES, *[f"was_missing_{c}" for c in NUMERIC_FEATURES])


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_column_report(origination(spark, data_dir))


def _imputed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = model_dataset(spark, data_dir)
    return cleaning.impute_categorical(cleaning.categorical_sentinels(ds), CATEGORICAL_FEATURES)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _imputed_dataset(spark, data_dir)
    enc = fit_ordinal(train_rows(ds), CATEGORICAL_FEATURES)
    return enc.transform(ds).select(LOAN_KEY, FLAG, *[f"{c}_ord_enc" for c in CATEGORICAL_FEATURES])


def _target(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    ds = _imputed_dataset(spark, data_dir)
    enc = fit_target(train_rows(ds), CATEGORICAL_FEATURES, LABEL, (TIME_KEY, LOAN_KEY), a=1.0, **kw)
    return enc.transform(ds).select(LOAN_KEY, FLAG, *[f"{c}_enc" for c in CATEGORICAL_FEATURES])


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _target(spark, data_dir)


def target_encode_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _target(spark, data_dir, drop_last=False)


def target_encode_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _target(spark, data_dir, early_stop=2)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = cleaning.categorical_sentinels(model_dataset(spark, data_dir))
    enc = fit_one_hot(train_rows(ds), ONE_HOT_FEATURES)
    return enc.transform_long(ds, keep=[LOAN_KEY])


def feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = cleaning.numeric_sentinels(model_dataset(spark, data_dir))
    ff = fit_feature_filter(train_rows(ds), FILTER_CANDIDATES)
    return ff.report_frame(spark)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = cleaning.impute_numeric(cleaning.numeric_sentinels(model_dataset(spark, data_dir)), NUMERIC_FEATURES)
    scaler = fit_minmax(train_rows(ds), FILTER_CANDIDATES)
    return scaler.transform_long(ds, keep=[LOAN_KEY, FLAG])


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_calendar_features(origination(spark, data_dir))


def derive_features_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and text features of the orders table; the order status is what a model would predict."""
    return features_by_type(read_table(spark, data_dir, "orders"), "o_orderkey", ["o_orderstatus"])


def merge_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = model_dataset(spark, data_dir)
    derived = derive_calendar_features(origination(spark, data_dir))
    merged = merge(ds, derived)
    return merged.select(LOAN_KEY, FLAG, LABEL, "credit_score", *[c for c in derived.columns if c != LOAN_KEY])


def prepare_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Model features of every loan; the fitted preparation is saved under ``path`` for later loans."""
    ds = model_dataset(spark, data_dir)
    prep = fit_preparation(ds)
    prep.save(spark, path or scratch_path(spark, "preparation"))
    return prep.transform_long(ds, keep=[LOAN_KEY, FLAG])


# ---------------------------------------------------------------- reference SQL


def _num_null(c: str) -> str:
    return f"nullif({c}, {NUMERIC_SENTINELS[c]})" if c in NUMERIC_SENTINELS else c


def _cat_null(c: str) -> str:
    return f"nullif({c}, '{CATEGORICAL_SENTINELS[c]}')" if c in CATEGORICAL_SENTINELS else c


CAST_TYPES_SQL = f"""
SELECT loan_sequence_number, flag, {", ".join(f"{c}::BIGINT AS {c}" for c in NUMERIC_FEATURES)},
       {", ".join(f"{c}::VARCHAR AS {c}" for c in CATEGORICAL_FEATURES)}
FROM ({MODEL_DATASET_SQL}) d
"""

NUMERIC_SENTINELS_SQL = f"""
SELECT loan_sequence_number, {", ".join(f"{_num_null(c)} AS {c}" for c in NUMERIC_FEATURES)} FROM loan_origination
"""

CATEGORICAL_SENTINELS_SQL = f"""
SELECT loan_sequence_number, {", ".join(f"{_cat_null(c)} AS {c}" for c in CATEGORICAL_SENTINELS)} FROM loan_origination
"""

SELLER_SERVICER_MATCH_SQL = """
SELECT loan_sequence_number, seller_name, servicer_name,
       (seller_name IS NOT DISTINCT FROM servicer_name)::INTEGER AS seller_servicer_match
FROM loan_origination
"""

IMPUTE_CATEGORICAL_SQL = f"""
SELECT loan_sequence_number, coalesce({_cat_null("channel")}, 'missing') AS channel,
       {", ".join(f"({_cat_null(c)} IS NULL)::INTEGER AS was_missing_{c}" for c in IMPUTE_REPORT_ORDER)}
FROM loan_origination
"""

IMPUTE_NUMERIC_SQL = f"""
SELECT loan_sequence_number, {", ".join(f"coalesce({_num_null(c)}, 0) AS {c}" for c in NUMERIC_FEATURES)},
       {", ".join(f"({_num_null(c)} IS NULL)::INTEGER AS was_missing_{c}" for c in NUMERIC_FEATURES)}
FROM loan_origination
"""

_IMPUTED_DATASET_SQL = f"""
SELECT loan_sequence_number, flag, first_payment_date, "default",
       {", ".join(f"coalesce({_cat_null(c)}, 'missing') AS {c}" for c in CATEGORICAL_FEATURES)}
FROM ({MODEL_DATASET_SQL}) d
"""

_LONG_TRAIN_SQL = f"""
SELECT * FROM (UNPIVOT (SELECT * FROM imputed WHERE flag = 'train')
               ON {", ".join(CATEGORICAL_FEATURES)} INTO NAME col VALUE lvl)
"""

ORDINAL_ENCODE_SQL = f"""
WITH imputed AS ({_IMPUTED_DATASET_SQL}),
cnt AS (SELECT col, lvl, count(*) AS n FROM ({_LONG_TRAIN_SQL}) l GROUP BY col, lvl),
rk AS (SELECT col, lvl, (row_number() OVER (PARTITION BY col ORDER BY n DESC, lvl ASC) - 1)::INTEGER AS code,
              (count(*) OVER (PARTITION BY col))::INTEGER AS k FROM cnt)
SELECT loan_sequence_number, flag,
  {", ".join(f"coalesce((SELECT code FROM rk WHERE col = '{c}' AND lvl = i.{c}), (SELECT coalesce(max(k), 0) FROM rk WHERE col = '{c}'))::INTEGER AS {c}_ord_enc" for c in CATEGORICAL_FEATURES)}
FROM imputed i
"""


def _target_sql(m_expr: str, s_cond: str) -> str:
    return f"""
WITH imputed AS ({_IMPUTED_DATASET_SQL}),
prior AS (SELECT avg("default") AS p FROM imputed WHERE flag = 'train'),
ranked AS (SELECT col, lvl, "default" AS y,
                  row_number() OVER (PARTITION BY col, lvl ORDER BY first_payment_date, loan_sequence_number) AS rn,
                  count(*) OVER (PARTITION BY col, lvl) AS n
           FROM ({_LONG_TRAIN_SQL}) l),
codes AS (SELECT col, lvl, (sum(CASE WHEN {s_cond} THEN y ELSE 0 END) + 1 * max(p)) / (max({m_expr}) + 1) AS code
          FROM ranked, prior GROUP BY col, lvl)
SELECT loan_sequence_number, flag,
  {", ".join(f"coalesce((SELECT code FROM codes WHERE col = '{c}' AND lvl = i.{c}), (SELECT p FROM prior)) AS {c}_enc" for c in CATEGORICAL_FEATURES)}
FROM imputed i
"""


TARGET_ENCODE_SQL = _target_sql("n - 1", "rn <= n - 1")
TARGET_ENCODE_ALL_ROWS_SQL = _target_sql("n", "true")
TARGET_ENCODE_CAPPED_SQL = _target_sql("least(n, 2) - 1", "rn <= least(n, 2) - 1")

ONE_HOT_ENCODE_SQL = f"""
WITH d AS (SELECT loan_sequence_number, flag, {", ".join(f"{_cat_null(c)} AS {c}" for c in ONE_HOT_FEATURES)}
           FROM ({MODEL_DATASET_SQL}) x),
lv AS (SELECT DISTINCT col, lvl FROM (UNPIVOT (SELECT * FROM d WHERE flag = 'train')
        ON {", ".join(ONE_HOT_FEATURES)} INTO NAME col VALUE lvl) u WHERE lvl IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT loan_sequence_number, '{c}' AS col, {c} AS v FROM d" for c in ONE_HOT_FEATURES)})
SELECT l.loan_sequence_number, l.col || '__' || lv.lvl AS feature, (l.v IS NOT DISTINCT FROM lv.lvl)::INTEGER AS value
FROM long l JOIN lv ON l.col = lv.col
UNION ALL
SELECT loan_sequence_number, col || '__nan' AS feature, (v IS NULL)::INTEGER AS value FROM long
"""


def _feature_filter_sql() -> str:
    cols = FILTER_CANDIDATES
    sel = ", ".join(f"{_num_null(c)} AS {c}" for c in cols)
    stats = ["count(*) AS n"] + [f"count({c}) AS n_{c}, stddev_samp({c}) AS s_{c}" for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            stats.append(
                f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r_{a}__{b}"
            )
    rows = []
    for i, c in enumerate(cols):
        earlier = [f"coalesce(abs(r_{a}__{c}) > 0.7, false)" for a in cols[:i]]
        corr = " OR ".join(earlier) if earlier else "false"
        nr = f"(n - n_{c})::DOUBLE / n"
        reason = (
            f"CASE WHEN {nr} >= 0.7 THEN 'nulls' WHEN s_{c} < 1e-13 THEN 'variance' "
            f"WHEN {corr} THEN 'correlation' END"
        )
        rows.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, {nr} AS null_ratio, s_{c} AS std, "
            f"({reason}) IS NOT NULL AS dropped, {reason} AS reason FROM s"
        )
    return (
        f"WITH t AS (SELECT {sel} FROM ({MODEL_DATASET_SQL}) d WHERE flag = 'train'),\n"
        f"s AS (SELECT {', '.join(stats)} FROM t)\n" + "\nUNION ALL\n".join(rows)
    )


FEATURE_FILTER_SQL = _feature_filter_sql()

MINMAX_SCALE_SQL = f"""
WITH d AS (SELECT loan_sequence_number, flag, first_payment_date::DOUBLE AS first_payment_date,
                  {", ".join(f"coalesce({_num_null(c)}, 0)::DOUBLE AS {c}" for c in NUMERIC_FEATURES)}
           FROM ({MODEL_DATASET_SQL}) x),
long AS (SELECT * FROM (UNPIVOT d ON {", ".join(FILTER_CANDIDATES)} INTO NAME feature VALUE x) u),
b AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long WHERE flag = 'train' AND isfinite(x) GROUP BY feature)
SELECT l.loan_sequence_number, l.flag, l.feature, (l.x - b.lo) / (b.hi - b.lo) AS value
FROM long l JOIN b USING (feature) WHERE b.hi > b.lo
"""

DERIVE_FEATURES_SQL = """
SELECT loan_sequence_number,
       year(d)::INTEGER AS first_payment_year, month(d)::INTEGER AS first_payment_month,
       day(d)::INTEGER AS first_payment_day, (isodow(d) - 1)::INTEGER AS first_payment_weekday
FROM (SELECT loan_sequence_number,
             make_date((first_payment_date // 100)::INTEGER, (first_payment_date % 100)::INTEGER, 1) AS d
      FROM loan_origination) o
"""

MERGE_FEATURE_SETS_SQL = f"""
SELECT d.loan_sequence_number, d.flag, d."default", d.credit_score,
       f.first_payment_year, f.first_payment_month, f.first_payment_day, f.first_payment_weekday
FROM ({MODEL_DATASET_SQL}) d JOIN ({DERIVE_FEATURES_SQL}) f USING (loan_sequence_number)
"""


DERIVE_FEATURES_BY_TYPE_SQL = """
SELECT o_orderkey, year(o_orderdate)::INTEGER AS o_orderdate_year, month(o_orderdate)::INTEGER AS o_orderdate_month,
  day(o_orderdate)::INTEGER AS o_orderdate_day, isodow(o_orderdate)::INTEGER - 1 AS o_orderdate_weekday,
  length(o_orderpriority)::INTEGER AS o_orderpriority_length,
  len(regexp_extract_all(o_orderpriority, '[^ \t\n\r]+'))::INTEGER AS o_orderpriority_words
FROM orders
"""
