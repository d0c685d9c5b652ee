"""Cleaning, encoders, selection and scaling: reference SQL and hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.operators.encoders import fit_one_hot, fit_ordinal, fit_target
from riskloom.operators.selection import fit_feature_filter, fit_minmax
from riskloom.plans import feature_jobs as J
from tests.oracle import assert_matches

CASES = [
    ("cast_types", J.CAST_TYPES_SQL),
    ("numeric_sentinels", J.NUMERIC_SENTINELS_SQL),
    ("categorical_sentinels", J.CATEGORICAL_SENTINELS_SQL),
    ("seller_servicer_match", J.SELLER_SERVICER_MATCH_SQL),
    ("impute_categorical", J.IMPUTE_CATEGORICAL_SQL),
    ("impute_numeric", J.IMPUTE_NUMERIC_SQL),
    ("ordinal_encode", J.ORDINAL_ENCODE_SQL),
    ("target_encode", J.TARGET_ENCODE_SQL),
    ("target_encode_all_rows", J.TARGET_ENCODE_ALL_ROWS_SQL),
    ("target_encode_capped", J.TARGET_ENCODE_CAPPED_SQL),
    ("one_hot_encode", J.ONE_HOT_ENCODE_SQL),
    ("feature_filter", J.FEATURE_FILTER_SQL),
    ("minmax_scale", J.MINMAX_SCALE_SQL),
    ("derive_features", J.DERIVE_FEATURES_SQL),
    ("merge_feature_sets", J.MERGE_FEATURE_SETS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, mid_dir, name, sql):
    assert_matches(getattr(J, name)(spark, mid_dir), mid_dir, sql)


def test_infinity_to_null_leaves_only_finite(spark, mid_dir):
    out = J.infinity_to_null(spark, mid_dir)
    doubles = [f.name for f in out.schema.fields if f.dataType.typeName() == "double"]
    bad = out.select(*[F.sum((F.isnan(c) | (F.abs(c) == float("inf"))).cast("int")).alias(c) for c in doubles]).first()
    assert all((v or 0) == 0 for v in bad)


def test_hand_computed_cleaning(spark):
    df = spark.createDataFrame(
        [("a", 700, "R", float("inf")), ("b", 9999, "9", float("-inf")), ("c", 750, None, float("nan"))],
        "loan_sequence_number string, credit_score long, channel string, x double",
    )
    out = cleaning.impute_categorical(cleaning.impute_numeric(
        cleaning.infinity_to_null(cleaning.categorical_sentinels(cleaning.numeric_sentinels(df))), ["credit_score"]
    ), ["channel"])
    rows = {r["loan_sequence_number"]: r for r in out.collect()}
    assert (rows["a"]["credit_score"], rows["b"]["credit_score"]) == (700, 0)
    assert (rows["a"]["was_missing_credit_score"], rows["b"]["was_missing_credit_score"]) == (0, 1)
    assert [rows[k]["channel"] for k in "abc"] == ["R", "missing", "missing"]
    assert [rows[k]["was_missing_channel"] for k in "abc"] == [0, 1, 1]
    assert all(rows[k]["x"] is None for k in "abc")


def _f4(spark):
    rows = [("a", 1), ("a", 0), ("a", 1), ("b", 0), ("b", 0), ("c", 1)]
    return spark.createDataFrame(
        [(f"K{i}", 201501 + i, lv, y, "train") for i, (lv, y) in enumerate(rows)],
        "loan_sequence_number string, first_payment_date int, c string, default int, flag string",
    )


def test_hand_computed_encoders(spark):
    train = _f4(spark)
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("zz",), (None,)], "c string")
    ords = {r[0]: r[1] for r in fit_ordinal(train, ["c"]).transform(probe).collect()}
    assert ords == {"a": 0, "b": 1, "c": 2, "zz": 3, None: 3}
    asc = {r[0]: r[1] for r in fit_ordinal(train, ["c"], rare_high=False).transform(probe).collect()}
    assert asc == {"a": 2, "b": 1, "c": 0, "zz": 3, None: 3}

    def codes(**kw):
        enc = fit_target(train, ["c"], prior=0.5, **kw)
        return {r[0]: round(r[1], 6) for r in enc.transform(probe).collect()}

    assert codes() == {"a": 0.5, "b": 0.25, "c": 0.5, "zz": 0.5, None: 0.5}
    assert codes(drop_last=False) == {"a": 0.625, "b": 0.166667, "c": 0.75, "zz": 0.5, None: 0.5}
    assert codes(early_stop=2) == {"a": 0.75, "b": 0.25, "c": 0.5, "zz": 0.5, None: 0.5}
    oh = fit_one_hot(train, ["c"])
    assert oh.names() == ["c__a", "c__b", "c__c", "c__nan"]
    wide = {r[0]: tuple(r[1:]) for r in oh.transform(probe).collect()}
    assert wide["a"] == (1, 0, 0, 0) and wide["zz"] == (0, 0, 0, 0) and wide[None] == (0, 0, 0, 1)


def test_val_rows_do_not_change_fitted_state(spark):
    train = _f4(spark)
    extra = spark.createDataFrame([("V1", 201601, "a", 0, "val"), ("V2", 201602, "zz", 1, "test")], train.schema)
    from riskloom.operators.encoders import train_rows

    a = fit_target(train_rows(train), ["c"]).levels.orderBy("level").collect()
    b = fit_target(train_rows(train.unionByName(extra)), ["c"]).levels.orderBy("level").collect()
    assert a == b


def test_hand_computed_feature_filter(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 1.0, 5.0, 1.0), (1.0, 0.0, -1.0, 5.0, None), (-1.0, 0.0, 1.0, 5.0, None), (-1.0, -2.0, -1.0, 5.0, None)],
        "x double, y double, z double, k double, m double",
    )
    ff = fit_feature_filter(df, ["x", "y", "z", "k", "m"])
    assert ff.kept == ["x"]
    reasons = {r[0]: r[5] for r in ff.report}
    assert reasons == {"x": None, "y": "correlation", "z": "correlation", "k": "variance", "m": "nulls"}


def test_hand_computed_scaling(spark):
    train = spark.createDataFrame([(10.0, 1.0), (20.0, 1.0), (30.0, 1.0)], "v double, k double")
    sc = fit_minmax(train, ["v", "k"])
    assert sc.dropped == ["k"]
    test = spark.createDataFrame([(40.0, 1.0)], "v double, k double")
    assert [r[0] for r in sc.transform(train.unionByName(test)).collect()] == [0.0, 0.5, 1.0, 1.5]


def test_null_column_report(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, None, 1.0)], "a int, b string, c double")
    rep = {r[0]: tuple(r[1:]) for r in cleaning.null_column_report(df).collect()}
    assert rep == {"a": (0, 2, False, False), "b": (2, 2, True, True), "c": (0, 2, False, False)}
    assert cleaning.drop_null_columns(df, "all").columns == ["a", "c"]


def test_prepare_features_never_uses_labels(spark, mid_dir):
    out = J.prepare_features(spark, mid_dir)
    feats = {r[0] for r in out.select("feature").distinct().collect()}
    assert feats and not feats & {"default", "undefaulted_progress", "flag", "loan_sequence_number"}
    assert math.isfinite(out.agg(F.sum("value")).first()[0])


def test_lookup_of_known_unseen_and_null_levels(spark):
    from riskloom.operators.lookup import lookup_columns

    levels = spark.createDataFrame([("c", "a", 0), ("c", "b", 1)], "column string, level string, code int")
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    want = {"a": 0, "b": 1, "z": 2, None: 2}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in (threshold, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            rows = lookup_columns(df, levels, ["c"], "_x", {"c": F.lit(2)}).collect()
            assert len(rows) == 4 and {r["c"]: r["c_x"] for r in rows} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_one_hot_of_many_levels(spark):
    df = spark.range(1001).select(F.col("id").cast("string").alias("loan_sequence_number"), F.concat(F.lit("v"), "id").alias("c"))
    out = fit_one_hot(df, ["c"]).transform_long(df)
    got = out.agg(F.count("*"), F.sum("value"), F.count_distinct("feature")).first()
    assert tuple(got) == (1001 * 1002, 1001, 1002)


def test_saved_preparation_gives_the_same_features(spark, mid_dir, tmp_path):
    from riskloom.plans.features import Preparation
    from riskloom.plans.split_jobs import model_dataset

    first = J.prepare_features(spark, mid_dir, str(tmp_path / "prep"))
    saved = Preparation.load(spark, str(tmp_path / "prep"))
    again = saved.transform_long(model_dataset(spark, mid_dir))
    assert first.count() > 0 and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_features_by_type_match_reference_sql(spark, small_dir):
    assert_matches(J.derive_features_by_type(spark, small_dir), small_dir, J.DERIVE_FEATURES_BY_TYPE_SQL)


def test_features_by_type_follow_the_schema(spark):
    """Stored times do not shift with the session's zone; labels and numbers give nothing."""
    import datetime as dt

    from riskloom.operators.features import derive_features_by_type

    rows = [(1, dt.date(2024, 2, 29), " a\tbé  😀\n", "x", 5), (2, None, None, "y", 6), (3, dt.date(1969, 12, 28), "", None, None)]
    table = spark.createDataFrame(rows, "id long, day date, note string, label string, n int")
    table = table.selectExpr("*", "timestamp_seconds(1704153599) as at", "timestamp_ntz'2024-01-01 23:59:59' as `local time`")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = derive_features_by_type(table, "id", ["label"])
        found = {r["id"]: tuple(r)[1:] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got.columns[:7] == ["id", "day_year", "day_month", "day_day", "day_weekday", "note_length", "note_words"]
    times = (2024, 1, 1, 0) * 2
    assert found == {1: (2024, 2, 29, 3, 9, 3, *times), 2: (None,) * 6 + times, 3: (1969, 12, 28, 6, 0, 0, *times)}
    assert derive_features_by_type(table.drop("day"), "id", ["label"]).columns == [c for c in got.columns if not c.startswith("day_")]
