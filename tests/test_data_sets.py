"""The store of labels by data set."""

from __future__ import annotations

import os

from riskloom.plans import data_sets
from riskloom.sources.tables import label_inputs
from tests.oracle import assert_matches


def files(store, name):
    """Paths and contents of all files of one data set's partitions."""
    found = {}
    for table in ("default_labels", "progress_labels"):
        folder = os.path.join(store, table, f"data_set={name}")
        for file in sorted(os.listdir(folder)) if os.path.isdir(folder) else []:
            with open(os.path.join(folder, file), "rb") as content:
                found[table, file] = content.read()
    return found


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_all_data_sets_match_reference_sql(spark, small_dir):
    assert_matches(data_sets.label_vintage_data_sets(spark, small_dir), small_dir, data_sets.LABEL_VINTAGE_DATA_SETS_SQL)


def test_a_shorter_list_leaves_other_data_sets_alone(spark, small_dir, tmp_path):
    store, perf = str(tmp_path / "labels"), label_inputs(spark, small_dir)
    every = rows(data_sets.label_data_sets(perf, store))
    names = sorted({r[0] for r in every})
    before = {name: files(store, name) for name in names}
    some = rows(data_sets.label_data_sets(perf, store, names[:2]))
    assert some == {r for r in every if r[0] in names[:2]}
    assert all(files(store, name) == before[name] for name in names[2:])
    assert all(files(store, name) != before[name] for name in names[:2])
    assert rows(data_sets.stored_labels(spark, store)) == every


def test_labels_that_have_gone_do_not_stay_in_the_store(spark, tmp_path):
    """Made-up loans of data sets whose names look like numbers; one loses its healthy rows, one all rows."""
    columns = "loan_sequence_number string, monthly_reporting_period int, loan_age int, remaining_months_to_maturity int, current_loan_delinquency_status string, zero_balance_code int"
    store = str(tmp_path / "labels")
    healthy = [("F1301x", 201301, 1, 9, "0", None), ("F0002x", 201301, 1, 9, "0", None), ("F0003x", 201301, 0, 0, "0", None)]
    first = rows(data_sets.label_data_sets(spark.createDataFrame(healthy, columns), store))
    assert first == {("1301", "F1301x", 0, 0.1, 1), ("0002", "F0002x", 0, 0.1, 1), ("0003", "F0003x", 0, None, 1)}
    late = spark.createDataFrame([("F1301x", 201301, 1, 9, "5", None)], columns)
    assert rows(data_sets.label_data_sets(late, store, ["1301", "0002"])) == {("1301", "F1301x", 1, None, 0)}
    assert rows(data_sets.stored_labels(spark, store)) == {("1301", "F1301x", 1, None, 0), ("0003", "F0003x", 0, None, 1)}
