"""Delivered-line parsing, quarantine, conversion and ingestion against a
brute-force line-by-line implementation in plain Python and pandas."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.plans import delivery_jobs as J
from riskloom.plans.dataset import build_labels
from riskloom.schemas import LABEL_INPUT_COLUMNS, ORIGINATION_FIELDS, PERFORMANCE_FIELDS

MONTH = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"NaN|Inf|-Inf|-?[0-9]+(\.[0-9]*)?|-?\.[0-9]+")


def _valid(line: str, fields, key_pos, months_req, months_opt) -> bool:
    parts = line.split("|")
    if len(parts) != 32 or parts[key_pos - 1] == "":
        return False
    names = [n for n, _ in fields]
    for m in months_req:
        if not MONTH.fullmatch(parts[names.index(m)]):
            return False
    for m in months_opt:
        v = parts[names.index(m)]
        if v and not MONTH.fullmatch(v):
            return False
    for i, (n, t) in enumerate(fields):
        if n in months_req or n in months_opt:
            continue
        v = parts[i]
        tn = t.typeName()
        if tn in ("integer", "long") and v and not INT.fullmatch(v):
            return False
        if tn == "double" and v and not DEC.fullmatch(v):
            return False
    return True


ORIG_RULES = (ORIGINATION_FIELDS, 20, ["first_payment_date"], ["maturity_date"])
PERF_RULES = (PERFORMANCE_FIELDS, 1, ["monthly_reporting_period"], ["zero_balance_effective_date", "due_date_last_installment"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def _expected_valid(path, rules):
    pdf = pd.read_parquet(path)
    ok = pdf["line"].map(lambda s: _valid(s, *rules))
    return pdf[ok], pdf[~ok]


def test_parse_and_quarantine_partition_lines(spark, lines_dir):
    q = J.quarantine(spark, lines_dir).collect()
    for name, rules, job in (
        ("origination_lines", ORIG_RULES, J.parse_origination_lines),
        ("performance_lines", PERF_RULES, J.parse_performance_lines),
    ):
        good, bad = _expected_valid(os.path.join(lines_dir, f"{name}.parquet"), rules)
        parsed = job(spark, lines_dir)
        got = sorted((r["file_name"], r["line_number"]) for r in parsed.select("file_name", "line_number").collect())
        assert got == sorted(zip(good["file_name"], good["line_number"]))
        rej = sorted((r["file_name"], r["line_number"]) for r in q if r["source"] == name)
        assert rej == sorted(zip(bad["file_name"], bad["line_number"]))
        assert all(r["reason"] for r in q)


def test_parsed_values_are_typed_exactly(spark, lines_dir):
    good, _ = _expected_valid(os.path.join(lines_dir, "performance_lines.parquet"), PERF_RULES)
    got = {(r["file_name"], r["line_number"]): r for r in J.parse_performance_lines(spark, lines_dir).collect()}
    names = [n for n, _ in PERFORMANCE_FIELDS]
    for fn, ln, line in zip(good["file_name"], good["line_number"], good["line"]):
        parts = line.split("|")
        row = got[(fn, ln)]
        for i, (n, t) in enumerate(PERFORMANCE_FIELDS):
            v = parts[i]
            if v == "":
                assert row[n] is None
            elif t.typeName() == "string":
                assert row[n] == v
            elif t.typeName() == "double":
                exp = float(v.replace("Inf", "inf"))
                assert (math.isnan(exp) and math.isnan(row[n])) or row[n] == exp
            else:
                assert row[n] == int(v)
        assert names  # layout used


def test_convert_round_trip(spark, mid_dir, tmp_path):
    from riskloom.sources.tables import origination_lines, performance_lines

    out = str(tmp_path / "converted")
    report = {r["dataset"]: r for r in J.convert_lines_to_parquet(
        spark, origination_lines(spark, mid_dir), performance_lines(spark, mid_dir), out).collect()}
    perf = spark.read.parquet(os.path.join(out, "performance"))
    parsed = J.parse_performance_lines(spark, mid_dir)
    assert perf.drop("row_hash").select(*parsed.columns).exceptAll(parsed).count() == 0
    assert parsed.exceptAll(perf.drop("row_hash").select(*parsed.columns)).count() == 0
    assert report["performance"]["rows_written"] == parsed.count()
    assert 1 <= report["origination"]["buckets"] <= 50
    per_loan = perf.groupBy("loan_sequence_number").agg(F.countDistinct("row_hash").alias("b"))
    assert per_loan.filter("b > 1").count() == 0


def _brute_ingest_origination(data_dir):
    base = pd.read_parquet(os.path.join(data_dir, "loan_origination.parquet"))
    lines = pd.read_parquet(os.path.join(data_dir, "origination_lines.parquet"))
    lines = lines[lines["line"].map(lambda s: _valid(s, *ORIG_RULES))]
    lines = lines.sort_values(["delivered_at", "file_name", "line_number"])
    winners = {}
    for line in lines["line"]:
        parts = line.split("|")
        winners[parts[19]] = parts[:26]
    kept = base[~base["loan_sequence_number"].isin(winners)]
    return len(kept) + len(winners), winners


def test_ingest_origination_matches_brute_force_and_is_idempotent(spark, mid_dir, tmp_path):
    root = str(tmp_path / "loans")
    first = J.ingest_origination_delivery(spark, mid_dir, root)
    n, winners = _brute_ingest_origination(mid_dir)
    assert first.count() == n
    rows = {r["loan_sequence_number"]: r for r in first.collect()}
    for key, parts in winners.items():
        assert rows[key]["seller_name"] == (parts[23] or None)
        assert rows[key]["first_payment_date"] == int(parts[1])
    again = J.ingest_origination_delivery(spark, mid_dir, root)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_ingest_performance_replaces_restated_pairs(spark, mid_dir, tmp_path):
    merged = J.ingest_performance_delivery(spark, mid_dir, str(tmp_path / "perf"))
    parsed = J.parse_performance_lines(spark, mid_dir)
    pairs = parsed.select("loan_sequence_number", "monthly_reporting_period").distinct()
    base = spark.read.parquet(os.path.join(mid_dir, "loan_performance.parquet"))
    untouched = base.join(pairs, ["loan_sequence_number", "monthly_reporting_period"], "left_anti")
    assert merged.count() == untouched.count() + pairs.count()
    dup = merged.join(pairs, ["loan_sequence_number", "monthly_reporting_period"], "left_semi").groupBy(
        "loan_sequence_number", "monthly_reporting_period").count().filter("count > 1")
    assert dup.count() == 0


def test_incremental_labels_equal_full_recompute(spark, mid_dir):
    incremental = J.refresh_labels_incremental(spark, mid_dir)
    merged = J.ingest_performance_delivery(spark, mid_dir)
    full = build_labels(merged.select(*LABEL_INPUT_COLUMNS)).select(*incremental.columns)
    assert incremental.exceptAll(full).count() == 0 and full.exceptAll(incremental).count() == 0


def test_summary_etl_round_trip(spark, small_dir, tmp_path):
    csv = str(tmp_path / "staged")
    spark.read.parquet(os.path.join(small_dir, "loan_origination.parquet")).write.option("header", True).csv(csv)
    out = J.summary_etl(spark, csv, str(tmp_path / "summary"))
    assert [r["statistic"] for r in out.collect()] == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    pdf = pd.read_parquet(os.path.join(small_dir, "loan_origination.parquet"))
    mean = {r["statistic"]: r for r in out.collect()}["mean"]["credit_score"]
    assert mean == pytest.approx(pdf["credit_score"].mean())
