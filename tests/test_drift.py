"""The stability index, worked out by hand."""

from __future__ import annotations

import math

import pytest

from riskloom.operators.drift import band_profile, stability_index


def index(*shares):
    return pytest.approx(sum((q - p) * math.log(q / p) for p, q in shares))


def test_bands_hold_ties_nulls_and_unseen_levels(spark):
    schema = "n int, kind string"
    base = spark.createDataFrame([(v, "a") for v in (1, 1, 1, 1, 1, 1, 2, 3)] + [(None, "b"), (None, None)], schema)
    new = spark.createDataFrame([(1, "a"), (9, "c"), (None, "c"), (2, "c")], schema)
    profile = band_profile(base, ["n"], ["kind"])
    # Of 8 known values six are 1: the cuts are 1, 2 and 3.
    assert {r["band"]: r["rows"] for r in profile.filter("feature = 'n'").collect()} == {"0": 6, "1": 1, "2": 1, None: 2}
    got = {r["feature"]: tuple(r)[1:] for r in stability_index(profile, new, ["n"], ["kind"]).collect()}
    assert got["n"] == (10, 4, index((0.6, 0.25), (0.1, 0.25), (0.1, 0.0001), (0.0001, 0.25), (0.2, 0.25)))
    assert got["kind"] == (10, 4, index((0.8, 0.25), (0.1, 0.0001), (0.1, 0.0001), (0.0001, 0.75)))


def test_an_empty_side_gives_no_index(spark):
    rows = spark.createDataFrame([(1, "a")], "n int, kind string")
    profile = band_profile(rows, ["n"], ["kind"])
    assert {tuple(r) for r in stability_index(profile, rows.limit(0), ["n"], ["kind"]).collect()} == {("n", 1, 0, None), ("kind", 1, 0, None)}
    empty = band_profile(rows.limit(0), ["n"], ["kind"])
    assert {tuple(r) for r in stability_index(empty, rows, ["n"], ["kind"]).collect()} == {("n", 0, 1, None), ("kind", 0, 1, None)}
