"""Manifest proofs against trees built step by step."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(level: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Root of a tree, and the siblings of every leaf from the lowest level up."""
    siblings: list[list[str]] = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for leaf, k in enumerate(at):
            start = k // arity * arity
            siblings[leaf] += level[start:k] + level[k + 1 : start + arity]
            at[leaf] = k // arity
        level = [sha(*level[i : i + arity]) for i in range(0, len(level), arity)]
    return level[0], siblings


@pytest.mark.parametrize("arity, page_nodes", [(2, 4096), (2, 4), (3, 9)])
def test_proofs_match_a_tree_built_step_by_step(spark, monkeypatch, arity, page_nodes):
    monkeypatch.setattr(manifest, "_PAGE_NODES", page_nodes)
    groups = {None: 1, "": 2, "Z": 7, "a": 37, "é": 5, "中": 1}
    rows = [(g, i, f"{g}-{i}", "kept") for g, n in groups.items() for i in range(n)]
    rows += [("a", 3, "a-3", "kept")] * 9 + [("a", None, None, None)]  # repeated rows, and one without a key
    data = spark.createDataFrame(rows, "kind string, key long, value string, page string").withColumnRenamed("page", "other")
    data = data.withColumn("leaf", manifest.row_digest(F.col("key"), F.col("value")))
    built = manifest.build_manifest(data, group="kind", order="key", arity=arity)

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[1:3]))

    expected, subroots = [], []
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0)) for g in ordered}
    folded = {g: fold([leaf(r) for r in members], arity) for g, members in trees.items()}
    root, above = fold([folded[g][0] for g in ordered], arity)
    for g, upper in zip(ordered, above):
        for r, lower in zip(trees[g], folded[g][1]):
            expected.append((g or "", r[1] or -1, leaf(r), folded[g][0], root, sha(*lower, *upper), root, r[3] or ""))
    got = built.proofs().select(
        F.coalesce("kind", F.lit("")), F.coalesce("key", F.lit(-1)), "found", "subroot", "root", manifest.proof_digest(F.col("path")),
        manifest.folded_root(F.col("leaf"), F.col("path")), F.coalesce("other", F.lit("")),
    )
    fix = lambda r: (*r[:1], r[1] or -1, *r[2:])
    assert sorted(map(fix, map(tuple, got.collect()))) == sorted(expected)
    assert built.root == root

    few = built.proofs(built.rows.where("kind = 'a' and key = 20"))
    assert [manifest_row["found"] for manifest_row in few.collect()] == [sha("2:20", "4:a-20")]
    changed = few.select(manifest.folded_root(manifest.row_digest(F.lit(21), F.lit("a-20")), F.col("path"))).first()[0]
    assert changed != root


def test_an_empty_table_has_no_root(spark):
    empty = spark.createDataFrame([], "kind string, key long, leaf string")
    built = manifest.build_manifest(empty, group="kind", order="key")
    assert built.root is None and built.proofs().count() == 0
