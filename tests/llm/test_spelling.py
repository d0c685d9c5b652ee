"""Spelling groups against all pairs of small word lists."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm import spelling


def edits(a: str, b: str) -> int:
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def all_pairs(counts: Counter, ratio: int) -> set:
    near = {w: [v for v in counts if edits(w, v) == 1] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def occurrences(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, times int")
    return rows.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("use"))


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(400)} | {"a" * 3000, "a" * 2999 + "b", "é" * 40}
    counts = Counter({w: rng.choice([2, 2, 3, 20, 25, 200, 2000]) for w in sorted(words)})
    expected = all_pairs(Counter({w: n for w, n in counts.items() if len(w) < 100}), 10)
    got = {tuple(r) for r in spelling.group_spellings(occurrences(spark, counts), min_length=4).collect()}
    assert {r for r in got if len(r[0]) < 100} == expected
    assert any(r[1] != r[2] for r in expected if r[1])  # some forms have forms
    assert sorted(r[4] for r in got if len(r[0]) > 100) == [1, 1]

    # Blocks that are cut into several tiles, and rows that come in small batches, give the same.
    monkeypatch.setattr(spelling, "_TILE", 8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert {tuple(r) for r in spelling.group_spellings(occurrences(spark, counts), min_length=4).collect()} == got
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_words_of_odd_texts(spark):
    rows = [(1, "ABCDEFGh, ÀBCDEFGH abcdef\nxabcdefgh9abcdefgh", "x"), (2, None, "x"), (None, "", None), (None, "abcdefg", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert sorted((r["doc_id"] or 0, r["word"]) for r in spelling.find_words(docs).collect()) == [
        (0, "abcdefg"), (1, "abcdefgh"), (1, "abcdefgh"), (1, "xabcdefgh"), (1, "Àbcdefgh"),
    ]
    assert spelling.group_spellings(spelling.find_words(docs.where("doc_id = 2"))).count() == 0
