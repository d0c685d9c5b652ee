"""Repeated passages against a brute-force search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import repeats
from riskloom.llm.repeats import equal_prefix_classes, remove_repeats


def slow_removal(docs: list[tuple[int, str | None]], length: int, keep_first: bool) -> list[tuple]:
    places = defaultdict(list)
    for n, (doc_id, text) in sorted(enumerate(docs), key=lambda d: (d[1][0], d[0])):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            places[data[i : i + length]].append((n, i))
    removed = defaultdict(set)
    for found in places.values():
        for n, i in found[1:] if keep_first else found if len(found) > 1 else []:
            removed[n].update(range(i, i + length))
    rows = []
    for n, (doc_id, text) in enumerate(docs):
        data, gone = (text or "").encode(), removed[n]
        runs = sum(i - 1 not in gone for i in gone)
        rows.append((doc_id, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(rows)


def test_prefix_classes_follow_suffix_order():
    data = np.frombuffer(b"abracadabra abracadabra banana" * 3, dtype=np.uint8)
    for length in (3, 8, 13, 40):
        padded = data.tobytes() + bytes(length)
        prefixes = [padded[i : i + length] for i in range(len(data))]
        ranks = {p: i for i, p in enumerate(sorted(set(prefixes)))}
        assert equal_prefix_classes(data, length).tolist() == [ranks[p] for p in prefixes]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removal_matches_brute_force(spark, keep_first):
    rng = random.Random(11)
    words = [rng.choice(["é", "ab", "c", "xyz ", "q\n", "ü"]) * rng.randrange(1, 3) for _ in range(4000)]

    def prose(n):
        return "".join(rng.choice(words) for _ in range(n))

    passages = [prose(60) for _ in range(4)]
    texts = [prose(50) + rng.choice(passages)[rng.randrange(40) :] + rng.choice(passages) + prose(rng.randrange(60)) for _ in range(40)]
    texts += [None, "", "short", "x" * 500, "ab" * 200, texts[0], texts[0][:150], passages[0][:100] + passages[1][20:]]
    docs = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("x", "kept").repartition(5)
    got = sorted(tuple(r)[:4] + (bytes(r["kept"]),) for r in remove_repeats(frame, 60, keep_first, 20).collect())
    assert got == slow_removal(docs, 60, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_no_task_compares_all_edges_of_a_common_passage(spark, monkeypatch, keep_first):
    rng = random.Random(7)

    def prose(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passage = prose(150)
    docs = [(i, prose(80) + passage[rng.randrange(9) :] + prose(rng.randrange(90))) for i in range(40)] + [(99, prose(70) * 2)]
    groups = []

    def compare(pieces, *args, whole=repeats._compare_in_tasks):
        groups.extend(r["count"] for r in pieces.groupBy("anchor").count().collect())
        return whole(pieces, *args)

    monkeypatch.setattr(repeats, "_compare_in_tasks", compare)
    monkeypatch.setattr(repeats, "_MOST_RANGES", 5, raising=False)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r)[:4] + (bytes(r["kept"]),) for r in remove_repeats(frame, 60, keep_first, 20).collect())
    assert got == slow_removal(docs, 60, keep_first)
    assert groups and max(groups) <= 5


def test_repeated_rows_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    frame = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, None, 1)], "doc_id long, text string, first int")
    got = sorted((tuple(r)[:4] for r in remove_repeats(frame, 200, keep_first=False).collect()), key=str)
    assert got == [(1, 300, 300, 1), (1, 300, 300, 1), (None, 0, 0, 0)]
    assert remove_repeats(frame.limit(0)).count() == 0
