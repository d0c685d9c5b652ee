"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from riskloom.llm.components import connected_components
from riskloom.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicate_groups, text_fingerprints


def slow_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(items: dict, near) -> dict:
    """Smallest key reachable from each key, comparing all pairs."""
    root = {k: k for k in items}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(items)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if near(items[a], items[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in items}


def test_fingerprints_match_the_definition():
    texts = ["", None, " \t\n", "One", "two Words", "a b c", "a b c d", "É é\x85x\xa0y Z z", "w " * 500, "a\x0bb\x0cc\rd"]
    got = text_fingerprints([t.encode() if t is not None else None for t in texts])
    assert got.tolist() == [slow_fingerprint(t) for t in texts]


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            flipped = base
            for _ in range(rng.randrange(6)):
                flipped ^= 1 << rng.randrange(64)
            values.add(flipped)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    roots = connected_components(linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long")))
    got = {r["node"]: r["root"] for r in roots.collect()}
    expected = slow_roots({v: v for v in signed}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {v: got.get(v, v) for v in signed} == expected


def test_components_of_a_long_path(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = [*zip(order, order[1:]), (100, 101), (101, 100), (7, 7), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(n, 0) for n in range(1, 60)} | {(101, 100)}


def test_groups_of_odd_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    long = [rng.choice(words) for _ in range(400)]
    near = [*long[:200], "changed", *long[201:]]
    texts = [" ".join(long), " ".join(near), " ".join(long).upper(), None, "", "  \n", "short text", "Short  TEXT", "other text here now"]
    rows = [(10 + i, t, "x") for i, t in enumerate(texts)] + [(None, "short text", None), (10, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t, _ in rows if i is not None}
    roots = slow_roots(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    expected = {(i, f"{prints[i]:016x}", roots[i]) for i in prints} | {(None, f"{slow_fingerprint('short text'):016x}", roots[16])}
    assert got == expected
    assert near_duplicate_groups(docs).count() == len(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(roots.values())


def test_one_row_of_each_group_stays(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[0])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(texts[1], None), (texts[2], 3), (texts[0], 1)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0


def test_distance_out_of_reach_is_refused(spark):
    with pytest.raises(ValueError):
        linked_fingerprints(spark.createDataFrame([(1,)], "f long"), 4)
