"""Byte pair encoding against the library that the rank files are made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from riskloom.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library_ids(vocabulary, texts):
    encoder = tiktoken.Encoding("test", pat_str=byte_pairs.WORDS, mergeable_ranks=vocabulary.ranks, special_tokens={})
    return [np.array(encoder.encode_ordinary(t), "<u4").tobytes() for t in texts]


def test_ids_match_the_library_on_odd_texts(ranks_path):
    rng = random.Random(5)
    letters = "ab'srve  \n\t 019éß中՘😀.,!<|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(map(chr, rng.choices([*range(32, 0x600), *range(0x1C00, 0xD000), *range(0x10000, 0x32000)], k=30))) for _ in range(2000)]
    texts += ["a" * 20_000, "\n" * 5000, "<|endoftext|>", "it's we'LL"]
    vocabulary = byte_pairs.Vocabulary(ranks_path)
    ids = vocabulary.encode(texts)
    assert ids == library_ids(vocabulary, texts)
    long = " " * 1_200_000 + "x"  # more than the library takes
    texts, ids = [*texts, long], [*ids, *vocabulary.encode([long])]
    assert all(vocabulary.decode(i) == t.encode() for i, t in zip(ids, texts))


def test_a_merge_of_lower_rank_that_comes_up_late_goes_first(tmp_path):
    """In a vocabulary made for this test, merging b and c (rank 301) allows abc (rank 300)."""
    import base64

    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"bc": 301, b"cab": 302, b"ca": 303}
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {r}\n" for t, r in ranks.items()))
    vocabulary = byte_pairs.Vocabulary(str(path))
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(500)]
    assert vocabulary.encode(texts) == library_ids(vocabulary, texts)


def test_memory_of_words_does_not_change_results(ranks_path, monkeypatch):
    texts = [f"some words {i} and {i * 7} more, {'x' * i}" for i in range(100)]
    expected = byte_pairs.Vocabulary(ranks_path).encode(texts)
    monkeypatch.setattr(byte_pairs, "_MAX_KNOWN", 5)
    small = byte_pairs.Vocabulary(ranks_path)
    assert [small.encode([t])[0] for t in texts] == expected


def test_documents_round_trip(spark, ranks_path):
    rows = [(1, "Ça va, it's 10 ok\n\n", "clash"), (1, "Ça va, it's 10 ok\n\n", "clash"), (2, None, None), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_pairs.encode_documents(docs, ranks_path, decoded=True)
    assert got.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    found = sorted(((r["doc_id"] or 0, r["n_tokens"] * 4 - len(r["ids"]), bytes(r["decoded"]).decode()) for r in got.collect()))
    assert found == [(0, 0, ""), (1, 0, rows[0][1]), (1, 0, rows[0][1]), (2, 0, "")]
    assert byte_pairs.encode_documents(docs.limit(0), ranks_path).count() == 0
    stored = byte_pairs.encode_documents(docs, ranks_path)
    assert stored.where(byte_pairs.decode_column(stored["ids"], ranks_path) == rows[0][1].encode()).count() == 2
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("code(") == 1  # texts are encoded once, though their ids are used twice
