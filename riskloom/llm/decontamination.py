"""Find training documents that hold passages of a benchmark.

Rare word n-grams of the test items seed the search: a document that shares
none of them is done after one scan.  Where a seed is shared, the item is
aligned with the words around it (Smith-Waterman), so copies with changed,
added or missing words are found and scored like exact ones.

How rare an n-gram is follows from its words' frequencies in the benchmark.
Frequencies in the corpus would make the passages that leaked most look common.

The benchmark is a stated query set.  It is broadcast in blocks of bounded
size, one pass over the documents for each block, so that a task holds the
index of one block however large the benchmark is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import slices_by_bytes
from riskloom.session import materialize

_CHUNK_BYTES = 1 << 20
#: Text of the benchmark that a task holds at once.
_BLOCK_BYTES = 16 << 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1

#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
_PLAIN = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(256)).lower()

LEAKS_TYPE = "array<struct<item_id: bigint, score: double, first_word: bigint, last_word: bigint>>"
_ARROW_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.translate(_PLAIN).split()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two arrays of word numbers: its score, and where it ends in the passage."""
    gaps = -_GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best = end = 0
    for word in item:
        row = np.maximum(above + _GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(passage == word, _MATCH, _MISMATCH), out=row[1:])
        # A gap in the item carries a score along the row, losing a point a word.
        above = np.maximum.accumulate(row + gaps) - gaps
        at = int(above.argmax())
        if above[at] > best:
            best, end = int(above[at]), at
    return best, end


class Benchmark:
    """Test items with an index of their rare n-grams."""

    def __init__(self, items: list[tuple[int, str]], counts: dict[bytes, int], total: int, seed_words: int, seed_bits: float, min_score: float):
        """``counts`` tells how often each word of the items occurs among the ``total`` words of the whole benchmark."""
        self._size, self._min_score = seed_words, min_score
        texts = [(item_id, plain_words(text.encode())) for item_id, text in items]
        bits = {word: math.log2(total / n) for word, n in counts.items()}
        self._numbers = {word: i for i, word in enumerate(counts)}
        self._items = [(item_id, self._number(words)) for item_id, words in texts]
        self._seeds: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        # A small benchmark cannot show a word to be rarer than once among all its words.
        least = min(seed_bits, 0.8 * seed_words * math.log2(max(2, total)))
        for i, (_, words) in enumerate(texts):
            grams = [*self._grams(words)]
            rarity = [sum(map(bits.__getitem__, gram)) for gram in grams]
            enough = min(least, max(rarity, default=0))  # every item keeps its rarest n-gram
            for at, (gram, rare) in enumerate(zip(grams, rarity)):
                if rare >= enough:
                    self._seeds[gram].append((i, at))

    def _grams(self, words: list[bytes]) -> Iterator[tuple]:
        return zip(*(words[k:] for k in range(self._size)))

    def _number(self, words: list[bytes]) -> np.ndarray:
        return np.array([self._numbers.get(word, -1) for word in words], dtype=np.int64)

    def leaks(self, text: bytes) -> list[tuple]:
        """Items found in a text: id, score, first and last word of the best passage."""
        words = plain_words(text)
        if self._seeds.keys().isdisjoint(self._grams(words)):
            return []
        starts: dict[int, set[int]] = defaultdict(set)
        for at, gram in enumerate(self._grams(words)):
            for item, within in self._seeds.get(gram, ()):
                starts[item].add(at - within)
        numbers = self._number(words)
        found = []
        for item, begins in starts.items():
            item_id, wanted = self._items[item]
            slack = len(wanted) // 4 + 2
            best = (0, 0, 0)
            for first, last in _merged(sorted(begins), slack, len(wanted)):
                first, last = max(0, first), min(len(numbers), last)
                score, end = align(wanted, numbers[first:last])
                if score > best[0]:
                    best = (score, first, first + end)
            share = best[0] / (_MATCH * len(wanted))
            if share >= self._min_score:
                # Aligned backwards from its end, the passage ends where it starts.
                _, length = align(wanted[::-1], numbers[best[1] : best[2]][::-1])
                found.append((item_id, share, best[2] - length, best[2] - 1))
        return sorted(found, key=lambda leak: (leak[0] is None, leak[0] or 0, leak[1:]))


def _merged(starts: list[int], slack: int, length: int) -> Iterator[tuple[int, int]]:
    """Word ranges around supposed starts of an item, overlapping ones as one."""
    first, last = starts[0] - slack, starts[0] + length + slack
    for start in starts[1:]:
        if start - slack > last:
            yield first, last
            first = start - slack
        last = start + length + slack
    yield first, last


def leaks_columns(text: Column, benchmark: DataFrame, min_score: float, block_bytes: int, seed_words: int = 3, seed_bits: float = 24.0) -> list[Column]:
    """The benchmark items that a text holds, as one array of structs for each block of the benchmark.

    Words are counted over the whole benchmark, so an item has the same seeds
    in whatever block it lies.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    items = materialize(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "benchmark_items")
    words = items.select("block", F.explode(_words("text")).alias("word")).groupBy("word").agg(F.count("word").alias("n"), F.collect_set("block").alias("blocks"))
    words = materialize(words, "benchmark_words")
    total = words.agg(F.sum("n")).first()[0] or 0
    columns = []
    for block in range(blocks):
        rows = sorted(((r["item_id"], r["text"]) for r in items.where(F.col("block") == block).collect()), key=repr)
        counts = {bytes(r["word"]): r["n"] for r in words.where(F.array_contains("blocks", F.lit(block).cast("long"))).collect()}
        sent = items.sparkSession.sparkContext.broadcast((rows, counts, total))
        columns.append(_block_column(text, sent, (seed_words, seed_bits, min_score)))
    return columns


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([plain_words(text) for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))


def _block_column(text: Column, items, settings: tuple) -> Column:
    @F.arrow_udf(LEAKS_TYPE)
    def leaks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Benchmark(*items.value, *settings)
        for column in columns:
            found: list[list[dict]] = []
            for start, stop in slices_by_bytes(column, _CHUNK_BYTES):
                for text in column[start:stop].cast(pa.binary()).to_pylist():
                    leaks = index.leaks(text) if text else []
                    found.append([dict(zip(("item_id", "score", "first_word", "last_word"), leak)) for leak in leaks])
            yield pa.array(found, _ARROW_LEAKS)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Documents that hold benchmark passages: ``doc_id, item_id, score, first_word, last_word``.

    One row per document and item found in it.  ``score`` is the alignment
    score as a share of a perfect copy's, at least ``min_score``; the words of
    the best passage are counted from 0, after punctuation is removed.

    Null and empty texts match nothing, nor do items without text or with
    fewer than three words; an empty benchmark finds nothing.  Rows that
    repeat a document are reported each on their own, items that repeat an id
    and text once.  Other columns are ignored.
    """
    columns = leaks_columns(F.col("text"), benchmark, min_score, block_bytes)
    passes = [docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*") for leaks in columns]
    return reduce(DataFrame.unionByName, passes)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Keep the documents that hold no benchmark passage, with all their columns."""
    first, *more = leaks_columns(F.col("text"), benchmark, min_score, block_bytes)
    kept = docs.where(F.size(first) == 0)
    for leaks in more:
        kept = materialize(kept, "not_leaking").where(F.size(leaks) == 0)
    return kept
