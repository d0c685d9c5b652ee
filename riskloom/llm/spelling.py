"""Group the spellings of a word: rare words that differ by one letter from a far more frequent one.

Letter counts tell most words apart.  One inserted, deleted or replaced letter
changes the squared distance of two words' count vectors by at most two, and
the products of a block's vectors give all those distances at once.  Only pairs
within two are then compared letter by letter.

Words one edit apart also share their first or their last half, so a block
holds words that have a half in common and are of one length or a letter more.
Blocks are cut into tiles of bounded size; small ones share a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.session import materialize

#: Words on one side of a matrix.
_TILE = 1024
#: Rows of the count vectors: letters that share their low six bits are counted together.
_LETTERS = 64
_NEAR = pa.schema({"word": pa.string(), "near": pa.int64(), "best": pa.string(), "best_n": pa.int64()})
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters of at least ``min_length``, with A-Z in lower case.

    A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00c0-\\u00ff]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def group_spellings(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``occurrences`` has a column ``word`` with one row per use.  Words of fewer
    than ``min_length`` characters or ``min_count`` uses are left out, null ones
    too.  ``n_near`` counts the words one edit away.  The most frequent of them,
    the first in code-point order among equals, is the word's ``form`` if it is
    used at least ``ratio`` times as often; ``root`` follows forms to the last.
    """
    counts = occurrences.groupBy("word").agg(F.count("word").alias("n"))
    words = materialize(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = _near_words(_tiles(words, min_length)).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    )
    often = -F.col("best.n") >= ratio * F.col("n")
    grouped = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(grouped.where("form is not null").select("word", "form"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word that has one; every pass doubles the steps taken."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").head(1):
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def _tiles(words: DataFrame, min_length: int) -> DataFrame:
    """Words with the blocks and tiles they belong to: ``block, tile, side, word, n``.

    ``side`` 0 takes part in both sides of a matrix, 1 and 2 in one only.
    """
    length = F.length("word")

    def halves(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        first, last = F.substring("word", F.lit(1), half), F.substring("word", length - (shorter - half) + 1, shorter - half)
        return F.array(F.concat(shorter, F.lit("<"), first), F.concat(shorter, F.lit(">"), last))

    blocks = F.when(length > min_length, F.concat(halves(length), halves(length - 1))).otherwise(halves(length))
    placed = words.select("word", "n", F.explode(blocks).alias("block"))
    sizes = placed.groupBy("block").count().where(F.col("count") > _TILE)
    large = placed.join(sizes, "block", "left")
    tiles = F.ceil(F.coalesce("count", F.lit(1)) / _TILE).cast("int")
    own = F.pmod(F.xxhash64("word"), tiles).cast("int")
    large = large.select("block", "word", "n", tiles.alias("tiles"), own.alias("own")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    return large.select("block", (low.cast("long") * F.col("tiles") + high).alias("tile"), side.alias("side"), "word", "n")


def _near_words(tiles: DataFrame) -> DataFrame:
    """Per word and tile: how many words are one edit away, and the most frequent of them."""
    keys = ["block", "tile"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare, from_arrow_schema(_NEAR))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of every tile; the last tile of a batch may go on in the next."""
    rest = pd.DataFrame()
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pd.concat([rest, batch.to_pandas()], ignore_index=True)
        last = int(_tile_starts(rows)[-1])
        yield _compare_tiles(rows[:last])
        rest = rows[last:]
    yield _compare_tiles(rest)


def _tile_starts(rows: pd.DataFrame) -> np.ndarray:
    """Positions of the first row of each tile."""
    block, tile = rows["block"].to_numpy(), rows["tile"].to_numpy()
    return np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (tile[1:] != tile[:-1])])


def _compare_tiles(rows: pd.DataFrame) -> pa.RecordBatch:
    """Results for whole tiles, as many at a time as fit a matrix."""
    results: dict[str, list] = {"word": [], "near": [], "best": [], "best_n": []}
    if len(rows):
        sizes = np.diff(np.r_[_tile_starts(rows), len(rows)])
        rows, sizes = rows[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        ends, done = np.cumsum(sizes), 0
        tiles = np.repeat(np.arange(len(sizes)), sizes)
        while done < len(rows):
            fitting = np.searchsorted(ends, done + _TILE, side="right") - 1
            stop = int(ends[max(fitting, np.searchsorted(ends, done, side="right"))])
            _multiply(rows[done:stop], tiles[done:stop], results)
            done = stop
    return pa.RecordBatch.from_pydict(results, _NEAR)


def _multiply(rows: pd.DataFrame, tiles: np.ndarray, results: dict[str, list]) -> None:
    """Find the words one edit apart by one matrix product; add what each word's neighbours are."""
    words, n, blocks = rows["word"].tolist(), rows["n"].tolist(), rows["block"].tolist()
    length = np.array([len(word) for word in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4") % _LETTERS
    exact = np.float32 if length.max() < 2048 else np.float64
    counts = np.bincount(np.repeat(np.arange(len(words)), length) * _LETTERS + letters, minlength=len(words) * _LETTERS)
    counts = counts.reshape(-1, _LETTERS).astype(exact)
    half_norms = (counts * counts).sum(axis=1) / 2
    # |a - b|^2 <= 2 where a.b >= |a|^2 / 2 + |b|^2 / 2 - 1.
    product = counts @ counts.T
    product -= half_norms[:, None]
    product -= half_norms - 1
    i, j = np.nonzero(product >= 0)
    side = rows["side"].to_numpy()
    pair = (i < j) & (tiles[i] == tiles[j]) & ((side[i] == 0) | (side[i] != side[j]))
    near, best = [0] * len(words), [-1] * len(words)
    for a, b in zip(i[pair].tolist(), j[pair].tolist()):
        if _is_near(words[a], words[b], blocks[a]):
            for this, other in ((a, b), (b, a)):
                near[this] += 1
                known = best[this]
                if known < 0 or (-n[other], words[other]) < (-n[known], words[known]):
                    best[this] = other
    found = [k for k, number in enumerate(near) if number]
    results["word"] += [words[k] for k in found]
    results["near"] += [near[k] for k in found]
    results["best"] += [words[best[k]] for k in found]
    results["best_n"] += [n[best[k]] for k in found]


def _is_near(a: str, b: str, block: str) -> bool:
    """Whether two words of a block are one edit apart, and this block is the one to report it."""
    if len(a) > len(b):
        a, b = b, a
    shorter, last_half, _ = block.partition(">")
    if not last_half:
        shorter = block.partition("<")[0]
    elif a[: len(a) // 2] == b[: len(a) // 2]:
        return False  # reported by the block of their first half
    if len(a) != int(shorter):
        return False  # both have a letter more than the block's shorter words
    same = next((k for k, letter in enumerate(a) if letter != b[k]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]
