"""Remove long passages that occur more than once anywhere in a corpus.

A passage is repeated if a string of ``length`` bytes starts at two places, in
one document or two.  A suffix array finds such strings: in suffix order, equal
strings are neighbours, and of those the ones that start earlier tell which
copies are later ones (the longest-previous-factor test, cut at ``length``).

One suffix array over a corpus fits no machine, so the work is dealt out by
content.  Of every string, the ``seed`` bytes with the smallest hash are its
anchor.  Equal strings have equal anchors at equal places, so only documents
that share an anchor must be compared.  Neighbouring strings with one anchor
travel as one range, and ranges that are equal as a whole are settled by their
hash alone.  Suffix arrays are built only over the rest: the places where a
repeated passage begins or ends.  A very common passage has more of those than
one task can hold; their strings are counted one by one, by digest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import let
from riskloom.llm.batches import slices_by_bytes
from riskloom.session import materialize, scratch_path

_CHUNK_BYTES = 1 << 20
#: Different ranges of one anchor that are compared in one task.
_MOST_RANGES = 10_000
_STRINGS_AT_ONCE = 50_000
_PLACE_BITS = np.uint64(24)
_PLACES = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


class SubstringHashes:
    """Hashes of any substrings of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        self._powers = np.ones(len(data) + 1, dtype=np.uint64)
        np.multiply.accumulate(np.full(len(data), _MULTIPLIER), out=self._powers[1:])
        scale = np.ones(len(data) + 1, dtype=np.uint64)
        np.multiply.accumulate(np.full(len(data), inverse), out=scale[1:])
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * scale[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._powers[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX
        return mixed ^ (mixed >> np.uint64(32))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchored_ranges(data: np.ndarray, ends: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Ranges of string starts that share an anchor, over texts laid end to end.

    Returns the anchor's hash, the hash of all bytes the range's strings cover
    (and of where the anchor lies in them), the text, and first and last start.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - seed + 1)
    seeds = hashes.of(at, at + seed)
    # Equal high bits are told apart by place, leftmost first, alike in all copies of a string.
    ranked = (seeds & ~_PLACES) | at.astype(np.uint64)
    anchor = (smallest_in_windows(ranked, length - seed + 1) & _PLACES).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(ends, start, side="right")
    inside = start + length <= ends[text]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    covered = hashes.of(first, last + length) + (anchor[new] - first).astype(np.uint64) * _MIX
    return seeds[anchor[new]], covered, text[new], first, last


def equal_prefix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Number every suffix by the rank of its first ``length`` bytes; equal prefixes share a number.

    This is the suffix order cut at ``length``, by prefix doubling: ranks of
    8 bytes give ranks of 16, and so on.  Bytes past the end count as zero.
    """
    padded = np.concatenate([data, np.zeros(length + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    known = min(8, length)
    ranks = np.unique(np.ascontiguousarray(words[:, :known]).view(f"S{known}" if known < 8 else ">u8").ravel(), return_inverse=True)[1]
    while known < length:
        # The second half may overlap the first, which leaves the order as it is.
        step = min(known, length - known)
        later = np.concatenate([ranks[step:] + 1, np.zeros(step, dtype=ranks.dtype)])
        ranks = np.unique((ranks.astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64), return_inverse=True)[1]
        known += step
    return ranks


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which of the starts, given from early to late, have an equal string elsewhere (or earlier)."""
    classes = equal_prefix_classes(data, length)[starts]
    order = np.argsort(classes, kind="stable")  # suffix order; equal strings from early to late
    same = classes[order][1:] == classes[order][:-1]
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:]] = same
    if not keep_first:
        found[order[:-1]] |= same
    return found


RANGES_SCHEMA = "anchor long, covered long, key long, doc_id long, first long, last long"
_RANGE_COLUMNS = ["anchor", "covered", "key", "doc_id", "first", "last"]


def _long_batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def _ranges(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """The anchored ranges of all texts; parts of a long text overlap by a string less a byte."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            for begin, stop in slices_by_bytes(batch["text"], _CHUNK_BYTES):
                content = batch["text"][begin:stop].cast(pa.binary()).to_pylist()
                longest = max(map(len, content))
                for offset in range(0, max(1, longest), _CHUNK_BYTES):
                    parts = [text[offset : offset + _CHUNK_BYTES + length - 1] for text in content]
                    ends = np.cumsum([len(part) for part in parts])
                    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
                    anchor, covered, text, first, last = anchored_ranges(data, ends, length, seed)
                    shift = offset - (ends - [len(part) for part in parts])[text]
                    columns = [anchor.view(np.int64), covered.view(np.int64), keys[begin + text], ids[begin + text], first + shift, last + shift]
                    yield _long_batch(_RANGE_COLUMNS, columns)

    return texts.mapInArrow(find, RANGES_SCHEMA)


def _settle(ranges: DataFrame, keep_first: bool) -> DataFrame:
    """Ranges that are repeated as a whole (``settled``), and those to compare with others of their anchor.

    Equal ranges of one anchor are neighbours in the sorted stream, so a task
    holds two rows back at most, however many documents share an anchor.  The
    first of equal ranges stands for all of them in the comparison.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6), dtype=np.int64)
        like_before = np.zeros(0, dtype=bool)  # of held rows: equal to the row before
        counted = np.zeros(0, dtype=bool)  # of held rows: already reported as settled or single
        compared = np.zeros(0, dtype=bool)
        mixed_before = False  # the held anchor has several different ranges
        for batch in _with_end(batches):
            new = np.zeros((0, 6), dtype=np.int64) if batch is None else np.stack([batch[c].to_numpy() for c in _RANGE_COLUMNS], axis=1)
            rows = np.concatenate([held, new])
            if not len(rows):
                continue
            n = len(held)
            same_anchor = np.append(False, rows[1:, 0] == rows[:-1, 0])
            alike = same_anchor & np.append(False, rows[1:, 1] == rows[:-1, 1])
            alike[:n] = like_before
            reported = np.append(counted, np.zeros(len(new), dtype=bool))
            sent = np.append(compared, np.zeros(len(new), dtype=bool))
            group = np.cumsum(~same_anchor) - 1
            different = same_anchor & ~alike
            different[:n] = False
            mixed = np.bincount(group, weights=different) > 0
            mixed[0] |= mixed_before and n > 0
            settled = alike.copy()
            if not keep_first:
                settled[:-1] |= alike[1:]
            now = settled & ~reported
            if batch is not None:
                now[-1] = False
            send = ~alike & mixed[group] & ~sent
            for chosen, flag in ((now, 1), (send, 0)):
                if chosen.any():
                    part = rows[chosen]
                    yield _long_batch([*_RANGE_COLUMNS, "settled"], [*part.T, np.full(len(part), flag)])
            # Hold the last row, and the first of its anchor while only equal ranges have come.
            keep = np.zeros(len(rows), dtype=bool)
            keep[-1] = True
            reported[:-1] = True
            mixed_before = bool(mixed[-1])
            if not mixed_before:
                keep[np.searchsorted(group, group[-1])] = True
            held, like_before, counted, compared = rows[keep], alike[keep], reported[keep], (sent | send)[keep]

    ordered = ranges.repartition("anchor").sortWithinPartitions(*_RANGE_COLUMNS[:2], "doc_id", "key", "first")
    return ordered.mapInArrow(settle, f"{RANGES_SCHEMA}, settled long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compare(texts: DataFrame, ranges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Compare different ranges of one anchor string by string: ``key, start, end`` of repeated bytes."""
    crowded = materialize(ranges.groupBy("anchor").count().where(F.col("count") > _MOST_RANGES).select("anchor"), "repeat-crowded")
    pieces = _cut_ranges(texts, ranges, length)
    if crowded.isEmpty():
        return _compare_in_tasks(pieces, length, keep_first)
    pieces = materialize(pieces, "repeat-pieces")
    # Crowded anchors are few, and a join by shuffle would put all ranges of one into one task.
    few = pieces.join(F.broadcast(crowded), "anchor", "left_anti")
    many = pieces.join(F.broadcast(crowded), "anchor", "left_semi")
    return _compare_in_tasks(few, length, keep_first).unionByName(_compare_by_digest(many, length, keep_first))


def _cut_ranges(texts: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The bytes of all ranges: ``anchor, doc_id, key, first, bytes``."""
    wanted = ranges.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices_by_bytes(batch["text"], _CHUNK_BYTES):
                rows = [
                    (r["anchor"], doc_id, key, r["first"], text[r["first"] : r["last"] + length])
                    for key, doc_id, text, found in zip(
                        batch["key"][begin:stop].to_pylist(),
                        batch["doc_id"][begin:stop].to_pylist(),
                        batch["text"][begin:stop].cast(pa.binary()).to_pylist(),
                        batch["ranges"][begin:stop].to_pylist(),
                    )
                    for r in found
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]), pa.array([r[4] for r in rows], pa.binary())],
                    ["anchor", "doc_id", "key", "first", "bytes"],
                )

    return texts.join(wanted, "key").mapInArrow(cut, "anchor long, doc_id long, key long, first long, bytes binary")


def _compare_by_digest(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Count every string of the ranges across tasks, so that no anchor must fit one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _STRINGS_AT_ONCE // length)
        for batch in batches:
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                content = part["bytes"].to_pylist()
                strings = np.array([len(c) - length + 1 for c in content])
                found = b"".join(blake2b(c[i : i + length], digest_size=16).digest() for c, n in zip(content, strings) for i in range(n))
                high, low = np.frombuffer(found, dtype=np.int64).reshape(-1, 2).T
                within = np.arange(len(high)) - np.repeat(np.cumsum(strings) - strings, strings)
                owners = [np.repeat(part[c].to_numpy(), strings) for c in ("doc_id", "key", "first")]
                yield _long_batch(["high", "low", "doc_id", "key", "start"], [high, low, *owners[:2], owners[2] + within])

    strings = pieces.mapInArrow(digest, "high long, low long, doc_id long, key long, start long")
    place = F.struct("doc_id", "key", "start")
    counts = [F.count("*").alias("n"), *([F.min(place).alias("earliest")] if keep_first else [])]
    repeated = strings.groupBy("high", "low").agg(*counts).where("n > 1")
    found = strings.join(repeated, ["high", "low"])
    if keep_first:
        found = found.where(place != F.col("earliest"))

    def spans(starts):
        # Strings that overlap or touch become one span.
        begins = F.filter(starts, lambda at, i: (i == 0) | (at - F.get(starts, i - 1) > length))
        ends = F.filter(starts, lambda at, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) - at > length))
        return F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), (b + length).alias("end")))

    runs = found.groupBy("key").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    return runs.select("key", F.inline(let(F.col("starts"), spans)))


def _compare_in_tasks(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Compare the ranges of each anchor in one task, by suffix array."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in _with_end(batches):
            if batch is not None and len(batch):
                held.append(batch)
                size += batch["bytes"].nbytes
            if held and (batch is None or size > _CHUNK_BYTES):
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows["anchor"].to_numpy()
                # An anchor's ranges are compared together, so the last one waits for the rest.
                whole = len(rows) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield from _compare_ranges(rows.slice(0, whole), length, keep_first)
                    held = rows.slice(whole).to_batches()
                    size = sum(b["bytes"].nbytes for b in held)

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "key", "first")
    return ordered.mapInArrow(compare, "key long, start long, end long")


def _compare_ranges(rows: pa.Table, length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    content = rows["bytes"].to_pylist()
    sizes = np.array([len(c) for c in content])
    begin = np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(content)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    data = np.frombuffer(b"".join(content), dtype=np.uint8)
    found = np.flatnonzero(repeated_starts(data, begin[owner] + within, length, keep_first))
    if len(found):
        # Runs of neighbouring starts of one range become one span.
        new = np.append(True, (np.diff(found) > 1) | (np.diff(owner[found]) > 0))
        first, last = found[new], found[np.append(np.flatnonzero(new)[1:], len(found)) - 1]
        offset = rows["first"].to_numpy()[owner[first]]
        yield _long_batch(
            ["key", "start", "end"],
            [rows["key"].to_numpy()[owner[first]], offset + within[first], offset + within[last] + length],
        )


def _stored_by_key(texts: DataFrame) -> DataFrame:
    """The texts as a table in buckets by ``key``: they are shuffled once, and joins by key leave them where they are."""
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "repeat-texts")
    name = os.path.basename(path).replace("-", "_")
    texts.repartition(buckets, "key").write.bucketBy(buckets, "key").option("path", path).saveAsTable(name)
    return spark.table(name)


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, seed: int = 50) -> DataFrame:
    """Remove repeated passages from all texts: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte that lies in a string of ``length`` bytes which also starts
    elsewhere is removed; matches never cross documents.  With ``keep_first``
    the earliest copy stays, by ``doc_id`` and then by place in the text;
    without it, all copies go.  Strings are judged on the texts as given.

    Texts are UTF-8 bytes, and ``kept`` holds the remaining ones joined, so a
    cut can fall inside a character.  ``n_spans`` counts the removed runs.  A
    null text is an empty one.  Repeated rows are copies of each other; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = _stored_by_key(docs.select(
        F.xxhash64("doc_id", text).alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.col("doc_id").isNull().alias("unnamed"),
        text.alias("text"),
    ))
    ranges = materialize(_settle(_ranges(texts, length, seed), keep_first), "repeat-ranges")
    settled = ranges.where("settled = 1").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    compared = _compare(texts, ranges.where("settled = 0"), length, keep_first)
    spans = (
        settled.unionByName(compared).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for content, found in columns:
            rows = []
            for begin, stop in slices_by_bytes(content, _CHUNK_BYTES):
                for text, spans in zip(content[begin:stop].cast(pa.binary()).to_pylist(), found[begin:stop].to_pylist()):
                    parts, at, removed, runs = [], 0, 0, 0
                    end = -1
                    for span in sorted((s["start"], s["end"]) for s in spans or ()):
                        if span[0] > end:
                            parts.append(text[at : span[0]])
                            runs += 1
                            end = span[0]
                        removed += max(0, span[1] - end)
                        at = end = max(end, span[1])
                    rows.append((removed, runs, b"".join([*parts, text[at:]])))
            removed, runs, kept = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["n_removed", "n_spans", "kept"],
            )

    return texts.join(spans, "key", "left").select(
        F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        cut("text", "spans").alias("cut"),
    ).select("doc_id", "n_bytes", "cut.*")
