"""Pack tokenised documents into training sequences of one length.

Each task packs the documents of its own partition, so nothing is shuffled.
Documents are joined into groups that fill a set number of windows, and every
group is split into windows of nearly equal length by Karmarkar-Karp multiway
differencing: partial partitions are merged two at a time, the fullest window
of one with the emptiest of the other, until one partition is left.  If a
window ends up over capacity, the group is split anew into one window more.

Documents stay whole up to the capacity, but for the last few of a group, which
are cut into small pieces that even the windows out.  What is left at the end
of a partition goes into sequences whose length is a power of two; those need
no padding.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slices_by_bytes
from riskloom.llm.token_counts import BYTE_CHARACTERS

_CHUNK_BYTES = 1 << 20
_ID_BYTES = 4
_REMEMBERED = 600_000
_WINDOWS_PER_GROUP = 32
#: The last part of a group that is cut small, and the tokens of such a piece.
_SMALL_SHARE = 16
_SMALL_PIECE = 32

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long"
)


def difference(sizes: list[int], windows: int) -> list[int]:
    """Assign items to windows of nearly equal total size: the window of each item."""
    # A partial partition: minus its spread, its number, window totals from large to small.
    heap = []
    for item, size in enumerate(sizes):
        totals = np.zeros(windows, dtype=np.int64)
        totals[0] = size
        heap.append((-size if windows > 1 else 0, item, totals))
    heapq.heapify(heap)
    merged: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        totals = first + second[::-1]
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(totals[-1] - totals[0]), len(sizes) + len(merged) - 1, totals))
    window = [0] * len(sizes)
    places = {heap[0][1]: np.arange(windows)} if heap else {}
    for number in range(len(sizes) + len(merged) - 1, -1, -1):
        place = places.pop(number)
        if number < len(sizes):
            window[number] = int(place[0])
            continue
        a, b, order = merged[number - len(sizes)]
        places[a] = np.empty_like(place)
        places[a][order] = place
        places[b] = places[a][::-1]
    return window


def pack_windows(sizes: list[int], capacity: int) -> list[int]:
    """Assign items to as few nearly equal windows as capacity allows; no item may exceed it."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=1).max(initial=0) <= capacity:
            return window
        windows += 1


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


#: Lower-case Latin letters, then marks that never belong to a word.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([.,;:!?$%&*#|()\\[\\]-]*)")


class _Remembered(dict):
    """Computes the value of a key that is asked for the first time."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    With a tokenizer that drops white space and case, words are encoded on
    their own and remembered; with any other, whole texts are encoded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _Remembered(self._word)
        probe = self._encode("É, \n a"), self._encode("é") + self._encode(",") + self._encode("a")
        self._by_word = probe[0] == probe[1] and self._merge("é") + self._merge(",") == self._encode("É,")

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _merge(self, part: str) -> bytes:
        """Ids of a part that the tokenizer neither changes nor splits."""
        if not part:
            return b""
        shown = "".join(map(BYTE_CHARACTERS.__getitem__, part.encode()))
        return pack_ids([token.id for token in self._tokenizer.model.tokenize(shown)])

    def _word(self, word: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word.lower()):
            letters, marks = plain.groups()
            return self._words[letters] + self._words[marks] if letters and marks else self._merge(letters or marks)
        return self._encode(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [self._encode(text) for text in texts]
        known = self._words
        if len(known) > _REMEMBERED:
            known.clear()
        return [b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


_ENCODERS: dict[str, TokenIds] = {}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    slack: int = 16,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    Columns: ``doc_id``; ``start``, the tokens of the document before the
    piece; ``length``; ``ids``, the piece's token ids as little-endian
    unsigned 32-bit integers; ``doc_tokens``, all tokens of the document;
    ``sequence_id``; and ``offset`` of the piece in its sequence.

    Each document is its text's tokens followed by ``end_id``, so a null or
    empty text is one token.  Every token of every row lies in exactly one
    piece; repeated rows are packed each on their own, other columns are
    ignored.  Windows are filled to ``slack`` tokens below capacity on
    average.  Sequences shorter than capacity are to be padded, unless their
    length is a power of two.
    """
    closing = pack_ids([end_id])
    group_tokens = _WINDOWS_PER_GROUP * (capacity - slack)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = TokenIds(tokenizer_path)
        encoder = _ENCODERS[tokenizer_path]
        sequences = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # doc_id, start, ids, doc_tokens
        tokens = 0
        for batch in batches:
            for start, stop in slices_by_bytes(batch["text"], _CHUNK_BYTES):
                part = batch[start:stop]
                texts = encoder.encode([t or "" for t in part["text"].to_pylist()])
                for doc_id, ids in zip(part["doc_id"].to_pylist(), texts):
                    length = len(ids) // _ID_BYTES + 1
                    waiting.append((doc_id, 0, ids + closing, length))
                    tokens += length
                while tokens >= group_tokens:
                    group, waiting = _take(waiting, group_tokens)
                    tokens -= group_tokens
                    rows, sequences = _fill(group, capacity, sequences)
                    yield rows
        whole = tokens // capacity
        if whole:
            group, waiting = _take(waiting, whole * (capacity - slack))
            rows, sequences = _fill(group, capacity, sequences)
            yield rows
        while waiting:
            left = sum(len(piece[2]) for piece in waiting) // _ID_BYTES
            group, waiting = _take(waiting, min(capacity, 1 << left.bit_length() - 1))
            rows, sequences = _fill(group, capacity, sequences)
            yield rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_SCHEMA)


def _take(waiting: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """Split documents after so many tokens, cutting the one at the border."""
    for i, (doc_id, start, ids, total) in enumerate(waiting):
        length = len(ids) // _ID_BYTES
        if length >= tokens:
            cut = tokens * _ID_BYTES
            rest = [(doc_id, start + tokens, ids[cut:], total)] if length > tokens else []
            return [*waiting[:i], (doc_id, start, ids[:cut], total)], rest + waiting[i + 1 :]
        tokens -= length
    return waiting, []


def _fill(group: list[tuple], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of a group in their sequences, and the next free sequence."""
    left = total_ids = sum(len(ids) for _, _, ids, _ in group)
    pieces = []
    for doc_id, start, ids, total in group:
        small = left * _SMALL_SHARE <= total_ids and total_ids > capacity * _ID_BYTES
        step = (_SMALL_PIECE if small else capacity) * _ID_BYTES
        pieces += [(doc_id, start + at // _ID_BYTES, ids[at : at + step], total) for at in range(0, len(ids), step)]
        left -= len(ids)
    lengths = np.array([len(p[2]) // _ID_BYTES for p in pieces], dtype=np.int64)
    window = np.array(pack_windows(lengths.tolist(), capacity))
    order = np.argsort(window, kind="stable")
    window, lengths = window[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    offset = before - before[np.searchsorted(window, window)]
    number = np.unique(window, return_inverse=True)[1]
    doc_ids, starts, ids, totals = zip(*(pieces[i] for i in order))
    columns = [
        pa.array(doc_ids, pa.int64()),
        pa.array(starts, pa.int64()),
        pa.array(lengths),
        pa.array(ids, pa.binary()),
        pa.array(totals, pa.int64()),
        pa.array(number + first),
        pa.array(offset),
    ]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), first + int(number[-1]) + 1
