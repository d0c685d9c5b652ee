"""Encode whole texts by byte pair merges, and decode them again.

The merges of a vocabulary are replayed over all different words of a block of
texts at once.  An index lists, for every token that two neighbours can merge
into, where such pairs stand.  Merges are applied in rank order; each touches
only the merged pair and its two neighbours.  Every word ends up as if it had
been encoded alone, lowest rank first and leftmost first.

Blocks are bounded in bytes, and frequent words are remembered between blocks,
so a task needs the same memory for any corpus and nothing is shuffled.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slices_by_bytes

_BLOCK_BYTES = 1 << 20
#: Words after which remembered ones not met again are forgotten, and the longest that is remembered.
_MAX_KNOWN = 1 << 17
_MAX_KNOWN_LENGTH = 64

#: How texts are split into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(WORDS)


def _newer_characters() -> dict[int, str]:
    """Letters and digits of this ``regex`` version that the encoder's Unicode tables do not have yet.

    Each is mapped to a private-use character, which is neither letter, digit nor space either.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    newer: dict[int, str] = {}
    for kind in (r"\p{L}", r"\p{N}"):
        older = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        for first in range(0, 0x110000, 0x2000):
            every = "".join(chr(c) for c in range(first, first + 0x2000) if not 0xD800 <= c < 0xE000)
            found = "".join(regex.findall(kind, every))
            newer |= dict.fromkeys(set(map(ord, found)) - set(map(ord, older.decode(older.encode_ordinary(found)))), "\ue000")
    return newer


_NEWER: dict[int, str] = {}


def split_words(text: str) -> list[str]:
    """The matches of :data:`WORDS`, which together are the text."""
    if text.isascii():
        return _WORDS.findall(text)
    if not _NEWER:
        _NEWER.update(_newer_characters())
    if _NEWER.keys().isdisjoint(map(ord, text)):
        return _WORDS.findall(text)
    return [text[slice(*m.span())] for m in _WORDS.finditer(text.translate(_NEWER))]


class _Merges(dict):
    """The token that two neighbours merge into, or -1, by ``left * 2**32 + right``; filled as pairs come up."""

    def __init__(self, tokens: dict[int, bytes], ranks: dict[bytes, int]):
        self._tokens, self._ranks = tokens, ranks

    def __missing__(self, pair: int) -> int:
        joined = self._tokens[pair >> 32] + self._tokens[pair & 0xFFFFFFFF]
        self[pair] = made = self._ranks.get(joined, -1)
        return made


class Vocabulary:
    """Tokens by rank, from a file with one base64 token and its rank per line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._merges = _Merges(self.tokens, ranks)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._byte_pairs = np.array([ranks.get(bytes(pair), -1) for pair in np.ndindex(256, 256)])
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def replay(self, words: Sequence[bytes]) -> list[bytes]:
        """Token ids of every word, as little-endian unsigned 32-bit integers."""
        content = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        following, preceding = np.arange(1, len(content) + 1), np.arange(-1, len(content) - 1)
        following[ends - 1] = preceding[ends[:-1]] = -1
        preceding[:1] = -1
        token, after, before = (array("q", x.tobytes()) for x in (self._bytes[content], following, preceding))
        merges = self._merges

        made = self._byte_pairs[content[:-1] * np.int64(256) + content[1:]]
        made[following[:-1] < 0] = -1
        order = np.argsort(made, kind="stable")[np.count_nonzero(made < 0) :]
        found, first = np.unique(made[order], return_index=True)
        ranks = found.tolist()
        index = dict(zip(ranks, map(np.ndarray.tolist, np.split(order, first[1:]))))
        while ranks:
            rank = heappop(ranks)
            skip_to = 0
            for i in sorted(index.pop(rank)):
                if i < skip_to:
                    index[rank].append(i)
                    continue
                j = after[i]
                if j < 0 or token[i] < 0 or merges[token[i] << 32 | token[j]] != rank:
                    continue
                token[i], token[j] = rank, -1
                after[i] = k = after[j]
                lowest = rank
                if k >= 0:
                    before[k] = i
                    new = merges[rank << 32 | token[k]]
                    if new >= 0:
                        if new in index:
                            index[new].append(i)
                        else:
                            index[new] = [i]
                            heappush(ranks, new)
                        lowest = min(lowest, new)
                k = before[i]
                if k >= 0:
                    new = merges[token[k] << 32 | rank]
                    if new >= 0:
                        if new in index:
                            index[new].append(k)
                        else:
                            index[new] = [k]
                            heappush(ranks, new)
                        lowest = min(lowest, new)
                if lowest < rank:
                    # A lower merge has come up in this word: it goes first, the word's other places wait.
                    skip_to = int(ends[np.searchsorted(ends, i, side="right")])
                    if rank not in index:
                        index[rank] = []
                        heappush(ranks, rank)
        kept = np.frombuffer(token, dtype=np.int64)
        used = np.concatenate([[0], np.cumsum(kept >= 0)])[np.concatenate([[0], ends])] * 4
        ids = kept[kept >= 0].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(used.tolist(), used[1:].tolist())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of every text; all new words of the texts are merged together."""
        split = [split_words(text) for text in texts]
        if len(self._known) > _MAX_KNOWN:
            self._known, self._older = {}, self._known
        known = self._known
        missing = set().union(*split) - known.keys()
        known.update({word: self._older[word] for word in missing & self._older.keys()})
        new = list(missing - known.keys())
        known.update(zip(new, self.replay([word.encode() for word in new])))
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _MAX_KNOWN_LENGTH:
                del known[word]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_VOCABULARIES: dict[str, Vocabulary] = {}


def _vocabulary(path: str) -> Vocabulary:
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path]


def _coded(text: Column, ranks_path: str, decoded: bool) -> Column:
    """Struct of a text's ``ids`` and, if wanted, the ``decoded`` bytes that they stand for."""

    @F.arrow_udf("struct<ids: binary, decoded: binary>" if decoded else "struct<ids: binary>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            ids: list[bytes] = []
            for start, stop in slices_by_bytes(column, _BLOCK_BYTES):
                ids += _vocabulary(ranks_path).encode(t or "" for t in column[start:stop].to_pylist())
            fields = {"ids": pa.array(ids, pa.binary())}
            if decoded:
                fields["decoded"] = pa.array(map(_vocabulary(ranks_path).decode, ids), pa.binary())
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return code(text)


def encode_documents(docs: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, and ``decoded`` on request.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is what
    they decode to, made in the same pass over the texts.  ``ranks_path`` is a
    file of base64 tokens and ranks, readable on every executor.  Special
    strings inside a text are ordinary text.  A null or empty text has no
    tokens.  Every row gives one row, repeated ones and those without a
    ``doc_id`` too; other columns are ignored.
    """
    coded = docs.select("doc_id", _coded(F.col("text"), ranks_path, decoded).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.*")


def decode_column(ids: Column, ranks_path: str) -> Column:
    """The bytes that stored token ids stand for, null as none; an id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([_vocabulary(ranks_path).decode(i or b"") for i in column.to_pylist()], pa.binary())

    return decode(ids)
