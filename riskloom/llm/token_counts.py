"""Count the tokens of whole texts without keeping the tokens.

Texts go through an Arrow function in batches of about equal bytes, and only
lengths are sent back.  A long text is cut first, before a word that follows a
space: a byte-level BPE tokenizer always joins that space to the word, so the
parts' counts add up to the text's.

Counting runs on ``tiktoken``, several times faster than ``tokenizers``; the
encoder is built from the tokenizer file itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import slices_by_bytes

_BATCH_BYTES = 1 << 20
_PART_CHARS = 1 << 16

#: How byte-level BPE splits text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_START = re.compile(r" (?=\S)")
#: White space that is too long for the fast encoder's stack.
_LONG_SPACE = re.compile(r"\s{100000}")

_PRINTED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on.
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTED_BYTES} | {
    b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED_BYTES)
}


def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary and special strings of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    kind = content["pre_tokenizer"] or {}
    if kind.get("type") != "ByteLevel" or not kind.get("use_regex") or kind.get("add_prefix_space") or content["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = {c: b for b, c in BYTE_CHARACTERS.items()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def safe_parts(text: str, chars: int = _PART_CHARS) -> Iterator[str]:
    """Cut a text at word starts into parts of at least ``chars`` characters, but for the last."""
    start = 0
    while cut := _WORD_START.search(text, start + chars):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


_ENCODERS: dict[str, tiktoken.Encoding] = {}
_TOKENIZERS: dict[str, Tokenizer] = {}


def _count_part(part: str, tokenizer_path: str) -> int:
    if not _LONG_SPACE.search(part):
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = load_encoder(tokenizer_path)
        return len(_ENCODERS[tokenizer_path].encode(part, allowed_special="all"))
    if tokenizer_path not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_path] = Tokenizer.from_file(tokenizer_path)
    return len(_TOKENIZERS[tokenizer_path].encode(part, add_special_tokens=False))


def token_count_column(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text column, null as an empty text."""

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            counts: list[int] = []
            for start, stop in slices_by_bytes(column, _BATCH_BYTES):
                for text in column[start:stop].to_pylist():
                    counts.append(sum(_count_part(part, tokenizer_path) for part in safe_parts(text or "")))
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library,
    readable on every executor.  Counts are those of that library without
    begin, end or other added tokens; the tokenizer's special strings inside a
    text are one token each, its default.  A null text counts as an empty one:
    no bytes, no tokens.  Every row gives one row, repeated ones too; other
    columns are ignored.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count_column(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
