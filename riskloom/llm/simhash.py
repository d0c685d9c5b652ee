"""Near-duplicate documents by SimHash and multi-index hashing.

A 64-bit fingerprint holds the majority of each bit over the hashes of a
text's word shingles.  Fingerprints at most three bits apart are linked, and
linked documents form groups.

Pairs are found without comparing all of them.  The fingerprint is cut into
two halves; of three differing bits, at most one lies in one of the halves.
So every fingerprint is stored under both halves and looked up under each half
and all its neighbours at one differing bit, and the few candidates met there
are compared in full.  A pair whose halves differ by one bit is looked up from
the side that has the bit clear, which halves the lookups.

Equal fingerprints are collapsed before the search, so groups of exact copies
cost one row.  Within one lookup key only links that join two separate groups
are passed on: a dense group of ``n`` fingerprints yields ``n - 1`` links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slices_by_bytes
from riskloom.llm.components import connected_components
from riskloom.session import materialize

_SEED = 42
_CHUNK_BYTES = 1 << 20
#: Lookups of one key that are held before they are compared.
_HELD_LOOKUPS = 1 << 16


def text_fingerprints(texts: list[bytes | None], shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text as unsigned 64-bit integers; zero without a word."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = text.lower().split() if text else []
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
            hashes += [digest(s, _SEED) for s in shingles]
            counts[i] = len(words) - shingle_words + 1
        elif words:
            hashes.append(digest(b" ".join(words), _SEED))
            counts[i] = 1
    found = np.zeros(len(texts), dtype=np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = 2 * ones > counts[full, None]
        found[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def fingerprint(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [
                text_fingerprints(column[start:stop].cast(pa.binary()).to_pylist(), shingle_words).view(np.int64)
                for start, stop in slices_by_bytes(column, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return fingerprint(text)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` bits apart: ``a, b``.

    ``fingerprints`` has one column of distinct longs.  Any two fingerprints
    that close end up connected, directly or through others equally close;
    links that would only close a circle within one lookup key are left out.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one differing bit cover distances from 0 to 3")
    f = F.col(fingerprints.columns[0])
    halves = [F.shiftrightunsigned(f, 32), f.bitwiseAND(0xFFFFFFFF)]
    stored = F.array(*[half + F.lit(i << 32) for i, half in enumerate(halves)])
    looked_up = F.concat(*[_one_bit_more(half + F.lit(i << 32)) for i, half in enumerate(halves)])
    rows = fingerprints.select(f.alias("f"), stored.alias("stored"), looked_up.alias("looked_up"))
    keys = rows.select("f", F.explode("stored").alias("key"), F.lit(False).alias("lookup")).unionByName(
        rows.select("f", F.explode("looked_up").alias("key"), F.lit(True).alias("lookup"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))
        for batch in batches:
            new = (batch["key"].to_numpy(), batch["lookup"].to_numpy(zero_copy_only=False), batch["f"].to_numpy())
            key, lookup, f = (np.concatenate(pair) for pair in zip(held, new))
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            yield _link_groups(key[:last], lookup[:last], f[:last], max_distance)
            held = key[last:], lookup[last:], f[last:]
            if held[1].sum() > _HELD_LOOKUPS:
                yield _link_groups(*held, max_distance)
                held = tuple(column[~held[1]] for column in held)
        yield _link_groups(*held, max_distance)

    return keys.repartition("key").sortWithinPartitions("key", "lookup").mapInArrow(link, "a long, b long")


def _one_bit_more(key: Column) -> Column:
    """The keys that have one more of the lower 32 bits set."""
    bits = F.array(*[F.lit(1 << b) for b in range(32)])
    return F.transform(F.filter(bits, lambda bit: key.bitwiseAND(bit) == 0), lambda bit: key + bit)


def _link_groups(key: np.ndarray, lookup: np.ndarray, f: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Compare the rows of each key; stored fingerprints come before lookups."""
    a: list[int] = []
    b: list[int] = []
    if len(key):
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends = np.append(starts[1:], len(key))
        met = (ends - starts > 1) & ~lookup[starts]
        for start, end in zip(starts[met].tolist(), ends[met].tolist()):
            group = f[start:end]
            label = np.arange(len(group))
            for i in range(int((~lookup[start:end]).sum())):
                close = np.flatnonzero(np.bitwise_count((group[i + 1 :] ^ group[i]).view(np.uint64)) <= max_distance) + i + 1
                for other in np.unique(label[close]).tolist():
                    if other != label[i]:
                        a.append(int(group[i]))
                        b.append(int(group[other]))
                        label[label == other] = label[i]
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _grouped_fingerprints(marked: DataFrame, order: Column, max_distance: int) -> DataFrame:
    """Every fingerprint with the smallest ``order`` of its rows, and its group: ``f, first, root``."""
    smallest = materialize(marked.groupBy("f").agg(F.min(order).alias("first")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(smallest.select("f"), max_distance))
    return smallest.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group near-duplicates: ``doc_id, fingerprint, component_id``.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; a text without a word, or a
    null one, has fingerprint zero and is linked like any other.
    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document itself included.  Every input row gives one row,
    repeated ones too; rows without a ``doc_id`` are grouped but never name a
    group.  Other columns are ignored.
    """
    marked = materialize(
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("f")), "simhash"
    )
    grouped = _grouped_fingerprints(marked, F.col("doc_id"), max_distance)
    first = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "root").select("f", "component_id")
    return marked.join(named, "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of each group, with all its columns.

    It is the one with the smallest ``doc_id``; one without a ``doc_id`` stays
    only if its group has no other, and of repeated rows one stays.
    """
    # Written with the rows, the number tells repeated ones apart and is the same in every later pass.
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "simhash-rows")
    marked = materialize(rows.select("__row", "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("f")), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    kept = _grouped_fingerprints(marked, order, max_distance).groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.__row"), "__row", "left_semi").select(docs.columns)
