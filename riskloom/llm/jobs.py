"""The text operations as jobs over a folder of tables.

Each job takes a Spark session and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and returns one row per document, page,
piece or match.  Tokenizer files are looked up in the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    byte_pairs,
    decontamination,
    language_id,
    packing,
    private_data,
    quality,
    repeats,
    simhash,
    token_counts,
    warc,
)
from riskloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether to keep it."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list the records without their payloads."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; pieces carry a checksum in place of their ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, one row per document and item."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text and as a digest."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != private_data.TERM)
    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes that occurs twice, all copies; texts are given by their digest."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte pair merges and decode it again; ids and bytes are given by their digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
