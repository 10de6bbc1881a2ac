"""The text operations over the whole tables of a folder, one function each.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm import (block_naming, chunked_bpe, divergence_rules, dominance_packing,
                         language_mixture, ngram_join, simhash_dedup, uniform_sharding, warc_archive)
from affinis.sources.storage import fresh_path
from affinis.sources.tables import load

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    return language_mixture.predict_languages(load(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    vocabulary = tokenizer(BYTE_VOCABULARY)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(column: pa.Array) -> pa.Array:
        encoding = chunked_bpe.load_encoding(vocabulary)
        decimal = [str(i) for i in range(encoding.n_vocab)]
        rows = []
        for ids in (row.as_py() for row in column):
            text = encoding.decode_bytes(ids).decode("utf-8", "replace")
            rows.append((len(ids), hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest(),
                         hashlib.sha256(text.encode()).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])
    encoded = chunked_bpe.encode_documents(load(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", digest("ids").alias("digest")).select("doc_id", "digest.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and divergence of every document, and whether the rules keep it."""
    return divergence_rules.quality_report(load(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list the records as read back from the archives."""
    pages = load(spark, data_dir, "pages")
    folder = warc_archive.write_archives(pages, fresh_path(spark, "archives"))
    kind = pages.schema["page_id"].dataType
    return warc_archive.read_archives(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash_dedup.near_duplicates(load(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return block_naming.find_copies(load(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return dominance_packing.pack_documents(load(spark, data_dir, "documents"), tokenizer(WORD_VOCABULARY))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share nearly all their three-word n-grams, as groups."""
    return ngram_join.similar_documents(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return uniform_sharding.shuffle_into_shards(rows).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
