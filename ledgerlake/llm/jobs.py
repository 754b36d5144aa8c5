"""Packaged corpus jobs: each reads the tables of a data folder and returns one DataFrame.

The texts, spans and files that the operators make are digested here to columns
that can be compared from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe, exact_dedup, lexical_search, line_dedup, mixing, passage_dedup, pseudonyms, sharding, simhash, token_store, toxicity,
)
from ledgerlake.llm.tables import new_table_path, read_table, written

#: For trials only: pseudonyms can be turned back by anyone who has the key.
SAMPLE_KEY = b"a key for trials, to be replaced by a secret one"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes = SAMPLE_KEY) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced, and where the pseudonyms stand."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, key)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id: their labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the labels of the held-out fifth."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot: row counts differ by one at most, and equal texts stand together."""
    placed = sharding.balanced_shards(sharding.text_links(_documents(spark, data_dir)), "doc_id", ["text_hash", "text_hash2"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def stored_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files they were written to."""
    path = new_table_path(spark, "token-store")
    token_store.write_token_store(_documents(spark, data_dir), path, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id)
    stored = token_store.stored_documents(token_store.read_token_store(spark, path))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all sources in which small ones are read up to twice: a row for each time a document is read."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_passes=2.0).drop("text")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, and those that repeat an earlier line within two edits."""
    return line_dedup.repeated_lines(_documents(spark, data_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts; the one with the largest id stays."""
    return exact_dedup.exact_duplicate_groups(_documents(spark, data_dir), keep="max")


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    entries = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.encode_texts(_documents(spark, data_dir).select("doc_id", "text"), entries, decoded_col="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those removed because 50 words in a row stand in an earlier document, and a digest of the rest."""
    found = passage_dedup.without_repeated_passages(_documents(spark, data_dir), window=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The documents that match each benchmark item best: candidates for having leaked it."""
    index = written(lexical_search.term_index(_documents(spark, data_dir)), "term-index")
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k)
