"""Operators and pipeline stages on tables whose own columns have unlucky names, and on empty ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import bpe, mixing, sharding
from ledgerlake.llm.tables import written

NAMES = ["_text", "_ids", "_key", "key", "_times", "_score", "toxicity", "_o", "_b", "o", "b", "s", "p", "cut", "_members", "_g", "_by", "doc", "id", "fingerprint"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"some words of text number {i * i} and {'more ' * i}", "web" if i % 3 else None, "en", 9) for i in range(30)] + [(30, None, "web", "en", 0)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    return plain.withColumns({name: F.lit(f"kept {name}") for name in NAMES})


def check(found, least):
    rows = found.collect()
    assert len(rows) >= least and all(row[name] == f"kept {name}" for row in rows for name in NAMES)


def test_operators_keep_columns_with_their_internal_names(docs):
    entries = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(docs, entries)
    check(encoded, 31)
    check(bpe.decode_ids(encoded, entries), 31)
    both = bpe.encode_texts(docs, entries, decoded_col="again").select("text", F.col("again").cast("string"))
    assert all((text or "") == again for text, again in both.collect())
    check(sharding.balanced_shards(docs, "doc_id", ["text"], 3), 31)
    check(mixing.mix_sources(docs), 31)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_keep_columns_with_their_internal_names_and_empty_tables(spark, docs, sf0001, stage):
    check(stage(spark, docs, sf0001), 1)
    assert written(stage(spark, docs.limit(0), sf0001), "empty").count() == 0


def test_tokens_of_a_text_without_spaces_count(spark):
    """Made up: one source writes without spaces."""
    rows = [(i, "漢" * 2000 if i < 50 else "word " * 1200, "without" if i < 50 else "with") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = {r.source: r.mix_weight for r in mixing.mix_sources(docs).collect()}
    assert weight["without"] == pytest.approx(0.5)
    weight = {r.source: r.mix_weight for r in mixing.mix_sources(docs, max_passes=1.0, tokens=F.when(F.col("source") == "with", 3).otherwise(1)).collect()}
    assert weight["with"] == pytest.approx(0.75)
