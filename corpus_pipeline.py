"""From raw documents to token ids: drop toxic texts and copies, mix the sources, encode.

Each stage takes (spark, docs, data_dir), where docs is what the stage before it
kept, and returns a DataFrame; an empty table stays empty. ``run`` writes every stage's result to the shared
work folder and reads it back, so a failed stage doesn't start the others anew.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, exact_dedup, mixing, simhash, toxicity
from ledgerlake.llm.jobs import held_out
from ledgerlake.llm.tables import read_table, unused_name, written


def _key(text_hash: Column) -> Column:
    """Id and text of a document, since an id may come again with another text; null ids are the last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_hash.alias("text_hash")).alias("key")


def _text_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _staying(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One document for each id and text in ``keys``, which has a row for every time that they stand in ``docs``."""
    times = written(keys.groupBy("key").agg(F.count(F.lit(1)).alias("times")), "staying")
    # A document travels as one column, so that its own names don't clash.
    whole = docs.select(_key(_text_hash()), F.struct("*").alias("doc"))
    found = whole.join(times.where("times = 1"), "key", "left_semi")
    repeated = written(times.where("times > 1").select("key"), "standing-twice")
    if not repeated.isEmpty():
        found = found.unionByName(whole.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return found.select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; all of them if no labels belong to them.

    Null and empty texts have the score of a text without words and stay.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    score = unused_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id. Null and empty texts are one group."""
    kept = exact_dedup.exact_duplicate_groups(docs, keep="max").where("kept")
    return _staying(docs, kept.select(_key(F.col("text_sha256"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Texts without words are one group."""
    keyed = docs.select(_key(_text_hash()), "text")
    groups = simhash.near_duplicate_groups(keyed, id_col="key", shingle=4, distance=4)
    return _staying(docs, groups.where("key = component_id").select("key"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in an order in which any stretch holds the sources by weight.

    ``mix_position`` stays as the last column, since files aren't read back in the order of their rows.
    """
    mixed = mixing.mix_sources(docs, max_passes=2.0)
    return mixed.orderBy("mix_position").select(*docs.drop("mix_position").columns, "mix_position")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the order of the mix with their token ids, and as text what these decode to.

    Null texts become empty ones without ids.
    """
    docs = docs.orderBy("mix_position") if "mix_position" in docs.columns else docs
    entries = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(docs, entries, decoded_col="text")
    return encoded.withColumn("text", F.col("text").cast("string")).select(*docs.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
