"""Exact duplicates by sorting contents.

Sampled splitters deal the texts into ranges, each range is sorted (spilling to
disk as needed), and equal texts then stand next to each other, where each text
is compared in full with the one before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

#: Characters of a text in a range splitter; ties are split by the whole text's hash and the id.
SPLITTER_CHARS = 64


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted partition."""
    part = TaskContext.get().partitionId() << 40
    last, digest, run = None, "", -1
    for batch in batches:
        runs, digests = [], []
        for text in batch.column("text").to_pylist():
            if text != last:
                last, run = text, run + 1
                digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            runs.append(part + run)
            digests.append(digest)
        columns = [batch.column("id"), pa.array(runs, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "run", "text_sha256"])


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str | Column = "text", keep: str = "min") -> DataFrame:
    """One row per document with the group of equal texts it belongs to and whether it stays.

    ``text`` is the column, or an expression that normalises it; null counts as
    the empty text. Of equal texts the row with the smallest id stays, or with
    ``keep="max"`` the largest; rows that repeat that id all count as kept, and a row
    with a null id stays only if its group has no other id. Returns ``id_col``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text); an empty table gives no rows.

    The id is the last sort key, so copies of one text may fill many ranges. A run
    of equal texts that crosses range borders is joined up again from the first
    and last run of each range.
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    best = F.max if keep == "max" else F.min
    keys = ["head", "hash", "text", "id"]
    ranged = (
        docs.select(F.col(id_col).alias("id"), whole.alias("text"))
        .withColumns({"head": F.substring("text", 1, SPLITTER_CHARS), "hash": F.xxhash64("text")})
        .repartitionByRange("head", "hash", "id")
        .sortWithinPartitions(*keys)
    )
    kind = ranged.schema["id"].dataType.simpleString()
    rows = written(ranged.select("id", "text").mapInArrow(_runs, f"id {kind}, run long, text_sha256 string"), "text-runs")
    runs = rows.groupBy("run").agg(best("id").alias("best"), F.count(F.lit(1)).alias("n"), F.first("text_sha256").alias("sha"))
    runs = runs.withColumn("part", F.shiftright("run", 40))
    ends = runs.groupBy("part").agg(F.min("run").alias("low"), F.max("run").alias("high"))
    # Two rows per range at most: the runs that may go on in the next range.
    borders = runs.join(ends, "part").where("run = low OR run = high").select("run", "sha")
    order = Window.orderBy("run")
    starts = F.when(F.col("sha") == F.lag("sha").over(order), None).otherwise(F.col("run"))
    chains = borders.withColumn("start", starts).select("run", F.last("start", ignorenulls=True).over(order).alias("chain"))
    grouped = runs.join(chains, "run", "left").withColumn("chain", F.coalesce("chain", "run"))
    totals = grouped.groupBy("chain").agg(best("best").alias("keep_id"), F.sum("n").alias("group_size"))
    placed = grouped.join(totals, "chain").select("run", "keep_id", "group_size")
    return rows.join(placed, "run").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
