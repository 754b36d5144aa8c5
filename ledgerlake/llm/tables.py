"""Shared steps of the corpus operators: written tables, numbering and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import graph
from ledgerlake.session import work_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared work folder, for one table of one run."""
    return f"{work_root(spark)}/corpus-runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of computing the rows again.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, within: list[str], by: str, rows: int, name: str = "slot") -> DataFrame:
    """Gapless numbers from 0 inside each group of the columns ``within``, without one task per group.

    Rows are dealt by hash of the column ``by`` into parts, one for about every
    100,000 of ``rows``. Each part is numbered on its own and shifted by the rows of
    the parts before it, so only one count per group and part meets in one place.
    """
    part = F.pmod(F.xxhash64(by), F.lit(max(16, rows // 100_000)))
    parted = df.withColumn("_part", part)
    sizes = parted.groupBy(*within, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*within, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(*within, "_part").orderBy(by)) - 1
    return (
        parted.withColumn("_rank", rank)
        .join(starts, [*within, "_part"])
        .select(*df.columns, (F.col("_start") + F.col("_rank")).cast("long").alias(name))
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that a row of ``links`` ties to another."""
    return graph.connected_components(links, a, b, written)
