"""Keep the latest row per key, deterministically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give descending columns for "latest").

    ``row_number() = 1`` plans as a window-group limit: each map task keeps its
    own top row per key before the shuffle on the keys (so repeats collapse
    early), and the final top row is taken after it. Make ``order`` total over
    the columns that may differ, so the kept row never depends on input order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rank", F.row_number().over(w)).filter(F.col("_latest_rank") == 1).drop("_latest_rank")


def newest_first(*cols: str) -> list[Column]:
    """Descending order on each column, NULL lowest (so last)."""
    return [F.col(c).desc_nulls_last() for c in cols]
