"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast for a reference side (rates, calendars, products).
DEFAULT_BROADCAST_ROWS = 2_000_000

# Largest number of key hashes broadcast (8 bytes each), and the lists they are dealt into.
MOST_KEY_HASHES = 20_000_000
HASH_LISTS = 65_536


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. Above the bound the side is
    returned unchanged, so Spark plans a shuffle join (or adaptive execution
    converts it at run time from measured sizes).
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def split_by_keys(rows: DataFrame, listed: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys don't stand in ``listed``, and the few others, which may.

    Only hashes of the listed keys are sent to the rows, so that a large table isn't
    shuffled to find the rows that a small change concerns. Another key may have the same
    hash: compare the second part exactly. With more than ``MOST_KEY_HASHES`` listed
    rows all rows are in the second part. ``listed`` is read twice, so pass written rows.
    """
    if listed.count() > MOST_KEY_HASHES:
        return rows.filter(F.lit(False)), rows
    hashed = F.xxhash64(*keys)
    lists = listed.select(hashed.alias("_hash")).groupBy(F.pmod("_hash", F.lit(HASH_LISTS)).alias("_list")).agg(
        F.collect_set("_hash").alias("_hashes")
    )
    marked = rows.join(F.broadcast(lists), F.pmod(hashed, F.lit(HASH_LISTS)) == F.col("_list"), "left")
    among = F.coalesce(F.array_contains("_hashes", hashed), F.lit(False))
    return marked.filter(~among).select(*rows.columns), marked.filter(among).select(*rows.columns)
