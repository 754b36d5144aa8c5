"""A lightweight three-table flow: raw copy, minimally cleaned rows, daily totals.

No deduplication, validation or filtering: every landed row is counted, and
the suspicious count uses the source's flag only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, parse_decimal
from ledgerlake.functions.rules import normalize_currency, suspicious_flag_only
from ledgerlake.operators.bronze import audit_columns
from ledgerlake.schemas import TXN_FILE_COLUMNS
from ledgerlake.sources.lake import Lake


def raw_rows(landed: DataFrame, now=None) -> DataFrame:
    return landed.select(*TXN_FILE_COLUMNS, *[c.alias(n) for n, c in audit_columns("lite", now).items()])


def cleaned_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "amount_usd": parse_decimal("amount_usd", MONEY),
        "currency": normalize_currency("currency"),
        "is_suspicious": suspicious_flag_only("risk_flag"),
    })


def daily_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("amount_usd").alias("total_volume"),
        F.sum("is_suspicious").cast("long").alias("suspicious_count"),
    )


def run_lite(lake: Lake, landed: DataFrame, now=None) -> None:
    """Overwrite raw, cleaned and daily, each read from the table written before it."""
    lake.replace(raw_rows(landed, now), "raw")
    lake.replace(cleaned_rows(lake.read("raw")), "cleaned")
    lake.replace(daily_totals(lake.read("cleaned")), "daily")
