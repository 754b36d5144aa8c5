"""Silver transactions: deduplicate, type, normalise, score and enrich.

The flow is ``dedup_latest -> cast_transactions -> normalise -> fx_enrich ->
calendar and scores -> audit columns``. Every step keeps one row per
transaction id; only the final silver step drops rows (negative USD amounts,
which are quarantined).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.functions.parsing import (
    MONEY,
    parse_date,
    parse_decimal,
    parse_int,
    parse_utc_timestamp,
    round_half_up_pct,
)
from ledgerlake.operators.bronze import as_timestamp, audit_columns
from ledgerlake.operators.latest import keep_latest, newest_first
from ledgerlake.schemas import MONEY_COLUMNS, TXN_TEXT_COLUMNS


def dedup_latest(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per key: the latest ``landed_ts``, ties broken by the file fields.

    Ties compare the text fields in file order by code point, NULL lowest, then
    batch date and source file, so the result never depends on input order and
    deduplicating again changes nothing.
    """
    order_fields = ["landed_ts", *[c for c in TXN_TEXT_COLUMNS if c != key], "batch_date", "source_file"]
    latest = keep_latest(bronze, [key], newest_first(*order_fields))
    return latest.select(*TXN_TEXT_COLUMNS, "batch_date", "source_file", "landed_ts")


def repeated_ids(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The keys that stand on more than one row, once each."""
    return bronze.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key)


def dedup_stats(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows before and after deduplication on ``key`` and the share removed."""
    return (
        bronze.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct(key).alias("rows_after"))
        .select(
            "rows_before",
            "rows_after",
            (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
            F.coalesce(
                round_half_up_pct(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")),
                F.lit(0.0),
            ).alias("duplicate_pct"),
        )
    )


def cast_transactions(deduped: DataFrame) -> DataFrame:
    """Type the text fields; unparsable values become NULL and no row is dropped.

    Blanks around amounts don't count, as in the test of required fields.
    """
    typed = {
        "transaction_date": parse_date("transaction_date"),
        "transaction_ts": parse_utc_timestamp("transaction_ts"),
        "risk_flag": parse_int("risk_flag"),
        "is_international": parse_int("is_international"),
    }
    typed.update({c: parse_decimal(F.trim(c), MONEY) for c in MONEY_COLUMNS})
    return deduped.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in TXN_TEXT_COLUMNS],
        F.col("batch_date"),
    )


def normalize_currency_status(typed: DataFrame) -> DataFrame:
    """Trimmed upper-case currency and whitelisted ``status_clean``."""
    return typed.withColumns({
        "currency": rules.normalize_currency("currency"),
        "status_clean": rules.normalize_status("status", rules.BATCH_STATUSES),
    })


def with_scores(df: DataFrame) -> DataFrame:
    """Amount band, batch anomaly score, outcome flags and the gold suspicious flag."""
    band = rules.amount_band("amount_usd")
    return df.withColumn("amount_band", band).withColumns({
        "anomaly_score": rules.batch_anomaly_score("risk_flag", "amount_band"),
        "is_completed": rules.outcome_flag("status_clean", "COMPLETED"),
        "is_failed": rules.outcome_flag("status_clean", "FAILED"),
        "is_suspicious": rules.suspicious_gold("risk_flag", "amount_usd"),
    })


def with_calendar(df: DataFrame, extended: bool = False) -> DataFrame:
    parts = rules.calendar_parts("transaction_date", "transaction_ts")
    keep = ["txn_year", "txn_month", "txn_day", "txn_hour"]
    if extended:
        keep = ["txn_year", "txn_month", "txn_day", "txn_quarter", "txn_hour", "is_weekend"]
    return df.withColumns({k: parts[k] for k in keep})


def assertion_metrics():
    """The two hard silver assertions as aggregate Columns (usable in ``agg`` or ``observe``)."""
    return (
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        F.count_if(F.col("amount_usd") < 0).alias("negative_amounts"),
    )


def quality_assertions(typed: DataFrame) -> DataFrame:
    """Counts of NULL ids and negative USD amounts, and whether publishing may go ahead."""
    return typed.agg(*assertion_metrics()).withColumn(
        "passed", (F.col("null_ids") == 0) & (F.col("negative_amounts") == 0)
    )


def check_assertions(counts) -> None:
    """Raise ``AssertionFailed`` unless both assertion counts are zero."""
    if counts["null_ids"] or counts["negative_amounts"]:
        raise AssertionFailed(
            f"silver assertions failed: {counts['null_ids']} NULL ids, {counts['negative_amounts']} negative amounts"
        )


def check_keys(df: DataFrame, keys: list[str], table: str) -> None:
    """Raise ``AssertionFailed`` if a key repeats or is NULL."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(1).count()
    missing = df.filter(" OR ".join(f"{k} IS NULL" for k in keys)).limit(1).count()
    if repeated or missing:
        raise AssertionFailed(f"{table}: {'repeated' if repeated else 'NULL'} keys in {', '.join(keys)}")


class AssertionFailed(RuntimeError):
    """Raised before publishing when typed rows break a hard assertion."""


def assert_publishable(typed: DataFrame) -> None:
    """Stop the publishing step when the hard assertions fail."""
    check_assertions(quality_assertions(typed).first())


def null_safe_amounts(typed: DataFrame) -> DataFrame:
    """Opt-in: missing money amounts become 0.00."""
    zero = F.lit(0).cast(MONEY)
    return typed.select("transaction_id", *[F.coalesce(F.col(c), zero).alias(c) for c in MONEY_COLUMNS])


SILVER_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "product_category", "transaction_date", "transaction_ts",
    "txn_year", "txn_month", "txn_day", "txn_hour", "amount", "currency", "amount_usd", "fee_charged",
    "net_amount_usd", "channel", "status_clean", "country", "risk_flag", "is_international", "fx_rate",
    "amount_usd_fx_adjusted", "amount_band", "anomaly_score", "is_completed", "is_failed", "is_suspicious",
    "batch_date", "silver_processed_ts",
)


def silver_from_typed(typed: DataFrame, fx_latest: DataFrame, now=None) -> DataFrame:
    """Typed, deduplicated rows -> silver rows (negative USD amounts are left out).

    Rows without an id stay, so that the assertions before publishing see them.
    """
    from ledgerlake.operators.fx import fx_enrich

    kept = typed.filter(~F.coalesce(F.col("amount_usd") < 0, F.lit(False)))
    enriched = fx_enrich(normalize_currency_status(kept), fx_latest)
    scored = with_scores(with_calendar(enriched))
    return scored.withColumns(audit_columns("silver", now)).select(*SILVER_COLUMNS)


def negative_amount_rejects(typed: DataFrame, now=None) -> DataFrame:
    """Typed rows held back from silver because their USD amount is negative."""
    return typed.filter(F.col("amount_usd") < 0).withColumns({
        "quarantine_reason": F.lit("Negative amount_usd"),
        "quarantined_ts": as_timestamp(now),
    })


def top_transactions(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest rows by USD amount (NULL last), ties by id; a top-k report."""
    order = [F.col("amount_usd").desc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    top = silver.select("transaction_id", "customer_id", "transaction_date", "amount_usd", "currency", "status_clean")
    # orderBy + limit plans as TakeOrderedAndProject: each task keeps its own top n.
    ranked = top.orderBy(*order).limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "transaction_id", "customer_id", "transaction_date", "amount_usd", "currency", "status_clean",
    )


def transaction_profile(silver: DataFrame) -> DataFrame:
    """One-row profile: rows, date range, USD volume, flagged count, rows per status."""
    status = F.col("status_clean")
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("transaction_date").alias("min_date"),
        F.max("transaction_date").alias("max_date"),
        F.sum("amount_usd").alias("total_volume_usd"),
        F.count_if(F.col("risk_flag") == 1).alias("flagged_count"),
        *[F.count_if(status == s).alias(s.lower()) for s in ("COMPLETED", "FAILED", "PENDING", "REVERSED")],
        F.count_if(~status.isin(*rules.BATCH_STATUSES) | status.isNull()).alias("unknown"),
    )
