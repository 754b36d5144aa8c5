"""Bronze landing: required-field validation, quarantine and audit columns.

A landed record passes when its id and customer are present and its USD amount
is a plain decimal number. Passing and failing rows are the two sides of one
predicate, so together they are exactly the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import is_decimal_text
from ledgerlake.schemas import TXN_FILE_COLUMNS, TXN_TEXT_COLUMNS

QUARANTINE_REASON = "Invalid data"

# Quarantine rule names, in the order they are reported.
RULE_ID_MISSING = "id_missing"
RULE_CUSTOMER_MISSING = "customer_missing"
RULE_AMOUNT_INVALID = "amount_usd_invalid"


def as_timestamp(now) -> Column:
    """A run clock: a Python datetime/str literal, a Column, or None for the current time."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return F.lit(now).cast("timestamp")
    return F.to_timestamp(F.lit(str(now)))


# The run-clock column each layer stamps on its rows.
LAYER_CLOCK_COLUMNS = {
    "bronze": "bronze_ingestion_ts",
    "silver": "silver_processed_ts",
    "gold": "gold_processed_ts",
    "stream": "stream_processed_ts",
    "lite": "dlt_ingestion_ts",
}


def audit_columns(layer: str, now=None, batch_date=None) -> dict[str, Column]:
    """Audit columns of a layer: its run clock and, when given, the batch date it belongs to."""
    cols = {LAYER_CLOCK_COLUMNS[layer]: as_timestamp(now)}
    if batch_date is not None:
        cols["stream_batch_date" if layer == "stream" else "batch_date"] = F.lit(batch_date).cast("date")
    return cols


def broken_rules() -> dict[str, Column]:
    """Rule name -> Column that is True when the rule is broken."""
    return {
        RULE_ID_MISSING: F.col("transaction_id").isNull(),
        RULE_CUSTOMER_MISSING: F.col("customer_id").isNull(),
        RULE_AMOUNT_INVALID: ~is_decimal_text(F.trim(F.col("amount_usd"))),
    }


def passes_required() -> Column:
    """True when no required-field rule is broken (never NULL)."""
    broken = broken_rules()
    return ~(broken[RULE_ID_MISSING] | broken[RULE_CUSTOMER_MISSING] | broken[RULE_AMOUNT_INVALID])


def validate_split(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) rows of one predicate and its exact complement."""
    ok = passes_required()
    return landed.filter(ok), landed.filter(~ok)


def bronze_rows(landed: DataFrame, now=None) -> DataFrame:
    """Passing records with the load date as batch date and partition parts."""
    good, _ = validate_split(landed)
    return good.select(
        *[F.col(c) for c in TXN_TEXT_COLUMNS],
        F.col("load_date").alias("batch_date"),
        F.year("load_date").alias("year"),
        F.month("load_date").alias("month"),
        F.dayofmonth("load_date").alias("day"),
        "source_file",
        "landed_ts",
        *[c.alias(name) for name, c in audit_columns("bronze", now).items()],
    )


def failed_rules() -> Column:
    """The names of the rules that a record breaks, in rule order."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in broken_rules().items()])
    return F.filter(names, lambda x: x.isNotNull())


def quarantine_rows(landed: DataFrame, now=None) -> DataFrame:
    """Failing records with the names of the rules they broke, in rule order."""
    _, bad = validate_split(landed)
    return bad.select(
        *[F.col(c) for c in TXN_FILE_COLUMNS],
        "source_file",
        "load_date",
        "landed_ts",
        F.lit(QUARANTINE_REASON).alias("quarantine_reason"),
        failed_rules().alias("failed_rules"),
        as_timestamp(now).alias("quarantined_ts"),
    )


def late_arrival_report(landed: DataFrame) -> DataFrame:
    """Per load date: rows, undated rows, rows landing more than a day late, worst lag."""
    from ledgerlake.functions.parsing import parse_date

    lag = F.datediff(F.col("load_date"), parse_date("transaction_date"))
    return (
        landed.select("load_date", lag.alias("lag"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("lag").isNull()).alias("undated_rows"),
            F.count_if(F.col("lag") > 1).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )
