"""Data-quality expectations and profiles.

An expectation is a named predicate with an action: ``warn`` only counts
failures, ``drop`` also removes failing rows. A NULL test result fails. All
rule failures are counted in one aggregate pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import DECIMAL_TEXT, parse_date
from ledgerlake.functions.rules import BATCH_STATUSES, KNOWN_CURRENCIES


@dataclass(frozen=True)
class Expectation:
    name: str
    test: Column
    action: str = "warn"  # "warn" or "drop"


def landed_transaction_expectations() -> list[Expectation]:
    """Quality rules on landed transaction records."""
    amount = F.trim(F.col("amount_usd"))
    return [
        Expectation("valid_id", F.col("transaction_id").isNotNull(), "drop"),
        Expectation(
            "valid_amount", amount.rlike(DECIMAL_TEXT) & (amount.try_cast("decimal(38,10)") >= 0), "drop"
        ),
        Expectation(
            "valid_currency",
            F.upper(F.regexp_replace(F.col("currency"), r"\s", "")).isin(*KNOWN_CURRENCIES),
            "warn",
        ),
        Expectation("valid_status", F.upper(F.col("status")).isin(*BATCH_STATUSES), "warn"),
        Expectation("valid_date", parse_date("transaction_date").isNotNull(), "warn"),
    ]


def expectations(df: DataFrame, rules: list[Expectation]) -> tuple[DataFrame, DataFrame]:
    """Evaluate ``rules``; return (kept rows, report with one row per rule)."""
    passed = {r.name: F.coalesce(r.test, F.lit(False)) for r in rules}
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(~passed[r.name]).alias(f"_fail_{i}") for i, r in enumerate(rules)],
    )
    report = counts.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"_fail_{i}").alias("failed_rows"),
                    F.col("_total").alias("total_rows"),
                )
                for i, r in enumerate(rules)
            ])
        ).alias("r")
    ).select("r.*")
    keep = F.lit(True)
    for r in rules:
        if r.action == "drop":
            keep = keep & passed[r.name]
    return df.filter(keep), report


def feed_profile(events: DataFrame, products: DataFrame) -> DataFrame:
    """One row: events, flagged and failed events, products and categories.

    Each table is reduced to one row on its own (the event side needs no
    distinct count, so its rows are never expanded); the two single rows are
    unioned and merged, so the tables are never joined.
    """
    ev = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("risk_flag") == 1).alias("flagged_events"),
        F.count_if(F.lower(F.trim(F.col("status"))) == "failed").alias("failed_events"),
    ).select("*", F.lit(None).cast("long").alias("product_count"), F.lit(None).cast("long").alias("category_count"))
    pr = products.agg(
        F.count_distinct("product_id").alias("product_count"), F.count_distinct("category").alias("category_count")
    ).select(*[F.lit(None).cast("long").alias(c) for c in ("events", "flagged_events", "failed_events")], "*")
    return ev.unionByName(pr).agg(*[F.max(c).alias(c) for c in ev.columns])


def preview(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows in a stated order, so a preview repeats run after run."""
    return df.orderBy(*order_by).limit(n)


def table_row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count: a union of one-row aggregates, no joins."""
    counts = None
    for name, df in named.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
