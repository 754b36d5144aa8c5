"""Reports on customers, revised FX rates and scheduled loads, on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import customers, fx
from ledgerlake.plans.ingest import incremental_cycle
from ledgerlake.sources.lake import Lake


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_kyc_expiry_counts_the_current_record_and_both_ends_of_the_window(spark):
    old, new, later = day("2024-01-01"), day("2024-07-01"), day("2025-01-01")
    snapshots = spark.createDataFrame([
        ("today", new, at("2024-06-01"), "2024-07-01", " Verified "),
        ("last", new, at("2024-06-01"), "2024-09-29", "Pending"),
        ("beyond", new, at("2024-06-01"), "2024-09-30", "Verified"),
        ("over", new, at("2024-06-01"), "2024-06-30", "Expired"),
        # Renewed since: the older extract's date no longer counts. A later extract isn't known yet.
        ("renewed", old, at("2023-12-01"), "2024-08-01", "Verified"), ("renewed", new, at("2024-06-01"), "2029-08-01", "Verified"),
        ("future", later, at("2024-12-01"), "2024-08-01", "Verified"),
        # In one extract the latest update wins, and one without a time is the oldest.
        ("twice", new, None, "2024-07-20", "Verified"), ("twice", new, at("2024-05-01"), "2024-07-11", "Verified"),
        ("unreadable", new, at("2024-06-01"), "2024-02-31", "Verified"),
    ], "customer_id string, snapshot_date date, updated_at timestamp, kyc_expiry_date string, kyc_status string")
    transactions = spark.createDataFrame([
        ("today", day("2024-04-02"), Decimal("5.00")), ("today", day("2024-04-03"), Decimal("7.25")), ("today", day("2024-07-01"), None),
        ("today", day("2024-07-02"), Decimal("100.00")), ("last", day("2023-01-05"), Decimal("1.00")),
    ], "customer_id string, transaction_date date, amount_usd decimal(18,2)")
    assert rows(customers.kyc_expiry_watch(snapshots, transactions, day("2024-07-01"), 90, 90)) == [
        ("last", day("2024-09-29"), 90, "Pending", 0, Decimal("0.00"), day("2023-01-05")),
        ("today", day("2024-07-01"), 0, "Verified", 2, Decimal("7.25"), day("2024-07-01")),
        ("twice", day("2024-07-11"), 10, "Verified", 0, Decimal("0.00"), None),
    ]


def test_monthly_movement_over_a_month_without_anyone(spark):
    activity = spark.createDataFrame([
        ("a", day("2023-12-31")), ("a", day("2024-01-01")), ("a", day("2024-01-20")), ("b", day("2024-01-05")),
        # Nobody is active in February.
        ("a", day("2024-03-01")), ("c", day("2024-03-31")), ("c", day("2024-04-01")), (None, day("2024-04-01")), ("d", None),
    ], "customer_id string, activity_date date")
    # month, active, new, retained, returning, lapsed
    assert rows(customers.monthly_movement(activity)) == rows(spark.createDataFrame([
        (day("2023-12-01"), 1, 1, 0, 0, 0), (day("2024-01-01"), 2, 1, 1, 0, 0),
        (day("2024-03-01"), 2, 1, 0, 1, 0), (day("2024-04-01"), 1, 0, 1, 0, 1),
    ], "month date, a long, b long, c long, d long, e long"))


def test_rating_moves_count_everyone_known_on_the_first_date(spark):
    first, second, third, end = day("2024-01-01"), day("2024-02-01"), day("2024-03-01"), customers.OPEN_END
    dim = spark.createDataFrame([
        ("moves", 1, "Low", first, second), ("moves", 2, "High", second, end),
        # A new version with the same rating, one customer who never changes, and one without a rating.
        ("same", 1, "Low", first, third), ("same", 2, "Low", third, end),
        ("still", 1, "Low", first, end), ("unrated", 1, None, second, third), ("unrated", 2, "Low", third, end),
    ], "customer_id string, scd_version int, risk_rating string, effective_start_date date, effective_end_date date")
    dates = spark.createDataFrame([(first,), (second,), (second,), (third,)], "snapshot_date date")
    assert rows(customers.risk_rating_migration(dim, dates)) == sorted([
        (first, second, "Low", "High", 1, 33.33), (first, second, "Low", "Low", 2, 66.67),
        (second, third, "High", "High", 1, 100.0), (second, third, "Low", "Low", 2, 100.0), (second, third, None, "Low", 1, 100.0),
    ], key=repr)


def test_revised_rates_restate_each_transaction_on_its_own(spark):
    friday, monday = "2024-03-01", "2024-03-04"
    published = [
        (friday, "USD", "EUR", "0.8000", at("2024-03-01T18:00")), (friday, "USD", "EUR", "0.5000", at("2024-03-02T09:00")),
        (friday, "USD", "EUR", "0.9000", at("2024-03-01T20:00")), (friday, "USD", "EUR", "0.5000", at("2024-03-02T09:00")),
        # Sent again without a change, and revised without any transaction.
        (monday, "USD", "EUR", "0.8000", at("2024-03-04T18:00")), (monday, "USD", "EUR", "0.8000", at("2024-03-05T18:00")),
        (monday, "USD", "GBP", "0.7000", at("2024-03-04T18:00")), (monday, "USD", "GBP", "0.7500", at("2024-03-05T18:00")),
    ]
    rates = spark.createDataFrame(published, "rate_date string, base_currency string, quote_currency string, exchange_rate string, ingestion_ts timestamp")
    converted = spark.createDataFrame([
        ("EUR", day(friday), Decimal("0.01")), ("EUR", day(friday), Decimal("0.01")), ("EUR", day(friday), Decimal("8.00")), ("EUR", day(friday), None),
        ("EUR", day(monday), Decimal("8.00")), ("USD", None, Decimal("8.00")),
    ], "currency string, fx_rate_date date, amount decimal(18,2)")
    # 0.01 / 0.8 rounds to 0.01 for each of the two small amounts.
    assert rows(fx.fx_revision_impact(rates, converted)) == [
        ("EUR", day(friday), Decimal("0.800000"), Decimal("0.500000"), 4, Decimal("10.02"), Decimal("16.04"), Decimal("6.02")),
        ("GBP", day(monday), Decimal("0.700000"), Decimal("0.750000"), 0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
    ]


def test_each_scheduled_load_starts_at_the_mark_before_it(spark):
    first, second, third = day("2024-01-01"), day("2024-02-01"), day("2024-03-01")
    extracts = spark.createDataFrame([
        ("a", first, at("2023-05-01")), ("a", first, at("2023-05-01")), ("b", first, at("2024-01-01T00:00:01")), ("c", first, None),
        # The mark itself belongs to the run that stored it; the row that was too late then comes now.
        ("a", second, at("2024-01-01")), ("b", second, at("2024-01-01T00:00:01")), ("d", second, at("2024-02-01")),
        ("d", third, at("2024-02-01")),
    ], "customer_id string, snapshot_date date, updated_at timestamp")
    lake = Lake.fresh(spark, "cycle")
    runs = incremental_cycle(lake, extracts, "dbo.customers", "updated_at", "bronze_customers").collect()
    assert [(r.run_no, r.extract_date, r.rows_copied) for r in runs] == [(1, first, 2), (2, second, 2), (3, third, 0)]
    assert [r.low_watermark for r in runs[1:]] == [r.high_watermark for r in runs[:-1]]
    assert sorted(r.customer_id for r in lake.read("bronze_customers").collect()) == ["a", "a", "b", "d"]
