"""Bronze validation, deduplication, silver invariants and the write-audit-publish step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import bronze, fx
from ledgerlake.operators import transactions as tx
from ledgerlake.plans import flows, jobs
from ledgerlake.schemas import TXN_FILE_COLUMNS
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table

UTC = dt.timezone.utc


def _landed(spark, rows):
    """Landed records built for the test: (id, customer, amount_usd, status, landed hour, load day)."""
    recs = []
    for tid, cust, usd, status, hour, day in rows:
        rec = {c: None for c in TXN_FILE_COLUMNS}
        rec.update(transaction_id=tid, customer_id=cust, amount_usd=usd, amount=usd, status=status, currency="usd ",
                   transaction_date="2024-01-0%d" % day, transaction_ts="2024-01-0%d 10:00:00" % day, risk_flag="0")
        rec.update(source_file=f"f{day}.csv", load_date=dt.date(2024, 1, day), landed_ts=dt.datetime(2024, 1, day, hour, tzinfo=UTC))
        recs.append(rec)
    schema = ", ".join(f"{c} string" for c in TXN_FILE_COLUMNS) + ", source_file string, load_date date, landed_ts timestamp"
    return spark.createDataFrame([tuple(r[c] for c in [*TXN_FILE_COLUMNS, "source_file", "load_date", "landed_ts"]) for r in recs], schema)


def test_good_and_bad_rows_partition_the_input(spark):
    landed = _landed(spark, [
        ("T1", "C1", "10.00", "Completed", 1, 1), (None, "C1", "5", "Completed", 1, 1), ("T2", None, "5", "Failed", 1, 1),
        ("T3", "C3", "1.2.3", "Pending", 1, 1), ("T4", "C4", " 7.5 ", "Pending", 1, 1), ("T5", "C5", None, "x", 1, 1),
        ("T1", "C1", "10.00", "Completed", 1, 1),
    ])
    good = bronze.bronze_rows(landed, "2025-01-01 00:00:00")
    bad = bronze.quarantine_rows(landed, "2025-01-01 00:00:00")
    assert good.count() + bad.count() == landed.count()
    assert sorted(r.transaction_id for r in good.collect()) == ["T1", "T1", "T4"]
    rules = {r.transaction_id: r.failed_rules for r in bad.collect()}
    assert rules["T3"] == ["amount_usd_invalid"] and rules["T2"] == ["customer_missing"] and rules[None] == ["id_missing"]


def test_dedup_keeps_latest_and_is_idempotent(spark):
    landed = _landed(spark, [
        ("T1", "C1", "10.00", "Pending", 1, 1), ("T1", "C1", "10.00", "Completed", 5, 2),
        ("T2", "C2", "9.00", "Failed", 3, 1), ("T2", "C2", "8.00", "Failed", 3, 1), ("T2", "C2", "8.00", "Failed", 3, 1),
    ])
    b = bronze.bronze_rows(landed)
    once = tx.dedup_latest(b)
    got = {r.transaction_id: (r.status, r.amount_usd) for r in once.collect()}
    assert got == {"T1": ("Completed", "10.00"), "T2": ("Failed", "9.00")}
    twice = tx.dedup_latest(once.withColumn("bronze_ingestion_ts", F.lit(None)))
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())
    shuffled = tx.dedup_latest(b.orderBy(F.rand(7)))
    assert sorted(once.collect()) == sorted(shuffled.collect())


def test_silver_invariants(spark, sf0001):
    silver = jobs._silver(spark, sf0001)
    stats = silver.agg(F.count("*").alias("n"), F.count_distinct("transaction_id").alias("ids"),
                       F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
                       F.count_if(F.col("amount_usd") < 0).alias("neg")).first()
    assert stats.n == stats.ids and stats.null_ids == 0 and stats.neg == 0


def test_failed_assertions_publish_nothing(spark, sf0001):
    lake = Lake.fresh(spark, "wap")
    lake.write_version(jobs._silver(spark, sf0001), "silver_transactions")
    before = lake.current_version_path("silver_transactions")
    bad = jobs._silver(spark, sf0001).withColumn("amount_usd", F.lit(-1).cast("decimal(18,2)"))
    version, observed = lake.stage_version(bad, "silver_transactions", (), tx.assertion_metrics())
    with pytest.raises(tx.AssertionFailed):
        tx.check_assertions(observed)
    assert lake.current_version_path("silver_transactions") == before


def test_bronze_rerun_replaces_its_partition(spark, sf0001):
    counts = {r.batch_date: r.row_count for r in jobs.bronze_partition_rerun(spark, sf0001, dt.date(2023, 1, 2)).collect()}
    expected = {r.batch_date: r["count"] for r in jobs._bronze_rows(spark, sf0001).groupBy("batch_date").count().collect()}
    assert counts == expected


def test_partition_scan_reads_one_folder(spark, sf0001):
    lake = Lake.fresh(spark, "prune")
    flows.write_bronze(lake, read_table(spark, sf0001, "bank_transactions"))
    scan = jobs.read_bronze_partition(lake, dt.date(2023, 1, 2))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    assert {str(r.batch_date) for r in scan.collect()} <= {"2023-01-02"}


def test_silver_job_reports_and_reruns_identically(spark, sf0001):
    first = jobs.silver_transactions(spark, sf0001)
    second = jobs.silver_transactions(spark, sf0001)
    assert sorted(first.collect()) == sorted(second.collect())


def test_fx_asof_uses_last_earlier_rate(spark):
    # Rates and transactions below are made up for the test.
    rates = spark.createDataFrame(
        [("2024-01-05", "EUR", "0.9000", dt.datetime(2024, 1, 5, tzinfo=UTC)),
         ("2024-01-05", "EUR", "0.9100", dt.datetime(2024, 1, 6, tzinfo=UTC)),
         ("2024-01-08", "EUR", "0.9200", dt.datetime(2024, 1, 8, tzinfo=UTC)),
         ("bad", "EUR", "1", dt.datetime(2024, 1, 8, tzinfo=UTC))],
        "rate_date string, quote_currency string, exchange_rate string, ingestion_ts timestamp",
    )
    txn = spark.createDataFrame(
        [("A", "EUR", dt.date(2024, 1, 6), 91.0), ("B", "EUR", dt.date(2024, 1, 4), 10.0),
         ("C", "EUR", dt.date(2024, 2, 1), 92.0), ("D", "USD", dt.date(2024, 1, 6), 5.0), ("E", None, None, None)],
        "transaction_id string, currency string, transaction_date date, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    out = {r.transaction_id: (r.fx_rate_date, float(r.fx_rate), r.amount_usd_asof)
           for r in fx.fx_enrich_asof(txn, rates).collect()}
    assert out["A"][:2] == (dt.date(2024, 1, 5), 0.91) and float(out["A"][2]) == 100.0
    assert out["B"][:2] == (None, 1.0)
    assert out["C"][:2] == (dt.date(2024, 1, 8), 0.92) and float(out["C"][2]) == 100.0
    assert out["D"][:2] == (None, 1.0) and out["E"][2] is None


def test_fx_rate_gaps_match_a_brute_force_count(spark):
    # Rates below are made up for the test.
    days = [dt.date(2024, 12, d) for d in (2, 3, 4, 6, 9, 10, 11, 12, 13, 16, 20)]
    rows = [(d.isoformat(), "EUR", "0.9", dt.datetime(2024, 12, 1, tzinfo=UTC)) for d in days]
    rows.append(("2024-12-30", "gbp", "0.8", dt.datetime(2024, 12, 1, tzinfo=UTC)))
    rates = spark.createDataFrame(rows, "rate_date string, quote_currency string, exchange_rate string, ingestion_ts timestamp")
    got = {r.quote_currency: r for r in fx.fx_rate_gaps(rates).collect()}
    published = set(days)
    calendar = [dt.date(2024, 12, 2) + dt.timedelta(days=i) for i in range(30)]
    filled = [d not in published for d in calendar]
    missing_weekdays = sum(1 for d, f in zip(calendar, filled) if f and d.weekday() < 5)
    longest, run = 0, 0
    for f in filled:
        run = run + 1 if f else 0
        longest = max(longest, run)
    eur = got["EUR"]
    assert (eur.published_days, eur.missing_weekdays, eur.longest_filled_run) == (len(days), missing_weekdays, longest)
    assert eur.last_rate_date == dt.date(2024, 12, 20)
    assert (got["gbp"].published_days, got["gbp"].missing_weekdays, got["gbp"].longest_filled_run) == (1, 1, 1)
