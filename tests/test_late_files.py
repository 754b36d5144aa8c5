"""Late landing files: what the backfill changes, and that it changes it once."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.plans import flows, jobs
from ledgerlake.plans.backfill import backfill_landing_lines
from ledgerlake.schemas import TXN_FILE_COLUMNS
from ledgerlake.sources.tables import read_table

DAY = dt.date(2025, 2, 1)
TABLES = ("bronze_transactions", "quarantine_silver_transactions", "silver_transactions")


def _line(**values) -> str:
    row = {
        "customer_id": "CUST000000002", "product_id": "PROD001", "transaction_date": "2024-03-04",
        "amount": "10.00", "currency": "USD", "amount_usd": "10.00", "status": "COMPLETED", "risk_flag": "0",
    } | values
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([row.get(c, "") for c in TXN_FILE_COLUMNS])
    return out.getvalue()


def _counts(lake) -> dict:
    return {name: lake.read(name).count() for name in (*TABLES, "quarantine_late_lines")}


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A lake after the batch flow and a backfill of lines made up for this test, with what it held before."""
    lake, _ = jobs._run_medallion(spark, sf0001, flows.RUN_CLOCK, "test")
    known = lake.read("silver_transactions").orderBy("transaction_id").first()["transaction_id"]
    before = {name: lake.read(name).count() for name in TABLES}
    lines = [
        ("late/a.csv", 1, ",".join(TXN_FILE_COLUMNS)),
        ("late/a.csv", 2, _line(transaction_id=known, amount_usd=" 77.00")),
        ("late/a.csv", 3, _line(transaction_id="NEW1", amount_usd="1.00")),
        ("late/a.csv", 10, _line(transaction_id="NEW1", amount_usd="2.00")),
        ("late/b.csv", 2, _line(transaction_id="NEW1", amount_usd="3.00")),
        ("late/b.csv", 3, _line(transaction_id="NEW2", amount_usd="-4.00")),
        ("late/b.csv", 4, _line(transaction_id="NEW3", amount_usd="N/A")),
        ("late/b.csv", 5, "too,short"),
    ]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    args = (frame, read_table(spark, sf0001, "bank_products"), read_table(spark, sf0001, "fx_rates"), DAY, flows.RUN_CLOCK)
    backfill_landing_lines(lake, *args)
    return lake, known, before, args


def test_last_passing_line_replaces_or_adds_the_silver_row(loaded):
    lake, known, before, _ = loaded
    silver = lake.read("silver_transactions")
    found = {r[0]: float(r[1]) for r in silver.filter(F.col("batch_date") == DAY).select("transaction_id", "amount_usd").collect()}
    assert found == {known: 77.0, "NEW1": 3.0}
    assert silver.count() == before["silver_transactions"] + 1


def test_bad_lines_and_negative_amounts_are_held_back(loaded):
    lake, _, before, _ = loaded
    rejected = {r["line"]: r["failed_rules"] for r in lake.read("quarantine_late_lines").collect()}
    assert rejected["too,short"] == ["malformed_line"]
    assert sorted(map(tuple, rejected.values())) == [("amount_usd_invalid",), ("malformed_line",)]
    held = lake.read("quarantine_silver_transactions")
    assert held.filter("transaction_id = 'NEW2'").count() == 1
    assert held.count() == before["quarantine_silver_transactions"] + 1
    assert lake.read("bronze_transactions").count() == before["bronze_transactions"] + 5


def test_gold_equals_a_build_over_the_updated_silver_and_a_repeat_changes_nothing(spark, loaded, sf0001):
    lake, _, _, args = loaded
    products = jobs._products(spark, sf0001)
    fresh = marts.daily_kpi(marts.fact_transactions(flows.read_silver(lake), flows.read_customers(lake), products, flows.RUN_CLOCK))
    kpis = lake.read("gold_daily_kpi")
    assert kpis.exceptAll(fresh).count() == fresh.exceptAll(kpis).count() == 0
    counts, rows = _counts(lake), sorted(map(str, kpis.collect()))
    backfill_landing_lines(lake, *args)
    assert _counts(lake) == counts and sorted(map(str, lake.read("gold_daily_kpi").collect())) == rows


def test_a_corrected_row_leaves_the_quarantine(spark, loaded):
    lake, _, _, (_, *rest) = loaded
    line = [("late/c.csv", 2, _line(transaction_id="NEW2", amount_usd="4.00"))]
    backfill_landing_lines(lake, spark.createDataFrame(line, "file_name string, line_no int, line string"), *rest)
    assert lake.read("quarantine_silver_transactions").filter("transaction_id = 'NEW2'").count() == 0
    assert float(lake.read("silver_transactions").filter("transaction_id = 'NEW2'").first()["amount_usd"]) == 4.0


def test_reconciliation_shows_a_lost_row(spark, sf0001):
    lake, runlog = jobs._run_medallion(spark, sf0001, flows.RUN_CLOCK, "test")
    landed = read_table(spark, sf0001, "bank_transactions")
    assert flows.write_reconciliation(lake, landed, runlog) == 0
    fact = flows.read_fact(lake)
    lost = fact.orderBy("transaction_id").first()["transaction_id"]
    lake.write_version(fact.filter(F.col("transaction_id") != lost), "gold_fact_transactions")
    assert flows.write_reconciliation(lake, landed, runlog) == 1
    assert lake.read("layer_reconciliation").agg(F.sum("difference")).first()[0] == 1
