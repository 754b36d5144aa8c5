"""Layers after new load dates arrived equal a batch run over everything landed so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.plans import flows
from ledgerlake.plans.refresh import KPI_MEASURES, load_new_dates
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table

TABLES = ("silver_transactions", "quarantine_silver_transactions", "gold_fact_transactions", *flows.GOLD_AGGREGATES)
FIRST, LAST = dt.date(2024, 7, 1), dt.date(2024, 7, 20)


def test_refreshed_layers_equal_a_whole_run_and_a_repeat_changes_nothing(spark, sf0001):
    landed = read_table(spark, sf0001, "bank_transactions").filter((F.col("load_date") >= "2024-04-01") & (F.col("load_date") <= LAST))
    some = landed.filter("load_date < '2024-05-01' AND transaction_id IS NOT NULL AND amount_usd RLIKE '^[0-9]+[.]?[0-9]*$'").orderBy("transaction_id").limit(4)
    # Made up: old transactions come again, two with another amount and two with a negative one.
    again = spark.createDataFrame(some.collect(), landed.schema).withColumns({
        "amount_usd": F.when(F.substring("transaction_id", -1, 1) < "5", "-7.00").otherwise("123.45"),
        "load_date": F.lit(FIRST), "landed_ts": F.lit(dt.datetime(2024, 7, 1, 5)), "source_file": F.lit("again.csv"),
    })
    everything = landed.unionByName(again)
    snapshots, products, rates = (read_table(spark, sf0001, name) for name in ("customer_snapshots", "bank_products", "fx_rates"))
    lake, whole = Lake.fresh(spark, "refresh"), Lake.fresh(spark, "whole")
    flows.medallion_batch(spark, lake, everything.filter(F.col("load_date") < FIRST), snapshots, products, rates, flows.RUN_CLOCK)
    flows.medallion_batch(spark, whole, everything, snapshots, products, rates, flows.RUN_CLOCK)
    old = {tuple(r[:5]): r.asDict() for r in lake.read("gold_daily_kpi").collect()}
    new = {tuple(r[:5]): r.asDict() for r in whole.read("gold_daily_kpi").collect()}

    arriving = everything.filter(F.col("load_date") >= FIRST)
    report = {tuple(r[:5]): r for r in load_new_dates(lake, arriving, products, rates, flows.RUN_CLOCK).collect()}
    for name in TABLES:
        found, expected = lake.read(name), whole.read(name)
        assert found.exceptAll(expected.select(*found.columns)).count() == expected.select(*found.columns).exceptAll(found).count() == 0, name
    differing = {key for key in old.keys() | new.keys() if key not in old or key not in new or any(old[key][m] != new[key][m] for m in KPI_MEASURES)}
    assert report.keys() == differing and {r.change for r in report.values()} >= {"new"}
    for key, row in report.items():
        assert row.change == ("new" if key not in old else "removed" if key not in new else "changed")
        assert row.transactions_before == old.get(key, {}).get("total_transactions") and row.volume_usd_after == new.get(key, {}).get("total_volume_usd")
    assert load_new_dates(lake, arriving, products, rates, flows.RUN_CLOCK).count() == 0
