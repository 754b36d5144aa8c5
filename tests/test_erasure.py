"""After an erasure every table equals what the same runs write when the customers were never there."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.privacy import of_other_customers
from ledgerlake.plans import flows
from ledgerlake.plans.erasure import BATCH_TABLES, STREAM_TABLES, erase_customers
from ledgerlake.schemas import EVENT_COLUMNS
from ledgerlake.session import new_run_dir
from ledgerlake.sources.extract import dimension_ingest
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.events import run_streaming_flow

BATCH_DATE = dt.date(2024, 1, 15)


def _lake(spark, landed, snapshots, products, rates, events) -> tuple[Lake, str]:
    """All batch and stream tables over some input, and the folder of the delivery files."""
    lake, feed = Lake.fresh(spark, "whole"), new_run_dir(spark, "feed")
    flows.medallion_batch(spark, lake, landed, snapshots, products, rates, flows.RUN_CLOCK)
    sources = {"customers": snapshots, "products": products, "fx_rates": rates}
    dimension_ingest(sources, lambda df, name: lake.append(df, f"bronze_{name}"), flows.RUN_CLOCK)
    events.write.mode("append").json(feed)
    run_streaming_flow(spark, feed, flows.read_silver(lake), lake.root, BATCH_DATE, flows.RUN_CLOCK)
    return lake, feed


def test_erased_tables_equal_runs_without_the_customers(spark, sf0001):
    landed = read_table(spark, sf0001, "bank_transactions").filter("load_date BETWEEN '2024-06-01' AND '2024-06-20'")
    snapshots, products, rates = (read_table(spark, sf0001, name) for name in ("customer_snapshots", "bank_products", "fx_rates"))
    events = read_table(spark, sf0001, "txn_events").select(*EVENT_COLUMNS)
    valid = landed.filter("transaction_id IS NOT NULL AND amount_usd RLIKE '^[0-9]+[.]?[0-9]*$' AND status = 'Completed'")
    # Made up: a customer's transaction comes again later under the id of one who is to be erased.
    first = valid.filter("customer_id != 'CUST000000001'").orderBy("transaction_id").limit(1).collect()
    later = spark.createDataFrame(first, landed.schema).withColumns({
        "customer_id": F.lit("CUST000000001"), "landed_ts": F.lit(dt.datetime(2024, 12, 1)),
    })
    landed = landed.unionByName(later)
    active = snapshots.join(landed, "customer_id", "left_semi").select("customer_id").distinct()
    other = active.filter(~F.col("customer_id").isin("CUST000000001", first[0].customer_id)).orderBy("customer_id").first().customer_id
    erased = ["CUST000000001", other, "nobody"]
    others = of_other_customers(erased)

    old, feed = _lake(spark, landed, snapshots, products, rates, events)
    expected, _ = _lake(spark, landed.filter(others), snapshots.filter(others), products, rates, events.filter(others))
    new = Lake.fresh(spark, "erased")
    report = {r.table_name: r for r in erase_customers(old, new, erased, feed, BATCH_DATE, flows.RUN_CLOCK).collect()}

    assert set(report) == {*BATCH_TABLES, *STREAM_TABLES} and len(report) == 12
    for name, row in report.items():
        found, wanted = new.read(name), expected.read(name)
        wanted = wanted.select(*found.columns)
        assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0, name
        assert (row.rows_before, row.rows_after, row.rows_left) == (old.read(name).count(), wanted.count(), 0), name
    assert report["silver_customers"].rows_after < report["silver_customers"].rows_before
    back = F.col("transaction_id") == first[0].transaction_id
    assert flows.read_silver(old).filter(back).first().customer_id == "CUST000000001"
    assert flows.read_silver(new).filter(back).first().customer_id == first[0].customer_id

    # A restarted stream goes on after the replayed files, and a later delivery is read without the erased customers.
    before = new.read("silver_transactions_stream").count()
    run_streaming_flow(spark, feed, flows.read_silver(new), new.root, BATCH_DATE, flows.RUN_CLOCK)
    assert new.read("silver_transactions_stream").count() == before
    events.limit(50).write.mode("append").json(feed)
    run_streaming_flow(spark, feed, flows.read_silver(new), new.root, BATCH_DATE, flows.RUN_CLOCK, without_customers=erased)
    stream = new.read("silver_transactions_stream")
    assert before < stream.count() and stream.filter(~others).count() == 0

    old.discard()
    assert not old.exists("silver_transactions") and new.exists("silver_transactions")


def test_only_a_lake_made_in_this_run_can_be_discarded(spark):
    made = Lake.fresh(spark, "kept")
    made.replace(spark.range(3), "rows")
    with pytest.raises(PermissionError):
        Lake(spark, made.root).discard()
    assert made.read("rows").count() == 3
