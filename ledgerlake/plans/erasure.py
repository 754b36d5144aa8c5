"""Erase customers from every stored layer on their request.

Files that hold an erased customer can't be edited, and old table versions hold them too.
So the lake is written anew without them: what was landed is copied, and every layer that
depends on other rows is built again from the copy. A transaction record that deduplication
had dropped in favour of an erased customer's comes back that way, and all totals agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.privacy import of_other_customers
from ledgerlake.operators import customers
from ledgerlake.plans import flows
from ledgerlake.sources.lake import Lake
from ledgerlake.streaming.events import run_streaming_flow

BATCH_TABLES = (
    "bronze_transactions", "quarantine_transactions", "bronze_customers", "silver_transactions", "silver_customers",
    "gold_fact_transactions", *flows.GOLD_AGGREGATES,
)
STREAM_TABLES = ("silver_transactions_stream", "gold_realtime_alerts", "gold_streaming_kpi")
# Tables that name no customer and are carried over as they are.
CARRIED_TABLES = ("bronze_products", "bronze_fx_rates", "audit_log")


def erase_customers(
    old: Lake, new: Lake, customer_ids: Collection[str], events_path: str, stream_batch_date: dt.date, now=None, run_id: str = "erasure"
) -> DataFrame:
    """Write the lake ``old`` into the empty lake ``new`` without some customers; report the rows of each table.

    Ids are compared exactly as written, and rows without a customer stay. The stream tables
    are replayed from the delivery files under ``events_path``, so that their checkpoints fit
    them: a restarted stream goes on after these files. Give ``run_streaming_flow`` the same
    ids later on if the feed may deliver their events again.

    ``rows_left`` counts the rows of the new tables that still name an erased customer. Jobs
    can switch to ``new`` once it is 0 everywhere; the customers are gone when the folder of
    ``old`` is removed, by ``Lake.discard`` or by its owner.
    """
    others = of_other_customers(customer_ids)
    for table in CARRIED_TABLES:
        new.append(old.read(table), table)
    new.append(old.read("bronze_customers").filter(others), "bronze_customers")
    new.write_partitioned(flows.read_bronze(old).filter(others), "bronze_transactions", flows.BRONZE_PARTITIONS, clustered=True)
    new.write_partitioned(flows.read_quarantine(old).filter(others), "quarantine_transactions", ("load_date",), clustered=True)

    runlog = flows.RunLog(new, run_id, now)
    products, rates = new.read("bronze_products"), new.read("bronze_fx_rates")
    runlog.run("silver_transactions", lambda: flows.write_silver(new, flows.read_bronze(new), rates, now))
    # A customer's versions depend on no other customer.
    runlog.run("silver_customers", lambda: new.write_version(flows.read_customers(old).filter(others), "silver_customers")[1])
    new.replace(customers.scd2_stats(flows.read_customers(new), new.read("bronze_customers").select("snapshot_date")), "silver_customers_stats")
    runlog.run(
        "gold_fact_transactions", lambda: flows.write_fact(new, flows.read_silver(new), flows.read_customers(new), products, now)
    )
    for name in flows.GOLD_AGGREGATES:
        runlog.run(name, lambda name=name: flows.write_gold(new, name))
    run_streaming_flow(new.spark, events_path, flows.read_silver(new), new.root, stream_batch_date, now, without_customers=customer_ids)

    new.replace(_report(old, new, customer_ids), "erasure_report")
    return new.read("erasure_report")


def _report(old: Lake, new: Lake, customer_ids: Collection[str]) -> DataFrame:
    none, rows = F.lit(0).cast("long"), F.count(F.lit(1))
    counts = None
    for table in (*BATCH_TABLES, *STREAM_TABLES):
        after = new.read(table)
        left = F.count_if(~of_other_customers(customer_ids)) if "customer_id" in after.columns else none
        sides = (
            old.read(table).agg(rows.alias("rows_before"), none.alias("rows_after"), none.alias("rows_left")),
            after.agg(none.alias("rows_before"), rows.alias("rows_after"), left.alias("rows_left")),
        )
        for side in sides:
            side = side.withColumn("table_name", F.lit(table))
            counts = side if counts is None else counts.unionByName(side)
    return counts.groupBy("table_name").agg(*[F.sum(name).alias(name) for name in ("rows_before", "rows_after", "rows_left")])
