"""New load dates brought into a lake that already stands, without building it anew.

Only transactions that the new loads touch are deduplicated again, over all their stored
records; and gold is aggregated again only for the dates and customers of those
transactions, as they were before and as they are now. Every table is published as a new
version, into which the rows that didn't change are copied.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import bronze, customers, fx, marts
from ledgerlake.operators import transactions as tx
from ledgerlake.operators.joins import split_by_keys
from ledgerlake.operators.maintenance import replace_keys
from ledgerlake.plans import flows
from ledgerlake.sources.lake import Lake

log = logging.getLogger(__name__)

# The column by which each gold aggregate is brought up to date.
REFRESHED_BY = {"gold_daily_kpi": "transaction_date", "gold_risk_dashboard": "transaction_date", "gold_customer_360": "customer_id"}
KPI_MEASURES = (
    "total_transactions", "completed_count", "failed_count", "total_volume_usd", "avg_txn_value", "unique_customers", "success_rate",
)


def _split(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` stands in ``keys``, and the others; NULL is a value like any other."""
    wanted = keys.select(F.col(column).alias("_key")).distinct()
    same = F.col(column).eqNullSafe(F.col("_key"))
    return rows.join(wanted, same, "left_semi"), rows.join(wanted, same, "left_anti")


def load_new_dates(lake: Lake, landed: DataFrame, products: DataFrame, fx_rates: DataFrame, now=None) -> DataFrame:
    """Load the landed rows of some load dates through every layer; return the daily KPIs that changed.

    A load date that was loaded before is replaced, as in ``write_bronze``. Afterwards all
    layers equal a batch run over everything that has landed so far; loading the same rows
    again changes nothing and returns no rows.
    """
    dates = landed.select(F.col("load_date").alias("batch_date")).distinct()
    earlier = flows.read_bronze(lake).join(dates, "batch_date", "left_semi").select("transaction_id")
    touched = earlier.unionByName(bronze.bronze_rows(landed, now).select("transaction_id")).distinct()
    lake.replace(touched, "touched_transactions")
    touched = lake.read("touched_transactions")
    flows.write_bronze(lake, landed, now)

    _, near = split_by_keys(flows.read_bronze(lake), touched, ["transaction_id"])
    records = near.join(touched, "transaction_id", "left_semi")
    lake.replace(tx.cast_transactions(tx.dedup_latest(records)), "refreshed_transactions")
    typed = lake.read("refreshed_transactions")
    lake.replace(tx.silver_from_typed(typed, fx.fx_latest_rate(fx_rates), now), "silver_updates")
    updates = lake.read("silver_updates")

    refreshed = replace_keys(flows.read_silver(lake), touched, updates, ["transaction_id"], ("batch_date",))
    silver, observed = lake.stage_version(refreshed, "silver_transactions", ("batch_date",), tx.assertion_metrics(), clustered=True)
    held = lake.read("quarantine_silver_transactions")
    rejects = tx.negative_amount_rejects(typed, now).select(*held.columns)
    held, _ = lake.stage_version(
        held.join(touched, "transaction_id", "left_anti").select(*held.columns).unionByName(rejects), "quarantine_silver_transactions"
    )
    tx.check_assertions(observed)

    fact = flows.read_fact(lake)
    lake.replace(marts.fact_transactions(updates, flows.read_customers(lake), customers.product_dimension(products), now), "fact_updates")
    added = lake.read("fact_updates")
    others, near = split_by_keys(fact, touched, ["transaction_id"])
    replaced, same_hash = _split(near, touched, "transaction_id")
    untouched = others.unionByName(same_hash)
    lake.replace(replaced.unionByName(added).select("transaction_date", "customer_id").distinct(), "changed_keys")
    changed = lake.read("changed_keys")
    before = lake.read("gold_daily_kpi")

    lake.publish_version("quarantine_silver_transactions", held)
    lake.publish_version("silver_transactions", silver)
    lake.write_version(untouched.unionByName(added), "gold_fact_transactions")
    for name, column in REFRESHED_BY.items():
        again, _ = _split(flows.read_fact(lake), changed, column)
        _, same = _split(lake.read(name), changed, column)
        rows = flows.GOLD_AGGREGATES[name](again)
        log.info("%s: %s rows", name, lake.write_version(same.unionByName(rows), name)[1])
    return restated_kpis(_split(before, changed, "transaction_date")[0], _split(lake.read("gold_daily_kpi"), changed, "transaction_date")[0])


def restated_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily KPI rows that are new, removed or changed in any measure; NULL keys are equal to each other."""
    measures = F.struct(*KPI_MEASURES)
    sides = [table.select(*marts.DAILY_KPI_KEYS, F.lit(name).alias("side"), measures.alias("row")) for name, table in (("before", before), ("after", after))]
    pairs = sides[0].unionByName(sides[1]).groupBy(*marts.DAILY_KPI_KEYS).agg(
        *[F.max(F.when(F.col("side") == name, F.col("row"))).alias(name) for name in ("before", "after")]
    )
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "removed").otherwise("changed")
    shown = {"transactions": "total_transactions", "volume_usd": "total_volume_usd", "success_rate": "success_rate"}
    return pairs.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *marts.DAILY_KPI_KEYS, change.alias("change"),
        *[F.col(f"{side}.{column}").alias(f"{name}_{side}") for name, column in shown.items() for side in ("before", "after")],
    )
