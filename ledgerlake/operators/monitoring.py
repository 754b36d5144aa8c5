"""Fraud monitoring: split amounts, and customers linked by shared devices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rules import SUSPICIOUS_USD_ABOVE
from ledgerlake.operators.graph import connected_components
from ledgerlake.sources.lake import Lake


def split_transactions(silver: DataFrame, limit_usd: int | Decimal = SUSPICIOUS_USD_ABOVE, window_hours: int = 24) -> DataFrame:
    """Transactions of at most ``limit_usd`` that exceed it together with the customer's others of the last hours.

    A transaction's window ends with its own second and leaves out one that is exactly
    ``window_hours`` older. Rows without customer, time or amount don't count.

    Each amount enters the customer's running total at its time and leaves it
    ``window_hours`` later. Totals start anew every ``window_hours`` with what is still
    inside, so a busy customer's rows are spread over many tasks, and each task reads
    its rows once however many fall into a window.
    """
    span = window_hours * 3_600_000_000
    amount = F.col("amount_usd")
    counted = silver.filter(
        F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull() & (amount <= F.lit(limit_usd))
    ).select("transaction_id", "customer_id", "transaction_ts", "amount_usd")
    at = F.unix_micros("transaction_ts")
    period = F.floor(at / span).cast("long")

    def step(period, at, sign: int, own: bool):
        return F.struct(
            period.alias("period"), at.alias("at"), (amount * sign).cast("decimal(18,2)").alias("step"), F.lit(sign).alias("rows"), F.lit(own).alias("own")
        )

    steps = F.array(step(period, at, 1, True), step(period + 1, (period + 1) * span, 1, False), step(period + 1, at + span, -1, False))
    running = Window.partitionBy("customer_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counted.select("*", F.inline(steps))
        .withColumns({
            "window_txns": F.sum("rows").over(running),
            "window_volume_usd": F.sum("step").over(running).cast("decimal(28,2)"),
        })
        .filter(F.col("own") & (F.col("window_volume_usd") > F.lit(limit_usd)))
        .select("transaction_id", "customer_id", "transaction_ts", "amount_usd", "window_txns", "window_volume_usd")
    )


def shared_device_groups(events: DataFrame, lake: Lake) -> DataFrame:
    """Customers linked by shared devices, directly or through others, with their suspicious events.

    One row per customer of a group of two or more; ``group_id`` is the group's least
    customer id. Ids are compared as written, and blank ones link nothing. A device is
    linked to its least customer only, so one that very many share adds a link for each
    of them and not for each pair. Work tables are written to ``lake``.
    """
    steps = iter(range(1_000_000))

    def store(df: DataFrame, name: str) -> DataFrame:
        table = f"device_groups/{next(steps):03}-{name}"
        lake.replace(df, table)
        return lake.read(table)

    given = (F.trim("customer_id") != "") & (F.trim("device_id") != "")
    uses = store(events.filter(given).select("customer_id", "device_id").distinct(), "uses")
    devices = uses.groupBy("device_id").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("customers"))
    shared = store(devices.filter("customers > 1").select("device_id", "first"), "shared")
    groups = store(connected_components(uses.join(shared, "device_id"), "customer_id", "first", store), "members")
    members = groups.select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"))

    alerts = events.filter("is_suspicious = 1").groupBy("customer_id").agg(F.count_distinct("event_id").alias("suspicious_events"))
    counted = members.join(alerts, "customer_id", "left").fillna(0, ["suspicious_events"])
    counted = store(counted, "counted")
    devices_of = shared.join(members, F.col("first") == F.col("customer_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("group_devices"))
    totals = counted.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.sum("suspicious_events").alias("group_suspicious_events")
    )
    return counted.join(totals.join(devices_of, "group_id"), "group_id").select(
        "customer_id", "group_id", "group_customers", "group_devices", "suspicious_events", "group_suspicious_events"
    )
