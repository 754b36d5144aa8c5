"""Failed payments that the customer completed soon afterwards, kept up to date while events stream in.

Two tables grow with the feed: the failed and completed payments by event month, and the
failures with their recoveries by the month of the failure. A micro-batch recomputes only
the months that its events can change, so an event counts however late it is delivered,
and repeating a micro-batch after a failure writes the same months again. Years of events
are so written as dozens of folders, not as thousands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.functions.parsing import parse_event_time, utc_date
from ledgerlake.streaming.events import append_first_deliveries

PAYMENTS = "event_id string, customer_id string, status_clean string, event_time timestamp, channel string, event_month date, epoch long"
RECOVERIES = (
    "event_id string, customer_id string, failed_at timestamp, failed_channel string, "
    "recovered_event_id string, recovered_at timestamp, recovered_channel string, failed_month date"
)


def payments_of(events: DataFrame) -> DataFrame:
    """Failed and completed events that name a customer and have a readable time."""
    typed = events.select(
        "event_id", "customer_id", rules.normalize_status("status", rules.STREAM_STATUSES).alias("status_clean"),
        parse_event_time("event_ts").alias("event_time"), "channel",
    )
    usable = typed.filter("status_clean IN ('FAILED', 'COMPLETED') AND customer_id IS NOT NULL AND event_time IS NOT NULL")
    return usable.withColumn("event_month", F.trunc(utc_date("event_time"), "month"))


def recoveries(payments: DataFrame, window_hours: int = 24) -> DataFrame:
    """Each failed payment with the customer's first completed one after it, at most ``window_hours`` later.

    Of completed events at the same time the one with the least id counts. Time is cut
    into periods as long as the window, and a completed event also stands in the period
    before its own; so a busy customer's events are spread over many tasks.
    """
    span = window_hours * 3_600_000_000
    at = F.unix_micros("event_time")
    own = F.floor(at / span).cast("long")
    periods = F.when(F.col("status_clean") == "FAILED", F.array(own)).otherwise(F.array(own, own - 1))
    dealt = payments.withColumns({"at": at, "period": F.explode(periods)})
    completed = F.when(F.col("status_clean") == "COMPLETED", F.struct("at", "event_id", "event_time", "channel"))
    # From the latest event back, so that one pass keeps the earliest of all later ones.
    later = Window.partitionBy("customer_id", "period").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("next", F.min(completed).over(later)).filter("status_clean = 'FAILED'")
    found = found.withColumn("next", F.when(F.col("next.at") <= F.col("at") + span, F.col("next")))
    return found.select(
        "event_id", "customer_id", F.col("event_time").alias("failed_at"), F.col("channel").alias("failed_channel"),
        F.col("next.event_id").alias("recovered_event_id"), F.col("next.event_time").alias("recovered_at"),
        F.col("next.channel").alias("recovered_channel"), F.col("event_month").alias("failed_month"),
    )


def _write_months(df: DataFrame, path: str, *by: str) -> None:
    """Replace the folders that ``df`` has rows for."""
    df.hint("rebalance", *by).write.partitionBy(*by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def update_recoveries(stream: DataFrame, root: str, window_hours: int = 24) -> None:
    """Take in all available delivery files and bring the recoveries under ``root`` up to date, then stop."""
    reach = -(-window_hours // 24)

    def update(events: DataFrame, epoch: int) -> None:
        spark = events.sparkSession
        _write_months(payments_of(events).withColumn("epoch", F.lit(epoch)), f"{root}/payments", "event_month", "epoch")
        payments = spark.read.schema(PAYMENTS).parquet(f"{root}/payments")
        # One row per event day of this micro-batch.
        new = [row[0] for row in payments.filter(F.col("epoch") == epoch).select(utc_date("event_time")).distinct().collect()]
        changed = {(day - dt.timedelta(days=back)).replace(day=1) for day in new for back in range(reach + 1)}
        needed = {(month + dt.timedelta(days=ahead)).replace(day=1) for month in changed for ahead in range(31 + reach)}
        found = recoveries(payments.filter(F.col("event_month").isin(*needed)), window_hours)
        _write_months(found.filter(F.col("failed_month").isin(*changed)), f"{root}/recoveries", "failed_month")

    append_first_deliveries(stream, f"{root}/events", f"{root}/_checkpoints/events", update)


def read_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """Every failed payment of the feed so far, with its recovery if there is one."""
    return spark.read.schema(RECOVERIES).parquet(f"{root}/recoveries").drop("failed_month")
