"""The transaction event feed as a Structured Streaming pipeline.

Delivery files of newline-delimited JSON are read under a declared schema.
``enrich_events`` is one stateless function for batch and streaming
DataFrames, so the stream and its batch replay give the same rows. Sinks
append Parquet under their own checkpoints with ``availableNow`` triggers:
all available input is processed, then the query stops, and a restart only
picks up files it has not committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import rules
from ledgerlake.functions.parsing import MONEY, parse_event_time, round_half_up_pct
from ledgerlake.functions.privacy import of_other_customers
from ledgerlake.operators.bronze import audit_columns
from ledgerlake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

SOURCE_LAYER = "streaming"

STREAM_SILVER_COLUMNS = (
    *EVENT_COLUMNS, "status_clean", "anomaly_score", "is_suspicious", "alert_severity", "is_completed",
    "is_failed", "event_time", "source_layer", "stream_batch_date", "stream_processed_ts",
)

ALERT_COLUMNS = (
    "event_id", "customer_id", "product_id", "amount_usd", "currency", "channel", "ip_country", "risk_flag",
    "anomaly_score", "alert_severity", "status_clean", "event_ts", "stream_processed_ts",
)


#: Input of a stateful micro-batch. Each one saves all partitions of its state, however few events it has,
#: so their number has to follow the size of the feed and not the number of delivery files. A gigabyte of events
#: takes about as long as saving the state does.
MICRO_BATCH_BYTES = 1024 * 1024 * 1024


def read_event_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the JSON delivery files under ``path`` (declared schema).

    A micro-batch takes all files that are there, or as many as one of the limits allows.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.json(path)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """The same delivery files as a batch DataFrame."""
    return spark.read.schema(EVENT_SCHEMA).json(path)


def enrich_events(events: DataFrame, batch_date, now=None, extra: dict | None = None) -> DataFrame:
    """Normalise, score and stamp events; the same plan serves batch and streaming input."""
    tenths = rules.stream_score_tenths("risk_flag", "amount_usd", "is_international")
    out = events.withColumns({
        "currency": rules.normalize_currency("currency"),
        "status_clean": rules.normalize_status("status", rules.STREAM_STATUSES),
        "_tenths": tenths,
    }).withColumns({
        "anomaly_score": rules.tenths_to_score("_tenths"),
        "is_suspicious": F.when(F.col("_tenths") >= 5, 1).otherwise(0).cast("int"),
        "alert_severity": rules.alert_severity("amount_usd", "_tenths"),
        "is_completed": rules.outcome_flag("status_clean", "COMPLETED"),
        "is_failed": rules.outcome_flag("status_clean", "FAILED"),
        "event_time": parse_event_time("event_ts"),
        "source_layer": F.lit(SOURCE_LAYER),
        **audit_columns("stream", now, batch_date),
    })
    cols = list(STREAM_SILVER_COLUMNS)
    if extra:
        out = out.withColumns(extra)
        cols += list(extra)
    return out.select(*cols)


def realtime_alerts(enriched: DataFrame) -> DataFrame:
    """Suspicious events, in the alert table's shape."""
    return enriched.filter(F.col("is_suspicious") == 1).select(*ALERT_COLUMNS)


def append_available(stream: DataFrame, path: str, checkpoint: str, name: str | None = None, timeout_s: int | None = None) -> None:
    """Append every available input row to a Parquet table, then stop.

    The checkpoint records which files were committed, so a restart with no
    new input writes nothing and one with new files writes only theirs. Returns
    only when all input is written; with ``timeout_s``, a query that takes longer
    is stopped and ``TimeoutError`` raised.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start(path)
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream into {path} was stopped after {timeout_s} s with input left")


def append_first_deliveries(stream: DataFrame, path: str, checkpoint: str, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append each event of the feed once, as the earliest delivery file holds it, then stop.

    The stream's state remembers every event id, so a micro-batch looks up only its
    own ids, however many events are stored already. Keep that state in RocksDB
    (see ``RECOMMENDED_CONF``): it grows with the feed. Each micro-batch has a folder of
    its own and rewrites it when repeated after a failure, so a restart adds no event
    twice. Needs files in delivery order.
    ``then(events, epoch)`` gets each micro-batch's new events once they are stored, and
    again if the micro-batch is repeated.
    """
    # The greatest record: the earliest delivery, then the greatest values, NULL lowest.
    others = [c for c in EVENT_COLUMNS if c != "batch_num"]
    record = F.struct((-F.col("batch_num")).alias("earliest"), *others, "batch_num")
    # The same time for all rows of a micro-batch, also when it is repeated.
    seen = stream.withColumn("seen", F.current_timestamp()).groupBy("event_id").agg(
        F.max(record).alias("first"), F.min("seen").alias("since"), F.max("seen").alias("until")
    )
    fresh = seen.filter(F.col("since") == F.col("until")).select(*(F.col(f"first.{c}").alias(c) for c in EVENT_COLUMNS))

    def store(events: DataFrame, epoch: int) -> None:
        events.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        if then:
            # The caller's session: the micro-batch's own one runs without adaptive execution, so it ignores rebalancing.
            then(read_first_deliveries(stream.sparkSession, path).filter(F.col("epoch") == epoch), epoch)

    writer = fresh.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_first_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The events stored by ``append_first_deliveries`` and the micro-batch (``epoch``) that stored them."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(path)


def read_stream_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a streaming sink's table through its commit log (only committed files).

    ``merge_schema`` reads files written before and after the table gained
    columns under one merged schema; older rows hold NULL in the new columns.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def hourly_kpi(silver_stream: DataFrame) -> DataFrame:
    """Hourly event KPIs per currency, channel and severity over the whole stream table."""
    rows = silver_stream.filter(F.col("event_time").isNotNull())
    agg = rows.groupBy(F.window("event_time", "1 hour").alias("w"), "currency", "channel", "alert_severity").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("amount_usd").alias("total_volume_usd"),
        F.avg("amount_usd").alias("avg_amount_usd"),
        F.sum("is_suspicious").cast("long").alias("suspicious_count"),
        F.sum("is_completed").cast("long").alias("completed_count"),
        F.sum("is_failed").cast("long").alias("failed_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "currency", "channel", "alert_severity", "total_events", "total_volume_usd", "avg_amount_usd",
        "suspicious_count", "completed_count", "failed_count",
        round_half_up_pct("completed_count", "total_events").alias("success_rate"),
        round_half_up_pct("suspicious_count", "total_events").alias("flag_rate"),
    )


def hourly_kpi_live(enriched_stream: DataFrame, watermark_delay: str = "3 days") -> DataFrame:
    """The hourly KPIs as a true streaming aggregate with an event-time watermark.

    In append mode a window is emitted once the watermark (latest event time
    seen minus ``watermark_delay``) passes its end; events arriving for a
    window already closed are dropped, and state for closed windows is freed.
    """
    rows = enriched_stream.filter(F.col("event_time").isNotNull()).withWatermark("event_time", watermark_delay)
    agg = rows.groupBy(F.window("event_time", "1 hour").alias("w"), "currency", "channel", "alert_severity").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("amount_usd").alias("total_volume_usd"),
        F.sum("is_suspicious").cast("long").alias("suspicious_count"),
        F.sum("is_completed").cast("long").alias("completed_count"),
        F.sum("is_failed").cast("long").alias("failed_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "currency", "channel", "alert_severity", "total_events", "total_volume_usd",
        (F.col("total_volume_usd") / F.col("total_events")).alias("avg_amount_usd"),
        "suspicious_count", "completed_count", "failed_count",
        round_half_up_pct("completed_count", "total_events").alias("success_rate"),
        round_half_up_pct("suspicious_count", "total_events").alias("flag_rate"),
    )


#: Alert severities from the least to the most serious.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def alert_incidents(alerts: DataFrame, current_customers: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Group each customer's alerts into incidents that ``quiet_days`` without an alert set apart.

    ``alerts`` are suspicious enriched events with their event_time. Alerts in
    one period of ``quiet_days`` always belong together, so they are summed per
    customer and period first; only these sums are put in order per customer.
    """
    if quiet_days < 1:
        raise ValueError("quiet_days must be 1 or more")
    quiet = quiet_days * 86_400_000_000
    timed = alerts.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()).withColumn(
        "_period", F.floor(F.unix_micros("event_time") / F.lit(quiet))
    )
    severity = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("alert_severity"))
    periods = timed.groupBy("customer_id", "_period").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.max("amount_usd").alias("_amount"), F.max(severity).alias("_severity"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("_period")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    numbered = periods.withColumn("_opens", F.when(gap <= quiet, 0).otherwise(1)).withColumn(
        "incident_no", F.sum("_opens").over(in_order).cast("int")
    )
    # An event that is delivered again counts once, also when its time has changed.
    events = timed.select("customer_id", "_period", "event_id").distinct().join(
        numbered.select("customer_id", "_period", "incident_no"), ["customer_id", "_period"]
    )
    counts = events.groupBy("customer_id", "incident_no").agg(F.count_distinct("event_id").alias("alert_count"))
    incidents = numbered.groupBy("customer_id", "incident_no").agg(
        F.min("_first").alias("first_alert_time"), F.max("_last").alias("last_alert_time"),
        F.max("_amount").alias("max_amount_usd"), F.max("_severity").alias("_severity"),
    )
    customers = current_customers.select("customer_id", "segment", "risk_rating")
    return incidents.join(counts, ["customer_id", "incident_no"]).join(customers, "customer_id", "left").select(
        "customer_id", "incident_no", "first_alert_time", "last_alert_time", "alert_count", "max_amount_usd",
        F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("_severity").cast("int")).alias("top_severity"),
        F.coalesce("segment", F.lit("Unknown")).alias("customer_segment"),
        F.coalesce("risk_rating", F.lit("Unknown")).alias("customer_risk_rating"),
    )


UNIFIED_COLUMNS = (
    "event_id", "customer_id", "product_id", "amount_usd", "currency", "channel", "status_clean", "is_completed",
    "is_failed", "is_suspicious", "anomaly_score", "batch_date", "source_type", "processed_ts",
)
UNIFIED_VIEW = "silver_transactions_unified"


def unified_transactions(silver: DataFrame, stream_silver: DataFrame, view_name: str | None = UNIFIED_VIEW) -> DataFrame:
    """Batch transactions and streamed events under one schema (UNION ALL), exposed as a view."""
    batch = silver.select(
        F.col("transaction_id").alias("event_id"), "customer_id", "product_id", "amount_usd", "currency", "channel",
        "status_clean", "is_completed", "is_failed", "is_suspicious", "anomaly_score", "batch_date",
        F.lit("batch").alias("source_type"), F.col("silver_processed_ts").alias("processed_ts"),
    )
    stream = stream_silver.select(
        "event_id", "customer_id", "product_id",
        F.round(F.col("amount_usd").try_cast("decimal(38,10)"), 2).try_cast(MONEY).alias("amount_usd"),
        "currency", "channel", "status_clean", "is_completed", "is_failed", "is_suspicious", "anomaly_score",
        F.col("stream_batch_date").alias("batch_date"),
        F.lit(SOURCE_LAYER).alias("source_type"), F.col("stream_processed_ts").alias("processed_ts"),
    )
    unified = batch.unionByName(stream)
    if view_name:
        unified.createOrReplaceTempView(view_name)
    return unified


def source_type_counts(unified: DataFrame) -> DataFrame:
    return unified.groupBy("source_type").agg(F.count(F.lit(1)).alias("row_count"))


def stream_lateness_profile(events: DataFrame) -> DataFrame:
    """Per delivery file: events, unparsable times, events behind the time already seen, worst delay.

    Each file's greatest event time is aggregated first (one row per file);
    the running maximum over earlier files runs on those rows only, and is
    joined back to the events.
    """
    timed = events.select("batch_num", parse_event_time("event_ts").alias("event_time"))
    per_file = timed.groupBy("batch_num").agg(F.max("event_time").alias("_file_max"))
    earlier = Window.orderBy("batch_num").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_file.select("batch_num", F.max("_file_max").over(earlier).alias("_seen"))
    joined = timed.join(seen, "batch_num", "left")
    late = F.col("event_time") < F.col("_seen")
    delay = F.unix_micros("_seen") - F.unix_micros("event_time")
    return joined.groupBy("batch_num").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_time").isNull()).alias("unparsable"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, F.floor(delay / F.lit(1_000_000)))).cast("long").alias("max_delay_seconds"),
    )


def run_streaming_flow(
    spark: SparkSession,
    events_path: str,
    silver_batch: DataFrame,
    root: str,
    batch_date: dt.date,
    now=None,
    max_files_per_trigger: int | None = None,
    without_customers: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Silver stream table, alert table, hourly KPI table and the unified view.

    Each streaming sink has its own checkpoint under ``root``; the hourly KPI
    table is rebuilt from the whole silver stream table on every run. Events of
    ``without_customers`` are left out of all tables.
    """

    def enriched() -> DataFrame:
        events = read_event_stream(spark, events_path, max_files_per_trigger)
        return enrich_events(events.filter(of_other_customers(without_customers)), batch_date, now)

    silver_path, alerts_path = f"{root}/silver_transactions_stream", f"{root}/gold_realtime_alerts"
    append_available(enriched(), silver_path, f"{root}/_checkpoints/silver_transactions_stream")
    append_available(realtime_alerts(enriched()), alerts_path, f"{root}/_checkpoints/gold_realtime_alerts")
    silver_stream = read_stream_table(spark, silver_path)
    hourly_kpi(silver_stream).write.mode("overwrite").parquet(f"{root}/gold_streaming_kpi")
    return {
        "silver_transactions_stream": silver_stream,
        "gold_realtime_alerts": read_stream_table(spark, alerts_path),
        "gold_streaming_kpi": spark.read.parquet(f"{root}/gold_streaming_kpi"),
        "silver_transactions_unified": unified_transactions(silver_batch, silver_stream),
    }
