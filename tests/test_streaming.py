"""The event stream: restartable appends, stream equals batch, hourly windows and the watermark."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir
from ledgerlake.streaming import events as ev

BATCH_DATE = dt.date(2024, 1, 15)
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _event(i, ts, usd=100.0, flag=0, intl=0, status="Completed", batch=1):
    # Events below are made up for the test.
    return {"event_id": f"E{i}", "customer_id": "C1", "event_type": "TRANSACTION", "product_id": "P1", "amount": usd,
            "amount_usd": usd, "currency": " usd", "channel": "ATM", "status": status, "risk_flag": flag,
            "is_international": intl, "device_id": "D1", "ip_country": "US", "event_ts": ts, "batch_num": batch}


def _deliver(folder, batch, events, mtime):
    path = os.path.join(folder, f"events_{batch:04d}.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(e) for e in events) + "\n")
    os.utime(path, (mtime, mtime))


def test_restart_appends_only_new_files_and_matches_batch(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    _deliver(src, 1, [_event(1, "2024-01-01T00:59:59"), _event(2, "2024-01-01T01:00:00.000000Z", usd=50000.01, intl=1)], 1_000)
    table, ckpt = f"{out}/silver", f"{out}/ckpt"
    run = lambda: ev.append_available(ev.enrich_events(ev.read_event_stream(spark, src), BATCH_DATE, NOW), table, ckpt)
    run()
    assert ev.read_stream_table(spark, table).count() == 2
    run()
    assert ev.read_stream_table(spark, table).count() == 2
    _deliver(src, 2, [_event(3, "not a time", flag=None, status="Reversed")], 2_000)
    run()
    stream_rows = ev.read_stream_table(spark, table).select(*ev.STREAM_SILVER_COLUMNS)
    batch_rows = ev.enrich_events(ev.read_event_files(spark, src), BATCH_DATE, NOW)
    assert sorted(stream_rows.collect()) == sorted(batch_rows.collect())
    by_id = {r.event_id: r for r in stream_rows.collect()}
    assert by_id["E2"].is_suspicious == 1 and by_id["E2"].alert_severity == "HIGH" and by_id["E2"].currency == "USD"
    assert by_id["E3"].event_time is None and by_id["E3"].status_clean == "UNKNOWN"


def test_alerts_only_suspicious(spark):
    rows = spark.createDataFrame([_event(1, "2024-01-01T00:00:00", usd=60000.0), _event(2, "2024-01-01T00:00:00", flag=1)])
    alerts = ev.realtime_alerts(ev.enrich_events(rows, BATCH_DATE, NOW))
    assert [r.event_id for r in alerts.collect()] == ["E2"]
    assert alerts.columns == list(ev.ALERT_COLUMNS)


def test_hourly_windows_split_on_the_hour(spark):
    rows = spark.createDataFrame([_event(1, "2024-01-01T00:59:59"), _event(2, "2024-01-01T01:00:00"), _event(3, "bad")])
    kpi = ev.hourly_kpi(ev.enrich_events(rows, BATCH_DATE, NOW)).collect()
    assert sorted((r.window_start.hour, r.total_events) for r in kpi) == [(0, 1), (1, 1)]


def test_live_kpi_drops_events_behind_the_watermark(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")
    _deliver(src, 1, [_event(1, "2024-01-01T00:10:00"), _event(2, "2024-01-01T05:00:00")], 1_000)
    _deliver(src, 2, [_event(4, "2024-01-01T09:00:00")], 2_000)
    _deliver(src, 3, [_event(3, "2024-01-01T00:20:00"), _event(5, "2024-01-01T12:00:00")], 3_000)
    stream = ev.enrich_events(ev.read_event_stream(spark, src, max_files_per_trigger=1), BATCH_DATE, NOW)
    ev.append_available(ev.hourly_kpi_live(stream, "1 hour"), f"{out}/kpi", f"{out}/ckpt")
    got = {(r.window_start.hour, r.total_events) for r in ev.read_stream_table(spark, f"{out}/kpi").collect()}
    # The window [00:00, 01:00) closes when the watermark passes 04:00 after the first delivery;
    # event 3 (00:20) arrives two deliveries later, so it is dropped instead of reopening it.
    assert (0, 1) in got and (0, 2) not in got
    assert (5, 1) in got


def test_unified_view_and_counts(spark):
    silver = spark.createDataFrame(
        [("T1", "C1", "P1", 10.0, "USD", "ATM", "COMPLETED", 1, 0, 0, 0.0, BATCH_DATE, NOW)],
        "transaction_id string, customer_id string, product_id string, amount_usd double, currency string, channel string,"
        " status_clean string, is_completed int, is_failed int, is_suspicious int, anomaly_score double, batch_date date,"
        " silver_processed_ts timestamp",
    ).withColumn("amount_usd", F.col("amount_usd").cast("decimal(18,2)"))
    stream = ev.enrich_events(spark.createDataFrame([_event(1, "2024-01-01T00:00:00", usd=1.005)]), BATCH_DATE, NOW)
    unified = ev.unified_transactions(silver, stream, "unified_test_view")
    assert spark.table("unified_test_view").count() == 2
    counts = {r.source_type: r.row_count for r in ev.source_type_counts(unified).collect()}
    assert counts == {"batch": 1, "streaming": 1}
    assert unified.columns == list(ev.UNIFIED_COLUMNS)


def test_lateness_profile(spark):
    rows = spark.createDataFrame([
        _event(1, "2024-01-02T00:00:00", batch=1), _event(2, "2024-01-01T23:59:58", batch=2),
        _event(3, "2024-01-03T00:00:00", batch=2), _event(4, "junk", batch=3), _event(5, "2024-01-02T23:00:00.500000Z", batch=3)])
    got = {r.batch_num: (r.events, r.unparsable, r.late_events, r.max_delay_seconds)
           for r in ev.stream_lateness_profile(rows).collect()}
    assert got == {1: (1, 0, 0, None), 2: (2, 0, 1, 2), 3: (2, 1, 1, 3599)}


def test_whole_flow_rerun_without_new_files_changes_no_count(spark):
    from ledgerlake.operators.quality import table_row_counts

    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "flow")
    _deliver(src, 1, [_event(1, "2024-01-01T00:10:00", flag=1), _event(2, "2024-01-01T01:10:00")], 1_000)
    silver = spark.createDataFrame(
        [("T1", "C1", "P1", 10.0, "USD", "ATM", "COMPLETED", 1, 0, 0, 0.0, BATCH_DATE, NOW)],
        "transaction_id string, customer_id string, product_id string, amount_usd double, currency string, channel string,"
        " status_clean string, is_completed int, is_failed int, is_suspicious int, anomaly_score double, batch_date date,"
        " silver_processed_ts timestamp",
    ).withColumn("amount_usd", F.col("amount_usd").cast("decimal(18,2)"))

    def counts():
        tables = ev.run_streaming_flow(spark, src, silver, out, BATCH_DATE, NOW)
        return {r.table_name: r.row_count for r in table_row_counts(tables).collect()}

    first = counts()
    assert first == {"silver_transactions_stream": 2, "gold_realtime_alerts": 1, "gold_streaming_kpi": 2,
                     "silver_transactions_unified": 3}
    assert counts() == first


def test_a_stream_over_its_time_limit_raises_and_a_restart_gets_every_row(spark):
    out = new_run_dir(spark, "slow")
    spark.range(40).selectExpr("CAST(id AS string) AS value").repartition(20).write.text(f"{out}/in")
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{out}/in")
    with pytest.raises(TimeoutError):
        ev.append_available(stream, f"{out}/table", f"{out}/checkpoint", timeout_s=1)
    ev.append_available(stream, f"{out}/table", f"{out}/checkpoint")
    assert sorted(int(r.value) for r in spark.read.parquet(f"{out}/table").collect()) == list(range(40))


def test_redelivered_events_stay_once_across_files_and_restarts(spark):
    src, out = new_run_dir(spark, "src"), new_run_dir(spark, "out")

    def run():
        ev.append_first_deliveries(ev.read_event_stream(spark, src), f"{out}/events", f"{out}/ckpt")
        return sorted((r["event_id"], r["batch_num"]) for r in ev.read_first_deliveries(spark, f"{out}/events").collect())

    _deliver(src, 1, [_event(1, "2024-01-01T00:00:00"), _event(1, "2024-01-01T00:00:00")], 1_000)
    _deliver(src, 2, [_event(1, None, usd=5.0, batch=2), _event(2, "not a time", batch=2)], 2_000)
    assert run() == run() == [("E1", 1), ("E2", 2)]
    _deliver(src, 3, [_event(2, "2024-01-09T00:00:00", batch=3), _event(3, "2024-01-09T00:00:00", batch=3)], 3_000)
    assert run() == run() == [("E1", 1), ("E2", 2), ("E3", 3)]


def test_incidents_end_after_the_quiet_time(spark):
    times = {1: "2024-01-01T00:00:00", 2: "2024-01-08T00:00:00", 3: "2024-01-15T00:00:01", 4: None}
    events = [_event(i, ts, usd=60_000.0 + i, flag=1) for i, ts in times.items()]
    events.append(_event(1, "2024-01-02T00:00:00", usd=80_000.0, flag=1, batch=2))
    enriched = ev.enrich_events(spark.createDataFrame(events, ev.EVENT_SCHEMA), BATCH_DATE, NOW)
    nobody = spark.createDataFrame([], "customer_id string, segment string, risk_rating string")
    rows = ev.alert_incidents(enriched, nobody).orderBy("incident_no").collect()
    assert [(r["incident_no"], r["alert_count"], r["top_severity"], r["max_amount_usd"]) for r in rows] == [
        (1, 2, "CRITICAL", 80_000.0), (2, 1, "HIGH", 60_003.0)]
    assert rows[0]["customer_segment"] == "Unknown"
