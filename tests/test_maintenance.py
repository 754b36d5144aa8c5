"""Upserts, compaction and the audit log of the batch flow."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import bronze
from ledgerlake.operators import transactions as tx
from ledgerlake.operators.joins import split_by_keys
from ledgerlake.operators.maintenance import compact_cluster, merge_upsert
from ledgerlake.operators.transactions import AssertionFailed
from ledgerlake.plans import flows, jobs
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table


def test_upsert_replaces_adds_and_is_idempotent(spark):
    target = spark.createDataFrame([("T1", 1), ("T2", 2), ("T3", 3)], "transaction_id string, v int")
    updates = spark.createDataFrame([("T2", 20), ("T4", 40)], "transaction_id string, v int")
    once = merge_upsert(target, updates, ["transaction_id"])
    twice = merge_upsert(once, updates, ["transaction_id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        spark.createDataFrame([("T1", 1), ("T2", 20), ("T3", 3), ("T4", 40)], "transaction_id string, v int").collect()
    )


@pytest.fixture
def no_small_tables(spark):
    """Let no join broadcast a table because of its size, as if all were large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _moved(rows) -> int:
    """Rows that left the partition in which they were read."""
    return rows.filter(F.col("part") != F.spark_partition_id()).count()


def test_upsert_leaves_other_rows_where_they_are(spark, no_small_tables):
    target = spark.range(0, 4000, 1, 8).select("id", F.spark_partition_id().alias("part"))
    updates = spark.createDataFrame([(5, -1), (9000, -1)], "id long, part int")
    merged = merge_upsert(target, updates, ["id"], ("part",))
    assert merged.count() == 4001 and merged.filter("part = -1").count() == 2
    assert _moved(merged.filter("part >= 0")) == 0


def test_deduplication_of_stored_rows_sets_repeated_ids_apart(spark, sf0001):
    lake = Lake.fresh(spark, "latest")
    landed = bronze.bronze_rows(read_table(spark, sf0001, "bank_transactions"), flows.RUN_CLOCK)
    # Made up: two records without an id, of which one stays.
    nameless = landed.limit(2).withColumn("transaction_id", F.lit(None).cast("string"))
    lake.replace(landed.unionByName(nameless), "records")
    latest, wanted = flows.latest_records(lake, lake.read("records")), tx.dedup_latest(lake.read("records"))
    assert latest.exceptAll(wanted).count() == wanted.exceptAll(latest).count() == 0
    single, repeated = split_by_keys(lake.read("records"), lake.read("repeated_transactions"), ["transaction_id"])
    assert 0 < repeated.count() < single.count() and single.filter("transaction_id IS NULL").count() == 0


def test_upsert_job_equals_silver_over_all_loads(spark, sf0001):
    merged = jobs.merge_upsert_transactions(spark, sf0001, dt.date(2023, 6, 1))
    silver = jobs._silver(spark, sf0001).select(*merged.columns)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    # Ids whose newest record was held back for a negative amount may keep an older row.
    diff = merged.exceptAll(silver)
    assert diff.count() == merged.count() - silver.count() + silver.exceptAll(merged).count()
    assert diff.count() <= 5


def test_compaction_writes_fewer_sorted_disjoint_files(spark, sf0001):
    lake = Lake.fresh(spark, "compact")
    silver = jobs._silver(spark, sf0001)
    lake.replace(silver, "silver", ("batch_date",))
    before = [f for _, _, fs in os.walk(lake.path("silver")) for f in fs if f.endswith(".parquet")]
    out = compact_cluster(spark, lake.path("silver"), lake.path("compacted"), target_file_bytes=64 * 1024)
    files = sorted(os.path.join(lake.path("compacted"), f) for f in os.listdir(lake.path("compacted")) if f.endswith(".parquet"))
    assert 1 <= len(files) < len(before)
    assert sorted(out.select(*silver.columns).collect()) == sorted(silver.collect())
    ranges = []
    for path in files:
        table = pq.read_table(path, columns=["customer_id", "transaction_date"]).to_pandas()
        # Ascending with NULL first, as Spark sorts.
        keys = [(c or "", "" if d is None else str(d)) for c, d in zip(table["customer_id"], table["transaction_date"])]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_audit_log_records_a_failed_step_and_stops(spark, sf0001, monkeypatch):
    lake = Lake.fresh(spark, "audit")
    inputs = [read_table(spark, sf0001, t) for t in ("bank_transactions", "customer_snapshots", "bank_products", "fx_rates")]
    read = flows.read_bronze
    # Made up: bronze that lost all its ids after validation.
    monkeypatch.setattr(flows, "read_bronze", lambda lake: read(lake).withColumn("transaction_id", F.lit(None).cast("string")))
    with pytest.raises(AssertionFailed):
        flows.medallion_batch(spark, lake, *inputs, None, "failing-run")
    rows = sorted(flows.audit_frame(lake).collect())
    assert [(r.step, r.status) for r in rows] == [
        ("bronze_transactions", "SUCCESS"), ("quarantine_transactions", "SUCCESS"), ("silver_transactions", "FAILED")
    ]
    assert rows[-1].rows_written == 0 and lake.current_version_path("silver_transactions") is None


def test_a_batch_without_silver_rows_publishes_an_empty_table(spark, sf0001):
    lake = Lake.fresh(spark, "empty")
    landed = read_table(spark, sf0001, "bank_transactions").withColumn("amount_usd", F.lit("-1.00"))
    flows.write_bronze(lake, landed)
    assert flows.write_silver(lake, flows.read_bronze(lake), read_table(spark, sf0001, "fx_rates")) == 0
    assert flows.read_silver(lake).count() == 0
    assert lake.read("quarantine_silver_transactions").count() > 0


def test_a_failed_check_leaves_silver_and_its_quarantine_as_they_were(spark, sf0001):
    lake, rates = Lake.fresh(spark, "failed-check"), read_table(spark, sf0001, "fx_rates")
    flows.write_bronze(lake, read_table(spark, sf0001, "bank_transactions"))
    good = flows.read_bronze(lake)
    flows.write_silver(lake, good, rates)
    tables = ("silver_transactions", "quarantine_silver_transactions")
    before = [(lake.current_version_path(name), lake.read(name).count()) for name in tables]
    # Made up: bronze that lost the ids of one day and holds no negative amounts any more.
    broken = good.withColumn("transaction_id", F.when(F.col("day") != 1, F.col("transaction_id"))).withColumn("amount_usd", F.lit("1"))
    with pytest.raises(AssertionFailed):
        flows.write_silver(lake, broken, rates)
    assert [(lake.current_version_path(name), lake.read(name).count()) for name in tables] == before


def test_a_customer_that_stands_twice_stops_the_fact(spark, sf0001):
    lake = Lake.fresh(spark, "doubled")
    dim = jobs._dimension(spark, sf0001)
    args = (read_table(spark, sf0001, "bank_products"), None)
    with pytest.raises(AssertionFailed, match="rows from"):
        flows.write_fact(lake, jobs._silver(spark, sf0001), dim.unionByName(dim), *args)
    assert lake.current_version_path("gold_fact_transactions") is None


def test_corrected_reruns_replace_rejects_and_rows(spark, sf0001):
    lake = Lake.fresh(spark, "corrected")
    landed = read_table(spark, sf0001, "bank_transactions")
    rows = spark.createDataFrame(landed.limit(2).collect(), landed.schema).withColumn("load_date", F.lit(dt.date(2023, 1, 2)))
    good = rows.withColumns({"transaction_id": F.lit("T1"), "customer_id": F.lit("C1"), "amount_usd": F.lit("1.00")})
    bad = good.withColumn("amount_usd", F.lit("abc"))
    for batch, counts in ((good, (2, 0)), (bad, (0, 2)), (good, (2, 0))):
        assert flows.write_bronze(lake, batch) == counts
        assert (flows.read_bronze(lake).count(), flows.read_quarantine(lake).count()) == counts


def test_ordinary_customers_stay_in_one_compacted_file(spark):
    lake = Lake.fresh(spark, "files")
    rows = [(f"C{i % 97:03}", f"2024-01-{1 + i % 28:02}", i) for i in range(5_000)]
    rows += [("C999", f"2024-{1 + i % 12:02}-{1 + i % 28:02}", i) for i in range(5_000)]
    spark.createDataFrame(rows, "customer_id string, transaction_date string, n int").repartition(40).write.parquet(lake.path("in"))
    out = compact_cluster(spark, lake.path("in"), lake.path("out"), target_file_bytes=8 * 1024)
    placed = out.withColumn("file", F.input_file_name()).select("customer_id", "file").distinct()
    files = {r[0]: r[1] for r in placed.groupBy("customer_id").count().collect()}
    assert out.count() == len(rows) and files.pop("C999") > 1 and set(files.values()) == {1}


def test_second_batch_run_leaves_every_table_unchanged(spark, sf0001):
    lake = Lake.fresh(spark, "rerun")
    inputs = [read_table(spark, sf0001, t) for t in ("bank_transactions", "customer_snapshots", "bank_products", "fx_rates")]
    tables = ["bronze_transactions", "quarantine_transactions", "silver_transactions", "silver_customers",
              "gold_fact_transactions", "gold_daily_kpi", "gold_customer_360", "gold_risk_dashboard"]
    flows.medallion_batch(spark, lake, *inputs, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "run-1")
    def bag(table):
        from collections import Counter

        return Counter(repr(tuple(r)) for r in lake.read(table).collect())

    first = {t: bag(t) for t in tables}
    flows.medallion_batch(spark, lake, *inputs, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "run-2")
    for t in tables:
        assert bag(t) == first[t], t
    runs = {r.run_id: r["count"] for r in flows.audit_frame(lake).groupBy("run_id").count().collect()}
    assert runs == {"run-1": 8, "run-2": 8}


def test_lake_tables_are_packed_with_zstd(spark):
    lake = Lake.fresh(spark, "packed")
    rows = spark.range(10).withColumn("day", F.lit("a"))
    lake.replace(rows, "replaced")
    lake.write_partitioned(rows, "partitioned", ("day",))
    lake.append(rows, "appended")
    lake.stage_version(rows, "staged")
    for table in ("replaced", "partitioned", "appended", "staged"):
        files = [os.path.join(at, f) for at, _, names in os.walk(lake.path(table)) for f in names if f.endswith(".parquet")]
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
