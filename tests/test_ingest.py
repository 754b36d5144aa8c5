"""Source routing, high-water marks and incremental windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.sources import extract

UTC = dt.timezone.utc


def test_routing(spark):
    config = spark.createDataFrame(
        [("a", " SQLServer ", "t1", "incremental", "updated_at", 1), ("b", "jdbc", "t2", " Incremental ", None, None),
         ("c", "BLOB_CSV", "f", "incremental", "x", 1), ("d", "REST", "u", "full", None, 1), ("e", "csv", "g", "full", None, 0)],
        "source_name string, source_type string, source_table_or_file string, load_type string, watermark_column string, is_active int",
    )
    got = {r.source_name: (r.reader, r.load_mode, r.status) for r in extract.route_sources(config).collect()}
    assert got == {"a": ("sql", "incremental", "run"), "b": ("sql", "full", "run"), "c": ("file", "full", "run"),
                   "d": ("none", None, "skipped"), "e": ("file", None, "skipped")}


def _marks(spark):
    return spark.createDataFrame(
        [("dbo.c", dt.datetime(2024, 1, 1, tzinfo=UTC), 1), ("dbo.c", None, 1), ("dbo.c", dt.datetime(2030, 1, 1, tzinfo=UTC), 0)],
        "source_table string, last_watermark timestamp, is_active int",
    )


def test_lookup_ignores_inactive_and_null_marks(spark):
    config = spark.createDataFrame([("s", "dbo.c", "u"), ("n", "dbo.none", "u"), ("x", "f", None)],
                                   "source_name string, source_table_or_file string, watermark_column string")
    got = {r.source_name: r.last_watermark for r in extract.watermark_lookup(config, _marks(spark)).collect()}
    assert got["s"].year == 2024 and got["n"].year == 1900 and "x" not in got


def test_two_windows_equal_one_covering_window(spark):
    src = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=i)) for i in range(10)] + [(99, None)],
        "id int, updated_at timestamp",
    )
    low, mid, high = (dt.datetime(2024, 1, d, tzinfo=UTC) for d in (2, 5, 9))
    one = extract.incremental_load(src, "updated_at", low, high, dt.date(2024, 1, 9)).select("id")
    first = extract.incremental_load(src, "updated_at", low, mid, dt.date(2024, 1, 5)).select("id")
    second = extract.incremental_load(src, "updated_at", mid, high, dt.date(2024, 1, 9)).select("id")
    assert sorted(one.collect()) == sorted(first.union(second).collect())
    assert extract.incremental_load(src, "updated_at", high, high, dt.date(2024, 1, 9)).count() == 0


def test_advance_records_fixed_high(spark):
    marks = _marks(spark)
    high = dt.datetime(2024, 7, 1, tzinfo=UTC)
    marks = marks.withColumns({"run_id": F.lit("old"), "rows_copied": F.lit(1).cast("long"), "updated_ts": F.current_timestamp()})
    history = extract.watermark_advance(marks, 5, "dbo.c", high, "run-1", dt.datetime(2024, 7, 2, tzinfo=UTC))
    new = history.filter(F.col("run_id") == "run-1").first()
    assert history.count() == marks.count() + 1 and new.rows_copied == 5 and new.last_watermark.day == 1
    assert extract.stored_mark(history.select("source_table", "last_watermark", "is_active"), "dbo.c").month == 7


def test_configured_sources_are_loaded_or_skipped(spark, sf0001):
    import os

    from ledgerlake.plans.ingest import as_of_midnight, run_configured_sources, target_path
    from ledgerlake.sources.lake import Lake
    from ledgerlake.sources.tables import read_table

    lake = Lake.fresh(spark, "ingest-test")
    d = dt.date(2024, 7, 1)
    snapshots = read_table(spark, sf0001, "customer_snapshots").filter(F.col("snapshot_date") == F.lit(d))
    opened = {"dbo.customers": snapshots, "landing/fx/fx_rates.csv": read_table(spark, sf0001, "fx_rates")}
    routing = run_configured_sources(
        lake, read_table(spark, sf0001, "ingest_sources"), opened.get, read_table(spark, sf0001, "load_watermarks"),
        d, as_of_midnight(d),
    )
    status = {r.source_name: (r.status, r.load_mode) for r in routing.collect()}
    assert status["crm_customers"] == ("run", "incremental") and status["legacy_loans"][0] == "skipped"
    assert os.path.isdir(target_path(lake, "bronze", "customers", d))
    assert os.path.isdir(target_path(lake, "bronze", "fx_rates", d))
    assert not os.path.exists(target_path(lake, "bronze", "accounts", d))
    history = lake.read("load_watermarks")
    assert history.filter(F.col("last_watermark") == F.lit(as_of_midnight(d))).count() == 1


def test_every_source_keeps_its_mark_and_the_next_run_starts_there(spark):
    from ledgerlake.plans.ingest import run_configured_sources
    from ledgerlake.sources.lake import Lake

    config = spark.createDataFrame(
        [(n, "jdbc", n, "bronze", n, "incremental", "updated_at", 1) for n in ("a", "b")],
        "source_name string, source_type string, source_table_or_file string, target_container string,"
        " target_folder string, load_type string, watermark_column string, is_active int",
    )
    marks = spark.createDataFrame(
        [], "source_table string, last_watermark timestamp, is_active int, run_id string, rows_copied long, updated_ts timestamp"
    )
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, updated_at timestamp")
    lake, high = Lake.fresh(spark, "marks"), dt.datetime(2024, 7, 1, tzinfo=UTC)
    for run in ("one", "two"):
        run_configured_sources(lake, config, lambda name: rows, marks, dt.date(2024, 7, 1), high, high, run)
    stored = sorted((r.run_id, r.source_table, r.rows_copied) for r in lake.read("load_watermarks").collect())
    assert stored == [("one", "a", 1), ("one", "b", 1), ("two", "a", 0), ("two", "b", 0)]


def test_quoted_csv_survives_our_own_scan(spark):
    from ledgerlake.session import new_run_dir
    from ledgerlake.sources.landing import csv_scan

    texts = ['say "hi"', "back\\slash", 'both \\" of them', "a,b", "one line\nand another"]
    path = new_run_dir(spark, "csv") + "/out"
    extract.csv_quoted_sink(spark.createDataFrame([(t,) for t in texts], "t string"), path)
    assert sorted(r.t for r in csv_scan(spark, path, ("t",)).collect()) == sorted(texts)
