"""The customer dimension: bulk build equals applying extracts one at a time, and its invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import customers
from ledgerlake.sources.tables import read_table


def _fold(extracts):
    dates = sorted(r.snapshot_date for r in extracts.select("snapshot_date").distinct().collect())
    dim = None
    for d in dates:
        incoming = extracts.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        if dim is None:
            dim = customers._incoming_versions(incoming, d, F.lit(1))
        else:
            dim = customers.scd2_apply(dim, incoming, d)
        dim = dim.cache()
    return dim


def test_bulk_history_equals_incremental_application(spark, sf001):
    extracts = customers.prepare_extracts(read_table(spark, sf001, "customer_snapshots"))
    bulk = customers.scd2_history(extracts)
    folded = _fold(extracts).select(*customers.DIM_COLUMNS)
    assert sorted(bulk.collect()) == sorted(folded.collect())


def test_replaying_an_extract_changes_nothing(spark, sf001):
    extracts = customers.prepare_extracts(read_table(spark, sf001, "customer_snapshots"))
    dim = customers.scd2_history(extracts)
    last = extracts.agg(F.max("snapshot_date")).first()[0]
    replay = customers.scd2_apply(dim, extracts.filter(F.col("snapshot_date") == last).drop("snapshot_date"), last)
    assert sorted(dim.collect()) == sorted(replay.select(*customers.DIM_COLUMNS).collect())


def test_one_current_version_and_disjoint_intervals(spark, sf001):
    dim = customers.build_customer_dimension(read_table(spark, sf001, "customer_snapshots"))
    per_key = dim.groupBy("customer_id").agg(F.sum("is_current").alias("cur"), F.count("*").alias("n"),
                                             F.max("scd_version").alias("maxv"))
    assert per_key.filter((F.col("cur") != 1) | (F.col("n") != F.col("maxv"))).count() == 0
    w = Window.partitionBy("customer_id").orderBy("scd_version")
    gaps = dim.withColumn("next_start", F.lead("effective_start_date").over(w)).filter(
        F.col("next_start").isNotNull() & (F.col("next_start") != F.col("effective_end_date"))
    )
    assert gaps.count() == 0


def test_as_of_returns_new_version_on_change_date(spark, sf001):
    dim = customers.build_customer_dimension(read_table(spark, sf001, "customer_snapshots"))
    changed = dim.filter(F.col("scd_version") == 2).select("customer_id", "effective_start_date").first()
    on_change = customers.scd2_as_of(dim, changed.effective_start_date).filter(F.col("customer_id") == changed.customer_id)
    day_before = customers.scd2_as_of(dim, changed.effective_start_date - dt.timedelta(days=1)).filter(
        F.col("customer_id") == changed.customer_id
    )
    assert on_change.first().scd_version == 2 and day_before.first().scd_version == 1


def test_incremental_apply_job_equals_bulk_build_through_that_extract(spark, sf001):
    from ledgerlake.plans import jobs

    d = dt.date(2024, 7, 1)
    applied = jobs.scd2_incremental_apply(spark, sf001, d)
    snapshots = read_table(spark, sf001, "customer_snapshots").filter(F.col("snapshot_date") <= F.lit(d))
    bulk = customers.build_customer_dimension(snapshots)
    assert sorted(applied.collect()) == sorted(bulk.collect())


def test_an_older_extract_does_not_rewrite_newer_history(spark, sf001):
    extracts = customers.prepare_extracts(read_table(spark, sf001, "customer_snapshots"))
    dim = customers.scd2_history(extracts)
    first = extracts.agg(F.min("snapshot_date")).first()[0]
    late = extracts.filter(F.col("snapshot_date") == first).drop("snapshot_date")
    applied = customers.scd2_apply(dim, late, first).select(*customers.DIM_COLUMNS)
    # Keys whose current version started after the extract date keep their history unchanged.
    moved = dim.filter(F.col("is_current") == 1).filter(F.col("effective_start_date") > F.lit(first)).select("customer_id")
    assert sorted(applied.join(moved, "customer_id", "left_semi").collect()) == sorted(dim.join(moved, "customer_id", "left_semi").collect())
