"""Split amounts and shared devices against plain loops, and files read by lookups of clustered tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.maintenance import cluster_two_ways, lookup_cost
from ledgerlake.operators.monitoring import shared_device_groups, split_transactions
from ledgerlake.plans import jobs
from ledgerlake.sources.lake import Lake

START = dt.datetime(2024, 1, 1)


def test_split_amounts_equal_those_of_a_plain_loop(spark):
    pick = random.Random(4)
    rows = [(f"T{i}", f"C{pick.randrange(4)}", START + dt.timedelta(hours=pick.randrange(200)), Decimal(pick.randrange(-5, 60))) for i in range(400)]
    rows += [("N1", None, START, Decimal(9)), ("N2", "C1", None, Decimal(9)), ("N3", "C1", START, None), ("N4", "C1", START, Decimal(101))]
    silver = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_ts timestamp, amount_usd decimal(18,2)")
    counted = [r for r in rows if None not in r and r[3] <= 100]
    expected = []
    for row in counted:
        inside = [r[3] for r in counted if r[1] == row[1] and row[2] - dt.timedelta(hours=24) < r[2] <= row[2]]
        if sum(inside) > 100:
            expected.append((*row, len(inside), sum(inside)))
    found = [tuple(r) for r in split_transactions(silver, limit_usd=100).collect()]
    assert len(expected) > 20 and sorted(found) == sorted(expected)


def test_device_groups_equal_those_of_a_plain_search(spark):
    pick = random.Random(6)
    uses = [(f"C{pick.randrange(90):02}", f"D{pick.randrange(80)}") for _ in range(110)]
    # A long chain, a device of many customers, and blank ids that link nothing.
    uses += [(f"L{i + j:02}", f"chain{i}") for i in range(30) for j in (0, 1)] + [(f"H{i:02}", "hot") for i in range(40)]
    uses += [("C01", " "), ("L05", ""), ("H01", None), (None, "hot"), (" ", "D1"), ("alone", "one"), ("alone", "one")]
    rows = [(f"E{i % 200}", customer, device, i % 3 % 2) for i, (customer, device) in enumerate(uses)]
    events = spark.createDataFrame(rows, "event_id string, customer_id string, device_id string, is_suspicious int")
    of, group = defaultdict(set), {}
    for customer, device in uses:
        if (customer or "").strip() and (device or "").strip():
            of[device].add(customer)
            group.setdefault(customer, {customer})
    for customers in of.values():
        merged = set().union(*(group[c] for c in customers))
        for customer in merged:
            group[customer] = merged
    alerts = {c: len({e for e, x, _, s in rows if x == c and s}) for c in group}
    expected = [
        (c, min(g), len(g), sum(len(x) > 1 and x <= g for x in of.values()), alerts[c], sum(alerts[m] for m in g)) for c, g in group.items() if len(g) > 1
    ]
    found = [tuple(r) for r in shared_device_groups(events, Lake.fresh(spark, "devices")).collect()]
    assert len({row[1] for row in expected}) > 3 and sorted(found) == sorted(expected)


def test_lookups_by_either_column_read_few_files(spark):
    lake = Lake.fresh(spark, "two-way")
    # One customer has a sixth of all rows; some rows have no date.
    rows = spark.range(24_000).select(
        F.col("id"),
        F.when(F.col("id") % 6 == 0, "C000").otherwise(F.format_string("C%03d", F.pmod(F.xxhash64("id"), F.lit(500)))).alias("customer"),
        F.when(F.col("id") % 97 != 0, F.date_add(F.lit(START.date()), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(365)).cast("int"))).alias("day"),
    )
    lake.write_version(rows, "table")
    cluster_two_ways(lake, "table", "customer", "day", tie="id")
    written = lake.read("table")
    assert written.exceptAll(rows).count() == rows.exceptAll(written).count() == 0 and written.dtypes == rows.dtypes
    files = [(r.low, r.high, r.first, r.last, r.n) for r in written.groupBy(F.input_file_name()).agg(
        F.min("customer").alias("low"), F.max("customer").alias("high"), F.min("day").alias("first"), F.max("day").alias("last"), F.count("id").alias("n")
    ).collect()]
    assert len(files) >= 16 and max(f[4] for f in files) <= 2 * 24_000 / len(files)
    for row, (column, low) in zip(lookup_cost(lake, "table", ("customer", "day")).collect(), (("customer", 0), ("day", 2)), strict=True):
        values = [r[0] for r in written.select(column).distinct().collect() if r[0] is not None]
        reads = sum(f[low] <= v <= f[low + 1] for v in values for f in files)
        assert (row.lookup_column, row.table_rows, row.distinct_values, row.files) == (column, 24_000, len(values), len(files))
        assert abs(row.mean_files_read - reads / len(values)) < 1e-9 and row.mean_files_read <= len(files) / 2


def test_clustered_silver_meets_the_same_bounds(spark, sf001):
    for row in jobs.two_way_clustering(spark, sf001).collect():
        assert row.files >= 16 and row.mean_files_read <= row.files / 2
