"""The batch medallion flow: bronze -> silver -> customer history -> fact -> gold.

Each layer is written to the lake and the next layer reads what was written,
which also cuts the query lineage between layers. Silver's hard assertions are
checked before its new version is published; every step is logged to an audit
table, including a step that fails.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import bronze, customers, fx, marts
from ledgerlake.operators import transactions as tx
from ledgerlake.operators.bronze import as_timestamp
from ledgerlake.operators.joins import bounded_broadcast, split_by_keys
from ledgerlake.sources.lake import Lake, cluster_for_partitioned_write, observed_metrics

log = logging.getLogger(__name__)

# Logical run clock of the packaged jobs; fixed so that a rerun reproduces its output.
RUN_CLOCK = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

BRONZE_PARTITIONS = ("year", "month", "day")

AUDIT_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_ts", T.TimestampType()),
])


@dataclass
class RunLog:
    """Step results of one run, appended to the lake's audit table as they happen."""

    lake: Lake
    run_id: str
    now: object
    steps: list = field(default_factory=list)

    def record(self, step: str, rows: int, status: str) -> None:
        self.steps.append((len(self.steps) + 1, step, int(rows), status))
        log.info("step %s %s rows=%s", step, status, rows)
        row = self.lake.spark.createDataFrame([self.steps[-1]], "step_no int, step string, rows_written long, status string")
        self.lake.append(
            row.withColumns({"run_id": F.lit(self.run_id), "logged_ts": as_timestamp(self.now)}).select(
                *AUDIT_SCHEMA.fieldNames()
            ),
            "audit_log",
        )

    def run(self, step: str, action) -> int:
        try:
            rows = action()
        except Exception:
            self.record(step, 0, "FAILED")
            raise
        self.record(step, rows, "SUCCESS")
        return rows


def write_bronze(lake: Lake, landed: DataFrame, now=None) -> tuple[int, int]:
    """Write passing rows to bronze and failing rows to quarantine; returns both counts.

    Bronze is partitioned by the load date's year/month/day and quarantine by
    load date; both use dynamic partition overwrite, so re-running a load date
    replaces its partitions instead of appending a second copy. That holds for a
    date that has no more passing or no more failing rows, too.
    """
    rerun = lake.exists("bronze_transactions")
    good = lake.write_partitioned(bronze.bronze_rows(landed, now), "bronze_transactions", BRONZE_PARTITIONS)
    bad = lake.write_partitioned(bronze.quarantine_rows(landed, now), "quarantine_transactions", ("load_date",))
    if rerun:
        # One row per load date whose records all pass or all fail.
        passing = landed.groupBy("load_date").agg(
            F.count_if(bronze.passes_required()).alias("good"), F.count(F.lit(1)).alias("total")
        )
        for row in passing.filter("good = 0 OR good = total").collect():
            if row["good"]:
                lake.clear_partition("quarantine_transactions", load_date=row["load_date"])
            else:
                day = row["load_date"]
                lake.clear_partition("bronze_transactions", year=day.year, month=day.month, day=day.day)
    log.info("bronze: %s passing rows, %s quarantined", good, bad)
    return good, bad


BRONZE_COLUMNS = (
    *[c for c in bronze.TXN_TEXT_COLUMNS], "batch_date", "year", "month", "day", "source_file", "landed_ts",
    "bronze_ingestion_ts",
)


def read_bronze(lake: Lake) -> DataFrame:
    return lake.read("bronze_transactions").select(*BRONZE_COLUMNS)


QUARANTINE_COLUMNS = (
    *bronze.TXN_FILE_COLUMNS, "source_file", "load_date", "landed_ts", "quarantine_reason", "failed_rules",
    "quarantined_ts",
)


def read_quarantine(lake: Lake) -> DataFrame:
    return lake.read("quarantine_transactions").select(*QUARANTINE_COLUMNS)


def latest_records(lake: Lake, bronze_rows: DataFrame) -> DataFrame:
    """``dedup_latest`` of stored bronze rows, clustered by batch date as bronze is.

    Most ids stand on one row only. These rows stay where they are read; the others are
    shuffled. The ids that repeat are kept in the work table ``repeated_transactions``.
    """
    stats = Observation(f"dedup_before_{uuid.uuid4().hex[:8]}")
    counted = bronze_rows.observe(stats, F.count(F.lit(1)).alias("rows_before"))
    repeats = lake.replace(tx.repeated_ids(counted), "repeated_transactions")
    log.info("dedup: %s, repeated ids: %s", observed_metrics(stats), repeats)
    single, repeated = split_by_keys(bronze_rows, lake.read("repeated_transactions"), ["transaction_id"])
    latest = cluster_for_partitioned_write(tx.dedup_latest(repeated), ("batch_date",))
    return single.select(*latest.columns).unionByName(latest)


def write_silver(lake: Lake, bronze_rows: DataFrame, fx_rates: DataFrame, now=None) -> int:
    """Deduplicate, type and enrich bronze rows; write, audit, then publish silver.

    Bronze is deduplicated once, into the work table ``typed_transactions``.
    Silver (partitioned by batch date) and the rows held back for a negative USD
    amount are written from there as new versions, while the hard assertions (no NULL
    id, no negative amount) are counted as observed metrics of silver's write. Only
    when they pass are both published; otherwise both tables stay as they were.
    """
    kept = lake.replace(tx.cast_transactions(latest_records(lake, bronze_rows)), "typed_transactions")
    log.info("dedup: rows_after: %s", kept)

    typed = lake.read("typed_transactions")
    silver = tx.silver_from_typed(typed, fx.fx_latest_rate(fx_rates), now)
    version, observed = lake.stage_version(
        silver, "silver_transactions", ("batch_date",), tx.assertion_metrics(), clustered=True
    )
    held, _ = lake.stage_version(tx.negative_amount_rejects(typed, now), "quarantine_silver_transactions")
    tx.check_assertions(observed)
    lake.publish_version("quarantine_silver_transactions", held)
    lake.publish_version("silver_transactions", version)
    return int(observed["rows"])


def read_silver(lake: Lake) -> DataFrame:
    return lake.read("silver_transactions").select(*tx.SILVER_COLUMNS)


def publish_checked(lake: Lake, df: DataFrame, table: str, keys: list[str]) -> int:
    """Write a new version of a table and publish it once its keys have been checked."""
    version, observed = lake.stage_version(df, table)
    tx.check_keys(lake.read_version(table, version), keys, table)
    lake.publish_version(table, version)
    return int(observed["rows"])


def write_customers(lake: Lake, snapshots: DataFrame) -> int:
    """Build the customer dimension from every extract and publish it as a new version.

    New, changed, total and current keys after each extract are logged and
    written to ``silver_customers_stats``.
    """
    dim = customers.build_customer_dimension(snapshots)
    rows = publish_checked(lake, dim, "silver_customers", ["customer_id", "scd_version"])
    lake.replace(customers.scd2_stats(read_customers(lake), snapshots.select("snapshot_date")), "silver_customers_stats")
    for stats in lake.read("silver_customers_stats").orderBy("snapshot_date").collect():
        log.info("customers after %s: %s", stats["snapshot_date"], stats.asDict())
    return rows


def read_customers(lake: Lake) -> DataFrame:
    return lake.read("silver_customers").select(*customers.DIM_COLUMNS)


def write_fact(lake: Lake, silver: DataFrame, dim: DataFrame, products: DataFrame, now=None) -> int:
    """Write the fact and publish it if it has exactly one row for each reportable silver row.

    Both are counted during the write. Silver holds each id once, so a difference
    means that a customer or product stands twice on its side of a join.
    """
    source = Observation(f"reportable_{uuid.uuid4().hex[:8]}")
    reportable = marts.reportable(silver).observe(source, F.count(F.lit(1)).alias("rows"))
    current = bounded_broadcast(customers.current_customers(dim))
    fact = marts.fact_transactions(reportable, current, customers.product_dimension(products), now)
    version, observed = lake.stage_version(fact, "gold_fact_transactions")
    expected = observed_metrics(source).get("rows", observed["rows"])
    if observed["rows"] != expected:
        raise tx.AssertionFailed(f"gold_fact_transactions: {observed['rows']} rows from {expected} transactions")
    lake.publish_version("gold_fact_transactions", version)
    return int(observed["rows"])


def read_fact(lake: Lake) -> DataFrame:
    return lake.read("gold_fact_transactions").select(*marts.FACT_COLUMNS)


GOLD_AGGREGATES = {
    "gold_daily_kpi": marts.daily_kpi,
    "gold_customer_360": marts.customer_360,
    "gold_risk_dashboard": marts.risk_dashboard,
}


def write_gold(lake: Lake, name: str) -> int:
    """Replace one gold aggregate from the written fact. It is grouped by its keys, so they can't repeat."""
    return lake.write_version(GOLD_AGGREGATES[name](read_fact(lake)), name)[1]


def medallion_batch(
    spark: SparkSession,
    lake: Lake,
    landed: DataFrame,
    snapshots: DataFrame,
    products: DataFrame,
    fx_rates: DataFrame,
    now=None,
    run_id: str = "batch-run",
) -> RunLog:
    """Run every batch layer in order, each read from what the previous one wrote."""
    runlog = RunLog(lake, run_id, now)
    counts: dict[str, int] = {}

    def bronze_step():
        counts["bronze"], counts["quarantine"] = write_bronze(lake, landed, now)
        return counts["bronze"]

    runlog.run("bronze_transactions", bronze_step)
    runlog.run("quarantine_transactions", lambda: counts["quarantine"])
    runlog.run("silver_transactions", lambda: write_silver(lake, read_bronze(lake), fx_rates, now))
    runlog.run("silver_customers", lambda: write_customers(lake, snapshots))
    runlog.run(
        "gold_fact_transactions",
        lambda: write_fact(lake, read_silver(lake), read_customers(lake), products, now),
    )
    for name in GOLD_AGGREGATES:
        runlog.run(name, lambda name=name: write_gold(lake, name))
    return runlog


def audit_frame(lake: Lake) -> DataFrame:
    return lake.read("audit_log").select(*AUDIT_SCHEMA.fieldNames())


def layer_reconciliation(lake: Lake, landed: DataFrame) -> DataFrame:
    """Where the landed rows of each load date went, counted in the tables as written.

    Rows are counted per date in each table first, so only small counts meet.
    ``difference`` is 0 unless a layer has lost or multiplied rows.
    """
    bronze_rows = read_bronze(lake)
    silver = lake.read("silver_transactions")
    counted = {
        "landed_rows": (landed, "load_date"),
        "rejected_rows": (lake.read("quarantine_transactions"), "load_date"),
        "duplicate_rows": (bronze_rows, "batch_date"),
        "_kept": (latest_records(lake, bronze_rows), "batch_date"),
        "negative_rows": (lake.read("quarantine_silver_transactions"), "batch_date"),
        "unknown_status_rows": (silver.filter("status_clean = 'UNKNOWN'"), "batch_date"),
        "fact_rows": (lake.read("gold_fact_transactions"), "batch_date"),
    }
    parts = [
        rows.groupBy(F.col(day).alias("load_date")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_what", F.lit(name))
        for name, (rows, day) in counted.items()
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    sums = together.groupBy("load_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("_what") == name, F.col("_n"))), F.lit(0)).alias(name) for name in counted]
    )
    outcomes = ["rejected_rows", "duplicate_rows", "negative_rows", "unknown_status_rows", "fact_rows"]
    return (
        sums.filter("landed_rows > 0")
        .withColumn("duplicate_rows", F.col("duplicate_rows") - F.col("_kept"))
        .withColumn("difference", F.expr(f"landed_rows - {' - '.join(outcomes)}"))
        .select("load_date", "landed_rows", *outcomes, "difference")
    )


def write_reconciliation(lake: Lake, landed: DataFrame, runlog: RunLog) -> int:
    """Write the reconciliation table and log the step, as failed when any load date has a difference."""
    rows = lake.replace(layer_reconciliation(lake, landed), "layer_reconciliation")
    wrong = lake.read("layer_reconciliation").filter("difference != 0").count()
    if wrong:
        log.error("layers don't add up on %s load dates", wrong)
    runlog.record("layer_reconciliation", rows, "FAILED" if wrong else "SUCCESS")
    return wrong
