"""Packaged jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the landed tables (one Parquet dataset per table). Jobs that
must write (layers, quarantine, versions) write into a fresh lake folder under
the session's shared work root and return what they read back. Jobs whose
result is a pure transformation build it lazily so Spark plans the whole chain
at once. The run clock ``now`` defaults to a fixed logical timestamp so that
reruns reproduce their output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import bronze, customers, fx, marts
from ledgerlake.operators import transactions as tx
from ledgerlake.plans import flows
from ledgerlake.plans.flows import RUN_CLOCK
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table

DEFAULT_LOAD_DATE = dt.date(2024, 7, 1)
DEFAULT_AS_OF = dt.date(2024, 1, 15)


# -- shared inputs ----------------------------------------------------------------------------


def _landed(spark, data_dir):
    return read_table(spark, data_dir, "bank_transactions")


def _bronze_rows(spark, data_dir, now=RUN_CLOCK):
    return bronze.bronze_rows(_landed(spark, data_dir), now)


def _typed(spark, data_dir):
    return tx.cast_transactions(tx.dedup_latest(_bronze_rows(spark, data_dir)))


def _normalized(spark, data_dir):
    return tx.normalize_currency_status(_typed(spark, data_dir))


def _fx(spark, data_dir):
    return read_table(spark, data_dir, "fx_rates")


def _silver(spark, data_dir, now=RUN_CLOCK):
    """Silver rows built lazily from the landed tables (no write)."""
    return tx.silver_from_typed(_typed(spark, data_dir), fx.fx_latest_rate(_fx(spark, data_dir)), now)


def _dimension(spark, data_dir):
    return customers.build_customer_dimension(read_table(spark, data_dir, "customer_snapshots"))


def _products(spark, data_dir):
    return customers.product_dimension(read_table(spark, data_dir, "bank_products"))


def _fact_lake(spark, data_dir, now=RUN_CLOCK) -> Lake:
    """A lake that holds the written fact."""
    lake = Lake.fresh(spark, "gold")
    products = read_table(spark, data_dir, "bank_products")
    flows.write_fact(lake, _silver(spark, data_dir, now), _dimension(spark, data_dir), products, now)
    return lake


def _written_fact(spark, data_dir, now=RUN_CLOCK) -> DataFrame:
    """Build the fact, write it once, and return the written table."""
    return flows.read_fact(_fact_lake(spark, data_dir, now))


def _written_gold(spark, data_dir, name) -> DataFrame:
    """Build the fact, replace one gold table from it, and return that table."""
    lake = _fact_lake(spark, data_dir)
    flows.write_gold(lake, name)
    return lake.read(name)


# -- bronze -----------------------------------------------------------------------------------


def bronze_transactions_ingest(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Validate landed records, write bronze (partitioned by load date) and quarantine."""
    lake = Lake.fresh(spark, "bronze")
    flows.write_bronze(lake, _landed(spark, data_dir), now)
    return flows.read_bronze(lake)


def quarantine_transactions(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Rejected landed records with the rules each broke, as written to quarantine."""
    lake = Lake.fresh(spark, "bronze")
    flows.write_bronze(lake, _landed(spark, data_dir), now)
    return flows.read_quarantine(lake)


def bronze_partition_rerun(spark: SparkSession, data_dir: str, d: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Load bronze, then load load date ``d`` again; return rows per batch date."""
    lake = Lake.fresh(spark, "bronze")
    landed = _landed(spark, data_dir)
    flows.write_bronze(lake, landed, RUN_CLOCK)
    flows.write_bronze(lake, landed.filter(F.col("load_date") == F.lit(d)), RUN_CLOCK)
    return flows.read_bronze(lake).groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"))


def partition_pruned_scan(spark: SparkSession, data_dir: str, d: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Write bronze, then read only the partition of load date ``d``."""
    lake = Lake.fresh(spark, "bronze")
    flows.write_bronze(lake, _landed(spark, data_dir), RUN_CLOCK)
    return read_bronze_partition(lake, d)


def read_bronze_partition(lake: Lake, d: dt.date) -> DataFrame:
    """Bronze rows of one load date; the filter on year/month/day prunes to one folder."""
    part = (
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    )
    return flows.read_bronze(lake).filter(part).select(
        "transaction_id", "customer_id", "amount_usd", "status", "batch_date", "source_file", "landed_ts"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.late_arrival_report(_landed(spark, data_dir))


# -- silver transactions ----------------------------------------------------------------------


def dedup_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.dedup_latest(_bronze_rows(spark, data_dir))


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.dedup_stats(_bronze_rows(spark, data_dir))


def cast_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir)


def normalize_currency_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir).select("transaction_id", "currency", "status", "status_clean")


def amount_band_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.with_scores(_normalized(spark, data_dir)).select(
        "transaction_id", "amount_band", "anomaly_score", "is_completed", "is_failed", "is_suspicious"
    )


def transaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.with_calendar(_typed(spark, data_dir), extended=True).select(
        "transaction_id", "txn_year", "txn_month", "txn_day", "txn_quarter", "txn_hour", "is_weekend"
    )


def quality_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.quality_assertions(_typed(spark, data_dir))


def null_safe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.null_safe_amounts(_typed(spark, data_dir))


def silver_transactions(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Write bronze and quarantine, then silver (asserted before the write); return silver."""
    lake = Lake.fresh(spark, "silver")
    flows.write_bronze(lake, _landed(spark, data_dir), now)
    flows.write_silver(lake, flows.read_bronze(lake), _fx(spark, data_dir), now)
    return flows.read_silver(lake)


def top_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return tx.top_transactions(_silver(spark, data_dir), n)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.transaction_profile(_silver(spark, data_dir))


# -- FX ---------------------------------------------------------------------------------------


def fx_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_latest_rate(_fx(spark, data_dir))


def fx_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_enrich(_normalized(spark, data_dir), fx.fx_latest_rate(_fx(spark, data_dir))).select(
        "transaction_id", "currency", "fx_currency", "fx_rate", "amount_usd_fx_adjusted"
    )


def fx_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_enrich_asof(_normalized(spark, data_dir), _fx(spark, data_dir)).select(
        "transaction_id", "currency", "transaction_date", "fx_rate_date", "fx_rate", "amount_usd_asof"
    )


def fx_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_rate_calendar(_fx(spark, data_dir))


def fx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_profile(_fx(spark, data_dir))


def fx_exposure_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir).select("transaction_id", "currency", "transaction_date", "amount", "amount_usd")
    return fx.fx_exposure_by_currency(fx.fx_enrich_asof(silver, _fx(spark, data_dir)))


# -- customers --------------------------------------------------------------------------------


def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "customer_snapshots")


def mask_customer_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.mask_pii(_snapshots(spark, data_dir)).select(
        "customer_id", "snapshot_date", "email_masked", "phone_masked", "dob_token"
    )


def customer_change_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.with_change_hash(customers.clean_customers(_snapshots(spark, data_dir))).select(
        "customer_id", "snapshot_date", "segment", "risk_rating", "kyc_status", "country", "credit_score",
        "annual_income_usd", "is_active", "change_hash",
    )


def silver_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from every extract and publish it as a new version."""
    lake = Lake.fresh(spark, "customers")
    flows.write_customers(lake, _snapshots(spark, data_dir))
    return flows.read_customers(lake)


def scd2_change_detect(spark: SparkSession, data_dir: str, d: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Classify extract ``d`` against the dimension built from the extracts before it."""
    extracts = customers.prepare_extracts(_snapshots(spark, data_dir))
    before = customers.scd2_history(extracts.filter(F.col("snapshot_date") < F.lit(d)))
    incoming = extracts.filter(F.col("snapshot_date") == F.lit(d))
    return customers.change_detect(before, incoming)


def scd2_as_of(spark: SparkSession, data_dir: str, t: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customers.scd2_as_of(_dimension(spark, data_dir), t).select(
        "customer_id", "scd_version", "segment", "risk_rating", "kyc_status", "credit_score", "is_current",
        "effective_start_date", "effective_end_date",
    )


def scd2_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = _snapshots(spark, data_dir)
    return customers.scd2_stats(customers.build_customer_dimension(snapshots), snapshots.select("snapshot_date"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products(spark, data_dir)


def fact_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir).select("transaction_id", "customer_id", "transaction_date")
    return customers.customer_as_of_join(silver, _dimension(spark, data_dir)).select(
        "transaction_id", "customer_id", "transaction_date", "scd_version", "segment", "risk_rating", "kyc_status"
    )


def kyc_expired_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.kyc_expired_activity(_silver(spark, data_dir), _dimension(spark, data_dir))


# -- gold -------------------------------------------------------------------------------------


def gold_fact_transactions(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    return _written_fact(spark, data_dir, now)


def gold_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_gold(spark, data_dir, "gold_daily_kpi")


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_gold(spark, data_dir, "gold_customer_360")


def gold_risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_gold(spark, data_dir, "gold_risk_dashboard")


def daily_kpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_kpi_by_country(_written_fact(spark, data_dir))


def daily_kpi_approx_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_kpi_approx_unique(_written_fact(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return marts.customer_value(_written_fact(spark, data_dir), as_of)


def derive_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.derive_risk_flag(_silver(spark, data_dir), _products(spark, data_dir), _dimension(spark, data_dir))


def derive_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir).select("transaction_id", "product_id", "currency", "transaction_date", "amount")
    return marts.derive_fees(fx.asof_rates(silver, _fx(spark, data_dir)), _products(spark, data_dir))


# -- whole flows ------------------------------------------------------------------------------


def _run_medallion(spark, data_dir, now, run_id):
    lake = Lake.fresh(spark, "medallion")
    runlog = flows.medallion_batch(
        spark,
        lake,
        _landed(spark, data_dir),
        _snapshots(spark, data_dir),
        read_table(spark, data_dir, "bank_products"),
        _fx(spark, data_dir),
        now,
        run_id,
    )
    return lake, runlog


def medallion_batch_run(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Run every batch layer; return the rows written per table."""
    lake, _ = _run_medallion(spark, data_dir, now, "medallion-run")
    return flows.audit_frame(lake).select(F.col("step").alias("table_name"), F.col("rows_written").alias("row_count"))


def audit_log(spark: SparkSession, data_dir: str, run_id: str = "medallion-run", now=RUN_CLOCK) -> DataFrame:
    """The audit rows of one medallion run, in step order."""
    lake, _ = _run_medallion(spark, data_dir, now, run_id)
    return flows.audit_frame(lake)


# -- landing files and ingestion control ------------------------------------------------------

DEFAULT_EXTRACT_DATE = dt.date(2024, 7, 1)
CUSTOMER_SOURCE_TABLE = "dbo.customers"


def landing_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw landing CSV lines into the 21 fields; corrupt lines are kept whole and written to quarantine."""
    from ledgerlake.sources.landing import corrupt_lines, parse_landing_lines

    parsed = parse_landing_lines(read_table(spark, data_dir, "landing_lines"))
    Lake.fresh(spark, "landing").replace(corrupt_lines(parsed), "quarantine_landing_lines")
    return parsed


def dimension_ingest(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Append customer, product and FX records to their bronze tables with an ingestion time."""
    from ledgerlake.sources.extract import dimension_ingest as ingest

    lake = Lake.fresh(spark, "dimensions")
    sources = {
        "customers": _snapshots(spark, data_dir),
        "products": read_table(spark, data_dir, "bank_products"),
        "fx_rates": _fx(spark, data_dir),
    }
    def append_and_register(df, name):
        rows = lake.append(df, f"bronze_{name}")
        lake.register(f"bronze.{name}", f"bronze_{name}")
        return rows

    return ingest(sources, append_and_register, now)


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.sources.extract import watermark_lookup as lookup

    return lookup(read_table(spark, data_dir, "ingest_sources"), read_table(spark, data_dir, "load_watermarks"))


def _customer_extract(spark, data_dir, extract_date):
    return _snapshots(spark, data_dir).filter(F.col("snapshot_date") == F.lit(extract_date))


def customer_full_load(
    spark: SparkSession, data_dir: str, extract_date: dt.date = DEFAULT_EXTRACT_DATE, batch_date=None, now=RUN_CLOCK
) -> DataFrame:
    """Full extract of the CRM customer table; written as quoted CSV with a mark row recorded."""
    from ledgerlake.plans.ingest import as_of_midnight, load_source

    lake = Lake.fresh(spark, "ingest")
    batch_date = batch_date or extract_date
    loaded, _, _ = load_source(
        lake,
        _customer_extract(spark, data_dir, extract_date),
        container="bronze",
        folder="customers",
        batch_date=batch_date,
        mode="full",
        marks=read_table(spark, data_dir, "load_watermarks"),
        source_table=CUSTOMER_SOURCE_TABLE,
        high=as_of_midnight(extract_date),
        run_id=f"full-{batch_date}",
        now=now,
    )
    return loaded


def _incremental_customers(spark, data_dir, extract_date, high, batch_date, now):
    from ledgerlake.plans.ingest import as_of_midnight, load_source

    lake = Lake.fresh(spark, "ingest")
    batch_date = batch_date or extract_date
    high = high or as_of_midnight(extract_date)
    return load_source(
        lake,
        _customer_extract(spark, data_dir, extract_date),
        container="bronze",
        folder="customers",
        batch_date=batch_date,
        mode="incremental",
        marks=read_table(spark, data_dir, "load_watermarks"),
        source_table=CUSTOMER_SOURCE_TABLE,
        watermark_column="updated_at",
        high=high,
        run_id=f"incremental-{batch_date}",
        now=now,
    )


def incremental_customer_load(
    spark: SparkSession, data_dir: str, extract_date: dt.date = DEFAULT_EXTRACT_DATE, high=None, batch_date=None,
    now=RUN_CLOCK,
) -> DataFrame:
    """CRM customer rows changed since the stored mark, up to a fixed upper bound."""
    loaded, _, _ = _incremental_customers(spark, data_dir, extract_date, high, batch_date, now)
    return loaded


def watermark_advance(
    spark: SparkSession, data_dir: str, extract_date: dt.date = DEFAULT_EXTRACT_DATE, high=None, now=RUN_CLOCK
) -> DataFrame:
    """The mark history after a successful incremental customer load."""
    _, _, history = _incremental_customers(spark, data_dir, extract_date, high, None, now)
    return history


def config_driven_ingest(
    spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_EXTRACT_DATE, now=RUN_CLOCK
) -> DataFrame:
    """Route every configured source and load the ones this data folder provides."""
    from ledgerlake.plans.ingest import as_of_midnight, run_configured_sources
    from ledgerlake.schemas import TXN_FILE_COLUMNS

    available = {
        CUSTOMER_SOURCE_TABLE: lambda: _customer_extract(spark, data_dir, batch_date),
        "landing/core_banking/transactions": lambda: _landed(spark, data_dir).select(*TXN_FILE_COLUMNS),
        "landing/product_master/products.csv": lambda: read_table(spark, data_dir, "bank_products"),
        "landing/fx/fx_rates.csv": lambda: _fx(spark, data_dir),
    }

    def resolve(name):
        opener = available.get(name)
        return opener() if opener else None

    return run_configured_sources(
        Lake.fresh(spark, "ingest"),
        read_table(spark, data_dir, "ingest_sources"),
        resolve,
        read_table(spark, data_dir, "load_watermarks"),
        batch_date,
        as_of_midnight(batch_date),
        now,
    )


# -- quality, maintenance and the lightweight flow --------------------------------------------


def expectations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the landed-record quality rules and write the rows that no drop rule removes."""
    from ledgerlake.operators.quality import expectations, landed_transaction_expectations

    kept, report = expectations(_landed(spark, data_dir), landed_transaction_expectations())
    Lake.fresh(spark, "expectations").replace(kept, "kept_transactions")
    return report


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.quality import feed_profile as profile

    return profile(read_table(spark, data_dir, "txn_events"), read_table(spark, data_dir, "bank_products"))


def merge_upsert_transactions(
    spark: SparkSession, data_dir: str, d: dt.date = DEFAULT_LOAD_DATE, now=RUN_CLOCK
) -> DataFrame:
    """Upsert silver rows of loads from ``d`` on into silver built from earlier loads."""
    from ledgerlake.operators.maintenance import merge_upsert

    landed = _landed(spark, data_dir)
    fx_latest = fx.fx_latest_rate(_fx(spark, data_dir))

    def silver_of(rows):
        return tx.silver_from_typed(tx.cast_transactions(tx.dedup_latest(bronze.bronze_rows(rows, now))), fx_latest, now)

    target = silver_of(landed.filter(F.col("load_date") < F.lit(d)))
    updates = silver_of(landed.filter(F.col("load_date") >= F.lit(d)))
    lake = Lake.fresh(spark, "upsert")
    lake.write_version(target, "silver_transactions")
    lake.replace(updates, "silver_updates")
    merged = merge_upsert(lake.read("silver_transactions"), lake.read("silver_updates"), ["transaction_id"])
    lake.write_version(merged, "silver_transactions")
    return lake.read("silver_transactions").select(
        "transaction_id", "customer_id", "transaction_date", "amount_usd", "currency", "status_clean",
        "is_suspicious", "batch_date",
    )


def compact_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver (one folder per batch date), then rewrite it clustered by customer and date."""
    from ledgerlake.operators.maintenance import compact_cluster as compact

    lake = Lake.fresh(spark, "compact")
    lake.replace(_silver(spark, data_dir), "silver_transactions", ("batch_date",))
    compacted = compact(spark, lake.path("silver_transactions"), lake.path("silver_transactions_compacted"))
    return compacted.select("transaction_id", "customer_id", "transaction_date", "amount_usd", "status_clean", "batch_date")


def medallion_lite(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Raw copy, minimally cleaned rows and daily totals, each table overwritten."""
    from ledgerlake.plans.lite import run_lite

    lake = Lake.fresh(spark, "lite")
    run_lite(lake, _landed(spark, data_dir), now)
    return lake.read("daily").select("transaction_date", "total_txns", "total_volume", "suspicious_count")


# -- event feed -------------------------------------------------------------------------------

DEFAULT_STREAM_BATCH_DATE = dt.date(2024, 1, 15)


def _events(spark, data_dir):
    from ledgerlake.schemas import EVENT_COLUMNS

    return read_table(spark, data_dir, "txn_events").select(*EVENT_COLUMNS)


def _stream_silver_batch_form(spark, data_dir, batch_date=DEFAULT_STREAM_BATCH_DATE, now=RUN_CLOCK):
    """The silver stream table's rows, from the batch form of the stream's enrichment."""
    from ledgerlake.streaming.events import enrich_events

    return enrich_events(_events(spark, data_dir), batch_date, now)


def stream_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.streaming.events import stream_lateness_profile as profile

    return profile(read_table(spark, data_dir, "txn_events"))


def streaming_hourly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event KPIs over every row of the silver stream table."""
    from ledgerlake.streaming.events import hourly_kpi

    lake = Lake.fresh(spark, "stream-kpi")
    lake.replace(hourly_kpi(_stream_silver_batch_form(spark, data_dir)), "gold_streaming_kpi")
    return lake.read("gold_streaming_kpi")


def unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions and silver stream rows under one schema, as a named view."""
    from ledgerlake.streaming.events import unified_transactions as unify

    return unify(_silver(spark, data_dir), _stream_silver_batch_form(spark, data_dir))


def source_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.streaming.events import source_type_counts as counts

    return counts(unified_transactions(spark, data_dir))


# -- further jobs -----------------------------------------------------------------------------


def scd2_incremental_apply(spark: SparkSession, data_dir: str, d: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Publish the dimension built from the extracts before ``d``, then apply extract ``d`` to it.

    The stored version is never edited: applying the extract writes a new
    version and switches readers to it, as a daily CRM load would.
    """
    extracts = customers.prepare_extracts(_snapshots(spark, data_dir))
    lake = Lake.fresh(spark, "customers")
    lake.write_version(customers.scd2_history(extracts.filter(F.col("snapshot_date") < F.lit(d))), "silver_customers")
    incoming = extracts.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
    lake.write_version(customers.scd2_apply(flows.read_customers(lake), incoming, d), "silver_customers")
    return flows.read_customers(lake)


def quarantine_silver_transactions(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Deduplicated transactions held back from silver because their USD amount is negative."""
    lake = Lake.fresh(spark, "silver")
    flows.write_bronze(lake, _landed(spark, data_dir), now)
    flows.write_silver(lake, flows.read_bronze(lake), _fx(spark, data_dir), now)
    return lake.read("quarantine_silver_transactions")


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote currency: published days, weekdays without a rate, longest forward-filled run."""
    return fx.fx_rate_gaps(_fx(spark, data_dir))


def late_files_backfill(
    spark: SparkSession, data_dir: str, load_date: dt.date = RUN_CLOCK.date(), now=RUN_CLOCK
) -> DataFrame:
    """Run the batch flow, then load the late landing files into it; return the daily KPIs afterwards."""
    from ledgerlake.plans.backfill import backfill_landing_lines

    lake, _ = _run_medallion(spark, data_dir, now, "medallion-run")
    lines, products = read_table(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "bank_products")
    backfill_landing_lines(lake, lines, products, _fx(spark, data_dir), load_date, now)
    return lake.read("gold_daily_kpi")


def layer_reconciliation(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Run the batch flow and account for every landed row per load date."""
    lake, runlog = _run_medallion(spark, data_dir, now, "medallion-run")
    flows.write_reconciliation(lake, _landed(spark, data_dir), runlog)
    return lake.read("layer_reconciliation")


def incremental_load_cycle(spark: SparkSession, data_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Incremental customer loads from every CRM extract in turn, starting without any stored mark."""
    from ledgerlake.plans.ingest import incremental_cycle

    lake = Lake.fresh(spark, "ingest")
    return incremental_cycle(lake, _snapshots(spark, data_dir), CUSTOMER_SOURCE_TABLE, "updated_at", "bronze_customers", now)


def alert_incidents(spark: SparkSession, data_dir: str, quiet_days: int = 7) -> DataFrame:
    """Incidents of real-time alerts per customer, with the customer's current segment and risk rating."""
    from ledgerlake.streaming.events import alert_incidents as incidents

    alerts = _stream_silver_batch_form(spark, data_dir).filter("is_suspicious = 1")
    return incidents(alerts, customers.current_customers(_dimension(spark, data_dir)), quiet_days)


def customer_kyc_expiry_watch(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_LOAD_DATE, days_ahead: int = 90, activity_days: int = 90
) -> DataFrame:
    """Customers whose KYC expires within the coming days, with their recent activity."""
    return customers.kyc_expiry_watch(
        _snapshots(spark, data_dir), _silver(spark, data_dir), as_of, days_ahead, activity_days
    )


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returning and lapsed customers per month over transactions and streamed events."""
    from ledgerlake.functions.parsing import utc_date

    batch = _silver(spark, data_dir).select("customer_id", F.col("transaction_date").alias("activity_date"))
    stream = _stream_silver_batch_form(spark, data_dir).select("customer_id", utc_date("event_time").alias("activity_date"))
    return customers.monthly_movement(batch.unionByName(stream))


def risk_rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per change of risk rating from one CRM extract to the next."""
    snapshots = _snapshots(spark, data_dir)
    return customers.risk_rating_migration(customers.build_customer_dimension(snapshots), snapshots)


def fx_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revised FX rates and what the revision changes in the USD value of transactions."""
    rates = _fx(spark, data_dir)
    return fx.fx_revision_impact(rates, fx.fx_enrich_asof(_normalized(spark, data_dir), rates))


def split_transaction_watch(spark: SparkSession, data_dir: str, limit_usd: int = 100_000, window_hours: int = 24) -> DataFrame:
    """Transactions below the suspicious amount that exceed it together within a day."""
    from ledgerlake.operators.monitoring import split_transactions

    return split_transactions(_silver(spark, data_dir), limit_usd, window_hours)


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers linked by shared devices, with their suspicious events."""
    from ledgerlake.operators.monitoring import shared_device_groups as groups

    return groups(_stream_silver_batch_form(spark, data_dir), Lake.fresh(spark, "devices"))


def two_way_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, lay it out by customer and date at once, and report how many files a lookup reads."""
    from ledgerlake.operators.maintenance import cluster_two_ways, lookup_cost

    lake = Lake.fresh(spark, "two-way")
    lake.write_version(_silver(spark, data_dir), "silver_transactions", ("batch_date",))
    cluster_two_ways(lake, "silver_transactions", "customer_id", "transaction_date", tie="transaction_id")
    return lookup_cost(lake, "silver_transactions", ("customer_id", "transaction_date"))


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, from_date: dt.date = dt.date(2024, 7, 1), to_date: dt.date = dt.date(2024, 7, 7), now=RUN_CLOCK
) -> DataFrame:
    """Build all layers from the loads before ``from_date``, add those through ``to_date``, and return the restated daily KPIs."""
    from ledgerlake.plans.refresh import load_new_dates

    lake, landed = Lake.fresh(spark, "refresh"), _landed(spark, data_dir)
    products, rates = read_table(spark, data_dir, "bank_products"), _fx(spark, data_dir)
    flows.medallion_batch(spark, lake, landed.filter(F.col("load_date") < from_date), _snapshots(spark, data_dir), products, rates, now)
    return load_new_dates(lake, landed.filter(F.col("load_date").between(from_date, to_date)), products, rates, now)
