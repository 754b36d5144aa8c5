"""Gold layer: the transaction fact and the aggregates built from it.

Aggregates use Spark's two-phase hash aggregation (partial sums per task,
final merge after the shuffle on the grouping keys). Money is summed as
decimals so totals are exact and independent of row order; means are exact
sums divided by counts; percentages use exact integer rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, round_half_up_pct
from ledgerlake.operators.bronze import audit_columns
from ledgerlake.operators.customers import current_customers
from ledgerlake.operators.joins import bounded_broadcast

UNKNOWN = "Unknown"

FACT_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "amount_usd", "amount_usd_fx_adjusted", "fee_charged",
    "net_amount_usd", "transaction_date", "transaction_ts", "txn_year", "txn_month", "txn_hour", "currency",
    "channel", "status_clean", "is_completed", "is_failed", "is_international", "amount_band", "risk_flag",
    "anomaly_score", "is_suspicious", "customer_segment", "customer_risk_rating", "customer_country",
    "product_category", "batch_date", "gold_processed_ts",
)

# customer_360 volume levels (USD): HIGH above the first, MEDIUM above the second.
C360_HIGH_ABOVE = 100000
C360_MEDIUM_ABOVE = 50000

# risk_dashboard levels on the rounded flagged percentage.
RISK_CRITICAL_ABOVE = 10
RISK_HIGH_ABOVE = 5


def reportable(silver: DataFrame) -> DataFrame:
    """Silver rows with a recognised status."""
    return silver.filter(F.col("status_clean") != "UNKNOWN")


def fact_transactions(silver: DataFrame, dim: DataFrame, products: DataFrame, now=None) -> DataFrame:
    """Reportable transactions with current customer and product attributes.

    Both sides are unique on their keys (one current version per customer,
    one row per product), so the left joins never multiply or drop rows. The
    product master is broadcast after a size check; the customer side is left
    to the planner (broadcast when small, else sort-merge with skew splitting).
    """
    customers = current_customers(dim).select(
        F.col("customer_id").alias("_c_id"),
        F.col("segment").alias("_c_segment"),
        F.col("risk_rating").alias("_c_risk"),
        F.col("country").alias("_c_country"),
    )
    prods = bounded_broadcast(products.select(F.col("product_id").alias("_p_id"), F.col("category").alias("_p_cat")))
    txn = reportable(silver)
    joined = txn.join(customers, txn["customer_id"] == customers["_c_id"], "left").join(
        prods, F.col("product_id") == F.col("_p_id"), "left"
    )
    return joined.withColumns({
        "customer_segment": F.coalesce("_c_segment", F.lit(UNKNOWN)),
        "customer_risk_rating": F.coalesce("_c_risk", F.lit(UNKNOWN)),
        "customer_country": F.coalesce("_c_country", "country"),
        "product_category": F.coalesce("_p_cat", "product_category"),
        **audit_columns("gold", now),
    }).select(*FACT_COLUMNS)


def _mean(col: str):
    return F.sum(col).cast("double") / F.count(col)


def _kpi_measures():
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_completed").cast("long").alias("completed_count"),
        F.sum("is_failed").cast("long").alias("failed_count"),
        F.sum("amount_usd").alias("total_volume_usd"),
        _mean("amount_usd").alias("avg_txn_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


DAILY_KPI_KEYS = ("transaction_date", "txn_year", "txn_month", "customer_segment", "product_category")


def daily_kpi(fact: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily volume, outcomes, exact unique customers and success rate per segment and category."""
    keys = [*DAILY_KPI_KEYS, *extra_keys]
    return (
        fact.groupBy(*keys)
        .agg(*_kpi_measures())
        .withColumn("success_rate", round_half_up_pct("completed_count", "total_transactions"))
    )


def daily_kpi_by_country(fact: DataFrame) -> DataFrame:
    return daily_kpi(fact, ("customer_country",))


def daily_kpi_approx_unique(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily counts with approximate unique customers from mergeable HLL sketches.

    Small groups are counted exactly (the sketch keeps a list of hashed
    coupons until it fills); large ones have a relative standard error of
    about 1.04 / sqrt(2^lg_config_k), 0.8% at the default.
    """
    return fact.groupBy("transaction_date", "customer_segment", "product_category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias(
            "unique_customers_approx"
        ),
    )


def customer_360(fact: DataFrame) -> DataFrame:
    """Per-customer totals, last activity, suspicious count and a volume risk level."""
    agg = fact.groupBy("customer_id", "customer_segment", "customer_risk_rating", "customer_country").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("amount_usd").alias("total_volume"),
        _mean("amount_usd").alias("avg_txn"),
        F.max("transaction_date").alias("last_txn_date"),
        F.sum("is_suspicious").cast("long").alias("suspicious_count"),
    )
    level = (
        F.when(F.col("total_volume") > C360_HIGH_ABOVE, "HIGH")
        .when(F.col("total_volume") > C360_MEDIUM_ABOVE, "MEDIUM")
        .otherwise("LOW")
    )
    return agg.withColumn("risk_level", level)


def risk_dashboard(fact: DataFrame) -> DataFrame:
    """Daily flagged share, volume and mean anomaly score per country and category."""
    tenths = F.round(F.col("anomaly_score") * 10).cast("long")
    agg = (
        fact.withColumn("_score_tenths", tenths)
        .groupBy("transaction_date", "customer_country", "product_category")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.sum("is_suspicious").cast("long").alias("flagged_txns"),
            F.sum("amount_usd").alias("total_volume"),
            (F.sum("_score_tenths").cast("double") / (F.count("_score_tenths") * F.lit(10.0))).alias("avg_risk_score"),
        )
    )
    rate = round_half_up_pct("flagged_txns", "total_txns")
    level = (
        F.when(F.col("risk_rate") > RISK_CRITICAL_ABOVE, "CRITICAL")
        .when(F.col("risk_rate") > RISK_HIGH_ABOVE, "HIGH")
        .otherwise("LOW")
    )
    return agg.withColumn("risk_rate", rate).withColumn("risk_level", level)


def customer_value(
    fact: DataFrame,
    as_of: dt.date = dt.date(2025, 1, 1),
    gold_above: float = 100000,
    silver_above: float = 50000,
    churn_high_days: int = 180,
    churn_medium_days: int = 90,
) -> DataFrame:
    """Lifetime completed USD volume, value tier and churn risk by days since the last transaction."""
    agg = fact.groupBy("customer_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("is_completed") == 1, F.col("amount_usd"))), F.lit(0).cast("decimal(28,2)")
        ).alias("lifetime_value"),
        F.max("transaction_date").alias("last_txn_date"),
    )
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_txn_date"))
    return agg.select(
        "customer_id",
        "lifetime_value",
        F.when(F.col("lifetime_value") > gold_above, "gold")
        .when(F.col("lifetime_value") > silver_above, "silver")
        .otherwise("bronze")
        .alias("value_tier"),
        "last_txn_date",
        days.cast("int").alias("days_since_last"),
        F.when(days.isNull(), F.lit(None).cast("string"))
        .when(days > churn_high_days, "HIGH")
        .when(days > churn_medium_days, "MEDIUM")
        .otherwise("LOW")
        .alias("churn_risk"),
    )


# Source screening rule: any local amount above this is flagged.
RISK_FLAG_AMOUNT_ABOVE = 500000
# ... or above this share of the product's maximum for a High-risk customer.
RISK_FLAG_LIMIT_SHARE = 0.85


def derive_risk_flag(silver: DataFrame, products: DataFrame, dim: DataFrame) -> DataFrame:
    """Recompute the source's risk flag from amount, product limit and customer rating."""
    prods = bounded_broadcast(products.select(F.col("product_id").alias("_p_id"), "max_transaction_amount"))
    customers = current_customers(dim).select(F.col("customer_id").alias("_c_id"), "risk_rating")
    joined = silver.select("transaction_id", "customer_id", "product_id", "amount").join(
        prods, F.col("product_id") == F.col("_p_id"), "left"
    ).join(customers, F.col("customer_id") == F.col("_c_id"), "left")
    limit_hit = (F.col("amount") > F.lit(RISK_FLAG_LIMIT_SHARE).cast("decimal(3,2)") * F.col("max_transaction_amount")) & (
        F.col("risk_rating") == "High"
    )
    flag = F.when((F.col("amount") > RISK_FLAG_AMOUNT_ABOVE) | limit_hit, 1).otherwise(0).cast("int")
    return joined.select("transaction_id", flag.alias("derived_risk_flag"))


def derive_fees(silver_asof: DataFrame, products: DataFrame) -> DataFrame:
    """Fee, USD amount, fee in USD and net USD from product fee rates and dated FX rates.

    ``silver_asof`` carries ``fx_rate`` from the as-of conversion. Each amount
    is computed from unrounded inputs and rounded half up to cents; net is the
    difference of the two rounded USD amounts.
    """
    prods = bounded_broadcast(products.select(F.col("product_id").alias("_p_id"), "fee_percentage"))
    joined = silver_asof.join(prods, F.col("product_id") == F.col("_p_id"), "left")
    fee_local_exact = F.col("amount") * F.col("fee_percentage") / F.lit(100)
    usd = F.round(F.try_divide(F.col("amount"), F.col("fx_rate")), 2).cast(MONEY)
    fee_usd = F.round(F.try_divide(fee_local_exact, F.col("fx_rate")), 2).cast(MONEY)
    return joined.select(
        "transaction_id",
        F.round(fee_local_exact, 2).cast(MONEY).alias("fee_local"),
        usd.alias("usd_amount"),
        fee_usd.alias("fee_usd"),
        (usd - fee_usd).cast(MONEY).alias("net_usd"),
        F.when(F.col("currency") == "USD", 0).otherwise(1).cast("int").alias("is_international_derived"),
    )
