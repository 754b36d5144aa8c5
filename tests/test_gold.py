"""Gold aggregates reconcile with the fact they are built from."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.plans import jobs


def test_fact_keeps_every_reportable_transaction(spark, sf001):
    silver = jobs._silver(spark, sf001)
    fact = jobs.gold_fact_transactions(spark, sf001)
    assert fact.count() == silver.filter(F.col("status_clean") != "UNKNOWN").count()
    assert fact.select("transaction_id").distinct().count() == fact.count()


def test_aggregates_add_up_to_the_fact(spark, sf001):
    fact = jobs._written_fact(spark, sf001)
    total = fact.agg(F.count("*").alias("n"), F.sum("amount_usd").alias("v"), F.sum("is_suspicious").alias("s")).first()
    kpi = marts.daily_kpi(fact).agg(F.sum("total_transactions").alias("n"), F.sum("total_volume_usd").alias("v")).first()
    c360 = marts.customer_360(fact).agg(F.sum("total_txns").alias("n"), F.sum("suspicious_count").alias("s")).first()
    risk = marts.risk_dashboard(fact).agg(F.sum("total_txns").alias("n"), F.sum("flagged_txns").alias("s")).first()
    assert kpi.n == c360.n == risk.n == total.n
    assert kpi.v == total.v and c360.s == risk.s == total.s


def test_country_grain_sums_to_daily_kpi(spark, sf001):
    fact = jobs._written_fact(spark, sf001)
    keys = list(marts.DAILY_KPI_KEYS)
    by_country = marts.daily_kpi_by_country(fact).groupBy(*keys).agg(
        F.sum("total_transactions").alias("t"), F.sum("completed_count").alias("c"), F.sum("total_volume_usd").alias("v"))
    daily = marts.daily_kpi(fact).select(*keys, F.col("total_transactions").alias("t"), F.col("completed_count").alias("c"),
                                         F.col("total_volume_usd").alias("v"))
    assert by_country.exceptAll(daily).count() == 0 and daily.exceptAll(by_country).count() == 0


def test_approximate_unique_customers_within_bounds(spark, sf001):
    fact = jobs._written_fact(spark, sf001)
    approx = marts.daily_kpi_approx_unique(fact)
    exact = fact.groupBy("transaction_date", "customer_segment", "product_category").agg(
        F.count_distinct("customer_id").alias("exact"))
    keys = ["transaction_date", "customer_segment", "product_category"]
    cond = [approx[k].eqNullSafe(exact[k]) for k in keys]
    joined = approx.join(exact, cond, "full")
    assert joined.filter(F.col("exact").isNull() | F.col("unique_customers_approx").isNull()).count() == 0
    rows = joined.select("exact", "unique_customers_approx").collect()
    assert all(r.exact == r.unique_customers_approx for r in rows if r.exact <= 10)
    errors = [abs(r.unique_customers_approx - r.exact) / r.exact for r in rows if r.exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
