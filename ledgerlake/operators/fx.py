"""FX rates: parsing, latest rate, forward-filled rate calendar and conversions.

Rates are quote-currency units per USD. The rate history is a small reference
table (currencies x trading days); it is broadcast to the transactions only
after its row count is checked, and joins are equi-joins on currency and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, RATE, is_decimal_text, parse_date, parse_decimal
from ledgerlake.operators.joins import bounded_broadcast

# Last calendar day of the rate calendar unless the caller gives another.
DEFAULT_CALENDAR_END = dt.date(2024, 12, 31)


def parse_rates(fx: DataFrame) -> DataFrame:
    """One row per (quote_currency, rate_date): the revision with the latest ingestion_ts.

    Rows whose date is not 'yyyy-MM-dd' or whose rate is not a number are
    ignored; the quote currency is kept as written.
    """
    parsed = fx.select(
        "quote_currency",
        parse_date("rate_date").alias("rate_date"),
        is_decimal_text("exchange_rate").alias("_is_num"),
        parse_decimal("exchange_rate", RATE).alias("fx_rate"),
        "ingestion_ts",
    ).filter(F.col("rate_date").isNotNull() & F.col("_is_num"))
    latest = parsed.groupBy("quote_currency", "rate_date").agg(
        F.max(F.struct("ingestion_ts", "fx_rate")).alias("_r")
    )
    return latest.select("quote_currency", "rate_date", F.col("_r.fx_rate").alias("fx_rate"))


def fx_latest_rate(fx: DataFrame) -> DataFrame:
    """One current rate per quote currency: the latest rate date's latest revision."""
    daily = parse_rates(fx)
    latest = daily.groupBy("quote_currency").agg(F.max(F.struct("rate_date", "fx_rate")).alias("_r"))
    return latest.select(
        F.col("quote_currency").alias("fx_currency"),
        F.col("_r.rate_date").alias("rate_date"),
        F.col("_r.fx_rate").alias("fx_rate"),
    )


def _convert(amount, rate):
    """amount / rate rounded half up to cents; NULL for a NULL amount or a zero rate."""
    return F.round(F.try_divide(F.col(amount), F.col(rate)), 2).cast(MONEY)


def fx_enrich(txn: DataFrame, fx_latest: DataFrame) -> DataFrame:
    """Attach the current rate by exact currency match; unmatched currencies use 1.0."""
    rates = bounded_broadcast(fx_latest.select("fx_currency", F.col("fx_rate").alias("_rate")))
    joined = txn.join(rates, txn["currency"] == rates["fx_currency"], "left")
    return (
        joined.withColumn("fx_rate", F.coalesce(F.col("_rate"), F.lit(1).cast(RATE)))
        .withColumn("amount_usd_fx_adjusted", _convert("amount", "fx_rate"))
        .drop("_rate")
    )


def rate_intervals(daily: DataFrame) -> DataFrame:
    """Each published rate with the first later rate date of its currency (NULL for the last)."""
    w = Window.partitionBy("quote_currency").orderBy("rate_date")
    return daily.withColumn("next_rate_date", F.lead("rate_date").over(w))


def fx_rate_calendar(fx: DataFrame, through: dt.date | None = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per quote currency and calendar day, carrying the last earlier rate.

    Days run from the currency's first rate date through ``through`` (or through
    its own last rate date when ``through`` is None). Each published rate is
    expanded over the days until the next publication, so weekends and gaps
    take the last earlier rate and ``is_filled`` marks them.
    """
    daily = parse_rates(fx)
    if through is not None:
        daily = daily.filter(F.col("rate_date") <= F.lit(through))
    spans = rate_intervals(daily)
    last_day = F.lit(through) if through is not None else F.col("rate_date")
    span_end = F.coalesce(F.date_sub(F.col("next_rate_date"), 1), last_day)
    days = spans.select(
        "quote_currency",
        "rate_date",
        "fx_rate",
        F.explode(F.sequence(F.col("rate_date"), span_end)).alias("calendar_date"),
    )
    return days.select(
        "quote_currency",
        "calendar_date",
        "rate_date",
        "fx_rate",
        F.when(F.col("rate_date") != F.col("calendar_date"), 1).otherwise(0).cast("int").alias("is_filled"),
    )


def asof_rates(txn: DataFrame, fx: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``fx_rate_date`` and ``fx_rate``: the latest rate on or before each row's date.

    Dates inside a currency's published range are matched by an equi-join on
    (currency, day) against the forward-filled calendar; dates after its last
    publication take its latest rate. No match gives a NULL date and rate 1.0.
    """
    calendar = bounded_broadcast(
        fx_rate_calendar(fx, through=None).select(
            F.col("quote_currency").alias("_cal_ccy"),
            F.col("calendar_date").alias("_cal_day"),
            F.col("rate_date").alias("_cal_rate_date"),
            F.col("fx_rate").alias("_cal_rate"),
        )
    )
    latest = bounded_broadcast(
        fx_latest_rate(fx).select(
            F.col("fx_currency").alias("_last_ccy"),
            F.col("rate_date").alias("_last_date"),
            F.col("fx_rate").alias("_last_rate"),
        )
    )
    joined = txn.join(
        calendar,
        (txn["currency"] == calendar["_cal_ccy"]) & (txn[date_col] == calendar["_cal_day"]),
        "left",
    ).join(latest, F.col("currency") == F.col("_last_ccy"), "left")
    after_last = F.col(date_col) > F.col("_last_date")
    rate_date = F.coalesce(F.col("_cal_rate_date"), F.when(after_last, F.col("_last_date")))
    rate = F.coalesce(F.col("_cal_rate"), F.when(after_last, F.col("_last_rate")), F.lit(1).cast(RATE))
    return joined.withColumns({"fx_rate_date": rate_date, "fx_rate": rate}).drop(
        "_cal_ccy", "_cal_day", "_cal_rate_date", "_cal_rate", "_last_ccy", "_last_date", "_last_rate"
    )


def fx_enrich_asof(txn: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert each transaction at the latest rate published on or before its business date."""
    rated = asof_rates(txn, fx)
    return rated.withColumn("amount_usd_asof", _convert("amount", "fx_rate"))


def fx_profile(fx: DataFrame) -> DataFrame:
    """Per quote currency: trading days, rows (revisions included), min/max/mean rate to 4 places."""
    parsed = fx.select(
        "quote_currency",
        parse_date("rate_date").alias("rate_date"),
        is_decimal_text("exchange_rate").alias("_is_num"),
        parse_decimal("exchange_rate", RATE).alias("rate"),
    ).filter(F.col("rate_date").isNotNull() & F.col("_is_num"))
    return parsed.groupBy("quote_currency").agg(
        F.count_distinct("rate_date").alias("trading_days"),
        F.count(F.lit(1)).alias("rows"),
        F.round(F.min("rate"), 4).cast("decimal(18,4)").alias("min_rate"),
        F.round(F.max("rate"), 4).cast("decimal(18,4)").alias("max_rate"),
        F.round(F.sum("rate") / F.count("rate"), 4).cast("decimal(18,4)").alias("mean_rate"),
    )


def fx_exposure_by_currency(converted: DataFrame) -> DataFrame:
    """Daily volume per currency: local, at the dated rate, and as reported in USD."""
    return (
        converted.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "currency")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("local_volume"),
            F.sum("amount_usd_asof").alias("usd_volume_asof"),
            F.sum("amount_usd").alias("usd_volume_reported"),
        )
    )


def fx_rate_gaps(fx: DataFrame, through: dt.date | None = DEFAULT_CALENDAR_END) -> DataFrame:
    """Per quote currency: published days, weekdays without a rate, and the longest filled run.

    Built on the forward-filled calendar. Consecutive filled days form an
    island whose key is the day minus its rank among the filled days of the
    currency (gaps and islands); a normal weekend is a run of 2, a missing
    Friday or Monday makes 3. The window runs per currency over its calendar days.
    """
    cal = fx_rate_calendar(fx, through)
    filled = cal.filter(F.col("is_filled") == 1)
    rank = F.row_number().over(Window.partitionBy("quote_currency").orderBy("calendar_date"))
    islands = filled.withColumn("_island", F.date_sub(F.col("calendar_date"), rank.cast("int"))).groupBy(
        "quote_currency", "_island"
    ).agg(F.count(F.lit(1)).alias("_run"))
    longest = islands.groupBy("quote_currency").agg(F.max("_run").cast("int").alias("longest_filled_run"))
    summary = cal.groupBy("quote_currency").agg(
        F.count_if(F.col("is_filled") == 0).alias("published_days"),
        F.count_if((F.col("is_filled") == 1) & (F.weekday("calendar_date") < 5)).alias("missing_weekdays"),
        F.max("rate_date").alias("last_rate_date"),
    )
    return summary.join(longest, "quote_currency", "left").select(
        "quote_currency", "published_days", "missing_weekdays",
        F.coalesce(F.col("longest_filled_run"), F.lit(0)).alias("longest_filled_run"), "last_rate_date",
    )


def fx_revisions(fx: DataFrame) -> DataFrame:
    """Published rates whose last revision differs from the first: one row per currency and rate date."""
    parsed = fx.select(
        "quote_currency",
        parse_date("rate_date").alias("rate_date"),
        parse_decimal("exchange_rate", RATE).alias("rate"),
        "ingestion_ts",
    ).dropna(subset=["rate_date", "rate"])
    rates = parsed.groupBy("quote_currency", "rate_date").agg(
        F.min_by("rate", F.struct("ingestion_ts", -F.col("rate"))).alias("first_rate"),
        F.max_by("rate", F.struct("ingestion_ts", "rate")).alias("final_rate"),
    )
    return rates.filter(F.col("first_rate") != F.col("final_rate"))


def fx_revision_impact(fx: DataFrame, converted: DataFrame) -> DataFrame:
    """What each revised rate changes in the USD value of the transactions that it converts.

    ``converted`` holds ``fx_enrich_asof`` rows. Only those at a revised rate pass
    the join; revisions are a small part of the small rate table.
    """
    revised = fx_revisions(fx)
    keys = bounded_broadcast(revised.withColumnsRenamed({"quote_currency": "_ccy", "rate_date": "_day"}))
    hit = converted.select("currency", "fx_rate_date", "amount").join(
        keys, (F.col("currency") == F.col("_ccy")) & (F.col("fx_rate_date") == F.col("_day"))
    )
    sums = hit.groupBy(F.col("_ccy").alias("quote_currency"), F.col("_day").alias("rate_date")).agg(
        F.count(F.lit(1)).alias("_txns"),
        F.sum(_convert("amount", "first_rate")).alias("_first"),
        F.sum(_convert("amount", "final_rate")).alias("_final"),
    )
    total = "decimal(28,2)"
    return revised.join(sums, ["quote_currency", "rate_date"], "left").select(
        "quote_currency", "rate_date", "first_rate", "final_rate",
        F.coalesce("_txns", F.lit(0)).cast("long").alias("affected_txns"),
        F.coalesce("_first", F.lit(0)).cast(total).alias("usd_at_first_rate"),
        F.coalesce("_final", F.lit(0)).cast(total).alias("usd_at_final_rate"),
    ).withColumn("usd_change", (F.col("usd_at_final_rate") - F.col("usd_at_first_rate")).cast(total))
