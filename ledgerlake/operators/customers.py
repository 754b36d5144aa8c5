"""Customer history as a type-2 slowly changing dimension, and the product master.

Each CRM extract is cleaned, masked, hashed over the six tracked attributes
and reduced to one row per customer. ``scd2_history`` builds the whole
dimension from all extracts in one pass: rows of a customer are ordered by
extract date and a new version starts wherever the hash differs from the
previous extract in which the customer appeared. That is exactly what applying
the extracts one after another gives (absent and unchanged customers are left
untouched), with one shuffle on customer_id instead of one join per extract.
``scd2_apply`` is the incremental form for adding one extract to a stored
dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, parse_date, parse_decimal, parse_flag, parse_int, round_half_up_pct
from ledgerlake.functions.privacy import TRACKED_COLUMNS, change_hash, dob_token, mask_email, mask_phone
from ledgerlake.operators.latest import keep_latest, newest_first

OPEN_END = dt.date(9999, 12, 31)

DIM_COLUMNS = (
    "customer_id", "scd_version", "full_name", "email_masked", "phone_masked", "dob_token", "country",
    "country_code", "city", "segment", "risk_rating", "kyc_status", "credit_score", "annual_income_usd",
    "is_active", "updated_at", "change_hash", "effective_start_date", "effective_end_date", "is_current",
)

# Attributes a version carries besides its key, hash and validity.
_VERSION_VALUES = (
    "full_name", "email_masked", "phone_masked", "dob_token", "country", "country_code", "city", "segment",
    "risk_rating", "kyc_status", "credit_score", "annual_income_usd", "is_active", "updated_at",
)


def clean_customers(snapshots: DataFrame) -> DataFrame:
    """Trimmed categorical attributes and typed score, income and activity flag."""
    return snapshots.withColumns({
        "segment": F.trim("segment"),
        "risk_rating": F.trim("risk_rating"),
        "kyc_status": F.trim("kyc_status"),
        "country": F.trim("country"),
        "credit_score": parse_int("credit_score"),
        "annual_income_usd": parse_decimal("annual_income_usd", MONEY),
        "is_active": parse_flag("is_active"),
    })


def with_change_hash(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("change_hash", change_hash(*TRACKED_COLUMNS))


def mask_pii(snapshots: DataFrame, secret: str | None = None) -> DataFrame:
    """Masked e-mail and phone and a birth-date token replacing the birth date."""
    return snapshots.withColumns({
        "email_masked": mask_email("email"),
        "phone_masked": mask_phone("phone"),
        "dob_token": dob_token("date_of_birth", "customer_id", secret),
    }).drop("email", "phone", "date_of_birth")


def prepare_extracts(snapshots: DataFrame) -> DataFrame:
    """Masked, cleaned and hashed extract rows, reduced to one row per (customer, extract date).

    The kept row has the latest updated_at (NULL lowest), then the greatest
    change hash, then the greatest remaining values, so the choice is stable.
    """
    rows = with_change_hash(clean_customers(mask_pii(snapshots)))
    order = ["updated_at", "change_hash", *[c for c in _VERSION_VALUES if c != "updated_at"]]
    reduced = keep_latest(rows, ["customer_id", "snapshot_date"], newest_first(*order))
    return reduced.select("customer_id", "snapshot_date", *_VERSION_VALUES, "change_hash")


def scd2_history(extracts: DataFrame) -> DataFrame:
    """The full dimension from prepared extracts (see ``prepare_extracts``)."""
    by_key = Window.partitionBy("customer_id").orderBy("snapshot_date")
    starts = extracts.withColumn("_prev_hash", F.lag("change_hash").over(by_key)).filter(
        F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("change_hash"))
    )
    versions = starts.withColumns({
        "scd_version": F.row_number().over(by_key).cast("int"),
        "_next_start": F.lead("snapshot_date").over(by_key),
    })
    return versions.select(
        "customer_id",
        "scd_version",
        *_VERSION_VALUES,
        "change_hash",
        F.col("snapshot_date").alias("effective_start_date"),
        F.coalesce(F.col("_next_start"), F.lit(OPEN_END)).alias("effective_end_date"),
        F.when(F.col("_next_start").isNull(), 1).otherwise(0).cast("int").alias("is_current"),
    ).select(*DIM_COLUMNS)


def build_customer_dimension(snapshots: DataFrame) -> DataFrame:
    return scd2_history(prepare_extracts(snapshots))


def current_customers(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current") == 1)


def _incoming_versions(incoming: DataFrame, batch_date, version) -> DataFrame:
    return incoming.select(
        "customer_id",
        version.cast("int").alias("scd_version"),
        *_VERSION_VALUES,
        "change_hash",
        F.lit(batch_date).cast("date").alias("effective_start_date"),
        F.lit(OPEN_END).alias("effective_end_date"),
        F.lit(1).alias("is_current"),
    ).select(*DIM_COLUMNS)


def change_detect(dim: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming customer as new, changed or unchanged against the current versions."""
    current = current_customers(dim).select(
        "customer_id", F.col("scd_version").alias("current_version"), F.col("change_hash").alias("_cur_hash")
    )
    joined = incoming.select("customer_id", "change_hash").join(current, "customer_id", "left")
    change_type = (
        F.when(F.col("current_version").isNull(), "new")
        .when(F.col("_cur_hash") != F.col("change_hash"), "changed")
        .otherwise("unchanged")
    )
    return joined.select(
        "customer_id",
        change_type.alias("change_type"),
        F.col("current_version").cast("int").alias("current_version"),
        F.when(F.col("current_version").isNull(), F.lit(1))
        .when(F.col("_cur_hash") != F.col("change_hash"), F.col("current_version") + 1)
        .cast("int")
        .alias("new_version"),
    )


def scd2_apply(dim: DataFrame, incoming: DataFrame, batch_date) -> DataFrame:
    """Apply one prepared extract (one row per customer) to a dimension; returns the new dimension.

    New customers get version 1; changed ones get their current version closed
    at ``batch_date`` and a new version numbered previous + 1; unchanged and
    absent customers are untouched and nothing is deleted. An extract older
    than a customer's current version start is not applied to that customer.
    The caller writes the result to a new location.
    """
    d = F.lit(batch_date).cast("date")
    current = current_customers(dim).select(
        "customer_id",
        F.col("scd_version").alias("_cur_version"),
        F.col("change_hash").alias("_cur_hash"),
        F.col("effective_start_date").alias("_cur_start"),
    )
    classified = incoming.join(current, "customer_id", "left")
    is_new = F.col("_cur_version").isNull()
    is_changed = ~is_new & (F.col("_cur_hash") != F.col("change_hash")) & (F.col("_cur_start") <= d)
    new_rows = _incoming_versions(classified.filter(is_new), batch_date, F.lit(1))
    changed = classified.filter(is_changed)
    changed_rows = _incoming_versions(changed, batch_date, F.col("_cur_version") + 1)
    closing = changed.select("customer_id", F.lit(True).alias("_close"))
    expired = dim.join(closing, "customer_id", "left").select(
        *[
            F.when(F.col("_close") & (F.col("is_current") == 1), d).otherwise(F.col(c)).alias(c)
            if c == "effective_end_date"
            else F.when(F.col("_close") & (F.col("is_current") == 1), F.lit(0)).otherwise(F.col(c)).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )
    return expired.unionByName(new_rows).unionByName(changed_rows)


def scd2_as_of(dim: DataFrame, as_of) -> DataFrame:
    """The version valid on ``as_of``: start <= as_of < end (empty [d, d) versions never match)."""
    t = F.lit(as_of).cast("date")
    return dim.filter((F.col("effective_start_date") <= t) & (t < F.col("effective_end_date")))


def scd2_stats(dim: DataFrame, extract_dates: DataFrame) -> DataFrame:
    """Per extract date: keys given version 1 or a later version, total and current rows after it.

    ``extract_dates`` has one column ``snapshot_date``. The per-date counts are
    aggregated first; the running totals then run over one row per extract
    date, which is a handful of rows however large the dimension is.
    """
    per_date = dim.groupBy(F.col("effective_start_date").alias("snapshot_date")).agg(
        F.count_if(F.col("scd_version") == 1).alias("new_keys"),
        F.count_if(F.col("scd_version") > 1).alias("changed_keys"),
    )
    dates = extract_dates.select("snapshot_date").distinct()
    joined = dates.join(per_date, "snapshot_date", "left").fillna(0, ["new_keys", "changed_keys"])
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "snapshot_date",
        F.col("new_keys").cast("long").alias("new_keys"),
        F.col("changed_keys").cast("long").alias("changed_keys"),
        F.sum(F.col("new_keys") + F.col("changed_keys")).over(running).cast("long").alias("total_rows"),
        F.sum("new_keys").over(running).cast("long").alias("current_rows"),
    )


def customer_as_of_join(txn: DataFrame, dim: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Attach the customer version valid on each row's date (left join; at most one match).

    An equi-join on customer_id with the validity range as a join condition;
    a customer has one row per version, so each probe checks a few rows. The
    side sizes decide broadcast or sort-merge at run time, and adaptive
    execution splits a hot customer's partition.
    """
    versions = dim.select(
        F.col("customer_id").alias("_dim_customer"),
        "scd_version", "segment", "risk_rating", "kyc_status",
        F.col("effective_start_date").alias("_start"),
        F.col("effective_end_date").alias("_end"),
    )
    cond = (
        (txn["customer_id"] == versions["_dim_customer"])
        & (versions["_start"] <= txn[date_col])
        & (txn[date_col] < versions["_end"])
    )
    return txn.join(versions, cond, "left").drop("_dim_customer", "_start", "_end")


def kyc_expired_activity(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Customers with completed transactions on days when their KYC status was 'Expired'.

    Transactions are summed per customer and day first, so the join to the
    customer versions sees a row per day however many transactions one has.
    """
    days = transactions.filter(F.col("status_clean") == "COMPLETED").groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount_usd").alias("volume")
    )
    hits = customer_as_of_join(days, dim).filter(F.col("kyc_status") == "Expired")
    return hits.groupBy("customer_id").agg(
        F.sum("txns").alias("expired_txns"),
        F.sum("volume").cast(days.schema["volume"].dataType).alias("expired_volume_usd"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
    )


def kyc_expiry_watch(
    snapshots: DataFrame, transactions: DataFrame, as_of: dt.date, days_ahead: int, activity_days: int
) -> DataFrame:
    """Customers whose KYC expiry date lies within ``days_ahead`` days from ``as_of``, with their recent activity.

    What counts is the customer's latest record as of that day. Transactions are
    summed per customer before the join, and customers without any stay listed.
    """
    records = snapshots.filter(F.col("snapshot_date") <= F.lit(as_of)).select(
        "customer_id", "snapshot_date", "updated_at",
        parse_date("kyc_expiry_date").alias("kyc_expiry_date"), F.trim("kyc_status").alias("kyc_status"),
    )
    latest = keep_latest(
        records, ["customer_id"], newest_first("snapshot_date", "updated_at", "kyc_expiry_date", "kyc_status")
    )
    expiring = latest.filter(F.col("kyc_expiry_date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days_ahead))))
    recent = F.col("transaction_date") > F.lit(as_of - dt.timedelta(activity_days))
    activity = transactions.filter(F.col("transaction_date") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.count_if(recent).alias("_txns"),
        F.sum(F.when(recent, F.col("amount_usd"))).alias("_volume"),
        F.max("transaction_date").alias("last_txn_date"),
    )
    return expiring.join(activity, "customer_id", "left").select(
        "customer_id",
        "kyc_expiry_date",
        F.datediff("kyc_expiry_date", F.lit(as_of)).alias("days_to_expiry"),
        "kyc_status",
        F.coalesce("_txns", F.lit(0)).cast("long").alias("recent_txns"),
        F.coalesce("_volume", F.lit(0)).cast("decimal(28,2)").alias("recent_volume_usd"),
        "last_txn_date",
    )


def risk_rating_migration(dim: DataFrame, extract_dates: DataFrame) -> DataFrame:
    """How many customers moved between each two risk ratings from one extract to the next.

    Versions start on extract dates only, so the rating on the next date is the
    version's own while it is valid and the following version's when it ends.
    The extract dates, one per CRM load, are read first.
    """
    dates = sorted(row[0] for row in extract_dates.select("snapshot_date").distinct().collect())
    steps = [F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in zip(dates, dates[1:])]
    none = F.array().cast("array<struct<from_date:date,to_date:date>>")
    following = F.lead("risk_rating").over(Window.partitionBy("customer_id").orderBy("scd_version"))
    versions = dim.select(
        "customer_id", "scd_version", "risk_rating", "effective_start_date", "effective_end_date"
    ).withColumn("_next_rating", following)
    valid = F.filter(
        F.array(*steps) if steps else none,
        lambda s: (F.col("effective_start_date") <= s["from_date"]) & (s["from_date"] < F.col("effective_end_date")),
    )
    moves = versions.withColumn("_step", F.explode(valid)).select(
        "_step.*",
        F.col("risk_rating").alias("from_rating"),
        F.when(F.col("effective_end_date") > F.col("_step.to_date"), F.col("risk_rating"))
        .otherwise(F.col("_next_rating")).alias("to_rating"),
    )
    counts = moves.groupBy("from_date", "to_date", "from_rating", "to_rating").agg(F.count(F.lit(1)).alias("customers"))
    all_from = F.sum("customers").over(Window.partitionBy("from_date", "from_rating"))
    return counts.withColumn("share_pct", round_half_up_pct("customers", all_from))


def monthly_movement(activity: DataFrame) -> DataFrame:
    """Active, new, retained, returning and lapsed customers of each month with activity.

    ``activity`` has a row per customer_id and activity_date, repeats and NULLs
    allowed. It is first reduced to one row per customer and month, so a very
    busy customer weighs no more than any other.
    """
    months = activity.select("customer_id", F.trunc("activity_date", "month").alias("month")).dropna().distinct()
    before = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    counts = months.withColumn("_before", before).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_before").isNull()).alias("new_customers"),
        F.count_if(F.col("_before") == F.add_months("month", -1)).alias("retained_customers"),
        F.count_if(F.col("_before") < F.add_months("month", -1)).alias("returning_customers"),
    )
    earlier = counts.select(F.add_months("month", 1).alias("month"), F.col("active_customers").alias("_earlier"))
    return counts.join(earlier, "month", "left").select(
        *counts.columns, (F.coalesce("_earlier", F.lit(0)) - F.col("retained_customers")).alias("lapsed_customers")
    )


PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "sub_category", "min_transaction_amount", "max_transaction_amount",
    "fee_percentage", "risk_level", "is_active", "launched_date", "ingestion_ts",
)


def product_dimension(products: DataFrame) -> DataFrame:
    """One typed row per product: the latest ingested row wins."""
    typed = products.select(
        "product_id", "product_name", "category", "sub_category",
        parse_decimal("min_transaction_amount", MONEY).alias("min_transaction_amount"),
        parse_decimal("max_transaction_amount", MONEY).alias("max_transaction_amount"),
        parse_decimal("fee_percentage", "decimal(9,4)").alias("fee_percentage"),
        "risk_level",
        parse_int("is_active").alias("is_active"),
        parse_date("launched_date").alias("launched_date"),
        "ingestion_ts",
    )
    order = ["ingestion_ts", *[c for c in PRODUCT_COLUMNS if c not in ("product_id", "ingestion_ts")]]
    return keep_latest(typed, ["product_id"], newest_first(*order)).select(*PRODUCT_COLUMNS)
