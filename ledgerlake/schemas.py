"""Column lists and schemas of the landed entities."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of a core-banking transaction file, in file order.
TXN_FILE_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "product_category", "transaction_date",
    "transaction_time", "transaction_ts", "amount", "currency", "amount_usd", "fee_charged",
    "net_amount_usd", "channel", "status", "country", "risk_flag", "is_international",
    "reference_number", "batch_date", "source_system", "ingestion_ts",
)

# The file fields kept as text in bronze (the file's batch_date is replaced by the load date).
TXN_TEXT_COLUMNS = tuple(c for c in TXN_FILE_COLUMNS if c != "batch_date")

MONEY_COLUMNS = ("amount", "amount_usd", "fee_charged", "net_amount_usd")

# Landing audit columns carried with every landed transaction record.
TXN_LANDING_COLUMNS = ("source_file", "load_date", "landed_ts")

TXN_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TXN_FILE_COLUMNS])

# CRM customer extract columns, in extract order.
CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "email", "phone", "date_of_birth", "country", "country_code", "city",
    "segment", "risk_rating", "kyc_status", "kyc_verified_date", "kyc_expiry_date", "onboarding_date",
    "credit_score", "annual_income_usd", "is_active", "created_at", "updated_at", "source_system",
    "snapshot_date",
)

# The transaction event feed: a fixed schema, never inferred.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("amount_usd", T.DoubleType(), True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("risk_flag", T.IntegerType(), True),
    T.StructField("is_international", T.IntegerType(), True),
    T.StructField("device_id", T.StringType(), True),
    T.StructField("ip_country", T.StringType(), True),
    T.StructField("event_ts", T.StringType(), True),
    T.StructField("batch_num", T.LongType(), True),
])
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)
