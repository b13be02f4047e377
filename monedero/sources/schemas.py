"""Declared schemas of the raw source tables.

Sources are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types downstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


HOLIDAYS = _schema(
    ("holiday_date", DateType(), False),
    ("holiday_name", StringType(), True),
)

PRODUCTS = _schema(
    ("product_id", StringType(), False),
    ("product_name", StringType(), False),
    ("product_type", StringType(), False),
    ("category", StringType(), True),
    ("currency", StringType(), False),
    ("term_days", ShortType(), True),
    ("ref_tea", DecimalType(6, 4), True),
    ("min_amount", DecimalType(12, 2), False),
    ("max_amount", DecimalType(12, 2), False),
    ("is_active", BooleanType(), False),
    ("launched_on", DateType(), True),
)

CHANNELS = _schema(
    ("channel_id", StringType(), False),
    ("channel_name", StringType(), False),
    ("channel_type", StringType(), False),
    ("platform", StringType(), True),
    ("op_cost", DecimalType(8, 4), False),
)

LOAN_STATUSES = _schema(
    ("status_key", IntegerType(), False),
    ("status_code", StringType(), False),
    ("status_name", StringType(), False),
    ("reg_category", StringType(), True),
    ("dpd_min", ShortType(), False),
    ("dpd_max", ShortType(), True),
    ("needs_provision", BooleanType(), False),
    ("provision_rate", DecimalType(5, 4), False),
    ("is_final", BooleanType(), False),
)

CUSTOMER_SIGNUPS = _schema(
    ("customer_id", StringType(), False),
    ("first_name", StringType(), False),
    ("last_name", StringType(), False),
    ("doc_type", StringType(), False),
    ("doc_number", StringType(), False),
    ("birth_date", DateType(), True),
    ("gender", StringType(), True),
    ("district", StringType(), True),
    ("department", StringType(), True),
    ("education", StringType(), True),
    ("segment", StringType(), False),
    ("score", ShortType(), True),
    ("acquisition_channel", StringType(), True),
    ("registered_on", DateType(), False),
    ("updated_at", TimestampNTZType(), False),
)

PROFILE_CHANGES = _schema(
    ("change_id", LongType(), False),
    ("customer_id", StringType(), False),
    ("effective_on", DateType(), False),
    ("segment", StringType(), True),
    ("score", ShortType(), True),
    ("recorded_at", TimestampNTZType(), False),
)

MERCHANTS = _schema(
    ("merchant_id", StringType(), False),
    ("merchant_name", StringType(), False),
    ("tax_id", StringType(), True),
    ("trade", StringType(), False),
    ("trade_category", StringType(), True),
    ("size", StringType(), False),
    ("district", StringType(), True),
    ("department", StringType(), True),
    ("mdr", DecimalType(5, 4), True),
    ("is_active", BooleanType(), False),
    ("affiliated_on", DateType(), True),
)

WALLET_TXNS = _schema(
    ("txn_id", StringType(), False),
    ("customer_id", StringType(), False),
    ("product_id", StringType(), False),
    ("merchant_id", StringType(), True),
    ("channel_code", IntegerType(), True),
    ("txn_ts", TimestampNTZType(), False),
    ("amount", DecimalType(14, 2), False),
    ("status", StringType(), False),
    ("failure_reason", StringType(), True),
    ("response_ms", ShortType(), True),
    ("ingested_at", TimestampNTZType(), False),
)

LOANS = _schema(
    ("loan_id", StringType(), False),
    ("customer_id", StringType(), False),
    ("product_id", StringType(), False),
    ("channel_code", IntegerType(), False),
    ("disbursed_on", DateType(), False),
    ("principal", DecimalType(14, 2), False),
    ("tea", DecimalType(6, 4), False),
    ("term_days", ShortType(), False),
    ("refinanced", BooleanType(), False),
    ("recorded_at", TimestampNTZType(), False),
)

LOAN_POSITIONS = _schema(
    ("loan_id", StringType(), False),
    ("period_no", ShortType(), False),
    ("snapshot_on", DateType(), False),
    ("balance", DecimalType(14, 2), False),
    ("overdue", DecimalType(14, 2), True),
    ("accrued_interest", DecimalType(12, 4), False),
    ("dpd", ShortType(), False),
    ("instalments_paid", ShortType(), False),
    ("written_off", BooleanType(), False),
    ("reported_at", TimestampNTZType(), False),
)

LOAN_PAYMENTS = _schema(
    ("payment_id", StringType(), False),
    ("loan_id", StringType(), False),
    ("paid_on", DateType(), False),
    ("amount", DecimalType(14, 2), False),
    ("principal_part", DecimalType(14, 2), False),
    ("recorded_at", TimestampNTZType(), False),
)

SOURCE_SCHEMAS = {
    "holidays": HOLIDAYS,
    "products": PRODUCTS,
    "channels": CHANNELS,
    "loan_statuses": LOAN_STATUSES,
    "customer_signups": CUSTOMER_SIGNUPS,
    "profile_changes": PROFILE_CHANGES,
    "merchants": MERCHANTS,
    "wallet_txns": WALLET_TXNS,
    "loans": LOANS,
    "loan_positions": LOAN_POSITIONS,
}

# Catalogues whose size does not grow with the business; safe to broadcast.
FIXED_CATALOGUES = ("holidays", "products", "channels", "loan_statuses")
