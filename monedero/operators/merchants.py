"""Merchant dimension with its placeholder member."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The member that transactions without a merchant (person-to-person transfers) refer to.
PLACEHOLDER_MERCHANT = {
    "merchant_id": "COM0000",
    "merchant_name": "Sin comercio (P2P)",
    "tax_id": None,
    "trade": "N/A",
    "trade_category": "N/A",
    "size": "Micro",
    "district": None,
    "department": None,
    "mdr": Decimal("0"),
    "is_active": True,
    "affiliated_on": dt.date(2022, 1, 1),
}

MERCHANT_COLUMNS = list(PLACEHOLDER_MERCHANT)


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Every merchant row unchanged plus the placeholder member."""
    schema = merchants.select(*MERCHANT_COLUMNS).schema
    placeholder = merchants.sparkSession.createDataFrame([tuple(PLACEHOLDER_MERCHANT.values())], schema)
    return merchants.select(*MERCHANT_COLUMNS).unionByName(placeholder)
