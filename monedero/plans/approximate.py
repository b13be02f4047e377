"""Dashboard-scale approximations: distinct counts, quantiles and RFM tiles.

These trade a bounded, stated error for plans that never order or deduplicate the
full set of customers: HyperLogLog++ sketches and quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.columns import SUCCESS, rfm_tier
from monedero.functions.ordering import reliable_checkpoint, with_approximate_tiles
from monedero.operators.merchants import PLACEHOLDER_MERCHANT
from monedero.operators.transactions import spread_key
from monedero.plans.behaviour import rfm_base
from monedero.plans.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketch; a 2% bound is four of them.
DISTINCT_RSD = 0.005
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(wh: Warehouse) -> DataFrame:
    """Estimated distinct customers and exact successful transactions per month."""
    ok = wh.transactions.where(F.col("status") == SUCCESS)
    return ok.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("active_customers"),
        F.count(F.lit(1)).alias("successful_txns"),
    )


def with_trade(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach each transaction's merchant trade (``rows`` hold ``txn_id`` and ``merchant_id``).

    Transfers point at the placeholder member, the largest single key; they take its
    trade directly and get a spread join key, so no task receives all of them.
    """
    placeholder = PLACEHOLDER_MERCHANT["merchant_id"]
    trades = wh.merchants.where(F.col("merchant_id") != placeholder).select(
        F.col("merchant_id").alias("_merchant_id"), "trade"
    )
    is_placeholder = F.col("merchant_id") == placeholder
    key = spread_key(F.when(~is_placeholder, F.col("merchant_id")), F.col("txn_id"))
    joined = rows.withColumn("_key", key).join(trades, F.col("_key") == F.col("_merchant_id"), "left")
    return (
        joined.where(is_placeholder | F.col("_merchant_id").isNotNull())
        .withColumn("trade", F.when(is_placeholder, F.lit(PLACEHOLDER_MERCHANT["trade"])).otherwise(F.col("trade")))
        .drop("_key", "_merchant_id")
    )


def approx_ticket_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket per merchant trade."""
    ok = wh.transactions.where(F.col("status") == SUCCESS).select("txn_id", "merchant_id", "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_trade(ok, wh)
        .groupBy("trade")
        .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q"))
        .select(
            "trade", "txn_count",
            F.col("_q")[0].cast("decimal(14,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(14,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(14,2)").alias("p99"),
        )
    )


def approx_rfm_tiles(wh: Warehouse, as_of=None, tiles: int = 3, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM tiles (best third first) with boundaries from quantile summaries.

    No customer is ordered among all others: a row can only be in another tile than the exact
    one when its rank lies within one ``accuracy``-th of all customers from a boundary.
    """
    # The per-customer table is read several times: write it once.
    base = reliable_checkpoint(rfm_base(wh, as_of))
    best_first = {"r_tile": F.col("recency_days"), "f_tile": -F.col("frequency"), "m_tile": -F.col("monetary")}
    tiled = with_approximate_tiles(base, best_first, "customer_id", tiles, accuracy)
    return tiled.withColumn("tier", rfm_tier(F.col("r_tile"), F.col("f_tile"), F.col("m_tile"))).select(
        "customer_id", "recency_days", "frequency", "monetary", "r_tile", "f_tile", "m_tile", "tier"
    )
