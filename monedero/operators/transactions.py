"""Transaction fact and its quarantine, built from the raw wallet events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import BUSINESS_END, BUSINESS_START, SUCCESS, in_span
from monedero.functions.joins import join_splitting_hot_keys
from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.catalogues import channel_cost_for_id, channel_id_for_code
from monedero.operators.merchants import PLACEHOLDER_MERCHANT

RAW_COLUMNS = [
    "txn_id", "customer_id", "product_id", "merchant_id", "channel_code", "txn_ts",
    "amount", "status", "failure_reason", "response_ms", "ingested_at",
]

FACT_COLUMNS = [
    "txn_id", "customer_id", "product_id", "merchant_id", "channel_id", "txn_ts", "txn_date",
    "amount", "status", "fee", "op_cost", "margin", "failure_reason", "response_ms",
    "is_first_txn", "ingested_at",
]


@dataclass(frozen=True)
class TransactionRules:
    start: object = BUSINESS_START
    end: object = BUSINESS_END


def first_arrivals(wallet_txns: DataFrame) -> DataFrame:
    """Rank the arrivals of each txn_id: ``arrival`` 1 is the earliest ingested_at.

    The remaining columns break ties so that reruns pick the same row.
    """
    w = Window.partitionBy("txn_id").orderBy(
        "ingested_at", *[F.col(c).asc_nulls_last() for c in RAW_COLUMNS if c not in ("txn_id", "ingested_at")]
    )
    return wallet_txns.select(*RAW_COLUMNS).withColumn("arrival", F.row_number().over(w))


def merged_ids(known: DataFrame) -> DataFrame:
    """``known`` rows that a join sorts and merges.

    Loads look ids up in every batch. Broadcast, all customers, merchants or earlier events would
    pass through the driver each time.
    """
    return known.hint("merge")


def rejection_reason(known_customers: DataFrame, products: DataFrame, rules: TransactionRules = TransactionRules()):
    """Return a function that tags chosen events with the first failing check (or null)."""

    def tag(events: DataFrame) -> DataFrame:
        joined = events
        for known, key, flag in ((known_customers, "customer_id", "_known_customer"), (products, "product_id", "_known_product")):
            ids = known.select(key).distinct().withColumn(flag, F.lit(True))
            joined = join_splitting_hot_keys(joined, ids, [key], "left").select(*joined.columns, flag)
        reason = (
            F.when(~in_span(F.to_date("txn_ts"), rules.start, rules.end), "outside_calendar")
            .when(F.col("_known_customer").isNull(), "unknown_customer")
            .when(F.col("_known_product").isNull(), "unknown_product")
        )
        return joined.withColumn("reason", reason).drop("_known_customer", "_known_product")

    return tag


def spread_key(key: F.Column, unique: F.Column) -> F.Column:
    """Join key that keeps ``key`` but gives each null its own value.

    Rows without a key then spread evenly over a shuffle join instead of all hashing
    to one task, and they still match nothing (the prefix is not a valid id).
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), unique))


def price_transactions(events: DataFrame, merchants: DataFrame, channels: DataFrame) -> DataFrame:
    """Resolve channel and merchant placeholder, then price each event.

    fee = amount x merchant mdr rounded half away from zero to 4 decimals on successful
    events (a null or missing mdr counts as 0), else 0; margin = fee - channel cost.
    Events without a merchant (the largest single group: every transfer) get a
    spread join key, so they never pile into one task of the merchant join.
    """
    rates = merchants.select(F.col("merchant_id").alias("_merchant_id"), F.col("mdr").alias("_mdr"))
    keyed = events.withColumn("_merchant_key", spread_key(F.col("merchant_id"), F.col("txn_id")))
    priced = keyed.join(rates, F.col("_merchant_key") == F.col("_merchant_id"), "left").drop(
        "_merchant_id", "_merchant_key"
    ).withColumn("merchant_id", F.coalesce("merchant_id", F.lit(PLACEHOLDER_MERCHANT["merchant_id"])))
    success = F.col("status") == SUCCESS
    fee = F.when(
        success, F.round(F.col("amount") * F.coalesce(F.col("_mdr"), F.lit(0).cast("decimal(5,4)")), 4)
    ).otherwise(F.lit(0)).cast("decimal(10,4)")
    channel_id = channel_id_for_code(F.col("channel_code"), channels)
    return (
        priced.withColumn("channel_id", channel_id)
        .withColumn("fee", fee)
        .withColumn("op_cost", channel_cost_for_id(F.col("channel_id"), channels))
        .withColumn("margin", (F.col("fee") - F.col("op_cost")).cast("decimal(11,4)"))
        .withColumn("txn_date", F.to_date("txn_ts"))
        .withColumn("failure_reason", F.when(~success, F.col("failure_reason")))
        .drop("_mdr")
    )


def flag_first_transactions(fact: DataFrame) -> DataFrame:
    """Mark each customer's earliest transaction by txn_ts, then txn_id.

    The earliest event is found with a partial aggregate per customer (so a customer
    holding a large share of events never lands in one task) and joined back on
    (customer_id, txn_id), a key that does not skew.
    """
    firsts = fact.groupBy("customer_id").agg(
        F.min(F.struct("txn_ts", "txn_id")).getField("txn_id").alias("_first_txn_id")
    ).withColumnRenamed("customer_id", "_first_customer_id")
    return (
        fact.join(
            firsts,
            (F.col("customer_id") == F.col("_first_customer_id")) & (F.col("txn_id") == F.col("_first_txn_id")),
            "left",
        )
        .withColumn("is_first_txn", F.col("_first_txn_id").isNotNull())
        .drop("_first_customer_id", "_first_txn_id")
    )


@dataclass(frozen=True)
class TransactionLoad:
    """The accepted fact and the quarantined rows of one pass over the wallet events."""

    fact: DataFrame
    rejects: DataFrame


def classify_events(wallet_txns: DataFrame, signups: DataFrame, products: DataFrame,
                    rules: TransactionRules = TransactionRules()) -> DataFrame:
    """Every input row with its fate: a null ``reason`` for the row the fact takes,
    else why it was set aside ('duplicate' for every later arrival of a txn_id)."""
    ranked = first_arrivals(wallet_txns)
    tagged = rejection_reason(signups, products, rules)(ranked)
    return tagged.withColumn(
        "reason", F.when(F.col("arrival") > 1, F.lit("duplicate")).otherwise(F.col("reason"))
    ).drop("arrival")


def build_transactions(
    wallet_txns: DataFrame,
    signups: DataFrame,
    products: DataFrame,
    merchants: DataFrame,
    channels: DataFrame,
    rules: TransactionRules = TransactionRules(),
    materialize: bool = False,
) -> TransactionLoad:
    """Deduplicate, validate, price and flag wallet events.

    One row per txn_id from its earliest arrival, kept when dated inside the business
    span with a known customer and product. Every other input row is quarantined with
    its reason ('duplicate' for the later arrivals), so fact plus quarantine hold each
    input row exactly once. With ``materialize`` the classified rows are checkpointed,
    so writing both the fact and the quarantine reads the events once.
    """
    classified = classify_events(wallet_txns, signups, products, rules)
    if materialize:
        classified = reliable_checkpoint(classified)
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    fact = flag_first_transactions(price_transactions(accepted, merchants, channels)).select(*FACT_COLUMNS)
    rejects = classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    return TransactionLoad(fact=fact, rejects=rejects)
