"""Repayment fact and its quarantine, built from the payment ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import BUSINESS_END, BUSINESS_START, in_span
from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.loans import latest_loans

LEDGER_COLUMNS = ["payment_id", "loan_id", "paid_on", "amount", "principal_part", "recorded_at"]
REPAYMENT_COLUMNS = [
    "payment_id", "loan_id", "customer_id", "product_id", "paid_on", "period_no", "amount", "principal_part", "interest_part",
]
PERIOD_DAYS = 30


@dataclass(frozen=True)
class RepaymentLoad:
    fact: DataFrame
    rejects: DataFrame


def period_of(days_since_disbursement) -> F.Column:
    """Servicing period that a payment belongs to: day 30 is in period 1, day 31 in period 2."""
    return F.greatest(F.lit(0), F.ceil(days_since_disbursement / PERIOD_DAYS)).cast("int")


def build_repayments(
    payments: DataFrame, loans: DataFrame, start=BUSINESS_START, end=BUSINESS_END, materialize: bool = False
) -> RepaymentLoad:
    """Repayment fact and the quarantine of ledger rows that it does not take.

    One row per payment_id from its earliest recording, kept when paid in the business span on a
    known loan, split into principal and interest and dated to the loan's servicing period.
    Reversals are rows of their own with negative amounts. All other rows are set aside with a
    reason, so fact and quarantine hold every input row once. With ``materialize`` the ledger is
    classified once for both.
    """
    w = Window.partitionBy("payment_id").orderBy("recorded_at", "loan_id", "paid_on", "amount", "principal_part")
    terms = latest_loans(loans).select(
        F.col("loan_id").alias("_loan_id"), "customer_id", "product_id", "disbursed_on"
    )
    ranked = payments.select(*LEDGER_COLUMNS).withColumn("_recording", F.row_number().over(w))
    classified = ranked.join(terms, F.col("loan_id") == F.col("_loan_id"), "left").withColumn(
        "reason",
        F.when(F.col("_recording") > 1, "duplicate")
        .when(~in_span(F.col("paid_on"), start, end), "outside_calendar")
        .when(F.col("_loan_id").isNull(), "unknown_loan"),
    )
    if materialize:
        classified = reliable_checkpoint(classified)
    kept = classified.where(F.col("reason").isNull())
    fact = kept.withColumn("period_no", period_of(F.datediff("paid_on", "disbursed_on"))).withColumn(
        "interest_part", (F.col("amount") - F.col("principal_part")).cast("decimal(15,2)")
    )
    return RepaymentLoad(
        fact=fact.select(*REPAYMENT_COLUMNS),
        rejects=classified.where(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason"),
    )
