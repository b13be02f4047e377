"""Loan-servicing arithmetic: days past due from arrears moves, and balance roll-forward.

Both follow the servicing rules of the lending book: days past due move by a delta
each 30-day period and never drop below zero; a loan is written off once it exceeds
120 days and paid off once all instalments are due with nothing overdue; nothing is
reported after either. Balances fall by the instalment scaled by the borrower's
repayment probability, and arrears accrue on the opening balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WRITE_OFF_DPD = 120


def roll_dpd(moves: DataFrame) -> DataFrame:
    """Fold arrears moves into days past due and cut each history at its final state.

    ``moves`` has loan_id, period_no, instalments_total and dpd_move. With S the
    running sum of the moves, dpd = S - min(0, running min of S), which equals the
    step-by-step max(0, previous + move) without a sequential loop. A period is
    final when dpd exceeds 120 (written off) or when period_no >= instalments_total
    with dpd 0 (paid off); later periods are dropped.
    """
    w = Window.partitionBy("loan_id").orderBy("period_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("dpd_move").over(running)
    folded = moves.withColumn("_s", total).withColumn(
        "dpd", (F.col("_s") - F.least(F.lit(0), F.min("_s").over(running))).cast("int")
    )
    final_state = (
        F.when(F.col("dpd") > WRITE_OFF_DPD, "written_off")
        .when((F.col("period_no") >= F.col("instalments_total")) & (F.col("dpd") == 0), "paid_off")
    )
    flagged = folded.withColumn("final_state", final_state)
    finals_before = F.count(F.col("final_state")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        flagged.withColumn("_finals_before", finals_before)
        .where(F.col("_finals_before") == 0)
        .drop("_s", "_finals_before")
    )


def repayment_probability(score) -> F.Column:
    """Chance of a missed payment from the credit score: max(0.02, 0.40 - score / 1400)."""
    return F.greatest(F.lit(0.02), F.lit(0.40) - score.cast("double") / 1400)


def roll_balances(periods: DataFrame) -> DataFrame:
    """Principal balance and overdue amount of each loan period, from its number alone.

    ``periods`` has loan_id, period_no, principal, instalment, probability and dpd. Every
    period from 0 on lowers the balance by instalment x (1 - p / 2), rounded to cents, but not
    below zero. Overdue is round(opening balance x dpd / 90 x 0.1, 2). A period that was never
    reported lowers the balance all the same, so gaps in the feed do not matter.
    """
    step = F.round(F.col("instalment").cast("double") * (1 - F.col("probability") / 2), 2).cast("decimal(14,2)")

    def after(steps) -> F.Column:
        return F.greatest(F.lit(0), F.col("principal") - steps * step).cast("decimal(14,2)")

    opening = after(F.col("period_no").cast("int"))
    overdue = F.round(opening * F.col("dpd") / 90 * F.lit(0.1).cast("decimal(2,1)"), 2).cast("decimal(14,2)")
    return periods.select(
        "loan_id",
        F.col("period_no").cast("smallint").alias("period_no"),
        "probability",
        F.col("dpd").cast("int").alias("dpd"),
        opening.alias("opening_balance"),
        after(F.col("period_no").cast("int") + 1).alias("balance"),
        overdue.alias("overdue"),
    )
