"""Loan terms, the loan snapshot fact, its quarantine and its checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import BUSINESS_END, BUSINESS_START, in_span, lit_date
from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.catalogues import channel_id_for_code

POSITION_COLUMNS = [
    "loan_id", "period_no", "snapshot_on", "balance", "overdue", "accrued_interest", "dpd",
    "instalments_paid", "written_off", "reported_at",
]

TERM_COLUMNS = [
    "loan_id", "customer_id", "product_id", "channel_id", "disbursed_on", "principal", "tea",
    "term_days", "instalments_total", "instalment", "maturity_on", "refinanced", "is_first_loan",
]

SNAPSHOT_COLUMNS = [
    "loan_id", "period_no", "snapshot_on", "customer_id", "product_id", "channel_id",
    "disbursed_on", "principal", "tea", "term_days", "maturity_on", "instalments_total",
    "instalments_paid", "instalments_late", "balance", "overdue", "accrued_interest", "dpd",
    "written_off", "refinanced", "status_key", "is_first_loan",
]

WRITTEN_OFF, PAID_OFF = 5, 6
WRITE_OFF_DPD = 121  # days past due from which a loan counts as written off


def latest_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id, from its latest recorded_at."""
    w = Window.partitionBy("loan_id").orderBy(
        F.col("recorded_at").desc(), "customer_id", "product_id", "disbursed_on", "principal", "tea",
        "term_days", "channel_code", "refinanced",
    )
    return loans.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def instalment_count(term_days) -> F.Column:
    return F.greatest(F.lit(1), F.floor(term_days / 30)).cast("smallint")


def level_instalment(principal, tea, n) -> F.Column:
    """principal x r / (1 - (1 + r)^-n) with r = tea / 12, rounded half up to cents."""
    p = principal.cast("double")
    r = tea.cast("double") / 12
    raw = F.when(r == 0, p / n).otherwise(p * r / (1 - F.pow(1 + r, -n.cast("double"))))
    return F.round(raw, 2).cast("decimal(10,2)")


def flag_first_loans(terms: DataFrame) -> DataFrame:
    """Mark each customer's loan with the earliest disbursed_on, then smallest loan_id."""
    firsts = terms.groupBy("customer_id").agg(
        F.min(F.struct("disbursed_on", "loan_id")).getField("loan_id").alias("_first_loan_id")
    ).withColumnRenamed("customer_id", "_first_customer_id")
    return (
        terms.join(
            firsts,
            (F.col("customer_id") == F.col("_first_customer_id")) & (F.col("loan_id") == F.col("_first_loan_id")),
            "left",
        )
        .withColumn("is_first_loan", F.col("_first_loan_id").isNotNull())
        .drop("_first_customer_id", "_first_loan_id")
    )


def build_loan_terms(loans: DataFrame, channels: DataFrame) -> DataFrame:
    """Loan dimension: instalment count, level instalment, maturity and first-loan flag."""
    base = latest_loans(loans)
    n = instalment_count(F.col("term_days"))
    terms = base.select(
        "loan_id",
        "customer_id",
        "product_id",
        channel_id_for_code(F.col("channel_code"), channels).alias("channel_id"),
        "disbursed_on",
        "principal",
        "tea",
        "term_days",
        n.alias("instalments_total"),
        level_instalment(F.col("principal"), F.col("tea"), n).alias("instalment"),
        F.date_add("disbursed_on", F.col("term_days").cast("int")).alias("maturity_on"),
        "refinanced",
    )
    return flag_first_loans(terms).select(*TERM_COLUMNS)


def latest_reports(positions: DataFrame) -> DataFrame:
    """Rank the reports of each (loan_id, period_no); ``report`` 1 is the latest."""
    w = Window.partitionBy("loan_id", "period_no").orderBy(
        F.col("reported_at").desc(),
        *[F.col(c).asc_nulls_last() for c in POSITION_COLUMNS if c not in ("loan_id", "period_no", "reported_at")],
    )
    return positions.select(*POSITION_COLUMNS).withColumn("report", F.row_number().over(w))


def loan_status(period_no, instalments_total, dpd, written_off) -> F.Column:
    """Status key: paid off, written off, current, then arrears bands by days past due."""
    return (
        F.when((period_no >= instalments_total) & (dpd == 0), PAID_OFF)
        .when(written_off | (dpd >= WRITE_OFF_DPD), WRITTEN_OFF)
        .when(dpd == 0, 1)
        .when(dpd <= 30, 2)
        .when(dpd <= 60, 3)
        .otherwise(4)
        .cast("int")
    )


def overdue_instalments(dpd) -> F.Column:
    """dpd / 30 rounded half to even (75 days gives 2)."""
    return F.bround(dpd.cast("decimal(10,0)") / 30, 0).cast("smallint")


@dataclass(frozen=True)
class SnapshotLoad:
    fact: DataFrame
    rejects: DataFrame


def snapshot_rows(chosen: DataFrame, terms: DataFrame) -> DataFrame:
    """Join chosen servicing reports to loan terms and derive status and arrears counts."""
    return (
        chosen.join(terms.drop("instalment"), "loan_id")
        .withColumn("overdue", F.coalesce("overdue", F.lit(0).cast("decimal(14,2)")))
        .withColumn("instalments_late", overdue_instalments(F.col("dpd")))
        .withColumn(
            "status_key",
            loan_status(F.col("period_no"), F.col("instalments_total"), F.col("dpd"), F.col("written_off")),
        )
        .select(*SNAPSHOT_COLUMNS)
    )


def classify_reports(positions: DataFrame, loans: DataFrame, start=BUSINESS_START, end=BUSINESS_END) -> DataFrame:
    """Every servicing report with its fate: null ``reason`` for the row the fact takes,
    else 'superseded', 'outside_calendar' or 'unknown_loan'."""
    known = latest_loans(loans).select(F.col("loan_id").alias("_known_loan"))
    ranked = latest_reports(positions)
    return (
        ranked.join(known, F.col("loan_id") == F.col("_known_loan"), "left")
        .withColumn(
            "reason",
            F.when(F.col("report") > 1, "superseded")
            .when(~in_span(F.col("snapshot_on"), start, end), "outside_calendar")
            .when(F.col("_known_loan").isNull(), "unknown_loan"),
        )
        .drop("_known_loan", "report")
    )


def build_loan_snapshots(
    positions: DataFrame, loans: DataFrame, channels: DataFrame, start=BUSINESS_START, end=BUSINESS_END,
    materialize: bool = False,
) -> SnapshotLoad:
    """Loan snapshot fact and the quarantine of set-aside servicing reports.

    One row per (loan_id, period_no) from its latest report, kept when the loan is
    known and the snapshot lies in the business span. Older reports of a key are
    quarantined as 'superseded'; fact plus quarantine hold every input row once.
    With ``materialize`` the classified reports are checkpointed and read once.
    """
    terms = build_loan_terms(loans, channels)
    classified = classify_reports(positions, loans, start, end)
    if materialize:
        classified = reliable_checkpoint(classified)
    fact = snapshot_rows(classified.where(F.col("reason").isNull()).drop("reason"), terms)
    rejects = classified.where(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "reason")
    return SnapshotLoad(fact=fact, rejects=rejects)


def latest_snapshot_per_loan(snapshots: DataFrame) -> DataFrame:
    """Each loan's snapshot row with the highest period_no."""
    return snapshots.groupBy("loan_id").agg(F.max_by(F.struct(*snapshots.columns), "period_no").alias("_s")).select("_s.*")


def expected_periods(terms: DataFrame, end=BUSINESS_END) -> DataFrame:
    """The servicing schedule of each loan: periods k = 0 .. n + 2 dated disbursement + 30k.

    Periods after ``end`` are not due yet. Each period carries the instalments due by
    then (min(k, n)) and the scheduled cumulative interest round(P x tea / 12 x k, 4),
    the effective rate divided by 12 as the book computes it.
    """
    k = F.col("k")
    return (
        terms.select(
            "loan_id", "disbursed_on", "principal", "tea", "instalments_total",
            F.explode(F.sequence(F.lit(0), F.col("instalments_total").cast("int") + 2)).alias("k"),
        )
        .select(
            "loan_id",
            k.cast("smallint").alias("period_no"),
            F.date_add("disbursed_on", k * 30).alias("expected_on"),
            F.least(k, F.col("instalments_total").cast("int")).cast("smallint").alias("instalments_due"),
            # Multiply first and divide once, so no rounded intermediate is scaled by k.
            F.round(F.col("principal") * F.col("tea") * k / 12, 4).cast("decimal(12,4)").alias("scheduled_interest"),
        )
        .where(F.col("expected_on") <= lit_date(end))
    )


def missing_loan_positions(terms: DataFrame, snapshots: DataFrame, end=BUSINESS_END) -> DataFrame:
    """Expected servicing periods without a report.

    Periods of the schedule up to ``end``, none after the first reported period that
    is written off, paid off or at zero balance.
    """
    final = (
        snapshots.where(F.col("status_key").isin(WRITTEN_OFF, PAID_OFF) | (F.col("balance") == 0))
        .groupBy("loan_id")
        .agg(F.min("period_no").alias("_final_period"))
    )
    return (
        expected_periods(terms, end)
        .join(final, "loan_id", "left")
        .where(F.col("_final_period").isNull() | (F.col("period_no") <= F.col("_final_period")))
        .join(snapshots.select("loan_id", "period_no"), ["loan_id", "period_no"], "left_anti")
        .select("loan_id", "period_no", "expected_on")
    )


def check_loan_snapshot_invariants(snapshots: DataFrame) -> DataFrame:
    """Balances that rise between reported periods and periods after a final status."""
    w = Window.partitionBy("loan_id").orderBy("period_no")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = snapshots.select(
        "loan_id",
        "period_no",
        (F.col("balance") > F.lag("balance").over(w)).alias("_rise"),
        F.max(F.col("status_key").isin(WRITTEN_OFF, PAID_OFF).cast("int")).over(earlier).alias("_after"),
    )
    rises = flagged.where("_rise").select("loan_id", "period_no", F.lit("balance_rise").alias("problem"))
    after = flagged.where("_after = 1").select("loan_id", "period_no", F.lit("after_final").alias("problem"))
    return rises.unionByName(after)
