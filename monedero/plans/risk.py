"""Credit-risk analyses over the loan snapshot fact.

Two families live here. The as-written analyses reproduce the warehouse's
legacy report definitions, including their known quirks (summing snapshot
measures over periods, ranking snapshots, reading the snapshot month as the
vintage). The corrected analyses answer the question each title asks, usually
on each loan's latest snapshot.

Wherever a per-loan measure meets the customer dimension, the snapshots are first
reduced to one row per loan, so joins and distinct counts run on loans, not on
loans x periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import (
    SUCCESS,
    arrears_stage,
    as_date,
    dpd_trend,
    full_name,
    month_boundaries,
    ratio,
    spanish_number,
    trend_position,
    truncated_div,
    truncated_mean,
)
from monedero.operators.loans import PAID_OFF, WRITTEN_OFF
from monedero.plans.warehouse import WAREHOUSE_SQL, Warehouse

LOAN_PRODUCT_TYPE = "Préstamo"


def _segment_label(delinquent, low: int, high: int, corrected: bool):
    low_volume = (delinquent <= high) if corrected else delinquent.between(low, high)
    return F.when(low_volume, "Baja cantidad morosa").otherwise("Alta cantidad Morosa")


def _segment_delinquency(per_loan: DataFrame, wh: Warehouse, low: int, high: int, corrected: bool) -> DataFrame:
    segments = wh.current_customers.select("customer_id", "segment")
    grouped = (
        per_loan.join(segments, "customer_id")
        .groupBy("segment")
        .agg(
            F.sum("overdue").alias("_overdue"),
            F.sum("balance").alias("_balance"),
            F.sum(F.col("delinquent").cast("long")).alias("delinquent_loans"),
            F.count(F.lit(1)).alias("total_loans"),
        )
    )
    return grouped.select(
        "segment",
        ratio(F.col("_overdue"), F.col("_balance")).alias("delinquency_rate"),
        "delinquent_loans",
        "total_loans",
        (ratio(F.col("delinquent_loans"), F.col("total_loans")) * 100).alias("pct_delinquent"),
        _segment_label(F.col("delinquent_loans"), low, high, corrected).alias("label"),
    )


def delinquency_by_segment(wh: Warehouse, low: int = 20, high: int = 50) -> DataFrame:
    """Delinquency per segment summed over every snapshot, with the legacy volume label."""
    per_loan = wh.loan_snapshots.groupBy("loan_id", "customer_id").agg(
        F.sum("overdue").alias("overdue"),
        F.sum("balance").alias("balance"),
        F.max(F.col("dpd") > 0).alias("delinquent"),
    )
    return _segment_delinquency(per_loan, wh, low, high, corrected=False)


def delinquency_by_segment_latest(wh: Warehouse, low: int = 20, high: int = 50) -> DataFrame:
    """Delinquency per segment on each loan's latest snapshot; 50 or fewer is low volume."""
    per_loan = wh.latest_snapshots.select(
        "loan_id", "customer_id", "overdue", "balance", (F.col("dpd") > 0).alias("delinquent")
    )
    return _segment_delinquency(per_loan, wh, low, high, corrected=True)


def portfolio_by_dpd(wh: Warehouse) -> DataFrame:
    """Balance per exact days-past-due value over all snapshots, its share and stage."""
    grouped = wh.loan_snapshots.groupBy("dpd").agg(F.sum("balance").alias("_balance"))
    grand = F.sum("_balance").over(Window.partitionBy())
    return grouped.select(
        "dpd",
        spanish_number(F.col("_balance"), 0).alias("total_balance"),
        ratio(F.col("_balance"), grand).alias("balance_share"),
        arrears_stage(F.col("dpd")).alias("stage"),
    )


def portfolio_by_dpd_bucket(wh: Warehouse) -> DataFrame:
    """Latest balance per loan grouped by arrears stage, with loan counts and shares."""
    grouped = (
        wh.latest_snapshots.withColumn("stage", arrears_stage(F.col("dpd")))
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("balance").cast("decimal(24,2)").alias("total_balance"))
    )
    grand = F.sum("total_balance").over(Window.partitionBy())
    return grouped.select("stage", "loans", "total_balance", ratio(F.col("total_balance"), grand).alias("balance_share"))


def vintage_curve(wh: Warehouse) -> DataFrame:
    """Arrears rate by snapshot month label and months on book (the legacy labelling)."""
    s = wh.loan_snapshots
    return (
        s.groupBy(
            F.date_format("snapshot_on", "yyyy-MM").alias("vintage_month"),
            month_boundaries(F.col("disbursed_on"), F.col("snapshot_on")).alias("months_on_book"),
        )
        .agg(F.sum("overdue").alias("_overdue"), F.sum("balance").alias("_balance"))
        .select("vintage_month", "months_on_book", ratio(F.col("_overdue"), F.col("_balance")).alias("arrears_rate"))
    )


def vintage_curve_by_disbursement(wh: Warehouse) -> DataFrame:
    """Arrears rate per disbursement-month cohort and months on book."""
    s = wh.loan_snapshots
    return (
        s.groupBy(
            F.date_format("disbursed_on", "yyyy-MM").alias("vintage_month"),
            month_boundaries(F.col("disbursed_on"), F.col("snapshot_on")).alias("months_on_book"),
        )
        .agg(
            F.count_distinct("loan_id").alias("loans"),
            F.sum("overdue").alias("_overdue"),
            F.sum("balance").alias("_balance"),
        )
        .select(
            "vintage_month", "months_on_book", "loans", ratio(F.col("_overdue"), F.col("_balance")).alias("arrears_rate")
        )
    )


def _with_products(snapshots: DataFrame, wh: Warehouse, *columns: str) -> DataFrame:
    products = wh.products.select("product_id", *columns)
    return snapshots.join(F.broadcast(products), "product_id")


def dpd_moving_average(wh: Warehouse, product_type: str = LOAN_PRODUCT_TYPE, rows: int = 3) -> DataFrame:
    """Monthly truncated mean days past due of one product type and its moving mean."""
    monthly = (
        _with_products(wh.loan_snapshots, wh, "product_type")
        .where(F.col("product_type") == product_type)
        .groupBy("product_type", F.year("snapshot_on").alias("year"), F.month("snapshot_on").alias("month"))
        .agg(truncated_mean(F.col("dpd")).alias("mean_dpd"))
    )
    frame = Window.partitionBy("product_type").orderBy("year", "month").rowsBetween(-(rows - 1), 0)
    moving = truncated_div(F.sum("mean_dpd").over(frame), F.count("mean_dpd").over(frame)).cast("int")
    return monthly.select("product_type", "year", "month", "mean_dpd", moving.alias("moving_mean_3"))


def dpd_by_product_monthly(wh: Warehouse, rows: int = 3) -> DataFrame:
    """Monthly fractional mean days past due per loan product and its moving mean."""
    monthly = (
        _with_products(wh.loan_snapshots, wh, "product_name")
        .groupBy("product_name", F.year("snapshot_on").alias("year"), F.month("snapshot_on").alias("month"))
        .agg(F.count(F.lit(1)).alias("snapshots"), F.avg(F.col("dpd").cast("double")).alias("mean_dpd"))
    )
    frame = Window.partitionBy("product_name").orderBy("year", "month").rowsBetween(-(rows - 1), 0)
    return monthly.select(
        "product_name", "year", "month", "snapshots", "mean_dpd", F.avg("mean_dpd").over(frame).alias("moving_mean_3")
    )


def dpd_escalation(wh: Warehouse) -> DataFrame:
    """Snapshots in arrears with the two previous reported dpd values and a trend label."""
    customers = wh.current_customers.select("customer_id", "first_name", "last_name")
    w = Window.partitionBy("loan_id").orderBy("snapshot_on")
    rows = wh.loan_snapshots.select("loan_id", "customer_id", "snapshot_on", "dpd").join(customers, "customer_id")
    lagged = rows.select(
        "loan_id",
        "snapshot_on",
        F.year("snapshot_on").alias("year"),
        F.month("snapshot_on").alias("month"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "dpd",
        F.lag("dpd", 1).over(w).alias("prev_dpd"),
        F.lag("dpd", 2).over(w).alias("prev2_dpd"),
    )
    return lagged.where(
        (F.col("dpd") > 0) & F.col("prev_dpd").isNotNull() & F.col("prev2_dpd").isNotNull()
    ).withColumn("trend", dpd_trend(F.col("dpd"), F.col("prev_dpd"), F.col("prev2_dpd")))


def dpd_escalation_latest(wh: Warehouse) -> DataFrame:
    """Each loan's latest snapshot in arrears with the dpd of the two previous periods."""
    w = Window.partitionBy("loan_id").orderBy(F.col("period_no").desc())
    earlier = F.struct("period_no", "dpd")
    rows = wh.loan_snapshots.select(
        "loan_id", "customer_id", "snapshot_on", "dpd", "period_no",
        F.row_number().over(w).alias("_place"), F.lead(earlier, 1).over(w).alias("_prev"), F.lead(earlier, 2).over(w).alias("_prev2"),
    )
    unbroken = (F.col("_prev.period_no") == F.col("period_no") - 1) & (F.col("_prev2.period_no") == F.col("period_no") - 2)
    latest = rows.where((F.col("_place") == 1) & (F.col("dpd") > 0) & unbroken)
    return latest.select(
        "loan_id", "customer_id", "snapshot_on", "dpd",
        F.col("_prev.dpd").alias("prev_dpd"), F.col("_prev2.dpd").alias("prev2_dpd"),
        dpd_trend(F.col("dpd"), F.col("_prev.dpd"), F.col("_prev2.dpd")).alias("trend"),
    )


def _rank_within_product(df: DataFrame, tea: str, score: str) -> DataFrame:
    by_tea = Window.partitionBy("product_name").orderBy(F.col(tea).desc_nulls_last())
    by_score = Window.partitionBy("product_name").orderBy(F.col(score).desc_nulls_last())
    return df.withColumn("rank_tea", F.rank().over(by_tea)).withColumn("rank_score", F.rank().over(by_score))


def rate_by_product_and_risk(wh: Warehouse) -> DataFrame:
    """Mean rate and truncated mean score per product and risk level, weighted by snapshots."""
    per_loan = wh.loan_snapshots.groupBy("loan_id", "customer_id", "product_id", "tea").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    customers = wh.current_customers.select("customer_id", "risk_level", "score")
    scored = _with_products(per_loan.join(customers, "customer_id"), wh, "product_name")
    grouped = scored.groupBy("product_name", "risk_level").agg(
        F.sum(F.col("tea") * F.col("_rows")).alias("_tea_sum"),
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("score").cast("long") * F.col("_rows")).alias("_score_sum"),
        F.sum(F.when(F.col("score").isNotNull(), F.col("_rows"))).alias("_score_rows"),
    )
    means = grouped.select(
        "product_name",
        "risk_level",
        ratio(F.col("_tea_sum"), F.col("_rows")).alias("mean_tea"),
        F.when(
            F.col("_score_rows") > 0,
            (F.signum("_score_sum") * F.floor(F.abs("_score_sum") / F.col("_score_rows"))),
        ).cast("int").alias("mean_score"),
    )
    return _rank_within_product(means, "mean_tea", "mean_score").select(
        "product_name", "risk_level", "mean_tea", "mean_score", "rank_tea", "rank_score"
    )


def rate_by_product_and_risk_per_loan(wh: Warehouse) -> DataFrame:
    """Mean rate and fractional mean score per product and risk level, one weight per loan."""
    customers = wh.current_customers.select("customer_id", "risk_level", "score")
    scored = _with_products(wh.loan_terms.join(customers, "customer_id"), wh, "product_name")
    means = scored.groupBy("product_name", "risk_level").agg(
        F.count(F.lit(1)).alias("loans"),
        ratio(F.sum("tea"), F.count(F.lit(1))).alias("mean_tea"),
        ratio(F.sum("score"), F.count("score")).alias("mean_score"),
    )
    return _rank_within_product(means, "mean_tea", "mean_score").select(
        "product_name", "risk_level", "loans", "mean_tea", "mean_score", "rank_tea", "rank_score"
    )


def _recent_activity(wh: Warehouse, days: int) -> DataFrame:
    cutoff = F.date_sub(F.lit(as_date(wh.end)), days)
    return (
        wh.transactions.where((F.col("status") == SUCCESS) & (F.col("txn_date") >= cutoff))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("recent_txns"))
    )


def active_loans_low_activity(wh: Warehouse, days: int = 60, below: int = 2) -> DataFrame:
    """Open loans (earliest open snapshot) whose borrowers had a few recent transactions.

    As the legacy report defines it: the earliest qualifying snapshot is used, and borrowers
    without any recent transaction drop out of the inner join.
    """
    open_rows = wh.loan_snapshots.where(
        ~F.col("written_off") & (F.col("instalments_paid") < F.col("instalments_total"))
    )
    earliest = open_rows.groupBy("loan_id").agg(
        F.min_by(F.struct("customer_id", "dpd", "status_key"), "snapshot_on").alias("_s")
    ).select("loan_id", "_s.*")
    return (
        earliest.join(_recent_activity(wh, days), "customer_id")
        .where(F.col("recent_txns") < below)
        .select("customer_id", "loan_id", "dpd", "status_key", "recent_txns")
    )


def low_activity_loans_latest(wh: Warehouse, days: int = 60, below: int = 2) -> DataFrame:
    """Open loans at their latest snapshot whose borrowers had fewer than ``below`` recent transactions."""
    open_latest = wh.latest_snapshots.where(
        ~F.col("written_off")
        & ~F.col("status_key").isin(WRITTEN_OFF, PAID_OFF)
        & (F.col("instalments_paid") < F.col("instalments_total"))
    )
    return (
        open_latest.join(_recent_activity(wh, days), "customer_id", "left")
        .withColumn("recent_txns", F.coalesce("recent_txns", F.lit(0).cast("long")))
        .where(F.col("recent_txns") < below)
        .select("customer_id", "loan_id", "dpd", "status_key", "recent_txns")
    )


def _rolling_disbursement(monthly: DataFrame, rows: int, *extra: str) -> DataFrame:
    frame = Window.orderBy("year", "month").rowsBetween(-(rows - 1), 0)
    frame_sum = F.sum("total_disbursed").over(frame)
    frame_rows = F.count(F.lit(1)).over(frame)
    return monthly.select(
        "year", "month", *extra, "total_disbursed",
        ratio(frame_sum, frame_rows).alias("rolling_mean_3"),
        trend_position(F.col("total_disbursed"), frame_sum, frame_rows).alias("position"),
    )


def disbursement_rolling_average(wh: Warehouse, rows: int = 3) -> DataFrame:
    """Monthly disbursement summed over every snapshot (as the legacy report does) with a rolling mean."""
    monthly = wh.loan_snapshots.groupBy(
        F.year("disbursed_on").alias("year"), F.month("disbursed_on").alias("month")
    ).agg(F.sum("principal").cast("decimal(24,2)").alias("total_disbursed"))
    return _rolling_disbursement(monthly, rows)


def disbursement_rolling_by_loan(wh: Warehouse, rows: int = 3) -> DataFrame:
    """Monthly disbursement counting each loan once, with a rolling mean and trend label."""
    monthly = wh.loan_terms.groupBy(
        F.year("disbursed_on").alias("year"), F.month("disbursed_on").alias("month")
    ).agg(F.count(F.lit(1)).alias("loans"), F.sum("principal").cast("decimal(24,2)").alias("total_disbursed"))
    return _rolling_disbursement(monthly, rows, "loans")


def _quarterly(wh: Warehouse) -> DataFrame:
    return wh.loan_snapshots.groupBy(
        F.year("snapshot_on").alias("year"), F.quarter("snapshot_on").alias("quarter")
    ).agg(
        F.sum("overdue").cast("decimal(24,2)").alias("total_overdue"),
        F.sum("balance").cast("decimal(24,2)").alias("_balance"),
    )


def quarterly_delinquency(wh: Warehouse) -> DataFrame:
    """Overdue and balance per quarter with the change from the previous quarter of the year."""
    w = Window.partitionBy("year").orderBy("quarter")
    prev = F.lag("total_overdue").over(w)
    change = F.try_divide((F.col("total_overdue") - prev) * 100, prev)
    return _quarterly(wh).select(
        "year", "quarter", "total_overdue",
        spanish_number(F.col("_balance"), 2).alias("total_balance"),
        spanish_number(change, 2).alias("change_pct"),
    )


def quarterly_delinquency_rate(wh: Warehouse) -> DataFrame:
    """Overdue, balance and their ratio per quarter, with changes across year boundaries."""
    q = _quarterly(wh).withColumnRenamed("_balance", "total_balance").withColumn(
        "rate", ratio(F.col("total_overdue"), F.col("total_balance"))
    )
    w = Window.orderBy("year", "quarter")
    prev = F.lag("total_overdue").over(w)
    return q.select(
        "year", "quarter", "total_overdue", "total_balance", "rate",
        (ratio(F.col("total_overdue") - prev, prev) * 100).alias("overdue_change_pct"),
        (F.col("rate") - F.lag("rate").over(w)).alias("rate_change"),
    )


def default_rate_by_segment(wh: Warehouse) -> DataFrame:
    """Share of loans ever written off per customer segment."""
    per_loan = wh.loan_snapshots.groupBy("loan_id", "customer_id").agg(
        F.max(F.col("status_key") == WRITTEN_OFF).alias("_defaulted")
    )
    return (
        per_loan.join(wh.current_customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col("_defaulted").cast("long")).alias("defaulted_loans"))
        .withColumn("default_rate", ratio(F.col("defaulted_loans"), F.col("loans")))
    )


def risk_concentration(wh: Warehouse) -> DataFrame:
    """Latest overdue amount per loan product and origination channel, with its share."""
    channels = wh.channels.select("channel_id", "channel_name")
    grouped = (
        wh.latest_snapshots.groupBy("product_id", "channel_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(F.col("dpd") > 0, 1)).alias("loans_in_arrears"),
            F.sum("overdue").alias("_overdue"),
        )
        .join(F.broadcast(wh.products.select("product_id", "product_name")), "product_id")
        .join(F.broadcast(channels), "channel_id")
        .groupBy("product_name", "channel_name")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("loans_in_arrears").alias("loans_in_arrears"),
            F.sum("_overdue").cast("decimal(24,2)").alias("overdue_total"),
        )
    )
    grand = F.sum("overdue_total").over(Window.partitionBy())
    return grouped.withColumn("overdue_share", ratio(F.col("overdue_total"), grand))


def prepayment_rate(wh: Warehouse) -> DataFrame:
    """Share of loans per product whose balance reached zero before maturity."""
    per_loan = wh.loan_snapshots.groupBy("loan_id", "product_id").agg(
        F.max((F.col("balance") == 0) & (F.col("snapshot_on") < F.col("maturity_on"))).alias("_prepaid")
    )
    return (
        _with_products(per_loan, wh, "product_name")
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col("_prepaid").cast("long")).alias("prepaid_loans"))
        .withColumn("prepayment_rate", ratio(F.col("prepaid_loans"), F.col("loans")))
    )


def _provision(balance, rate):
    return F.round(balance * rate, 2)


def loan_loss_provisions(wh: Warehouse) -> DataFrame:
    """Latest balance per loan times its status's provision rate, by status."""
    statuses = wh.loan_statuses.select("status_key", "status_name", "provision_rate")
    return (
        wh.latest_snapshots.join(F.broadcast(statuses), "status_key")
        .groupBy("status_key", "status_name", "provision_rate")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("balance").cast("decimal(24,2)").alias("total_balance"),
            F.sum(_provision(F.col("balance"), F.col("provision_rate"))).cast("decimal(24,2)").alias("provision"),
        )
    )


def month_end_states(wh: Warehouse, *columns: str) -> DataFrame:
    """Each loan's state (``columns`` of its snapshots) at every ``month_end`` since its first report.

    Each snapshot is the loan's state at the month ends from its own date up to the
    day before the loan's next snapshot, so it is expanded over exactly those month
    ends: no loans x months cross product, and the rows produced are the rows the
    reports need anyway.
    """
    start_month = F.trunc(F.lit(as_date(wh.start)), "MM")
    last_month = F.trunc(F.lit(as_date(wh.end)), "MM")
    # Two reports dated the same day: the higher period is the loan's state that day.
    w = Window.partitionBy("loan_id").orderBy("snapshot_on", "period_no")
    nxt = F.lead("snapshot_on").over(w)
    first_month = F.greatest(F.trunc("snapshot_on", "MM"), start_month)
    # Month ends strictly before the next snapshot end in the month before it.
    end_month = F.least(
        F.coalesce(F.add_months(F.trunc(nxt, "MM"), -1), last_month),
        last_month,
    )
    spans = wh.loan_snapshots.select(
        "loan_id", "snapshot_on", *columns, first_month.alias("_first"), end_month.alias("_last")
    ).where(F.col("_first") <= F.col("_last"))
    # A snapshot dated after its month's end never covers it; the sequence starts at its month.
    months = F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))
    return (
        spans.withColumn("month_end", F.explode(F.transform(months, F.last_day)))
        .where(F.col("snapshot_on") <= F.col("month_end"))
        .drop("_first", "_last")
    )


def month_end_portfolio(wh: Warehouse) -> DataFrame:
    """Portfolio by status at every month end; loans paid off before a month began are left out of it."""
    return portfolio_of_states(month_end_states(wh, "status_key", "balance", "overdue"), wh)


def portfolio_of_states(states: DataFrame, wh: Warehouse) -> DataFrame:
    """Portfolio figures per ``month_end`` and status from each loan's state at the month end."""
    states = states.where((F.col("status_key") != PAID_OFF) | (F.col("snapshot_on") >= F.trunc("month_end", "MM")))
    statuses = wh.loan_statuses.select("status_key", "provision_rate")
    return (
        states.join(F.broadcast(statuses), "status_key")
        .groupBy("month_end", "status_key")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("balance").cast("decimal(24,2)").alias("total_balance"),
            F.sum("overdue").cast("decimal(24,2)").alias("total_overdue"),
            F.sum(_provision(F.col("balance"), F.col("provision_rate"))).cast("decimal(24,2)").alias("provision"),
        )
    )


def classify_debtors(wh: Warehouse) -> DataFrame:
    """Monthly debtor report: each borrower's debt, provisioned at the class of their worst loan.

    Loans without a balance and those paid off are no debt; loans written off stay in all later
    months. A status that the catalogue does not list has no category, rate or provision.
    """
    owing = month_end_states(wh, "customer_id", "status_key", "balance")
    owing = owing.where((F.col("balance") > 0) & (F.col("status_key") != PAID_OFF))
    debtors = owing.groupBy("month_end", "customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("balance").cast("decimal(24,2)").alias("total_debt"),
        F.max("status_key").alias("status_key"),
    )
    statuses = wh.loan_statuses.select("status_key", "reg_category", "provision_rate")
    return debtors.join(statuses, "status_key", "left").select(
        "month_end", "customer_id", "loans", "total_debt", "status_key", "reg_category", "provision_rate",
        _provision(F.col("total_debt"), F.col("provision_rate")).cast("decimal(24,2)").alias("provision"),
    )


def loan_roll_rates(wh: Warehouse) -> DataFrame:
    """How loans and their balances move between statuses from one period to the next, per month.

    A period that was never reported gives no move, neither to it nor from it.
    """
    w = Window.partitionBy("loan_id").orderBy("period_no")
    earlier = F.lag(F.struct("period_no", "status_key", "balance")).over(w)
    moves = wh.loan_snapshots.select("loan_id", "period_no", "snapshot_on", "status_key", earlier.alias("_before"))
    rates = (
        moves.where(F.col("_before.period_no") == F.col("period_no") - 1)
        .groupBy(
            F.year("snapshot_on").alias("year"), F.month("snapshot_on").alias("month"),
            F.col("_before.status_key").alias("from_status"), F.col("status_key").alias("to_status"),
        )
        .agg(F.count(F.lit(1)).alias("moves"), F.sum("_before.balance").cast("decimal(24,2)").alias("moved_balance"))
    )
    same_start = Window.partitionBy("year", "month", "from_status")
    return rates.select(
        "*",
        ratio(F.col("moves"), F.sum("moves").over(same_start)).alias("roll_rate"),
        ratio(F.col("moved_balance"), F.sum("moved_balance").over(same_start)).alias("balance_roll_rate"),
    )


# Reference SQL (DuckDB) for the analyses above, appended to the warehouse CTEs.
_STAGE_SQL = """CASE WHEN {d} BETWEEN 0 AND 30 THEN 'Etapa Temprana' WHEN {d} BETWEEN 31 AND 60 THEN 'Etapa Media'
  WHEN {d} BETWEEN 61 AND 90 THEN 'Tardia' ELSE 'Morosidad Grave o Impago' END"""
_TREND_SQL = """CASE WHEN dpd > prev_dpd AND prev_dpd > prev2_dpd THEN 'DPD Empeoro'
  WHEN dpd < prev_dpd AND prev_dpd > prev2_dpd THEN 'DPD Decrecio'
  WHEN dpd > prev_dpd AND prev_dpd < prev2_dpd THEN 'DPD Volatil'
  WHEN dpd > prev_dpd AND prev_dpd = prev2_dpd THEN 'DPD Primer aumento'
  ELSE 'DPD Sin Crecimiento' END"""

DELINQUENCY_BY_SEGMENT_SQL = WAREHOUSE_SQL + """
, g AS (
  SELECT c.segment, sum(s.overdue) AS o, sum(s.balance) AS b,
         count(DISTINCT CASE WHEN s.dpd > 0 THEN s.loan_id END) AS delinquent_loans,
         count(DISTINCT s.loan_id) AS total_loans
  FROM loan_snapshots s JOIN cur c ON c.customer_id = s.customer_id GROUP BY c.segment)
SELECT segment, o::DOUBLE / nullif(b::DOUBLE, 0) AS delinquency_rate, delinquent_loans, total_loans,
       delinquent_loans::DOUBLE / total_loans::DOUBLE * 100 AS pct_delinquent,
       CASE WHEN delinquent_loans BETWEEN 20 AND 50 THEN 'Baja cantidad morosa'
            ELSE 'Alta cantidad Morosa' END AS label
FROM g"""

DELINQUENCY_BY_SEGMENT_LATEST_SQL = WAREHOUSE_SQL + """
, g AS (
  SELECT c.segment, sum(s.overdue) AS o, sum(s.balance) AS b,
         count(*) FILTER (WHERE s.dpd > 0) AS delinquent_loans, count(*) AS total_loans
  FROM latest_snap s JOIN cur c ON c.customer_id = s.customer_id GROUP BY c.segment)
SELECT segment, o::DOUBLE / nullif(b::DOUBLE, 0) AS delinquency_rate, delinquent_loans, total_loans,
       delinquent_loans::DOUBLE / total_loans::DOUBLE * 100 AS pct_delinquent,
       CASE WHEN delinquent_loans <= 50 THEN 'Baja cantidad morosa' ELSE 'Alta cantidad Morosa' END AS label
FROM g"""

PORTFOLIO_BY_DPD_SQL = WAREHOUSE_SQL + f"""
SELECT dpd, translate(format('{{:,.0f}}', round(sum(balance), 0)), ',.', '.,') AS total_balance,
       sum(balance)::DOUBLE / nullif((sum(sum(balance)) OVER ())::DOUBLE, 0) AS balance_share,
       {_STAGE_SQL.format(d='dpd')} AS stage
FROM loan_snapshots GROUP BY dpd"""

PORTFOLIO_BY_DPD_BUCKET_SQL = WAREHOUSE_SQL + f"""
, g AS (SELECT {_STAGE_SQL.format(d='dpd')} AS stage, count(*) AS loans,
               CAST(sum(balance) AS DECIMAL(24,2)) AS total_balance FROM latest_snap GROUP BY 1)
SELECT stage, loans, total_balance,
       total_balance::DOUBLE / nullif((sum(total_balance) OVER ())::DOUBLE, 0) AS balance_share FROM g"""

VINTAGE_CURVE_SQL = WAREHOUSE_SQL + """
SELECT strftime(snapshot_on, '%Y-%m') AS vintage_month,
       CAST(12 * (year(snapshot_on) - year(disbursed_on)) + month(snapshot_on) - month(disbursed_on) AS INTEGER)
         AS months_on_book,
       sum(overdue)::DOUBLE / nullif(sum(balance)::DOUBLE, 0) AS arrears_rate
FROM loan_snapshots GROUP BY 1, 2"""

VINTAGE_CURVE_BY_DISBURSEMENT_SQL = WAREHOUSE_SQL + """
SELECT strftime(disbursed_on, '%Y-%m') AS vintage_month,
       CAST(12 * (year(snapshot_on) - year(disbursed_on)) + month(snapshot_on) - month(disbursed_on) AS INTEGER)
         AS months_on_book,
       count(DISTINCT loan_id) AS loans,
       sum(overdue)::DOUBLE / nullif(sum(balance)::DOUBLE, 0) AS arrears_rate
FROM loan_snapshots GROUP BY 1, 2"""

DPD_MOVING_AVERAGE_SQL = WAREHOUSE_SQL + """
, m AS (
  SELECT p.product_type, year(s.snapshot_on) AS year, month(s.snapshot_on) AS month,
         CAST(trunc(sum(s.dpd)::DOUBLE / count(s.dpd)) AS INTEGER) AS mean_dpd
  FROM loan_snapshots s JOIN products p ON p.product_id = s.product_id
  WHERE p.product_type = 'Préstamo' GROUP BY 1, 2, 3)
SELECT product_type, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, mean_dpd,
       CAST(trunc((sum(mean_dpd) OVER w)::DOUBLE / count(mean_dpd) OVER w) AS INTEGER) AS moving_mean_3
FROM m WINDOW w AS (PARTITION BY product_type ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

DPD_BY_PRODUCT_MONTHLY_SQL = WAREHOUSE_SQL + """
, m AS (
  SELECT p.product_name, year(s.snapshot_on) AS year, month(s.snapshot_on) AS month,
         count(*) AS snapshots, avg(s.dpd::DOUBLE) AS mean_dpd
  FROM loan_snapshots s JOIN products p ON p.product_id = s.product_id GROUP BY 1, 2, 3)
SELECT product_name, year, month, snapshots, mean_dpd, avg(mean_dpd) OVER w AS moving_mean_3
FROM m WINDOW w AS (PARTITION BY product_name ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

DPD_ESCALATION_SQL = WAREHOUSE_SQL + f"""
, r AS (
  SELECT s.loan_id, s.snapshot_on, year(s.snapshot_on) AS year, month(s.snapshot_on) AS month,
         coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS full_name, s.dpd,
         lag(s.dpd, 1) OVER w AS prev_dpd, lag(s.dpd, 2) OVER w AS prev2_dpd
  FROM loan_snapshots s JOIN cur c ON c.customer_id = s.customer_id
  WINDOW w AS (PARTITION BY s.loan_id ORDER BY s.snapshot_on))
SELECT *, {_TREND_SQL} AS trend FROM r
WHERE dpd > 0 AND prev_dpd IS NOT NULL AND prev2_dpd IS NOT NULL"""

DPD_ESCALATION_LATEST_SQL = WAREHOUSE_SQL + f"""
, r AS (
  SELECT l.loan_id, l.customer_id, l.snapshot_on, l.dpd, p1.dpd AS prev_dpd, p2.dpd AS prev2_dpd
  FROM latest_snap l
  JOIN loan_snapshots p1 ON p1.loan_id = l.loan_id AND p1.period_no = l.period_no - 1
  JOIN loan_snapshots p2 ON p2.loan_id = l.loan_id AND p2.period_no = l.period_no - 2
  WHERE l.dpd > 0)
SELECT *, {_TREND_SQL} AS trend FROM r"""

RATE_BY_PRODUCT_AND_RISK_SQL = WAREHOUSE_SQL + """
, g AS (
  SELECT p.product_name, c.risk_level, sum(s.tea)::DOUBLE / count(*) AS mean_tea,
         CASE WHEN count(c.score) > 0 THEN CAST(trunc(sum(c.score)::DOUBLE / count(c.score)) AS INTEGER) END
           AS mean_score
  FROM loan_snapshots s JOIN products p ON p.product_id = s.product_id
  JOIN cur c ON c.customer_id = s.customer_id GROUP BY 1, 2)
SELECT product_name, risk_level, mean_tea, mean_score,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY mean_tea DESC NULLS LAST) AS INTEGER) AS rank_tea,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY mean_score DESC NULLS LAST) AS INTEGER) AS rank_score
FROM g"""

RATE_BY_PRODUCT_AND_RISK_PER_LOAN_SQL = WAREHOUSE_SQL + """
, g AS (
  SELECT p.product_name, c.risk_level, count(*) AS loans, sum(t.tea)::DOUBLE / count(*) AS mean_tea,
         sum(c.score)::DOUBLE / count(c.score) AS mean_score
  FROM loan_terms t JOIN products p ON p.product_id = t.product_id
  JOIN cur c ON c.customer_id = t.customer_id GROUP BY 1, 2)
SELECT product_name, risk_level, loans, mean_tea, mean_score,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY mean_tea DESC NULLS LAST) AS INTEGER) AS rank_tea,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY mean_score DESC NULLS LAST) AS INTEGER) AS rank_score
FROM g"""

_RECENT_SQL = """
, recent AS (SELECT customer_id, count(*) AS recent_txns FROM ok_tx
             WHERE txn_date >= DATE '2024-11-01' GROUP BY customer_id)"""

ACTIVE_LOANS_LOW_ACTIVITY_SQL = WAREHOUSE_SQL + _RECENT_SQL + """
, e AS (
  SELECT loan_id, customer_id, dpd, status_key FROM loan_snapshots
  WHERE NOT written_off AND instalments_paid < instalments_total
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_on) = 1)
SELECT e.customer_id, e.loan_id, e.dpd, e.status_key, r.recent_txns
FROM e JOIN recent r ON r.customer_id = e.customer_id WHERE r.recent_txns < 2"""

LOW_ACTIVITY_LOANS_LATEST_SQL = WAREHOUSE_SQL + _RECENT_SQL + """
SELECT l.customer_id, l.loan_id, l.dpd, l.status_key, coalesce(r.recent_txns, 0) AS recent_txns
FROM latest_snap l LEFT JOIN recent r ON r.customer_id = l.customer_id
WHERE NOT l.written_off AND l.status_key NOT IN (5, 6) AND l.instalments_paid < l.instalments_total
  AND coalesce(r.recent_txns, 0) < 2"""

_ROLLING_SQL = """
SELECT year, month, {extra} total_disbursed,
       (sum(total_disbursed) OVER w)::DOUBLE / count(*) OVER w AS rolling_mean_3,
       CASE WHEN total_disbursed * count(*) OVER w > sum(total_disbursed) OVER w THEN 'Por encima de tendencia'
            WHEN total_disbursed * count(*) OVER w < sum(total_disbursed) OVER w THEN 'Por debajo de tendencia'
            ELSE 'En linea con tendencia' END AS position
FROM m WINDOW w AS (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

DISBURSEMENT_ROLLING_AVERAGE_SQL = WAREHOUSE_SQL + """
, m AS (SELECT year(disbursed_on) AS year, month(disbursed_on) AS month,
               CAST(sum(principal) AS DECIMAL(24,2)) AS total_disbursed FROM loan_snapshots GROUP BY 1, 2)
""" + _ROLLING_SQL.format(extra="")

DISBURSEMENT_ROLLING_BY_LOAN_SQL = WAREHOUSE_SQL + """
, m AS (SELECT year(disbursed_on) AS year, month(disbursed_on) AS month, count(*) AS loans,
               CAST(sum(principal) AS DECIMAL(24,2)) AS total_disbursed FROM loan_terms GROUP BY 1, 2)
""" + _ROLLING_SQL.format(extra="loans,")

_QUARTERS_SQL = """
, q AS (SELECT year(snapshot_on) AS year, quarter(snapshot_on) AS quarter,
               CAST(sum(overdue) AS DECIMAL(24,2)) AS total_overdue,
               CAST(sum(balance) AS DECIMAL(24,2)) AS total_balance FROM loan_snapshots GROUP BY 1, 2)"""

QUARTERLY_DELINQUENCY_SQL = WAREHOUSE_SQL + _QUARTERS_SQL + """
, l AS (SELECT *, lag(total_overdue) OVER (PARTITION BY year ORDER BY quarter) AS prev FROM q)
SELECT year, quarter, total_overdue,
       translate(format('{:,.2f}', round(total_balance, 2)), ',.', '.,') AS total_balance,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE translate(format('{:,.2f}', round((total_overdue - prev) * 100 / prev, 2)), ',.', '.,') END
         AS change_pct
FROM l"""

QUARTERLY_DELINQUENCY_RATE_SQL = WAREHOUSE_SQL + _QUARTERS_SQL + """
, r AS (SELECT *, total_overdue::DOUBLE / nullif(total_balance::DOUBLE, 0) AS rate FROM q)
SELECT year, quarter, total_overdue, total_balance, rate,
       (total_overdue - lag(total_overdue) OVER w)::DOUBLE / nullif((lag(total_overdue) OVER w)::DOUBLE, 0) * 100
         AS overdue_change_pct,
       rate - lag(rate) OVER w AS rate_change
FROM r WINDOW w AS (ORDER BY year, quarter)"""

DEFAULT_RATE_BY_SEGMENT_SQL = WAREHOUSE_SQL + """
, g AS (SELECT c.segment, count(DISTINCT s.loan_id) AS loans,
               count(DISTINCT CASE WHEN s.status_key = 5 THEN s.loan_id END) AS defaulted_loans
        FROM loan_snapshots s JOIN cur c ON c.customer_id = s.customer_id GROUP BY 1)
SELECT segment, loans, defaulted_loans, defaulted_loans::DOUBLE / loans AS default_rate FROM g"""

RISK_CONCENTRATION_SQL = WAREHOUSE_SQL + """
, g AS (SELECT p.product_name, c.channel_name, count(*) AS loans, count(*) FILTER (WHERE l.dpd > 0) AS loans_in_arrears,
               CAST(sum(l.overdue) AS DECIMAL(24,2)) AS overdue_total
        FROM latest_snap l JOIN products p ON p.product_id = l.product_id
        JOIN chan c ON c.channel_id = l.channel_id GROUP BY 1, 2)
SELECT *, overdue_total::DOUBLE / nullif((sum(overdue_total) OVER ())::DOUBLE, 0) AS overdue_share FROM g"""

PREPAYMENT_RATE_SQL = WAREHOUSE_SQL + """
, g AS (SELECT p.product_name, count(DISTINCT s.loan_id) AS loans,
               count(DISTINCT CASE WHEN s.balance = 0 AND s.snapshot_on < s.maturity_on THEN s.loan_id END)
                 AS prepaid_loans
        FROM loan_snapshots s JOIN products p ON p.product_id = s.product_id GROUP BY 1)
SELECT product_name, loans, prepaid_loans, prepaid_loans::DOUBLE / loans AS prepayment_rate FROM g"""

LOAN_LOSS_PROVISIONS_SQL = WAREHOUSE_SQL + """
SELECT l.status_key, st.status_name, st.provision_rate, count(*) AS loans,
       CAST(sum(l.balance) AS DECIMAL(24,2)) AS total_balance,
       CAST(sum(round(l.balance * st.provision_rate, 2)) AS DECIMAL(24,2)) AS provision
FROM latest_snap l JOIN loan_statuses st ON st.status_key = l.status_key GROUP BY 1, 2, 3"""

MONTH_END_PORTFOLIO_SQL = WAREHOUSE_SQL + """
, me AS (SELECT last_day(CAST(d AS DATE)) AS month_end
         FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)),
st AS (SELECT me.month_end, s.* FROM me JOIN loan_snapshots s ON s.snapshot_on <= me.month_end
       QUALIFY row_number() OVER (PARTITION BY me.month_end, s.loan_id ORDER BY s.snapshot_on DESC, s.period_no DESC) = 1)
SELECT st.month_end, st.status_key, count(*) AS loans, CAST(sum(st.balance) AS DECIMAL(24,2)) AS total_balance,
       CAST(sum(st.overdue) AS DECIMAL(24,2)) AS total_overdue,
       CAST(sum(round(st.balance * ls.provision_rate, 2)) AS DECIMAL(24,2)) AS provision
FROM st JOIN loan_statuses ls ON ls.status_key = st.status_key
WHERE NOT (st.status_key = 6 AND st.snapshot_on < date_trunc('month', st.month_end))
GROUP BY 1, 2"""

_MONTH_END_SQL = WAREHOUSE_SQL + """
, month_ends AS (SELECT last_day(CAST(t AS DATE)) AS month_end
                 FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(t)),
state AS (SELECT e.month_end, s.* FROM month_ends e JOIN loan_snapshots s ON s.snapshot_on <= e.month_end
          QUALIFY row_number() OVER (PARTITION BY e.month_end, s.loan_id ORDER BY s.snapshot_on DESC, s.period_no DESC) = 1)
"""

CLASSIFY_DEBTORS_SQL = _MONTH_END_SQL + """
, debt AS (SELECT month_end, customer_id, count(*) AS loans, sum(balance) AS total_debt, max(status_key) AS status_key
           FROM state WHERE balance > 0 AND status_key <> 6 GROUP BY 1, 2)
SELECT d.month_end, d.customer_id, d.loans, d.total_debt, d.status_key, t.reg_category, t.provision_rate,
       round(d.total_debt * t.provision_rate, 2) AS provision
FROM debt d LEFT JOIN loan_statuses t ON t.status_key = d.status_key"""

LOAN_ROLL_RATES_SQL = WAREHOUSE_SQL + """
, m AS (SELECT year(b.snapshot_on) AS year, month(b.snapshot_on) AS month, a.status_key AS from_status,
               b.status_key AS to_status, count(*) AS moves, sum(a.balance) AS moved_balance
        FROM loan_snapshots a JOIN loan_snapshots b ON b.loan_id = a.loan_id AND b.period_no = a.period_no + 1
        GROUP BY 1, 2, 3, 4)
SELECT *, moves / sum(moves) OVER w AS roll_rate,
       CASE WHEN sum(moved_balance) OVER w <> 0 THEN moved_balance::DOUBLE / (sum(moved_balance) OVER w)::DOUBLE END AS balance_roll_rate
FROM m WINDOW w AS (PARTITION BY year, month, from_status)"""
