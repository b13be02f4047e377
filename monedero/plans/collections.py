"""What borrowers owed, what they paid, and how far the servicing feed agrees with both."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import lit_date, ratio
from monedero.operators.loans import PAID_OFF, WRITTEN_OFF
from monedero.operators.repayments import PERIOD_DAYS, build_repayments
from monedero.plans.warehouse import WAREHOUSE_SQL, Warehouse

UNKNOWN_SCORE = 600


def _repayments(wh: Warehouse, payments: DataFrame) -> DataFrame:
    return build_repayments(payments, wh.sources.loans, wh.start, wh.end).fact


def rebuild_loan_balances(wh: Warehouse, payments: DataFrame) -> DataFrame:
    """Each reported balance beside the one that the loan's actual repayments leave.

    Principal repaid by a report's date is a running total over the loan's payments and reports in
    order of date, so payments of periods that were never reported count too.
    """
    paid = _repayments(wh, payments)
    reports = wh.loan_snapshots.select("loan_id", "period_no", "snapshot_on", "principal", "balance")
    nothing = F.lit(0).cast("decimal(24,2)")
    daily = paid.groupBy("loan_id", F.col("paid_on").alias("day")).agg(
        F.sum("principal_part").cast("decimal(24,2)").alias("_repaid")
    )
    marks = reports.select("loan_id", F.col("snapshot_on").alias("day"), nothing.alias("_repaid"), F.struct("*").alias("report"))
    events = marks.unionByName(daily, allowMissingColumns=True)
    until = Window.partitionBy("loan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    repaid = events.withColumn("repaid_principal", F.sum("_repaid").over(until).cast("decimal(24,2)"))
    repaid = repaid.where("report is not null").select("report.*", "repaid_principal")
    per_period = paid.groupBy("loan_id", "period_no").agg(F.sum("amount").cast("decimal(24,2)").alias("_paid"))
    ledger = (F.col("principal") - F.col("repaid_principal")).cast("decimal(24,2)")
    return repaid.join(per_period, ["loan_id", "period_no"], "left").select(
        "loan_id", F.col("period_no").cast("smallint").alias("period_no"), "snapshot_on",
        F.coalesce("_paid", nothing).alias("paid_in_period"), "repaid_principal", ledger.alias("ledger_balance"),
        F.col("balance").alias("reported_balance"), (F.col("balance") - ledger).cast("decimal(24,2)").alias("difference"),
    )


def monthly_collections(wh: Warehouse, payments: DataFrame) -> DataFrame:
    """Instalments falling due per month and loan product, and how much of them was paid in time.

    No instalment is due after the first report that shows a loan closed. What a period brought in
    beyond its instalment is early repayment and not collected on it.
    """
    closed = F.col("status_key").isin(WRITTEN_OFF, PAID_OFF) | (F.col("balance") == 0)
    ended = wh.loan_snapshots.where(closed).groupBy("loan_id").agg(F.min("period_no").alias("_last"))
    due = wh.loan_terms.select(
        "loan_id", "product_id", "disbursed_on", "instalment",
        F.explode(F.sequence(F.lit(1), F.col("instalments_total").cast("int"))).alias("period_no"),
    ).withColumn("due_on", F.date_add("disbursed_on", F.col("period_no") * PERIOD_DAYS))
    due = due.where(F.col("due_on") <= lit_date(wh.end)).join(ended, "loan_id", "left")
    due = due.where(F.col("_last").isNull() | (F.col("period_no") <= F.col("_last")))
    paid = _repayments(wh, payments).groupBy("loan_id", "period_no").agg(F.sum("amount").alias("_paid"))
    collected = F.greatest(F.lit(0), F.least(F.coalesce("_paid", F.lit(0)), F.col("instalment")))
    products = wh.products.select("product_id", "product_name")
    return (
        due.join(paid, ["loan_id", "period_no"], "left")
        .join(products, "product_id")
        .groupBy(F.year("due_on").alias("year"), F.month("due_on").alias("month"), "product_name")
        .agg(
            F.count(F.lit(1)).alias("instalments_due"),
            F.sum("instalment").cast("decimal(24,2)").alias("due_amount"),
            F.sum(collected).cast("decimal(24,2)").alias("collected_amount"),
        )
        .withColumn("collection_rate", ratio(F.col("collected_amount"), F.col("due_amount")))
    )


def interest_vs_schedule(wh: Warehouse) -> DataFrame:
    """Reported accrued interest against the contract's cumulative interest, per loan and period.

    Periods that the contract does not schedule have no scheduled interest and no difference.
    """
    period = F.col("period_no").cast("int")
    due_on = F.date_add("disbursed_on", period * PERIOD_DAYS)
    scheduled = period.between(0, F.col("instalments_total") + 2) & (due_on <= lit_date(wh.end))
    # Multiply first and divide once, so only the result is rounded.
    interest = F.round(F.col("principal") * F.col("tea") * F.col("period_no") / 12, 4).cast("decimal(24,4)")
    rows = wh.loan_snapshots.withColumn("scheduled_interest", F.when(scheduled, interest))
    return rows.select(
        "loan_id", "period_no", "snapshot_on", F.col("accrued_interest").alias("reported_interest"), "scheduled_interest",
        (F.col("accrued_interest") - F.col("scheduled_interest")).cast("decimal(24,4)").alias("difference"),
    )


def balance_roll_gap(wh: Warehouse) -> DataFrame:
    """Per loan, the report whose balance is farthest from the one rolled forward from the contract.

    In each period the rolled balance falls by instalment x (1 - p / 2) and is rounded to cents, where
    p = max(0.02, 0.40 - score / 1400). As a balance is whole cents, that is the same fall every time:
    the step rounded half down. With 1 - p / 2 = (2240 + min(score, 532)) / 2800 it is exact in
    whole numbers.
    """
    score = wh.current_customers.select("customer_id", "score")
    terms = wh.loan_terms.select("loan_id", "instalment")
    rows = wh.loan_snapshots.select("loan_id", "period_no", "customer_id", "principal", "balance")
    rows = rows.join(terms, "loan_id").join(score, "customer_id", "left")
    share = 2240 + F.least(F.coalesce(F.col("score").cast("long"), F.lit(UNKNOWN_SCORE)), F.lit(532))
    step = F.floor(((F.col("instalment") * 100).cast("long") * share + 1399) / 2800)
    left = (F.col("principal") * 100).cast("long") - (F.col("period_no") + 1) * step
    rolled = (F.greatest(F.lit(0), left).cast("decimal(20,0)") / 100).cast("decimal(14,2)")
    gaps = rows.withColumn("rolled_balance", rolled).withColumn(
        "gap", (F.col("balance") - F.col("rolled_balance")).cast("decimal(15,2)")
    )
    report = F.struct("period_no", F.col("balance").alias("reported_balance"), "rolled_balance", "gap")
    widest = F.max_by(report, F.struct(F.abs("gap"), -F.col("period_no")))
    return gaps.groupBy("loan_id").agg(widest.alias("_widest")).select("loan_id", "_widest.*")


def highest_rate(disbursed: float, days: np.ndarray, amounts: np.ndarray, ceiling: float = 1e6) -> float | None:
    """The highest yearly rate at which payments are worth what was disbursed; None without one.

    Searches the growth ln(1 + rate) from the top down in small steps for a change of sign, as
    reversed payments can make more than one rate fit, and then halves the step.
    """
    years = days / 365

    def surplus(growth: float) -> float:
        return float((amounts * np.exp(-growth * years)).sum() - disbursed)

    top = math.log1p(ceiling)
    steps = np.concatenate([np.arange(top, -5, -0.01), np.arange(-5, -60, -0.5)])
    high, above = steps[0], surplus(steps[0])
    if above == 0:
        return math.expm1(high)
    for low in steps[1:]:
        if (value := surplus(low)) * above <= 0:
            for _ in range(80):
                middle = (low + high) / 2
                low, high = (low, middle) if surplus(middle) * above > 0 else (middle, high)
            return math.expm1(high)
        high = low
    return None


def effective_rate_by_cohort(wh: Warehouse, payments: DataFrame) -> DataFrame:
    """Yearly rate that matured loans earned, per product and disbursement month, beside the agreed one.

    Payments are first summed up by cohort and days since disbursement, which leaves about a
    thousand rows a cohort to solve for its rate, however many loans it has.
    """
    terms = wh.loan_terms.where(F.col("maturity_on") <= lit_date(wh.end))
    terms = terms.withColumn("vintage_month", F.date_format("disbursed_on", "yyyy-MM"))
    cohort = ["product_id", "vintage_month"]
    lent = terms.groupBy(*cohort).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal").cast("decimal(24,2)").alias("disbursed"),
        F.sum(F.col("principal") * F.col("tea")).alias("_agreed"),
    )
    paid = _repayments(wh, payments).select("loan_id", "paid_on", "amount").join(
        terms.select("loan_id", "disbursed_on", *cohort), "loan_id"
    )
    days = F.greatest(F.lit(0), F.datediff("paid_on", "disbursed_on"))
    daily = paid.groupBy(*cohort, days.alias("days")).agg(F.sum("amount").cast("decimal(24,2)").alias("amount"))
    flows = daily.join(lent.select(*cohort, "disbursed"), cohort)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        amounts = rows["amount"].astype(float).to_numpy()
        rate = highest_rate(float(rows["disbursed"].iloc[0]), rows["days"].to_numpy(), amounts)
        return rows[cohort].head(1).assign(repaid=rows["amount"].sum(), effective_rate=rate)

    earned = flows.groupBy(*cohort).applyInPandas(
        solve, "product_id string, vintage_month string, repaid decimal(24,2), effective_rate double"
    )
    return lent.join(earned, cohort, "left").select(
        *cohort, "loans", "disbursed", F.coalesce("repaid", F.lit(0)).cast("decimal(24,2)").alias("repaid"),
        ratio(F.col("_agreed"), F.col("disbursed")).alias("agreed_rate"), "effective_rate",
    )


# Reference SQL (DuckDB) over the source tables, loan_payments included.
_REPAYMENTS_SQL = WAREHOUSE_SQL + """
, pay AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY recorded_at, loan_id, paid_on, amount, principal_part) AS n
          FROM loan_payments),
repayments AS (
  SELECT p.payment_id, p.loan_id, l.customer_id, l.product_id, p.paid_on,
         CAST(greatest(0, ceil((p.paid_on - l.disbursed_on) / 30.0)) AS INTEGER) AS period_no,
         p.amount, p.principal_part, p.amount - p.principal_part AS interest_part
  FROM pay p JOIN ln l ON l.loan_id = p.loan_id
  WHERE p.n = 1 AND p.paid_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31')
"""
REPAYMENT_FACT_SQL = _REPAYMENTS_SQL + "SELECT * FROM repayments"

REBUILD_LOAN_BALANCES_SQL = _REPAYMENTS_SQL + """
, r AS (SELECT s.loan_id, s.period_no, s.snapshot_on, s.principal, s.balance,
               coalesce((SELECT sum(amount) FROM repayments p WHERE p.loan_id = s.loan_id AND p.period_no = s.period_no), 0) AS paid,
               coalesce((SELECT sum(principal_part) FROM repayments p WHERE p.loan_id = s.loan_id AND p.paid_on <= s.snapshot_on), 0) AS back
        FROM loan_snapshots s)
SELECT loan_id, period_no, snapshot_on, paid AS paid_in_period, back AS repaid_principal, principal - back AS ledger_balance,
       balance AS reported_balance, balance - (principal - back) AS difference FROM r"""

MONTHLY_COLLECTIONS_SQL = _REPAYMENTS_SQL + """
, ended AS (SELECT loan_id, min(period_no) AS last FROM loan_snapshots WHERE balance = 0 OR status_key IN (5, 6) GROUP BY 1),
due AS (SELECT loan_id, product_id, instalment, k, disbursed_on + CAST(30 * k AS INTEGER) AS due_on
        FROM (SELECT *, unnest(generate_series(1, instalments_total)) AS k FROM loan_terms)),
got AS (SELECT loan_id, period_no, sum(amount) AS paid FROM repayments GROUP BY 1, 2)
SELECT year(due_on) AS year, month(due_on) AS month, product_name, count(*) AS instalments_due, sum(instalment) AS due_amount,
       sum(greatest(0, least(coalesce(paid, 0), instalment))) AS collected_amount,
       CASE WHEN sum(instalment) <> 0
            THEN sum(greatest(0, least(coalesce(paid, 0), instalment)))::DOUBLE / sum(instalment)::DOUBLE END AS collection_rate
FROM due d JOIN products p ON p.product_id = d.product_id LEFT JOIN ended e ON e.loan_id = d.loan_id
LEFT JOIN got g ON g.loan_id = d.loan_id AND g.period_no = d.k
WHERE due_on <= DATE '2024-12-31' AND (last IS NULL OR k <= last) GROUP BY 1, 2, 3"""

INTEREST_VS_SCHEDULE_SQL = WAREHOUSE_SQL + """
, s AS (SELECT *, CASE WHEN period_no BETWEEN 0 AND instalments_total + 2
                        AND disbursed_on + CAST(30 * period_no AS INTEGER) <= DATE '2024-12-31'
                   THEN CAST((CAST(principal * tea * period_no * 1000000 AS HUGEINT) * 2 + 1200) // 2400 AS DECIMAL(18,0)) * 0.0001
                   END AS scheduled FROM loan_snapshots)
SELECT loan_id, period_no, snapshot_on, accrued_interest AS reported_interest, scheduled AS scheduled_interest,
       accrued_interest - scheduled AS difference FROM s"""

BALANCE_ROLL_GAP_SQL = WAREHOUSE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, step AS (SELECT t.loan_id, t.principal,
                  CAST(t.instalment * 100 AS BIGINT) * (2240 + least(coalesce(c.score, 600), 532)) AS fall  -- in 1/2800 cents
           FROM loan_terms t LEFT JOIN cur c ON c.customer_id = t.customer_id),
rolled AS (SELECT loan_id, -1 AS k, CAST(principal * 100 AS BIGINT) AS cents, fall FROM step
           UNION ALL
           SELECT loan_id, k + 1, greatest(0, CAST(floor((2 * (cents * 2800 - fall) + 2800) / 5600.0) AS BIGINT)), fall
           FROM rolled WHERE k < 20)
SELECT s.loan_id, s.period_no, s.balance AS reported_balance, r.cents / 100 AS rolled_balance, s.balance - r.cents / 100 AS gap
FROM loan_snapshots s JOIN rolled r ON r.loan_id = s.loan_id AND r.k = s.period_no
QUALIFY row_number() OVER (PARTITION BY s.loan_id ORDER BY abs(CAST(s.balance * 100 AS BIGINT) - r.cents) DESC, s.period_no) = 1"""
