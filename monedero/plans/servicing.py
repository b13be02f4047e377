"""Servicing reconstructions and data-quality checks over the loan and customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.operators.customers import attach_customer_version_asof as _attach_asof
from monedero.operators.customers import check_customer_versions as _check_customers
from monedero.operators.loans import check_loan_snapshot_invariants as _check_snapshots
from monedero.operators.loans import expected_periods as _expected_periods
from monedero.operators.loans import missing_loan_positions as _missing_positions
from monedero.operators.rolls import repayment_probability, roll_balances, roll_dpd
from monedero.plans.warehouse import WAREHOUSE_SQL, Warehouse


def roll_dpd_from_moves(wh: Warehouse) -> DataFrame:
    """Days past due re-derived by folding each loan's period-to-period moves.

    The moves are the differences between consecutive reported periods (the first
    against 0). Folding them with the servicing rule and cutting at write-off or
    payoff shows where a loan's reported history runs past its final state.
    """
    w = Window.partitionBy("loan_id").orderBy("period_no")
    moves = wh.loan_snapshots.select(
        "loan_id", "period_no", "instalments_total", F.col("dpd").alias("reported_dpd"),
        (F.col("dpd") - F.coalesce(F.lag("dpd").over(w), F.lit(0))).cast("int").alias("dpd_move"),
    )
    folded = roll_dpd(moves)
    return folded.select(
        "loan_id", "period_no", "dpd_move", "dpd", "reported_dpd", "final_state",
    )


def roll_balances_from_feed(wh: Warehouse) -> DataFrame:
    """Principal balance and overdue amount rolled forward from each loan's terms.

    The repayment probability comes from the borrower's current credit score (an
    unknown score takes the formula's ceiling of 0.40); days past due come from the
    reported periods. The reported balance and overdue sit beside the derived ones.
    """
    score = wh.current_customers.select("customer_id", "score")
    periods = (
        wh.loan_snapshots.select("loan_id", "customer_id", "period_no", "dpd")
        .join(wh.loan_terms.select("loan_id", "principal", "instalment"), "loan_id")
        .join(score, "customer_id", "left")
        .withColumn("probability", F.coalesce(repayment_probability(F.col("score")), F.lit(0.40)))
        .select("loan_id", "period_no", "principal", "instalment", "probability", F.col("dpd").cast("int").alias("dpd"))
    )
    reported = wh.loan_snapshots.select(
        "loan_id", "period_no", F.col("balance").alias("reported_balance"), F.col("overdue").alias("reported_overdue")
    )
    return roll_balances(periods).join(reported, ["loan_id", "period_no"]).select(
        "loan_id", "period_no", "probability", "dpd", "opening_balance", "balance", "overdue",
        "reported_balance", "reported_overdue",
    )


def attach_customer_version_asof(wh: Warehouse) -> DataFrame:
    """Each transaction with the customer version valid on its date."""
    facts = wh.transactions.select("txn_id", "customer_id", "txn_date")
    return _attach_asof(facts, wh.customers, "txn_date", wh.end).select(
        "txn_id", "customer_id", "txn_date", "version_no", "segment", "risk_level"
    )


def missing_loan_positions(wh: Warehouse) -> DataFrame:
    """Expected servicing periods with no report in the snapshot fact."""
    return _missing_positions(wh.loan_terms, wh.loan_snapshots, wh.end)


def check_customer_versions(wh: Warehouse, customers: DataFrame | None = None) -> DataFrame:
    """Interval and current-row problems of a stored customer dimension."""
    return _check_customers(customers if customers is not None else wh.customers)


def check_loan_snapshot_invariants(wh: Warehouse) -> DataFrame:
    """Rising balances and periods after a final status in the snapshot fact."""
    return _check_snapshots(wh.loan_snapshots)


# Reference SQL (DuckDB) for the jobs above, appended to the warehouse CTEs.
MISSING_LOAN_POSITIONS_SQL = WAREHOUSE_SQL + """
, sched AS (SELECT loan_id, disbursed_on, unnest(generate_series(0, instalments_total + 2)) AS k FROM loan_terms),
fin AS (SELECT loan_id, min(period_no) AS fp FROM loan_snapshots WHERE status_key IN (5, 6) OR balance = 0 GROUP BY 1)
SELECT e.loan_id, CAST(e.k AS SMALLINT) AS period_no, e.disbursed_on + CAST(30 * e.k AS INTEGER) AS expected_on
FROM sched e LEFT JOIN fin f ON f.loan_id = e.loan_id
WHERE e.disbursed_on + CAST(30 * e.k AS INTEGER) <= DATE '2024-12-31' AND (f.fp IS NULL OR e.k <= f.fp)
  AND NOT EXISTS (SELECT 1 FROM loan_snapshots s WHERE s.loan_id = e.loan_id AND s.period_no = e.k)"""

ATTACH_CUSTOMER_VERSION_ASOF_SQL = WAREHOUSE_SQL + """
SELECT t.txn_id, t.customer_id, t.txn_date, c.version_no, c.segment, c.risk_level
FROM transactions t LEFT JOIN customers c
  ON c.customer_id = t.customer_id AND c.valid_from <= t.txn_date AND (c.valid_to IS NULL OR t.txn_date <= c.valid_to)"""

CHECK_CUSTOMER_VERSIONS_SQL = WAREHOUSE_SQL + """
, o AS (SELECT customer_id, version_no, valid_from, lag(valid_to) OVER w AS p_to, lag(version_no) OVER w AS p_no
        FROM customers WINDOW w AS (PARTITION BY customer_id ORDER BY version_no))
SELECT customer_id, version_no, CASE WHEN p_to IS NULL OR valid_from <= p_to THEN 'overlap' ELSE 'gap' END AS problem
FROM o WHERE p_no IS NOT NULL AND (p_to IS NULL OR valid_from <= p_to OR valid_from > p_to + 1)
UNION ALL
SELECT customer_id, 1, 'current_count' FROM customers GROUP BY customer_id
HAVING count(*) FILTER (WHERE is_current) <> 1"""

CHECK_LOAN_SNAPSHOT_INVARIANTS_SQL = WAREHOUSE_SQL + """
, o AS (SELECT loan_id, period_no, balance > lag(balance) OVER w AS rise,
               max(CASE WHEN status_key IN (5, 6) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY loan_id ORDER BY period_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after
        FROM loan_snapshots WINDOW w AS (PARTITION BY loan_id ORDER BY period_no))
SELECT loan_id, period_no, 'balance_rise' AS problem FROM o WHERE rise
UNION ALL SELECT loan_id, period_no, 'after_final' FROM o WHERE after = 1"""


def loan_schedule(wh: Warehouse) -> DataFrame:
    """Contractual servicing schedule of every loan up to the end of the data.

    One row per loan and expected period: its date, instalments due by then and the
    scheduled cumulative interest; the basis for completeness checks and for
    comparing reported interest with the contract.
    """
    return _expected_periods(wh.loan_terms, wh.end).select(
        "loan_id", "period_no", "expected_on", "instalments_due", "scheduled_interest"
    )


def segment_migration(wh: Warehouse) -> DataFrame:
    """Customer segment transitions per month, from the type-2 customer history.

    Each version after a customer's first records a move from the previous version's
    segment to its own; moves are counted per month of the change and (from, to)
    pair, with the number of distinct customers. Versions that only changed the
    score are not segment moves.
    """
    w = Window.partitionBy("customer_id").orderBy("version_no")
    moves = wh.customers.select(
        "customer_id", "valid_from", F.lag("segment").over(w).alias("from_segment"), F.col("segment").alias("to_segment"),
        F.lag("version_no").over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull() & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy(
        F.year("valid_from").alias("year"), F.month("valid_from").alias("month"), "from_segment", "to_segment"
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))


LOAN_SCHEDULE_SQL = WAREHOUSE_SQL + """
, sched AS (SELECT loan_id, disbursed_on, principal, tea, instalments_total,
                   unnest(generate_series(0, instalments_total + 2)) AS k FROM loan_terms)
SELECT loan_id, CAST(k AS SMALLINT) AS period_no, disbursed_on + CAST(30 * k AS INTEGER) AS expected_on,
       CAST(least(k, instalments_total) AS SMALLINT) AS instalments_due,
       CAST(CAST((CAST(principal * tea * k * 1000000 AS HUGEINT) * 2 + 1200) // 2400 AS DECIMAL(18,0)) * 0.0001
            AS DECIMAL(12,4)) AS scheduled_interest
FROM sched WHERE disbursed_on + CAST(30 * k AS INTEGER) <= DATE '2024-12-31'"""

SEGMENT_MIGRATION_SQL = WAREHOUSE_SQL + """
, m AS (SELECT customer_id, valid_from, lag(segment) OVER w AS from_segment, segment AS to_segment,
               lag(version_no) OVER w AS prev_no
        FROM customers WINDOW w AS (PARTITION BY customer_id ORDER BY version_no))
SELECT year(valid_from) AS year, month(valid_from) AS month, from_segment, to_segment,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM m WHERE prev_no IS NOT NULL AND from_segment IS DISTINCT FROM to_segment GROUP BY 1, 2, 3, 4"""
