"""Month-end closes as they were published, against what is known about them now.

The books of a month close a few days after its end, with the servicing reports and loans
recorded by then. Late and corrected reports change the picture afterwards. Each report is
therefore followed through the closes in which it counted, without building every close anew:
a report counts from the first close that knew it until a later report of its period, or a
later period of its loan, takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import as_date, in_span
from monedero.operators.loans import POSITION_COLUMNS, instalment_count, loan_status
from monedero.plans.risk import month_end_portfolio, portfolio_of_states
from monedero.plans.warehouse import WAREHOUSE_SQL, Warehouse

CLOSING_DAYS = 5  # from the month's end until its books close
LOAN_COLUMNS = ["customer_id", "product_id", "disbursed_on", "principal", "tea", "term_days", "channel_code", "refinanced"]


def _first_close(recorded: Column) -> Column:
    """First day of the first month whose close knows what was ``recorded`` then."""
    return F.trunc(F.date_sub(F.to_date(recorded), CLOSING_DAYS), "MM")


def _versions(rows: DataFrame, key: list[str], recorded: str, ties: list[str]) -> DataFrame:
    """Rows of each ``key`` with the months ``known`` and ``replaced`` between which they count.

    Among rows recorded at the same time, the one with the smallest ``ties`` counts.
    """
    order = [F.col(recorded).asc(), *[F.col(c).desc_nulls_first() for c in ties]]
    following = F.lead("known").over(Window.partitionBy(*key).orderBy(*order))
    dated = rows.where(F.col(recorded).isNotNull()).withColumn("known", _first_close(F.col(recorded)))
    return dated.withColumn("replaced", following)


def closed_states(wh: Warehouse) -> DataFrame:
    """Each loan's state at every ``month_end`` as its close knew it."""
    start, end = (F.trunc(F.lit(as_date(day)), "MM") for day in (wh.start, wh.end))
    ties = [c for c in POSITION_COLUMNS if c not in ("loan_id", "period_no", "reported_at")]
    # All steps work within one loan: one exchange serves them.
    reports = wh.sources.loan_positions.select(*POSITION_COLUMNS).repartition("loan_id")
    versions = _versions(reports, ["loan_id", "period_no"], "reported_at", ties).withColumn(
        "usable", in_span(F.col("snapshot_on"), wh.start, wh.end)
    )
    # From ``settled`` on, every close has the period, dated no earlier than its earliest report.
    period = Window.partitionBy("loan_id", "period_no")
    settled = F.greatest(F.min("known").over(period), F.trunc(F.max("snapshot_on").over(period), "MM"), start)
    later = Window.partitionBy("loan_id").orderBy(F.unix_date("snapshot_on")).rangeBetween(1, Window.unboundedFollowing)
    versions = versions.withColumn(
        "settled",
        F.when(F.min("usable").over(period) & (F.col("snapshot_on") == F.min("snapshot_on").over(period)), settled),
    ).withColumn("outdated", F.min("settled").over(later))
    last = F.least(F.add_months("replaced", -1), F.add_months("outdated", -1), end)
    counting = (
        versions.where("usable")
        # The state is that of the month's end, so the snapshot's own month is the first to have it.
        .withColumns({"first": F.greatest("known", F.trunc("snapshot_on", "MM"), start), "last": last})
        .where("first <= last")
        .withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    )
    state = F.struct("snapshot_on", "period_no", "balance", "overdue", "dpd", "written_off")
    states = counting.groupBy("loan_id", "month").agg(F.max_by(state, F.struct("snapshot_on", "period_no")).alias("s"))
    terms = _versions(wh.sources.loans, ["loan_id"], "recorded_at", LOAN_COLUMNS).select(
        "loan_id", "known", "replaced", instalment_count(F.col("term_days")).alias("instalments_total")
    )
    return (
        states.join(terms, "loan_id")
        .where((F.col("month") >= F.col("known")) & (F.col("replaced").isNull() | (F.col("month") < F.col("replaced"))))
        .select("loan_id", F.last_day("month").alias("month_end"), "s.*", "instalments_total")
        .withColumn("overdue", F.coalesce("overdue", F.lit(0).cast("decimal(14,2)")))
        .withColumn("status_key", loan_status(*(F.col(c) for c in ("period_no", "instalments_total", "dpd", "written_off"))))
    )


def restate_month_ends(wh: Warehouse) -> DataFrame:
    """How far each published month-end portfolio has moved since, by status."""
    key, figures = ["month_end", "status_key"], {"loans": "loans", "total_balance": "balance", "provision": "provision"}

    def renamed(portfolio: DataFrame, side: str) -> DataFrame:
        return portfolio.select(*key, *[F.col(c).alias(f"{side}_{name}") for c, name in figures.items()])

    closed = renamed(portfolio_of_states(closed_states(wh), wh), "closed")
    both = closed.join(renamed(month_end_portfolio(wh), "current"), key, "full")
    both = both.na.fill(0, ["closed_loans", "current_loans"])
    none = F.lit(0).cast("decimal(24,2)")
    amounts = [f"{side}_{name}" for side in ("closed", "current") for name in ("balance", "provision")]
    both = both.withColumns({name: F.coalesce(name, none) for name in amounts})

    def change(name: str) -> Column:
        return (F.col(f"current_{name}") - F.col(f"closed_{name}")).cast("decimal(24,2)").alias(f"{name}_change")

    return both.select(
        *key, "closed_loans", "current_loans", "closed_balance", "current_balance", change("balance"),
        "closed_provision", "current_provision", change("provision"),
    )


# Builds every close anew from the rows recorded by then.
RESTATE_MONTH_ENDS_SQL = WAREHOUSE_SQL + """
, me AS (SELECT last_day(CAST(d AS DATE)) AS month_end
         FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)),
known_loans AS (
  SELECT me.month_end, l.loan_id, greatest(1, l.term_days // 30) AS n
  FROM me JOIN loans l ON CAST(l.recorded_at AS DATE) <= me.month_end + 5
  QUALIFY row_number() OVER (PARTITION BY me.month_end, l.loan_id ORDER BY recorded_at DESC, customer_id, product_id,
                             disbursed_on, principal, tea, term_days, channel_code, refinanced) = 1),
known_reports AS (
  SELECT me.month_end, p.* FROM me JOIN loan_positions p ON CAST(p.reported_at AS DATE) <= me.month_end + 5
  QUALIFY row_number() OVER (PARTITION BY me.month_end, p.loan_id, p.period_no
                             ORDER BY reported_at DESC, snapshot_on, balance, overdue, accrued_interest, dpd,
                                      instalments_paid, written_off) = 1),
closed_rows AS (
  SELECT r.month_end, r.snapshot_on, r.balance,
         CASE WHEN r.period_no >= l.n AND r.dpd = 0 THEN 6 WHEN r.written_off OR r.dpd > 120 THEN 5
              WHEN r.dpd = 0 THEN 1 WHEN r.dpd <= 30 THEN 2 WHEN r.dpd <= 60 THEN 3 ELSE 4 END AS status_key
  FROM known_reports r JOIN known_loans l ON l.loan_id = r.loan_id AND l.month_end = r.month_end
  WHERE r.snapshot_on BETWEEN DATE '2022-01-01' AND r.month_end
  QUALIFY row_number() OVER (PARTITION BY r.month_end, r.loan_id ORDER BY r.snapshot_on DESC, r.period_no DESC) = 1),
current_rows AS (
  SELECT me.month_end, s.snapshot_on, s.balance, s.status_key
  FROM me JOIN loan_snapshots s ON s.snapshot_on <= me.month_end
  QUALIFY row_number() OVER (PARTITION BY me.month_end, s.loan_id ORDER BY s.snapshot_on DESC, s.period_no DESC) = 1),
both_closes AS (SELECT *, 0 AS now FROM closed_rows UNION ALL SELECT *, 1 AS now FROM current_rows),
figures AS (
  SELECT b.month_end, b.status_key, count(*) FILTER (WHERE now = 0) AS closed_loans,
         count(*) FILTER (WHERE now = 1) AS current_loans,
         coalesce(sum(balance) FILTER (WHERE now = 0), 0) AS closed_balance,
         coalesce(sum(balance) FILTER (WHERE now = 1), 0) AS current_balance,
         coalesce(sum(round(balance * provision_rate, 2)) FILTER (WHERE now = 0), 0) AS closed_provision,
         coalesce(sum(round(balance * provision_rate, 2)) FILTER (WHERE now = 1), 0) AS current_provision
  FROM both_closes b JOIN loan_statuses t ON t.status_key = b.status_key
  WHERE NOT (b.status_key = 6 AND b.snapshot_on < date_trunc('month', b.month_end)) GROUP BY 1, 2)
SELECT month_end, status_key, closed_loans, current_loans, closed_balance, current_balance,
       current_balance - closed_balance AS balance_change, closed_provision, current_provision,
       current_provision - closed_provision AS provision_change
FROM figures"""
