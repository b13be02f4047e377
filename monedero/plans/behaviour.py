"""Customer-behaviour analyses: RFM, cohorts, churn, reactivation, channel usage, profiles.

Per-customer work starts with a partial aggregate (per customer, per customer-day or
per customer-month), so a customer with a large share of all events is reduced to a
few rows before any window or join that is keyed by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import (
    SUCCESS,
    as_date,
    full_name,
    month_boundaries,
    month_start,
    ratio,
    rfm_tier,
    spanish_number,
)
from monedero.functions.ordering import with_global_tiles
from monedero.operators.loans import PAID_OFF, WRITTEN_OFF
from monedero.plans.warehouse import WAREHOUSE_SQL, Warehouse


def successful(wh: Warehouse) -> DataFrame:
    return wh.transactions.where(F.col("status") == SUCCESS)


def rfm_base(wh: Warehouse, as_of=None) -> DataFrame:
    """Recency, frequency and spend per customer with a current version."""
    as_of = as_date(as_of or wh.as_of)
    per_customer = successful(wh).groupBy("customer_id").agg(
        F.max("txn_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("decimal(24,2)").alias("monetary"),
    )
    customers = wh.current_customers.select("customer_id", "first_name", "last_name")
    return per_customer.join(customers, "customer_id").select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _rfm(base: DataFrame, r_desc: bool, f_desc: bool, m_desc: bool, tiles: int) -> DataFrame:
    def key(column: str, desc: bool):
        return [F.col(column).desc() if desc else F.col(column).asc(), F.col("customer_id").asc()]

    tiled = with_global_tiles(
        base,
        {
            "r_tile": key("recency_days", r_desc),
            "f_tile": key("frequency", f_desc),
            "m_tile": key("monetary", m_desc),
        },
        tiles,
    )
    return tiled.withColumn("tier", rfm_tier(F.col("r_tile"), F.col("f_tile"), F.col("m_tile"))).select(
        "customer_id", "full_name", "recency_days", "frequency", "monetary", "r_tile", "f_tile", "m_tile", "tier"
    )


def rfm_segments(wh: Warehouse, as_of=None, tiles: int = 3) -> DataFrame:
    """RFM tiles as the legacy report defines them: all three in ascending order.

    Tile 1 of frequency and spend is therefore the least active third; the tier
    labels keep their legacy meaning on top of that.
    """
    return _rfm(rfm_base(wh, as_of), False, False, False, tiles)


def rfm_segments_corrected(wh: Warehouse, as_of=None, tiles: int = 3) -> DataFrame:
    """RFM tiles where tile 1 is the best third: most recent, most frequent, highest spend."""
    return _rfm(rfm_base(wh, as_of), False, True, True, tiles)


def _cohorts(wh: Warehouse) -> DataFrame:
    return wh.current_customers.select(
        "customer_id",
        F.year("registered_on").alias("cohort_year"),
        F.month("registered_on").alias("cohort_month"),
    )


def _cohort_activity(wh: Warehouse, horizon: int) -> DataFrame:
    """Distinct active customers per cohort and month offset 0..horizon."""
    active_months = successful(wh).select("customer_id", month_start(F.col("txn_date")).alias("_month")).distinct()
    return (
        active_months.join(_cohorts(wh), "customer_id")
        .withColumn(
            "month_offset",
            month_boundaries(F.make_date("cohort_year", "cohort_month", F.lit(1)), F.col("_month")),
        )
        .where(F.col("month_offset").between(0, horizon))
        .groupBy("cohort_year", "cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def _cohort_sizes(wh: Warehouse) -> DataFrame:
    return _cohorts(wh).groupBy("cohort_year", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_retention(wh: Warehouse, horizon: int = 12) -> DataFrame:
    """Active customers per registration cohort and month offset, offsets without activity absent."""
    pct = F.col("active_customers").cast("decimal(20,0)") * 100 / F.col("cohort_size")
    return (
        _cohort_activity(wh, horizon)
        .join(_cohort_sizes(wh), ["cohort_year", "cohort_month"])
        .select(
            "cohort_year", "cohort_month", "month_offset", "active_customers", "cohort_size",
            spanish_number(pct, 2).alias("retention_pct"),
        )
    )


def cohort_retention_dense(wh: Warehouse, horizon: int = 12) -> DataFrame:
    """Full cohort x offset grid (up to the last business month) with zero where nobody was active."""
    last_month = F.trunc(F.lit(as_date(wh.end)), "MM")
    grid = _cohort_sizes(wh).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("month_offset")
    ).where(F.add_months(F.make_date("cohort_year", "cohort_month", F.lit(1)), F.col("month_offset")) <= last_month)
    return (
        grid.join(_cohort_activity(wh, horizon), ["cohort_year", "cohort_month", "month_offset"], "left")
        .select(
            "cohort_year", "cohort_month", "month_offset",
            F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
            "cohort_size",
        )
        .withColumn("retention", ratio(F.col("active_customers"), F.col("cohort_size")))
    )


def _monthly_counts(wh: Warehouse) -> DataFrame:
    """Transactions of any status per customer (with a current version) and month."""
    counts = wh.transactions.groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("_txns")
    )
    return counts.join(wh.current_customers.select("customer_id", "first_name", "last_name"), "customer_id")


def churn_risk(wh: Warehouse, min_txns: int = 2) -> DataFrame:
    """Each loyal customer's last month ending a streak of three active months present.

    As the legacy report defines it, months without transactions are skipped rather than counted
    as inactive, and the next-month flag is taken after filtering, so it is always null.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    active = F.col("_txns") >= min_txns
    flagged = _monthly_counts(wh).select(
        "customer_id", "first_name", "last_name", "month",
        (active & F.lag(active, 1).over(w) & F.lag(active, 2).over(w)).alias("_loyal"),
    )
    last_loyal = flagged.where("_loyal").groupBy("customer_id").agg(
        F.max_by(F.struct("first_name", "last_name"), "month").alias("_n"), F.max("month").alias("month")
    )
    return last_loyal.select(
        "customer_id",
        full_name(F.col("_n.first_name"), F.col("_n.last_name")).alias("full_name"),
        "month",
        F.lit(None).cast("int").alias("next_flag"),
    )


def churn_risk_dense(wh: Warehouse, min_txns: int = 2) -> DataFrame:
    """Months closing three active calendar months that are followed by an inactive or unknown one.

    Runs over each customer's active months (at most one row per month): a month is
    loyal when the two active months before it are the two calendar months before
    it, and the next active month tells whether the following month was active.
    """
    last_month = F.trunc(F.lit(as_date(wh.end)), "MM")
    active = _monthly_counts(wh).where(F.col("_txns") >= min_txns)
    w = Window.partitionBy("customer_id").orderBy("month")
    loyal = (F.lag("month", 1).over(w) == F.add_months("month", -1)) & (
        F.lag("month", 2).over(w) == F.add_months("month", -2)
    )
    next_active = F.lead("month").over(w) == F.add_months("month", 1)
    next_flag = F.when(F.col("month") >= last_month, F.lit(None)).otherwise(F.coalesce(next_active, F.lit(False)).cast("int"))
    flagged = active.select(
        "customer_id", "first_name", "last_name", "month", loyal.alias("_loyal"), next_flag.cast("int").alias("next_flag")
    )
    return flagged.where(F.col("_loyal") & (F.col("next_flag").isNull() | (F.col("next_flag") == 0))).select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "month", "next_flag"
    )


def reactivated_customers(wh: Warehouse, gap_days: int = 90) -> DataFrame:
    """Successful transactions following a gap of ``gap_days`` or more since the previous one.

    Only the first transaction of a day can follow a gap, so the events are first
    reduced to one row per customer and day (keeping that day's first transaction's
    channel); the per-customer window then runs over days, not events.
    """
    days = successful(wh).groupBy("customer_id", "txn_date").agg(F.min_by("channel_id", "txn_id").alias("channel_id"))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    gaps = days.select(
        "customer_id", "channel_id", F.col("txn_date").alias("reactivated_on"),
        F.lag("txn_date").over(w).alias("previous_on"),
    ).withColumn("gap_days", F.datediff("reactivated_on", "previous_on"))
    channels = wh.channels.select("channel_id", "channel_name")
    return (
        gaps.where(F.col("gap_days") >= gap_days)
        .join(F.broadcast(channels), "channel_id")
        .select("customer_id", "channel_name", "reactivated_on", "previous_on", "gap_days")
    )


def customer_activation(wh: Warehouse) -> DataFrame:
    """First transaction of each customer, whatever its status, and the days it took.

    Days count from registration: negative when the transaction came first, null without one.
    """
    first = wh.transactions.groupBy("customer_id").agg(F.min("txn_date").alias("first_txn_on"))
    return (
        wh.current_customers.select("customer_id", "registered_on")
        .join(first, "customer_id", "left")
        .withColumn("days_to_first_txn", F.datediff("first_txn_on", "registered_on"))
    )


def channel_reliability(wh: Warehouse) -> DataFrame:
    """Failed and reversed transactions per month and channel, and the main reason for failure.

    Rows are first counted by reason, so the busiest channel reaches the second step as a few
    rows. Of equally frequent reasons the first in code-point order counts.
    """
    month = [F.year("txn_date").alias("year"), F.month("txn_date").alias("month")]
    failed = F.col("status") == "Fallida"
    by_reason = (
        wh.transactions.select(*month, "channel_id", "status", "amount", "response_ms", "failure_reason")
        .join(wh.channels.select("channel_id", "channel_name"), "channel_id")
        .groupBy("year", "month", "channel_name", F.when(failed, F.col("failure_reason")).alias("reason"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if(failed).alias("failed"),
            F.count_if(F.col("status") == "Revertida").alias("reversed"),
            F.sum(F.when(failed, F.col("amount"))).alias("amount"),
            F.sum("response_ms").alias("ms"),
            F.count("response_ms").alias("timed"),
        )
    )
    main = F.min(F.when(F.col("reason").isNotNull(), F.struct(-F.col("failed"), F.col("reason").alias("reason"))))
    return by_reason.groupBy("year", "month", "channel_name").agg(
        F.sum("txns").alias("txn_count"),
        F.sum("failed").alias("failed_count"),
        F.sum("reversed").alias("reversed_count"),
        (F.sum("failed") / F.sum("txns")).alias("failure_rate"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("failed_amount"),
        F.try_divide(F.sum("ms"), F.sum("timed")).alias("mean_response_ms"),
        main["reason"].alias("top_reason"),
    )


def channel_usage(wh: Warehouse) -> DataFrame:
    """Successful transactions per segment and channel with their share of all of them."""
    per_customer = successful(wh).groupBy("customer_id", "channel_id").agg(F.count(F.lit(1)).alias("_rows"))
    channels = wh.channels.select("channel_id", "channel_name")
    grouped = (
        per_customer.join(wh.current_customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "channel_id")
        .agg(F.sum("_rows").alias("_rows"))
        .join(F.broadcast(channels), "channel_id")
        .groupBy("segment", "channel_name")
        .agg(F.sum("_rows").alias("txn_count"))
    )
    grand = F.sum("txn_count").over(Window.partitionBy())
    pct = F.col("txn_count").cast("decimal(20,0)") * 100 / grand
    return grouped.select("segment", "channel_name", "txn_count", spanish_number(pct, 2).alias("pct_of_total"))


def customer_360(wh: Warehouse) -> DataFrame:
    """One profile row per current customer: attributes, wallet activity and loan position."""
    activity = successful(wh).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("successful_txns"),
        F.sum("amount").cast("decimal(24,2)").alias("successful_amount"),
        F.max("txn_date").alias("last_txn_date"),
    )
    is_open = ~F.col("status_key").isin(WRITTEN_OFF, PAID_OFF)
    loans = wh.latest_snapshots.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(is_open, 1)).alias("open_loans"),
        F.max(F.when(is_open, F.col("dpd"))).alias("max_dpd"),
        F.count(F.when(F.col("status_key") == WRITTEN_OFF, 1)).alias("written_off_loans"),
    )
    zero = F.lit(0).cast("long")
    return (
        wh.current_customers.select("customer_id", "segment", "risk_level", "district")
        .join(activity, "customer_id", "left")
        .join(loans, "customer_id", "left")
        .select(
            "customer_id", "segment", "risk_level", "district",
            F.coalesce("successful_txns", zero).alias("successful_txns"),
            F.coalesce("successful_amount", F.lit(0).cast("decimal(24,2)")).alias("successful_amount"),
            "last_txn_date",
            F.coalesce("loans", zero).alias("loans"),
            F.coalesce("open_loans", zero).alias("open_loans"),
            "max_dpd",
            F.coalesce("written_off_loans", zero).alias("written_off_loans"),
        )
    )


# Reference SQL (DuckDB) for the analyses above, appended to the warehouse CTEs.
_FULL_NAME_SQL = "coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')"
_RFM_SQL = WAREHOUSE_SQL + f"""
, b AS (SELECT t.customer_id, {_FULL_NAME_SQL} AS full_name,
               CAST(DATE '2024-12-31' - max(t.txn_date) AS INTEGER) AS recency_days, count(*) AS frequency,
               CAST(sum(t.amount) AS DECIMAL(24,2)) AS monetary
        FROM ok_tx t JOIN cur c ON c.customer_id = t.customer_id GROUP BY t.customer_id, c.first_name, c.last_name),
s AS (SELECT *, CAST(ntile(3) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_tile,
             CAST(ntile(3) OVER (ORDER BY frequency {{f}}, customer_id) AS INTEGER) AS f_tile,
             CAST(ntile(3) OVER (ORDER BY monetary {{m}}, customer_id) AS INTEGER) AS m_tile FROM b)
SELECT customer_id, full_name, recency_days, frequency, monetary, r_tile, f_tile, m_tile,
       CASE WHEN r_tile = 1 AND f_tile = 1 AND m_tile = 1 THEN 'GOLDEN'
            WHEN r_tile <= 2 AND f_tile <= 2 AND m_tile <= 2 THEN 'SILVER' ELSE 'BRONZE' END AS tier
FROM s"""
RFM_SEGMENTS_SQL = _RFM_SQL.format(f="ASC", m="ASC")
RFM_SEGMENTS_CORRECTED_SQL = _RFM_SQL.format(f="DESC", m="DESC")

_COHORT_SQL = """
, co AS (SELECT customer_id, year(registered_on) AS cy, month(registered_on) AS cm FROM cur),
sz AS (SELECT cy, cm, count(*) AS cohort_size FROM co GROUP BY 1, 2),
act AS (SELECT co.cy, co.cm, (year(t.txn_date) - co.cy) * 12 + month(t.txn_date) - co.cm AS off, t.customer_id
        FROM ok_tx t JOIN co ON co.customer_id = t.customer_id),
ret AS (SELECT cy, cm, off, count(DISTINCT customer_id) AS active_customers FROM act
        WHERE off BETWEEN 0 AND 12 GROUP BY 1, 2, 3)"""

COHORT_RETENTION_SQL = WAREHOUSE_SQL + _COHORT_SQL + """
SELECT CAST(r.cy AS INTEGER) AS cohort_year, CAST(r.cm AS INTEGER) AS cohort_month, CAST(r.off AS INTEGER) AS month_offset,
       r.active_customers, sz.cohort_size,
       translate(format('{:,.2f}', round(r.active_customers * 100.0 / sz.cohort_size, 2)), ',.', '.,') AS retention_pct
FROM ret r JOIN sz ON sz.cy = r.cy AND sz.cm = r.cm"""

COHORT_RETENTION_DENSE_SQL = WAREHOUSE_SQL + _COHORT_SQL + """
, grid AS (SELECT sz.*, o.off FROM sz CROSS JOIN generate_series(0, 12) o(off)
           WHERE make_date(CAST(sz.cy AS INTEGER), CAST(sz.cm AS INTEGER), 1) + to_months(CAST(o.off AS INTEGER))
                 <= DATE '2024-12-01')
SELECT CAST(g.cy AS INTEGER) AS cohort_year, CAST(g.cm AS INTEGER) AS cohort_month, CAST(g.off AS INTEGER) AS month_offset,
       coalesce(r.active_customers, 0) AS active_customers, g.cohort_size,
       coalesce(r.active_customers, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN ret r ON r.cy = g.cy AND r.cm = g.cm AND r.off = g.off"""

_MONTHLY_SQL = """
, mm AS (SELECT t.customer_id, CAST(date_trunc('month', t.txn_date) AS DATE) AS month, count(*) AS n
         FROM transactions t JOIN cur c ON c.customer_id = t.customer_id GROUP BY 1, 2)"""

CHURN_RISK_SQL = WAREHOUSE_SQL + _MONTHLY_SQL + f"""
, sq AS (SELECT *, lag(n >= 2, 1) OVER w AS a1, lag(n >= 2, 2) OVER w AS a2 FROM mm
         WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
loyal AS (SELECT customer_id, max(month) AS month FROM sq WHERE n >= 2 AND a1 AND a2 GROUP BY 1)
SELECT l.customer_id, {_FULL_NAME_SQL} AS full_name, l.month, CAST(NULL AS INTEGER) AS next_flag
FROM loyal l JOIN cur c ON c.customer_id = l.customer_id"""

CHURN_RISK_DENSE_SQL = WAREHOUSE_SQL + _MONTHLY_SQL + f"""
, act AS (SELECT customer_id, month FROM mm WHERE n >= 2),
flagged AS (
  SELECT a.customer_id, a.month,
         CAST(CASE WHEN a.month >= DATE '2024-12-01' THEN NULL WHEN nx.customer_id IS NOT NULL THEN 1 ELSE 0 END
              AS INTEGER) AS next_flag
  FROM act a
  JOIN act p1 ON p1.customer_id = a.customer_id AND p1.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  JOIN act p2 ON p2.customer_id = a.customer_id AND p2.month = CAST(a.month - INTERVAL 2 MONTH AS DATE)
  LEFT JOIN act nx ON nx.customer_id = a.customer_id AND nx.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))
SELECT f.customer_id, {_FULL_NAME_SQL} AS full_name, f.month, f.next_flag
FROM flagged f JOIN cur c ON c.customer_id = f.customer_id WHERE f.next_flag IS NULL OR f.next_flag = 0"""

REACTIVATED_CUSTOMERS_SQL = WAREHOUSE_SQL + """
, o AS (SELECT customer_id, channel_id, txn_date,
               lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date, txn_id) AS previous_on FROM ok_tx)
SELECT o.customer_id, c.channel_name, o.txn_date AS reactivated_on, o.previous_on,
       CAST(o.txn_date - o.previous_on AS INTEGER) AS gap_days
FROM o JOIN chan c ON c.channel_id = o.channel_id WHERE o.txn_date - o.previous_on >= 90"""

CUSTOMER_ACTIVATION_SQL = WAREHOUSE_SQL + """
SELECT c.customer_id, c.registered_on, min(t.txn_date) AS first_txn_on,
       CAST(min(t.txn_date) - c.registered_on AS INTEGER) AS days_to_first_txn
FROM cur c LEFT JOIN transactions t ON t.customer_id = c.customer_id GROUP BY 1, 2"""

CHANNEL_RELIABILITY_SQL = WAREHOUSE_SQL + """
, e AS (SELECT year(t.txn_date) AS year, month(t.txn_date) AS month, c.channel_name, t.*
        FROM transactions t JOIN chan c ON c.channel_id = t.channel_id)
, r AS (SELECT year, month, channel_name, failure_reason,
               row_number() OVER (PARTITION BY year, month, channel_name ORDER BY count(*) DESC, failure_reason) AS place
        FROM e WHERE status = 'Fallida' AND failure_reason IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT e.year, e.month, e.channel_name, count(*) AS txn_count,
       count(*) FILTER (status = 'Fallida') AS failed_count, count(*) FILTER (status = 'Revertida') AS reversed_count,
       (count(*) FILTER (status = 'Fallida'))::DOUBLE / count(*) AS failure_rate,
       coalesce(sum(amount) FILTER (status = 'Fallida'), 0)::DECIMAL(24, 2) AS failed_amount,
       avg(response_ms) AS mean_response_ms, max(r.failure_reason) AS top_reason
FROM e LEFT JOIN r ON r.place = 1 AND r.year = e.year AND r.month = e.month AND r.channel_name = e.channel_name
GROUP BY 1, 2, 3"""

CHANNEL_USAGE_SQL = WAREHOUSE_SQL + """
, g AS (SELECT c.segment, ch.channel_name, count(*) AS txn_count
        FROM ok_tx t JOIN cur c ON c.customer_id = t.customer_id JOIN chan ch ON ch.channel_id = t.channel_id
        GROUP BY 1, 2)
SELECT segment, channel_name, txn_count,
       translate(format('{:,.2f}', round(txn_count * 100.0 / sum(txn_count) OVER (), 2)), ',.', '.,') AS pct_of_total
FROM g"""

CUSTOMER_360_SQL = WAREHOUSE_SQL + """
, a AS (SELECT customer_id, count(*) AS n, sum(amount) AS amt, max(txn_date) AS last_day FROM ok_tx GROUP BY 1),
l AS (SELECT customer_id, count(*) AS loans, count(*) FILTER (WHERE status_key NOT IN (5, 6)) AS open_loans,
             max(dpd) FILTER (WHERE status_key NOT IN (5, 6)) AS max_dpd,
             count(*) FILTER (WHERE status_key = 5) AS written_off_loans
      FROM latest_snap GROUP BY 1)
SELECT c.customer_id, c.segment, c.risk_level, c.district, coalesce(a.n, 0) AS successful_txns,
       CAST(coalesce(a.amt, 0) AS DECIMAL(24,2)) AS successful_amount, a.last_day AS last_txn_date,
       coalesce(l.loans, 0) AS loans, coalesce(l.open_loans, 0) AS open_loans, l.max_dpd,
       coalesce(l.written_off_loans, 0) AS written_off_loans
FROM cur c LEFT JOIN a ON a.customer_id = c.customer_id LEFT JOIN l ON l.customer_id = c.customer_id"""
