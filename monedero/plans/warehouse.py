"""The warehouse as lazy DataFrames derived from one set of source tables.

Nothing is computed when a table is first asked for: each property returns a plan,
and an analysis that uses three columns of the transaction fact lets Catalyst prune
the rest all the way down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from monedero.functions.columns import AS_OF, BUSINESS_END, BUSINESS_START
from monedero.operators.calendar import build_calendar
from monedero.operators.customers import build_customer_versions, current_versions
from monedero.operators.loans import build_loan_snapshots, build_loan_terms, latest_snapshot_per_loan
from monedero.operators.merchants import build_merchant_dimension
from monedero.operators.transactions import TransactionRules, build_transactions
from monedero.sources.reader import Sources, read_sources


class Warehouse:
    """Dimensions, facts and quarantines built from ``sources``."""

    def __init__(self, spark: SparkSession, sources: Sources, start=BUSINESS_START, end=BUSINESS_END, as_of=AS_OF,
                 materialize: bool = False):
        self.spark = spark
        self.sources = sources
        self.start, self.end, self.as_of = start, end, as_of
        # Checkpoint the classified events and reports when both a fact and its
        # quarantine will be written, so each source is deduplicated once.
        self.materialize = materialize

    @classmethod
    def from_path(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Warehouse":
        return cls(spark, read_sources(spark, source_dir), **kwargs)

    # Dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.spark, self.sources.holidays, self.start, self.end)

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_versions(
            self.sources.customer_signups, self.sources.profile_changes, self.end, self.as_of
        )

    @cached_property
    def current_customers(self) -> DataFrame:
        return current_versions(self.customers)

    @cached_property
    def merchants(self) -> DataFrame:
        return build_merchant_dimension(self.sources.merchants)

    @property
    def products(self) -> DataFrame:
        return self.sources.products

    @property
    def channels(self) -> DataFrame:
        return self.sources.channels

    @property
    def loan_statuses(self) -> DataFrame:
        return self.sources.loan_statuses

    @cached_property
    def loan_terms(self) -> DataFrame:
        return build_loan_terms(self.sources.loans, self.sources.channels)

    # Facts and quarantines
    @cached_property
    def _transactions(self):
        s = self.sources
        return build_transactions(
            s.wallet_txns, s.customer_signups, s.products, s.merchants, s.channels,
            TransactionRules(self.start, self.end), self.materialize,
        )

    @property
    def transactions(self) -> DataFrame:
        return self._transactions.fact

    @property
    def transaction_rejects(self) -> DataFrame:
        return self._transactions.rejects

    @cached_property
    def _snapshots(self):
        s = self.sources
        return build_loan_snapshots(s.loan_positions, s.loans, s.channels, self.start, self.end, self.materialize)

    @property
    def loan_snapshots(self) -> DataFrame:
        return self._snapshots.fact

    @property
    def position_rejects(self) -> DataFrame:
        return self._snapshots.rejects

    @cached_property
    def latest_snapshots(self) -> DataFrame:
        return latest_snapshot_per_loan(self.loan_snapshots)


# Reference SQL (DuckDB dialect) for the warehouse tables, written independently of
# the DataFrame code above. Each analysis appends its own SELECT to these CTEs; tests
# run both over the same source tables and compare the results.
WAREHOUSE_SQL = """
WITH
sig AS (
  SELECT * FROM customer_signups
  QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, first_name, last_name, doc_type, doc_number, birth_date, gender, district,
             department, education, acquisition_channel, registered_on, segment, score) = 1
),
chg_events AS (
  SELECT s.customer_id, s.registered_on AS day, s.segment, s.score,
         0 AS src, NULL::DATE AS eff, NULL::TIMESTAMP AS rec, NULL::BIGINT AS cid
  FROM sig s
  UNION ALL
  SELECT c.customer_id, greatest(c.effective_on, s.registered_on), c.segment, c.score,
         1, c.effective_on, c.recorded_at, c.change_id
  FROM profile_changes c JOIN sig s ON s.customer_id = c.customer_id
  WHERE c.effective_on <= DATE '2024-12-31'
),
chg_state AS (
  SELECT customer_id, day,
         last_value(segment IGNORE NULLS) OVER run AS segment,
         last_value(score IGNORE NULLS) OVER run AS score,
         row_number() OVER (PARTITION BY customer_id, day ORDER BY src DESC, eff DESC, rec DESC, cid DESC) AS last_of_day
  FROM chg_events
  WINDOW run AS (PARTITION BY customer_id ORDER BY src, eff, rec, cid
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
day_state AS (
  SELECT customer_id, day, segment, score,
         lag(day) OVER w AS p_day, lag(segment) OVER w AS p_segment, lag(score) OVER w AS p_score
  FROM chg_state WHERE last_of_day = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
ver AS (
  SELECT customer_id, day AS valid_from, segment, score,
         CASE WHEN score < 300 THEN 300 WHEN score > 950 THEN 950 ELSE score END AS clamped
  FROM day_state
  WHERE p_day IS NULL OR p_segment IS DISTINCT FROM segment OR p_score IS DISTINCT FROM score
),
customers AS (
  SELECT v.customer_id,
         CAST(row_number() OVER w AS INTEGER) AS version_no,
         v.valid_from,
         lead(v.valid_from) OVER w - 1 AS valid_to,
         lead(v.valid_from) OVER w IS NULL AS is_current,
         s.first_name, s.last_name, s.doc_type, s.doc_number, s.birth_date,
         CAST(floor((DATE '2024-12-31' - s.birth_date) / 365) AS INTEGER) AS age,
         s.gender, s.district, s.department, s.education, v.segment,
         CAST(v.clamped AS SMALLINT) AS score,
         CASE WHEN v.clamped >= 750 THEN 'Bajo' WHEN v.clamped >= 600 THEN 'Medio'
              WHEN v.clamped >= 450 THEN 'Alto' WHEN v.clamped IS NOT NULL THEN 'Muy Alto' END AS risk_level,
         s.acquisition_channel, s.registered_on
  FROM ver v JOIN sig s ON s.customer_id = v.customer_id
  WINDOW w AS (PARTITION BY v.customer_id ORDER BY v.valid_from)
),
cur AS (SELECT * FROM customers WHERE is_current),
chan AS (SELECT channel_id, channel_name, channel_type, op_cost,
                row_number() OVER (ORDER BY channel_id) AS pos FROM channels),
first_chan AS (SELECT channel_id FROM chan WHERE pos = 1),
merchant_dim AS (
  SELECT merchant_id, merchant_name, tax_id, trade, trade_category, size, district, department, mdr,
         is_active, affiliated_on FROM merchants
  UNION ALL
  SELECT 'COM0000', 'Sin comercio (P2P)', NULL, 'N/A', 'N/A', 'Micro', NULL, NULL, 0, true, DATE '2022-01-01'
),
tx_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id
    ORDER BY ingested_at, customer_id, product_id, merchant_id, channel_code, txn_ts, amount, status,
             failure_reason, response_ms) AS arrival
  FROM wallet_txns
),
tx_tagged AS (
  SELECT t.*,
         CASE WHEN NOT coalesce(CAST(t.txn_ts AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2024-12-31', false)
                THEN 'outside_calendar'
              WHEN t.customer_id NOT IN (SELECT customer_id FROM customer_signups) THEN 'unknown_customer'
              WHEN t.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
  FROM tx_ranked t WHERE arrival = 1
),
tx_priced AS (
  SELECT t.txn_id, t.customer_id, t.product_id, coalesce(t.merchant_id, 'COM0000') AS merchant_id,
         coalesce(c.channel_id, (SELECT channel_id FROM first_chan)) AS channel_id,
         t.txn_ts, CAST(t.txn_ts AS DATE) AS txn_date, t.amount, t.status,
         CAST(CASE WHEN t.status = 'Exitosa' THEN round(t.amount * coalesce(m.mdr, 0), 4) ELSE 0 END
              AS DECIMAL(10,4)) AS fee,
         CASE WHEN t.status = 'Exitosa' THEN NULL ELSE t.failure_reason END AS failure_reason,
         t.response_ms, t.ingested_at
  FROM tx_tagged t
  LEFT JOIN chan c ON c.pos = t.channel_code
  LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
  WHERE t.reason IS NULL
),
transactions AS (
  SELECT p.txn_id, p.customer_id, p.product_id, p.merchant_id, p.channel_id, p.txn_ts, p.txn_date,
         p.amount, p.status, p.fee, CAST(c.op_cost AS DECIMAL(10,4)) AS op_cost,
         CAST(p.fee - c.op_cost AS DECIMAL(11,4)) AS margin, p.failure_reason, p.response_ms,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.txn_ts, p.txn_id) = 1 AS is_first_txn,
         p.ingested_at
  FROM tx_priced p JOIN chan c ON c.channel_id = p.channel_id
),
ok_tx AS (SELECT * FROM transactions WHERE status = 'Exitosa'),
ln AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY recorded_at DESC, customer_id, product_id, disbursed_on, principal, tea, term_days,
             channel_code, refinanced) = 1
),
loan_terms AS (
  SELECT l.loan_id, l.customer_id, l.product_id,
         coalesce(c.channel_id, (SELECT channel_id FROM first_chan)) AS channel_id,
         l.disbursed_on, l.principal, l.tea, l.term_days,
         CAST(greatest(1, l.term_days // 30) AS SMALLINT) AS instalments_total,
         CAST(round(CASE WHEN l.tea = 0 THEN l.principal::DOUBLE / greatest(1, l.term_days // 30)
                         ELSE l.principal::DOUBLE * (l.tea::DOUBLE / 12)
                              / (1 - pow(1 + l.tea::DOUBLE / 12, -greatest(1, l.term_days // 30))) END, 2)
              AS DECIMAL(10,2)) AS instalment,
         l.disbursed_on + CAST(l.term_days AS INTEGER) AS maturity_on,
         l.refinanced,
         row_number() OVER (PARTITION BY l.customer_id ORDER BY l.disbursed_on, l.loan_id) = 1 AS is_first_loan
  FROM ln l LEFT JOIN chan c ON c.pos = l.channel_code
),
pos_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id, period_no
    ORDER BY reported_at DESC, snapshot_on, balance, overdue, accrued_interest, dpd, instalments_paid,
             written_off) AS report
  FROM loan_positions
),
loan_snapshots AS (
  SELECT p.loan_id, p.period_no, p.snapshot_on, t.customer_id, t.product_id, t.channel_id, t.disbursed_on,
         t.principal, t.tea, t.term_days, t.maturity_on, t.instalments_total, p.instalments_paid,
         CAST(CASE WHEN p.dpd % 30 > 15 THEN p.dpd // 30 + 1
                   WHEN p.dpd % 30 = 15 THEN p.dpd // 30 + (p.dpd // 30) % 2
                   ELSE p.dpd // 30 END AS SMALLINT) AS instalments_late,
         p.balance, CAST(coalesce(p.overdue, 0) AS DECIMAL(14,2)) AS overdue, p.accrued_interest, p.dpd,
         p.written_off, t.refinanced,
         CAST(CASE WHEN p.period_no >= t.instalments_total AND p.dpd = 0 THEN 6
                   WHEN p.written_off OR p.dpd > 120 THEN 5
                   WHEN p.dpd = 0 THEN 1 WHEN p.dpd <= 30 THEN 2 WHEN p.dpd <= 60 THEN 3
                   ELSE 4 END AS INTEGER) AS status_key,
         t.is_first_loan
  FROM pos_ranked p JOIN loan_terms t ON t.loan_id = p.loan_id
  WHERE p.report = 1 AND p.snapshot_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
),
latest_snap AS (
  SELECT * FROM loan_snapshots
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY period_no DESC) = 1
)
"""

# Reference SQL for the stored warehouse tables themselves.
CUSTOMER_VERSIONS_SQL = WAREHOUSE_SQL + "SELECT * FROM customers"
TRANSACTION_FACT_SQL = WAREHOUSE_SQL + "SELECT * FROM transactions"
LOAN_TERMS_SQL = WAREHOUSE_SQL + "SELECT * FROM loan_terms"
LOAN_SNAPSHOT_FACT_SQL = WAREHOUSE_SQL + "SELECT * FROM loan_snapshots"
MERCHANT_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM merchant_dim"
TRANSACTION_REJECTS_SQL = WAREHOUSE_SQL + """
SELECT txn_id, customer_id, product_id, merchant_id, channel_code, txn_ts, amount, status, failure_reason,
       response_ms, ingested_at, reason FROM tx_tagged WHERE reason IS NOT NULL
UNION ALL
SELECT txn_id, customer_id, product_id, merchant_id, channel_code, txn_ts, amount, status, failure_reason,
       response_ms, ingested_at, 'duplicate' FROM tx_ranked WHERE arrival > 1"""
POSITION_REJECTS_SQL = WAREHOUSE_SQL + """
SELECT loan_id, period_no, snapshot_on, balance, overdue, accrued_interest, dpd, instalments_paid, written_off,
       reported_at,
       CASE WHEN snapshot_on NOT BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' THEN 'outside_calendar'
            ELSE 'unknown_loan' END AS reason
FROM pos_ranked
WHERE report = 1 AND (snapshot_on NOT BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
                      OR loan_id NOT IN (SELECT loan_id FROM loans))
UNION ALL
SELECT loan_id, period_no, snapshot_on, balance, overdue, accrued_interest, dpd, instalments_paid, written_off,
       reported_at, 'superseded' FROM pos_ranked WHERE report > 1"""

CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS day, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(d)] AS month_name,
       weekofyear(d) AS iso_week, day(d) AS day_of_month, isodow(d) AS weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
       isodow(d) >= 6 AS is_weekend, h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name,
       day(d) = 15 OR d = last_day(d) AS is_payday, d = last_day(d) AS is_month_end
FROM (SELECT CAST(t AS DATE) AS d FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(t)) days
LEFT JOIN (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays GROUP BY 1) h ON h.holiday_date = days.d"""

PUBLISHED_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT 'calendar' AS table_name, CAST(1096 AS BIGINT) AS row_count
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'merchants', count(*) FROM merchant_dim
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'channels', count(*) FROM channels
UNION ALL SELECT 'loan_statuses', count(*) FROM loan_statuses
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'loan_snapshots', count(*) FROM loan_snapshots
UNION ALL SELECT 'transaction_rejects', (SELECT count(*) FROM tx_tagged WHERE reason IS NOT NULL)
                                        + (SELECT count(*) FROM tx_ranked WHERE arrival > 1)
UNION ALL SELECT 'position_rejects', (SELECT count(*) FROM loan_positions) - (SELECT count(*) FROM loan_snapshots)"""

INCREMENTAL_TRANSACTIONS_SQL = WAREHOUSE_SQL + """
SELECT txn_id, customer_id, product_id, merchant_id, channel_id, txn_ts, txn_date, amount, status, fee, margin,
       is_first_txn FROM transactions"""
STREAMED_TRANSACTIONS_SQL = WAREHOUSE_SQL + """
SELECT txn_id, customer_id, product_id, merchant_id, channel_id, txn_ts, txn_date, amount, status, fee, op_cost,
       margin FROM transactions"""
MERGED_POSITIONS_SQL = WAREHOUSE_SQL + """
SELECT loan_id, period_no, snapshot_on, balance, overdue, accrued_interest, dpd, instalments_paid, written_off,
       status_key FROM loan_snapshots"""
STREAMED_POSITIONS_SQL = WAREHOUSE_SQL + """
SELECT loan_id, period_no, snapshot_on, balance, overdue, dpd, written_off, status_key FROM loan_snapshots"""
DAILY_VOLUME_SQL = WAREHOUSE_SQL + """
SELECT txn_date, status, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount
FROM transactions GROUP BY 1, 2"""
FIRST_WRITE_OFFS_SQL = WAREHOUSE_SQL + """
SELECT loan_id, customer_id, period_no, snapshot_on, dpd FROM loan_snapshots WHERE status_key = 5
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY period_no) = 1"""


class PublishedWarehouse(Warehouse):
    """The warehouse read from a version published by the full-refresh load.

    Analyses then read the stored, already deduplicated and priced tables instead of
    rebuilding them from the raw feeds; the transaction fact is stored by month.
    Loan terms are not published and still come from ``sources``.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, sources: Sources, version: int | None = None, **kwargs):
        from monedero.sources.versioned import VersionedStore

        super().__init__(spark, sources, **kwargs)
        self.store = VersionedStore(spark, warehouse_dir)
        self.version = self.store.current() if version is None else version
        if self.version is None:
            raise FileNotFoundError(f"no published warehouse under {warehouse_dir}")

    def _read(self, table: str) -> DataFrame:
        return self.store.read(table, self.version)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("calendar")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._read("merchants")

    @property
    def products(self) -> DataFrame:
        return self._read("products")

    @property
    def channels(self) -> DataFrame:
        return self._read("channels")

    @property
    def loan_statuses(self) -> DataFrame:
        return self._read("loan_statuses")

    @property
    def transactions(self) -> DataFrame:
        return self._read("transactions").drop("txn_month")

    @property
    def transaction_rejects(self) -> DataFrame:
        return self._read("transaction_rejects")

    @property
    def loan_snapshots(self) -> DataFrame:
        return self._read("loan_snapshots")

    @property
    def position_rejects(self) -> DataFrame:
        return self._read("position_rejects")
