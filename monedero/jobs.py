"""Job entry points: each takes a session and the folder of source tables.

Every job reads the ten source tables found under ``source_dir`` (one Parquet
dataset per table), builds what it needs of the warehouse lazily and returns its
result as a DataFrame. Jobs whose purpose is to produce a stored table write it
under the warehouse folder first and return what was written.

The warehouse folder is ``monedero.warehouse.dir`` when the session sets it,
else a folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from monedero.functions.ordering import checkpoint_dir
from monedero.operators.audit import audit_constraints as _audit_constraints
from monedero.operators.audit import load_summary as _load_summary
from monedero.operators.master import standardize_customers
from monedero.operators.repayments import build_repayments
from monedero.plans import approximate, behaviour, collections, early_warning, model, profit, restatements, risk, servicing, trends
from monedero.plans.warehouse import Warehouse
from monedero.sources.reader import read_payments


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get("monedero.warehouse.dir", None)
    return root.rstrip("/") if root else f"{checkpoint_dir(spark).rstrip('/')}/monedero-warehouse"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (runs never overwrite each other)."""
    return f"{warehouse_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def source_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder in which a load of ``source_dir`` keeps its tables from run to run.

    A run that was stopped goes on from there, and a run without new arrivals adds nothing.
    """
    return f"{warehouse_root(spark)}/{name}/source-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_path(spark, source_dir)


def _analysis(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_warehouse(spark, source_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _stored(name: str, build, partition_by=None, **settings):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        warehouse = Warehouse.from_path(spark, source_dir, **settings)
        return write_table(build(warehouse), run_folder(spark, name), partition_by)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Build and write the {name.replace('_', ' ')} table, returning the stored rows."
    return job


# Warehouse tables (written, then returned as stored).
build_calendar = _stored("calendar", lambda wh: wh.calendar)
build_customer_versions = _stored("customers", lambda wh: wh.customers)
build_merchant_dimension = _stored("merchants", lambda wh: wh.merchants)
build_transaction_fact = _stored("transactions", lambda wh: wh.transactions, materialize=True)
quarantine_invalid_transactions = _stored("transaction_rejects", lambda wh: wh.transaction_rejects)
build_loan_terms = _stored("loan_terms", lambda wh: wh.loan_terms)
build_loan_snapshot_fact = _stored("loan_snapshots", lambda wh: wh.loan_snapshots)
quarantine_invalid_positions = _stored("position_rejects", lambda wh: wh.position_rejects)
customer_360 = _stored("customer_360", behaviour.customer_360)
merchant_settlements = _stored("merchant_settlements", profit.settle_merchants)
customer_master = _stored("customer_master", lambda wh: standardize_customers(wh.sources.customer_signups))
month_end_portfolio = _stored("month_end_portfolio", risk.month_end_portfolio, ["month_end"])


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared key, not-null, reference and length rules in the sources."""
    return _audit_constraints(_warehouse(spark, source_dir).sources)


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every source table and their total."""
    return _load_summary(_warehouse(spark, source_dir).sources)


# Servicing reconstructions and checks.
attach_customer_version_asof = _analysis(servicing.attach_customer_version_asof)
missing_loan_positions = _analysis(servicing.missing_loan_positions)
roll_dpd_from_moves = _analysis(servicing.roll_dpd_from_moves)
roll_balances = _analysis(servicing.roll_balances_from_feed)
check_customer_versions = _analysis(servicing.check_customer_versions)
check_loan_snapshot_invariants = _analysis(servicing.check_loan_snapshot_invariants)
loan_schedule = _analysis(servicing.loan_schedule)
segment_migration = _analysis(servicing.segment_migration)

# Collections: these also read the repayment ledger.
def _with_payments(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_warehouse(spark, source_dir), read_payments(spark, source_dir))

    job.__name__ = job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def build_repayment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repayment fact and, beside it, the quarantined ledger rows; return the fact."""
    loans = _warehouse(spark, source_dir).sources.loans
    load = build_repayments(read_payments(spark, source_dir), loans, materialize=True)
    folder = run_folder(spark, "repayments")
    write_table(load.rejects, f"{folder}/rejects")
    return write_table(load.fact, f"{folder}/fact")


rebuild_loan_balances = _with_payments(collections.rebuild_loan_balances)
monthly_collections = _with_payments(collections.monthly_collections)
effective_rate_by_cohort = _with_payments(collections.effective_rate_by_cohort)
interest_vs_schedule = _analysis(collections.interest_vs_schedule)
balance_roll_gap = _analysis(collections.balance_roll_gap)

# Credit risk.
loan_roll_rates = _analysis(risk.loan_roll_rates)
classify_debtors = _analysis(risk.classify_debtors)
delinquency_by_segment = _analysis(risk.delinquency_by_segment)
delinquency_by_segment_latest = _analysis(risk.delinquency_by_segment_latest)
portfolio_by_dpd = _analysis(risk.portfolio_by_dpd)
portfolio_by_dpd_bucket = _analysis(risk.portfolio_by_dpd_bucket)
vintage_curve = _analysis(risk.vintage_curve)
vintage_curve_by_disbursement = _analysis(risk.vintage_curve_by_disbursement)
dpd_moving_average = _analysis(risk.dpd_moving_average)
dpd_by_product_monthly = _analysis(risk.dpd_by_product_monthly)
dpd_escalation = _analysis(risk.dpd_escalation)
dpd_escalation_latest = _analysis(risk.dpd_escalation_latest)
rate_by_product_and_risk = _analysis(risk.rate_by_product_and_risk)
rate_by_product_and_risk_per_loan = _analysis(risk.rate_by_product_and_risk_per_loan)
active_loans_low_activity = _analysis(risk.active_loans_low_activity)
low_activity_loans_latest = _analysis(risk.low_activity_loans_latest)
disbursement_rolling_average = _analysis(risk.disbursement_rolling_average)
disbursement_rolling_by_loan = _analysis(risk.disbursement_rolling_by_loan)
quarterly_delinquency = _analysis(risk.quarterly_delinquency)
quarterly_delinquency_rate = _analysis(risk.quarterly_delinquency_rate)
default_rate_by_segment = _analysis(risk.default_rate_by_segment)
risk_concentration = _analysis(risk.risk_concentration)
prepayment_rate = _analysis(risk.prepayment_rate)
loan_loss_provisions = _analysis(risk.loan_loss_provisions)
restate_month_ends = _analysis(restatements.restate_month_ends)

# Profitability.
product_margin_ranking = _analysis(profit.product_margin_ranking)
product_margin_totals = _analysis(profit.product_margin_totals)
channel_profitability = _analysis(profit.channel_profitability)
channel_contribution = _analysis(profit.channel_contribution)
fee_growth = _analysis(profit.fee_growth)
fee_growth_year_over_year = _analysis(profit.fee_growth_year_over_year)
customer_ltv = _analysis(profit.customer_ltv)
customer_ltv_full = _analysis(profit.customer_ltv_full)
ticket_by_trade_and_weekday = _analysis(profit.ticket_by_trade_and_weekday)
realized_mdr = _analysis(profit.realized_mdr)
margin_by_segment = _analysis(profit.margin_by_segment)

# Customer behaviour.
rfm_segments = _analysis(behaviour.rfm_segments)
rfm_segments_corrected = _analysis(behaviour.rfm_segments_corrected)
cohort_retention = _analysis(behaviour.cohort_retention)
cohort_retention_dense = _analysis(behaviour.cohort_retention_dense)
churn_risk = _analysis(behaviour.churn_risk)
churn_risk_dense = _analysis(behaviour.churn_risk_dense)
reactivated_customers = _analysis(behaviour.reactivated_customers)
channel_usage = _analysis(behaviour.channel_usage)
customer_activation = _analysis(behaviour.customer_activation)
channel_reliability = _analysis(behaviour.channel_reliability)

# Time trends.
volume_growth = _analysis(trends.volume_growth)
volume_growth_successful = _analysis(trends.volume_growth_successful)
payday_seasonality = _analysis(trends.payday_seasonality)
new_customers = _analysis(trends.new_customers)
new_customers_distinct = _analysis(trends.new_customers_distinct)
district_ranking = _analysis(trends.district_ranking)
district_ranking_trend = _analysis(trends.district_ranking_trend)

# Approximations and models.
approx_monthly_active_customers = _analysis(approximate.approx_monthly_active_customers)
approx_ticket_quantiles = _analysis(approximate.approx_ticket_quantiles)
approx_rfm_tiles = _analysis(approximate.approx_rfm_tiles)
prepayment_propensity_model = _analysis(model.prepayment_propensity)
write_off_risk_model = _analysis(early_warning.write_off_risk)


# Loads: a full refresh writes into a fresh folder, the incremental ones go on in their source's folder.

# Arrival days merged per commit when catching up on a backlog (daily operation is 1).
CATCH_UP_DAYS = 92


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: build, audit and publish every warehouse table as one new version."""
    from monedero.plans.load import load_warehouse as _load

    return _load(spark, source_dir, run_folder(spark, "warehouse"))


def append_transactions_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append wallet events by arrival day into the stored fact; returns the final fact."""
    from monedero.plans.incremental import append_transactions
    from monedero.sources.reader import read_sources

    store = append_transactions(spark, read_sources(spark, source_dir), source_folder(spark, "transactions-incremental", source_dir),
                                CATCH_UP_DAYS)
    return store.read("transactions").select(
        "txn_id", "customer_id", "product_id", "merchant_id", "channel_id", "txn_ts", "txn_date", "amount",
        "status", "fee", "margin", "is_first_txn",
    )


def merge_loan_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert servicing reports by arrival day into the stored snapshot table."""
    from monedero.plans.incremental import merge_positions
    from monedero.sources.reader import read_sources

    store = merge_positions(spark, read_sources(spark, source_dir), source_folder(spark, "positions-incremental", source_dir),
                            CATCH_UP_DAYS)
    return store.read("loan_snapshots").select(
        "loan_id", "period_no", "snapshot_on", "balance", "overdue", "accrued_interest", "dpd",
        "instalments_paid", "written_off", "status_key",
    )


def upsert_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge signups and profile changes by arrival day into the stored type-2 dimension."""
    from monedero.plans.incremental import DIMENSION_COLUMNS, upsert_customers
    from monedero.sources.reader import read_sources

    store = upsert_customers(spark, read_sources(spark, source_dir), source_folder(spark, "customer-versions", source_dir),
                             CATCH_UP_DAYS)
    return store.read("customers").select(*DIMENSION_COLUMNS)
