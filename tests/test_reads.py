"""How often jobs read their sources, and what a daily load shuffles."""

import pytest

from builders import make_sources, signup, txn
from conftest import data_dir
from monedero import jobs
from monedero.operators.audit import audit_constraints
from monedero.operators.transactions import merged_ids, rejection_reason
from monedero.plans import model, risk
from monedero.plans.warehouse import Warehouse


def scans(df, table: str) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count(f"/{table}.parquet")


def test_audit_reads_each_table_for_all_its_rules_at_once(spark):
    audit = audit_constraints(Warehouse.from_path(spark, data_dir("sf0.001")).sources)
    # Once for keys, nulls and lengths, once for all references.
    assert scans(audit, "wallet_txns") == 2 and scans(audit, "loan_positions") == 2


def test_latest_escalation_reads_positions_once(spark):
    assert scans(risk.dpd_escalation_latest(Warehouse.from_path(spark, data_dir("sf0.001"))), "loan_positions") == 1


@pytest.mark.parametrize("job", [jobs.merge_loan_positions, jobs.append_transactions_incremental])
def test_second_run_of_a_load_adds_nothing(spark, job):
    first = job(spark, data_dir("sf0.001"))
    rows = sorted(map(str, first.collect()))
    again = job(spark, data_dir("sf0.001") + "/")
    assert sorted(map(str, again.collect())) == rows
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())


def test_known_customers_are_not_broadcast_in_every_batch(spark):
    sources = make_sources(spark, customer_signups=[signup("C1", "2022-01-01")], wallet_txns=[txn("T1", "C1", "2023-01-05 10:00:00")])
    tagged = rejection_reason(merged_ids(sources.customer_signups), sources.products)(sources.wallet_txns)
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [customer_id" in plan
    assert [r["reason"] for r in tagged.collect()] == [None]


def test_prepayment_model_computes_its_features_once(spark, monkeypatch):
    built = []
    monkeypatch.setattr(model, "loan_features", lambda wh, f=model.loan_features: built.append(f(wh)) or built[-1])
    scored = model.prepayment_propensity(Warehouse.from_path(spark, data_dir("sf0.001")))
    assert len(built) == 1 and scans(scored, "loans") == 0
