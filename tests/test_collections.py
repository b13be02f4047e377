"""Repayments, collections and portfolio reports: reference SQL and hand-computed cases."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from builders import day, make_warehouse, signup, ts
from compare import assert_same_rows, duck_connection
from conftest import data_dir
from monedero import jobs
from monedero.operators.master import standardize_customers
from monedero.operators.repayments import build_repayments
from monedero.plans import collections
from monedero.plans.warehouse import Warehouse
from monedero.sources.reader import read_payments
from monedero.sources.schemas import LOAN_PAYMENTS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, spark):
    path = data_dir(request.param)
    return Warehouse.from_path(spark, path), read_payments(spark, path), duck_connection(path)


def test_repayments_match_sql_and_keep_every_row(scale):
    wh, payments, con = scale
    load = build_repayments(payments, wh.sources.loans)
    assert_same_rows(load.fact, con, collections.REPAYMENT_FACT_SQL)
    assert load.fact.count() + load.rejects.count() == payments.count()


@pytest.mark.parametrize("name", ["rebuild_loan_balances", "monthly_collections"])
def test_ledger_analysis_matches_sql(scale, name):
    wh, payments, con = scale
    assert_same_rows(getattr(collections, name)(wh, payments), con, getattr(collections, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["interest_vs_schedule", "balance_roll_gap"])
def test_contract_analysis_matches_sql(scale, name):
    wh, _, con = scale
    assert_same_rows(getattr(collections, name)(wh), con, getattr(collections, f"{name.upper()}_SQL"))


def loan(loan_id="L1", principal="1000.00", tea="0.8500", days=360, on="2023-01-15"):
    return (loan_id, "C1", "PRD004", 1, day(on), D(principal), D(tea), days, False, ts(f"{on} 10:00:00"))


def report(period, balance, dpd=0, loan_id="L1", on="2023-01-15"):
    when = day(on) + dt.timedelta(days=30 * period)
    return (loan_id, period, when, D(balance), None, D("0.0000"), dpd, period, False, ts(f"{when} 09:00:00"))


def payment(payment_id, paid_on, amount, principal_part, loan_id="L1", recorded=None):
    return (payment_id, loan_id, day(paid_on), D(amount), D(principal_part), ts(recorded or f"{paid_on} 12:00:00"))


def test_repayment_periods_duplicates_and_reasons(spark):
    wh = make_warehouse(spark, loans=[loan()])
    rows = [
        payment("P1", "2023-01-15", "10.00", "4.00"),
        payment("P2", "2023-02-14", "10.00", "4.00"),  # day 30
        payment("P3", "2023-02-15", "-10.00", "-4.00"),  # day 31, reversed
        payment("P3", "2023-02-15", "-10.00", "-4.00", recorded="2023-03-01 00:00:00"),
        payment("P4", "2023-02-15", "5.00", "5.00", loan_id="L9"),
        payment("P5", "2025-01-01", "5.00", "5.00"),
        payment("P6", "2023-01-01", "5.00", "6.00"),  # before the loan
    ]
    load = build_repayments(spark.createDataFrame(rows, LOAN_PAYMENTS), wh.sources.loans)
    fact = {row["payment_id"]: (row["period_no"], row["interest_part"]) for row in load.fact.collect()}
    assert fact == {"P1": (0, D("6.00")), "P2": (1, D("6.00")), "P3": (2, D("-6.00")), "P6": (0, D("-1.00"))}
    assert {(row["payment_id"], row["reason"]) for row in load.rejects.collect()} == {
        ("P3", "duplicate"), ("P4", "unknown_loan"), ("P5", "outside_calendar")
    }


def test_balances_left_by_repayments(spark):
    wh = make_warehouse(spark, loans=[loan()], loan_positions=[report(0, "1000.00"), report(1, "900.00"), report(3, "700.00")])
    rows = [
        payment("P1", "2023-02-10", "150.00", "100.00"),
        payment("P2", "2023-03-10", "150.00", "120.00"),  # its period was never reported
        payment("P3", "2023-04-15", "90.00", "80.00"),
    ]
    found = collections.rebuild_loan_balances(wh, spark.createDataFrame(rows, LOAN_PAYMENTS)).orderBy("period_no").collect()
    assert [(r["paid_in_period"], r["repaid_principal"], r["ledger_balance"], r["difference"]) for r in found] == [
        (0, 0, 1000, 0), (150, 100, 900, 0), (90, 300, 700, 0)
    ]


def test_rolled_balance_is_rounded_in_each_period(spark):
    # The instalment of 100.50 needs a principal without interest over ten instalments.
    wh = make_warehouse(
        spark, loans=[loan(principal="1005.00", tea="0.0000", days=300)], customer_signups=[signup("C1", "2022-01-01", score=600)],
        loan_positions=[report(0, "905.51"), report(1, "806.00")],
    )
    row = collections.balance_roll_gap(wh).first()
    # 1005.00 - 99.495 = 905.505 gives 905.51, and 905.51 - 99.495 = 806.015 gives 806.02.
    assert tuple(row) == ("L1", 1, D("806.00"), D("806.02"), D("-0.02"))


def test_scheduled_interest_of_a_period(spark):
    wh = make_warehouse(spark, loans=[loan()], loan_positions=[report(2, "900.00"), report(14, "0.00")])
    found = {row["period_no"]: row["scheduled_interest"] for row in collections.interest_vs_schedule(wh).collect()}
    assert found == {2: D("141.6667"), 14: D("991.6667")}


def test_effective_rates():
    assert collections.highest_rate(1000, np.array([73]), np.array([1100.0])) == pytest.approx(0.61051)
    assert collections.highest_rate(1000, np.array([365, 730]), np.array([600.0, 600.0])) == pytest.approx(0.130662, abs=1e-6)
    assert collections.highest_rate(1000, np.array([365]), np.array([500.0])) == pytest.approx(-0.5)
    assert collections.highest_rate(1000, np.array([0]), np.array([900.0])) is None
    # Two rates fit, as a payment was reversed: 1 + rate is 1.25 or 2.
    assert collections.highest_rate(1000, np.array([365, 730]), np.array([3250.0, -2500.0])) == pytest.approx(1.0)


def test_cohorts_hold_loans_that_never_paid(spark):
    wh = make_warehouse(spark, loans=[loan("L1"), loan("L2"), loan("L3", on="2023-03-01"), loan("L4", on="2024-05-01")])
    rows = [payment("P1", "2023-03-29", "2200.00", "2000.00")]
    found = {r["vintage_month"]: r for r in collections.effective_rate_by_cohort(wh, spark.createDataFrame(rows, LOAN_PAYMENTS)).collect()}
    assert set(found) == {"2023-01", "2023-03"}
    assert found["2023-01"]["loans"] == 2 and found["2023-01"]["effective_rate"] == pytest.approx(0.61051)
    assert (found["2023-03"]["repaid"], found["2023-03"]["effective_rate"]) == (0, None)


def test_customers_get_one_spelling(spark):
    """Made-up customers with names and places as careless forms deliver them."""
    rows = [
        signup("C1", "2022-01-01", first_name="José", last_name=" DE  LA\tVEGA ", district="san isidro"),
        signup("C2", "2022-01-01", first_name="ANA", last_name="McCoy", district="San Isidro "),
        signup("C3", "2022-01-01", last_name=" ", district="San Isidro"),
        signup("C3", "2022-01-01", last_name="Old", updated_at="2023-01-01 00:00:00"),
        signup("C4", "2022-01-01", district=None),
    ]
    wh = make_warehouse(spark, customer_signups=rows)
    found = {row["customer_id"]: tuple(row)[1:] for row in standardize_customers(wh.sources.customer_signups).collect()}
    assert found == {
        "C1": ("José", "De La Vega", "San Isidro", "Costa", 3),
        "C2": ("Ana", "McCoy", "San Isidro", "Costa", 3),
        "C3": ("Ana", None, "San Isidro", "Costa", 3),
        "C4": ("Ana", "Pérez", None, "Costa", 3),
    }


def test_written_tables(spark):
    assert jobs.build_repayment_fact(spark, data_dir("sf0.001")).count() > 0
    assert jobs.customer_master(spark, data_dir("sf0.001")).count() > 0
