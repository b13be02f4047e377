"""Write-off early warning: outcomes, what the model may see, and its quality on later loans."""

import datetime as dt
from decimal import Decimal as D

import pytest

from builders import day, make_warehouse, ts
from conftest import data_dir
from monedero.plans.early_warning import TRAINED_UNTIL, open_positions, write_off_risk
from monedero.plans.warehouse import Warehouse

# Loans and reports are made up for the tests.


def _loan(loan_id, on):
    return (loan_id, "C1", "PRD004", 1, day(on), D("1000.00"), D("0.8500"), 360, False, ts(f"{on} 10:00:00"))


def _reports(loan_id, on, dpds):
    for period, dpd in enumerate(dpds):
        when = day(on) + dt.timedelta(days=30 * period)
        yield (loan_id, period, when, D("900.00"), None, D("0.0000"), dpd, period, dpd > 120, ts(f"{when} 09:00:00"))


def test_outcomes_cover_half_a_year_and_are_unknown_near_the_end(spark):
    reports = [
        *_reports("L1", "2023-01-01", [0, 0, 30, 60, 90, 115, 119, 125]),
        *_reports("L2", "2024-06-20", [0, 30]),
    ]
    wh = make_warehouse(spark, loans=[_loan("L1", "2023-01-01"), _loan("L2", "2024-06-20")], loan_positions=reports)
    found = {(r["loan_id"], r["period_no"]): r["written_off_180d"] for r in open_positions(wh).collect()}
    # The write-off is 210 days after the first report and 180 after the second.
    assert found == {("L1", 0): False, **{("L1", k): True for k in range(1, 7)}, ("L2", 0): False, ("L2", 1): None}


@pytest.mark.parametrize("loans", [[], [_loan("L1", "2024-05-01")]])
def test_without_past_loans_every_position_still_has_a_probability(spark, loans):
    reports = list(_reports("L1", "2024-05-01", [0, 10])) if loans else []
    found = write_off_risk(make_warehouse(spark, loans=loans, loan_positions=reports)).collect()
    assert [0 < r["probability"] < 1 for r in found] == [True] * len(reports)


def test_later_reports_do_not_change_a_probability(spark):
    wh = Warehouse.from_path(spark, data_dir("sf0.001"))
    until = dt.date(2024, 6, 30)
    earlier = wh.sources.loan_positions.where(f"snapshot_on <= '{until}'")
    cut = Warehouse(spark, wh.sources.replace(loan_positions=earlier))
    scores = [
        {(r["loan_id"], r["period_no"]): round(r["probability"], 9) for r in write_off_risk(w).collect() if r["snapshot_on"] <= until}
        for w in (wh, cut)
    ]
    assert scores[0] and scores[0] == scores[1]


def test_quality_on_loans_after_training(spark):
    rows = write_off_risk(Warehouse.from_path(spark, data_dir("sf0.1"))).toPandas()
    assert (rows["snapshot_on"] > TRAINED_UNTIL).all() and rows["probability"].between(0, 1).all()
    known = rows[rows["written_off_180d"].notna()]
    true = known["written_off_180d"].astype(bool)
    rank = known["probability"].rank()
    area = (rank[true].sum() - true.sum() * (true.sum() + 1) / 2) / (true.sum() * (~true).sum())
    assert area >= 0.95
    assert abs(known["probability"].mean() / true.mean() - 1) <= 0.3
