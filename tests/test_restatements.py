"""Published month-end closes against what is known now. All rows are made up for the tests."""

from decimal import Decimal as D

import pytest

from builders import day, make_warehouse, ts
from compare import assert_same_rows, duck_connection
from conftest import data_dir
from monedero.plans.restatements import RESTATE_MONTH_ENDS_SQL, restate_month_ends
from monedero.plans.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_match_every_close_built_anew(spark, scale):
    path = data_dir(scale)
    assert_same_rows(restate_month_ends(Warehouse.from_path(spark, path)), duck_connection(path), RESTATE_MONTH_ENDS_SQL)


def _report(period, on, balance, dpd, reported):
    return ("L1", period, day(on), D(balance), None, D("0.0000"), dpd, period, False, ts(f"{reported} 09:00:00"))


def _changes(spark, *reports, recorded="2024-09-15"):
    loan = ("L1", "C1", "PRD004", 1, day("2024-09-15"), D("1000.00"), D("0.8500"), 360, False, ts(f"{recorded} 10:00:00"))
    found = restate_month_ends(make_warehouse(spark, loans=[loan], loan_positions=list(reports))).collect()
    return {(r["month_end"].month, r["status_key"]): (r["closed_balance"], r["current_balance"]) for r in found}


def test_late_and_corrected_reports_restate_only_their_closes(spark):
    found = _changes(
        spark,
        _report(0, "2024-09-15", "1000.00", 0, "2024-09-16"),
        _report(1, "2024-10-15", "900.00", 0, "2024-11-05"),  # the day on which October closes
        _report(1, "2024-10-15", "950.00", 10, "2024-11-06"),  # a day late for it
        _report(2, "2024-11-14", "800.00", 0, "2024-12-20"),  # November closes without it
    )
    assert found == {
        (9, 1): (D("1000.00"), D("1000.00")),
        (10, 1): (D("900.00"), D("0.00")),
        (10, 2): (D("0.00"), D("950.00")),
        (11, 2): (D("950.00"), D("0.00")),
        (11, 1): (D("0.00"), D("800.00")),
        (12, 1): (D("800.00"), D("800.00")),
    }


def test_a_loan_recorded_late_is_in_no_earlier_close(spark):
    found = _changes(spark, _report(0, "2024-09-15", "1000.00", 0, "2024-09-16"), recorded="2024-10-20")
    assert found[9, 1] == (D("0.00"), D("1000.00"))
    assert found[10, 1] == (D("1000.00"), D("1000.00"))


def test_a_correction_may_move_a_period_to_another_date(spark):
    """Period 1 is first dated in October, then in December: October and November fall back on period 0."""
    found = _changes(
        spark,
        _report(0, "2024-09-15", "1000.00", 0, "2024-09-16"),
        _report(1, "2024-10-15", "900.00", 0, "2024-10-16"),
        _report(1, "2024-12-15", "890.00", 0, "2024-12-16"),
    )
    assert found[10, 1] == (D("900.00"), D("1000.00"))
    assert found[11, 1] == (D("900.00"), D("1000.00"))
    assert found[12, 1] == (D("890.00"), D("890.00"))
