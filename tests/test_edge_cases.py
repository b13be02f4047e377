"""Hand-computed cases for the business rules and the dialect traps.

All input rows are made up for the tests.
"""

from decimal import Decimal
from pyspark.sql import functions as F

from builders import day, make_warehouse, signup, ts, txn
from monedero.functions.columns import risk_level, spanish_number, truncated_mean
from monedero.operators.calendar import build_calendar
from monedero.operators.loans import level_instalment, loan_status, overdue_instalments
from monedero.operators.rolls import roll_dpd
from monedero.plans import behaviour, risk

D = Decimal


def test_calendar_week_and_paydays(spark):
    holidays = spark.createDataFrame(
        [(day("2024-02-29"), "Fiesta B"), (day("2024-02-29"), "Fiesta A"), (day("2024-02-29"), None)],
        "holiday_date date, holiday_name string",
    )
    cal = {r["day"]: r for r in build_calendar(spark, holidays, "2022-01-01", "2024-12-31").collect()}
    assert len(cal) == 1096
    assert cal[day("2022-01-01")]["iso_week"] == 52
    assert cal[day("2022-01-01")]["day_name"] == "Sábado" and cal[day("2022-01-01")]["is_weekend"]
    assert not cal[day("2024-02-28")]["is_payday"] and not cal[day("2024-02-28")]["is_month_end"]
    leap = cal[day("2024-02-29")]
    assert leap["is_payday"] and leap["is_month_end"] and leap["is_holiday"]
    assert leap["holiday_name"] == "Fiesta A" and leap["date_key"] == 20240229
    assert cal[day("2024-03-15")]["is_payday"] and cal[day("2024-03-15")]["month_name"] == "Marzo"


def test_risk_bands(spark):
    df = spark.createDataFrame([(449,), (450,), (600,), (750,), (None,)], "score int")
    assert [r[0] for r in df.select(risk_level(F.col("score"))).collect()] == ["Muy Alto", "Alto", "Medio", "Bajo", None]


def test_spanish_number(spark):
    df = spark.createDataFrame([(D("1234567.125"),), (D("-3.245"),), (D("1234567.5"),)], "x decimal(20,3)")
    out = df.select(spanish_number(F.col("x"), 2).alias("a"), spanish_number(F.col("x"), 0).alias("b")).collect()
    assert out[0]["a"] == "1.234.567,13"
    assert out[1]["a"] == "-3,25"
    assert out[2]["b"] == "1.234.568"


def test_truncated_mean(spark):
    df = spark.createDataFrame([(1,), (2,)], "dpd int")
    assert df.agg(truncated_mean(F.col("dpd"))).first()[0] == 1


def test_instalment_and_status(spark):
    df = spark.createDataFrame([(D("1000.00"), D("0.8500"), 12)], "p decimal(14,2), tea decimal(6,4), n int")
    assert df.select(level_instalment(F.col("p"), F.col("tea"), F.col("n"))).first()[0] == D("126.46")
    rows = spark.createDataFrame(
        [(3, 12, 120, False), (3, 12, 121, False), (12, 12, 0, False), (3, 12, 0, False), (3, 12, 75, False)],
        "k int, n int, dpd int, w boolean",
    )
    got = rows.select(
        loan_status(F.col("k"), F.col("n"), F.col("dpd"), F.col("w")).alias("s"),
        overdue_instalments(F.col("dpd")).alias("late"),
    ).collect()
    assert [r["s"] for r in got] == [4, 5, 6, 1, 4]
    assert got[4]["late"] == 2


def test_dpd_fold_and_cut(spark):
    moves = spark.createDataFrame(
        [("L1", k, 12, m) for k, m in enumerate([10, -15, 30, -5])]
        + [("L2", k, 12, m) for k, m in enumerate([100, 30, 10, 0])],
        "loan_id string, period_no int, instalments_total int, dpd_move int",
    )
    rows = {(r["loan_id"], r["period_no"]): r for r in roll_dpd(moves).collect()}
    assert [rows[("L1", k)]["dpd"] for k in range(4)] == [10, 0, 30, 25]
    # L2 exceeds 120 days in its second period and reports nothing after it.
    assert sorted(k for (loan, k) in rows if loan == "L2") == [0, 1]
    assert rows[("L2", 1)]["final_state"] == "written_off"


def test_customer_versions_scd2(spark):
    wh = make_warehouse(
        spark,
        customer_signups=[signup("C1", "2023-01-10", "Nuevo", 700)],
        profile_changes=[
            (1, "C1", day("2023-01-01"), "Activo", None, ts("2023-01-02 00:00:00")),  # amends version 1
            (2, "C1", day("2023-03-01"), None, 800, ts("2023-03-01 00:00:00")),
            (3, "C1", day("2023-03-01"), None, 810, ts("2023-03-02 00:00:00")),  # same day, later
            (4, "C1", day("2023-05-01"), "Activo", None, ts("2023-05-01 00:00:00")),  # changes nothing
            (5, "C1", day("2025-02-01"), "Dormido", None, ts("2025-02-01 00:00:00")),  # after the span
            (6, "C9", day("2023-05-01"), "Dormido", None, ts("2023-05-01 00:00:00")),  # unknown customer
        ],
    )
    rows = sorted(wh.customers.collect(), key=lambda r: r["version_no"])
    assert [(r["version_no"], r["valid_from"], r["valid_to"], r["is_current"]) for r in rows] == [
        (1, day("2023-01-10"), day("2023-02-28"), False),
        (2, day("2023-03-01"), None, True),
    ]
    assert rows[0]["segment"] == "Activo" and rows[1]["score"] == 810 and rows[1]["risk_level"] == "Bajo"


def _tx_warehouse(spark, txns, signups=None):
    return make_warehouse(
        spark,
        customer_signups=signups or [signup("C1", "2022-01-01"), signup("C2", "2022-01-01")],
        wallet_txns=txns,
    )


def test_transaction_dedup_and_quarantine(spark):
    rows = [
        txn("T1", "C1", "2023-01-05 10:00:00", ingested_at="2023-01-05 10:00:01"),
        txn("T1", "C1", "2023-01-05 10:00:00", ingested_at="2023-01-06 10:00:01"),  # later re-send
        txn("T2", "C9", "2023-01-05 10:00:00"),  # unknown customer
        txn("T3", "C1", "2021-12-31 23:00:00"),  # outside the span
        txn("T4", "C1", "2023-01-05 11:00:00", product_id="PRD099"),  # unknown product
        txn("T5", "C1", "2023-01-04 11:00:00", channel_code=99, status="Fallida"),
    ]
    wh = _tx_warehouse(spark, rows)
    fact = {r["txn_id"]: r for r in wh.transactions.collect()}
    assert set(fact) == {"T1", "T5"}
    assert fact["T5"]["is_first_txn"] and not fact["T1"]["is_first_txn"]
    assert fact["T5"]["channel_id"] == "CH01" and fact["T5"]["fee"] == 0
    assert fact["T1"]["merchant_id"] == "COM0000"
    reasons = sorted((r["txn_id"], r["reason"]) for r in wh.transaction_rejects.collect())
    assert reasons == [("T1", "duplicate"), ("T2", "unknown_customer"), ("T3", "outside_calendar"), ("T4", "unknown_product")]


def test_reactivation_gap_boundary(spark):
    rows = [
        txn("A1", "C1", "2023-01-01 10:00:00"),
        txn("A2", "C1", "2023-03-31 10:00:00"),  # 89 days later
        txn("A3", "C1", "2023-06-29 10:00:00"),  # 90 days later
        txn("A4", "C1", "2023-06-29 11:00:00"),  # same day
    ]
    out = behaviour.reactivated_customers(_tx_warehouse(spark, rows)).collect()
    assert [(r["reactivated_on"], r["gap_days"]) for r in out] == [(day("2023-06-29"), 90)]


def test_churn_examples(spark):
    months = {"2023-01": 2, "2023-03": 2, "2023-06": 2, "2023-07": 1}
    rows = [
        txn(f"T{m}{i}", "C1", f"{m}-10 10:00:00") for m, n in months.items() for i in range(n)
    ]
    out = behaviour.churn_risk(_tx_warehouse(spark, rows)).collect()
    assert [(r["customer_id"], r["month"], r["next_flag"]) for r in out] == [("C1", day("2023-06-01"), None)]
    dense_rows = [txn(f"D{m}{i}", "C2", f"2023-{m:02d}-10 10:00:00") for m in (1, 2, 3, 4) for i in range(2)]
    dense = behaviour.churn_risk_dense(_tx_warehouse(spark, dense_rows)).collect()
    assert [(r["month"], r["next_flag"]) for r in dense] == [(day("2023-04-01"), 0)]


def test_rfm_tiles_seven_customers(spark):
    signups = [signup(f"C{i}", "2022-01-01") for i in range(7)]
    rows = [txn(f"T{i}{j}", f"C{i}", f"2024-0{1 + i}-01 10:00:00") for i in range(7) for j in range(i + 1)]
    out = behaviour.rfm_segments(_tx_warehouse(spark, rows, signups)).collect()
    sizes = [sum(1 for r in out if r["f_tile"] == t) for t in (1, 2, 3)]
    assert sizes == [3, 2, 2]
    # Ascending frequency: the least active third is tile 1 in the legacy definition.
    assert {r["customer_id"] for r in out if r["f_tile"] == 1} == {"C0", "C1", "C2"}
    corrected = behaviour.rfm_segments_corrected(_tx_warehouse(spark, rows, signups)).collect()
    assert {r["customer_id"] for r in corrected if r["f_tile"] == 1} == {"C6", "C5", "C4"}
    assert {r["customer_id"]: r["tier"] for r in corrected}["C6"] == "GOLDEN"


def _loan_warehouse(spark, positions, loans=None, signups=None):
    loans = loans or [("L1", "C1", "PRD004", 1, day("2023-01-31"), D("1000.00"), D("0.8500"), 360, False,
                       ts("2023-01-31 00:00:00"))]
    return make_warehouse(
        spark,
        customer_signups=signups or [signup("C1", "2022-01-01")],
        loans=loans,
        loan_positions=positions,
    )


def _pos(loan, k, snap, dpd, balance="900.00", overdue="0.00", reported="2024-01-01 00:00:00", written_off=False):
    return (loan, k, day(snap), D(balance), D(overdue) if overdue is not None else None, D("1.0000"), dpd, k,
            written_off, ts(reported))


def test_vintage_month_boundaries_and_zero_balance(spark):
    wh = _loan_warehouse(spark, [_pos("L1", 1, "2023-03-01", 0, balance="0.00")])
    row = risk.vintage_curve(wh).first()
    assert (row["vintage_month"], row["months_on_book"], row["arrears_rate"]) == ("2023-03", 2, None)


def test_escalation_labels(spark):
    wh = _loan_warehouse(spark, [
        _pos("L1", 0, "2023-01-31", 30), _pos("L1", 1, "2023-03-02", 20), _pos("L1", 2, "2023-04-01", 10),
    ])
    out = risk.dpd_escalation(wh).collect()
    assert [(r["dpd"], r["prev_dpd"], r["prev2_dpd"], r["trend"]) for r in out] == [(10, 20, 30, "DPD Sin Crecimiento")]


def test_disbursement_counts_once_per_snapshot(spark):
    wh = _loan_warehouse(spark, [_pos("L1", k, f"2023-0{2 + k}-15", 0) for k in range(3)])
    row = risk.disbursement_rolling_average(wh).first()
    assert row["total_disbursed"] == D("3000.00")
    assert risk.disbursement_rolling_by_loan(wh).first()["total_disbursed"] == D("1000.00")


def test_delinquency_volume_labels(spark):
    df = spark.createDataFrame([(19,), (20,), (50,), (51,)], "n long")
    from monedero.plans.risk import _segment_label

    got = [r[0] for r in df.select(_segment_label(F.col("n"), 20, 50, corrected=False)).collect()]
    assert got == ["Alta cantidad Morosa", "Baja cantidad morosa", "Baja cantidad morosa", "Alta cantidad Morosa"]


def test_quarterly_change_restarts_each_year(spark):
    wh = _loan_warehouse(spark, [
        _pos("L1", 0, "2023-11-15", 10, overdue="10.00"),
        _pos("L1", 1, "2024-01-15", 10, overdue="20.00"),
        _pos("L1", 2, "2024-04-15", 10, overdue="30.00"),
    ])
    rows = {(r["year"], r["quarter"]): r for r in risk.quarterly_delinquency(wh).collect()}
    assert rows[(2024, 1)]["change_pct"] is None
    assert rows[(2024, 2)]["change_pct"] == "50,00"
    rates = {(r["year"], r["quarter"]): r for r in risk.quarterly_delinquency_rate(wh).collect()}
    assert rates[(2024, 1)]["overdue_change_pct"] == 100.0


def test_month_end_portfolio_states(spark):
    wh = _loan_warehouse(spark, [
        _pos("L1", 0, "2023-01-31", 0, balance="1000.00"),
        _pos("L1", 1, "2023-03-02", 15, balance="900.00"),
    ])
    rows = {(r["month_end"], r["status_key"]): r["loans"] for r in risk.month_end_portfolio(wh).collect()}
    assert rows[(day("2023-01-31"), 1)] == 1
    assert rows[(day("2023-02-28"), 1)] == 1
    assert rows[(day("2023-03-31"), 2)] == 1
    assert rows[(day("2024-12-31"), 2)] == 1
    assert sum(rows.values()) == 24


def test_expected_periods_schedule(spark):
    from monedero.operators.loans import build_loan_terms, expected_periods
    from builders import CHANNELS

    loans = spark.createDataFrame(
        [("L1", "C1", "PRD001", 1, day("2024-11-01"), D("1000.00"), D("1.2000"), 60, False, ts("2024-11-01 00:00:00"))],
        "loan_id string, customer_id string, product_id string, channel_code int, disbursed_on date, "
        "principal decimal(14,2), tea decimal(6,4), term_days smallint, refinanced boolean, recorded_at timestamp_ntz",
    )
    channels = spark.createDataFrame(CHANNELS, "channel_id string, channel_name string, channel_type string, platform string, op_cost decimal(8,4)")
    rows = expected_periods(build_loan_terms(loans, channels), "2024-12-31").orderBy("period_no").collect()
    # 60 days: two instalments; only periods dated up to the end are listed.
    assert [(r["period_no"], r["expected_on"], r["instalments_due"]) for r in rows] == [
        (0, day("2024-11-01"), 0), (1, day("2024-12-01"), 1), (2, day("2024-12-31"), 2)
    ]
    assert rows[2]["scheduled_interest"] == D("200.0000")
