"""Distributed replacements of single-task operators, checked against brute force."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck_connection
from conftest import data_dir
from monedero.functions.ordering import (
    with_approximate_tiles,
    with_distributed_rank,
    with_global_row_number,
    with_global_tiles,
)
from monedero.operators.audit import audit_constraints, load_summary
from monedero.plans import approximate, behaviour, servicing
from monedero.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_path(spark, data_dir("sf0.01"))


def _skewed(spark):
    # Made-up rows: one group holds most rows, values repeat, and some are null.
    rows = [("hot", i % 7, f"id{i:05d}") for i in range(3000)] + [("g2", i % 3, f"x{i:04d}") for i in range(200)]
    rows += [("g3", None, "n1"), ("g3", None, "n2")]
    return spark.createDataFrame(rows, "grp string, v int, id string")


def test_global_row_number_matches_window(spark):
    df = _skewed(spark)
    got = with_global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "rn", num_partitions=5)
    brute = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").asc(), F.col("id").asc())))
    assert sorted(got.select("id", "rn").collect()) == sorted(brute.select("id", "rn").collect())


def test_global_tiles_match_ntile(spark):
    df = _skewed(spark)
    got = with_global_tiles(df, {"t": [F.col("v").desc(), F.col("id").asc()]}, 3, num_partitions=4)
    brute = df.withColumn("t", F.ntile(3).over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(got.select("id", "t").collect()) == sorted(brute.select("id", "t").collect())


def test_distributed_rank_matches_window_rank(spark):
    df = _skewed(spark).where(F.col("v").isNotNull())
    got = with_distributed_rank(df, ["grp"], "v", ["id"], "r", num_partitions=6)
    brute = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy("v")))
    assert sorted(got.select("id", "r").collect()) == sorted(brute.select("id", "r").collect())


def test_asof_version_matches_brute_force(wh):
    got = {r["txn_id"]: tuple(r)[3:] for r in servicing.attach_customer_version_asof(wh).collect()}
    versions = {}
    for v in wh.customers.collect():
        versions.setdefault(v["customer_id"], []).append(v)
    assert len(got) == wh.transactions.count()
    for t in wh.transactions.select("txn_id", "customer_id", "txn_date").collect():
        match = [
            (v["version_no"], v["segment"], v["risk_level"])
            for v in versions.get(t["customer_id"], [])
            if v["valid_from"] <= t["txn_date"] and (v["valid_to"] is None or t["txn_date"] <= v["valid_to"])
        ]
        assert len(match) <= 1
        assert got[t["txn_id"]] == (match[0] if match else (None, None, None))


def test_customer_dimension_passes_its_checks(wh):
    assert servicing.check_customer_versions(wh).count() == 0


def test_check_reports_overlaps_gaps_and_current_rows(spark, wh):
    import datetime as dt

    rows = [
        ("A", 1, dt.date(2023, 1, 1), dt.date(2023, 2, 1), False),
        ("A", 2, dt.date(2023, 1, 15), dt.date(2023, 3, 1), False),  # overlaps version 1
        ("A", 3, dt.date(2023, 3, 10), None, False),  # gap after version 2, and no current row
    ]
    dim = spark.createDataFrame(rows, "customer_id string, version_no int, valid_from date, valid_to date, is_current boolean")
    got = sorted(tuple(r) for r in servicing.check_customer_versions(wh, dim).collect())
    assert got == [("A", 1, "current_count"), ("A", 2, "overlap"), ("A", 3, "gap")]


def test_missing_positions_are_absent_from_the_fact(wh):
    missing = servicing.missing_loan_positions(wh)
    assert missing.join(wh.loan_snapshots, ["loan_id", "period_no"]).count() == 0
    assert missing.where(F.col("expected_on") > F.lit("2024-12-31").cast("date")).count() == 0


def test_approx_distinct_within_two_percent(wh):
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in wh.transactions.where("status = 'Exitosa'")
        .groupBy(F.year("txn_date").alias("y"), F.month("txn_date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    for r in approximate.approx_monthly_active_customers(wh).collect():
        assert abs(r["active_customers"] - exact[(r["year"], r["month"])]) <= 0.02 * exact[(r["year"], r["month"])]


def test_approx_quantiles_rank_error(wh):
    rows = approximate.with_trade(wh.transactions.where("status = 'Exitosa'").select("txn_id", "merchant_id", "amount"), wh)
    amounts = {}
    for r in rows.collect():
        amounts.setdefault(r["trade"], []).append(r["amount"])
    for r in approximate.approx_ticket_quantiles(wh).collect():
        values = sorted(amounts[r["trade"]])
        n = len(values)
        assert r["txn_count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "returned amount must occur in the trade"
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_approx_rfm_tiles_equal_exact_away_from_cuts(wh):
    exact = {r["customer_id"]: r for r in behaviour.rfm_segments_corrected(wh).collect()}
    approx = approximate.approx_rfm_tiles(wh).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert r["recency_days"] == exact[r["customer_id"]]["recency_days"]
    # Quantile summaries of so few customers are exact.
    assert all(r["r_tile"] == exact[r["customer_id"]]["r_tile"] and r["tier"] == exact[r["customer_id"]]["tier"] for r in approx)


@pytest.mark.parametrize("rows,accuracy,tiles", [(5000, 50, 3), (5000, 10_000, 3), (7, 10_000, 3), (2, 10_000, 4), (0, 10_000, 3)])
def test_approximate_tiles_differ_only_near_cuts(spark, rows, accuracy, tiles):
    # Made-up values: of ``tied``, a third are equal; ``spread`` has no ties.
    df = spark.range(rows).select(
        F.format_string("id%05d", "id").alias("id"),
        F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * 7919 % 1000).alias("tied"),
        (F.col("id") * 104729 % 1000003).cast("decimal(24,2)").alias("spread"),
    )
    keys = {"a": F.col("tied"), "b": -F.col("spread")}
    found = {r["id"]: r for r in with_approximate_tiles(df, keys, "id", tiles, accuracy).collect()}
    assert len(found) == rows
    for name, key in keys.items():
        order = Window.orderBy(key, "id")
        exact = df.select("id", F.row_number().over(order).alias("rank"), F.ntile(tiles).over(order).alias("tile")).collect()
        starts = [min(r["rank"] for r in exact if r["tile"] == t) for t in {r["tile"] for r in exact}]
        for r in exact:
            near = min(abs(r["rank"] - start) for start in starts) <= rows / accuracy + 1
            assert found[r["id"]][name] == r["tile"] or (near and rows > accuracy)


def test_audit_and_summary_match_brute_force(spark, wh):
    con = duck_connection(data_dir("sf0.01"))
    audit = {(r["rule_type"], r["table_name"], r["column_name"]): r["violations"] for r in audit_constraints(wh.sources).collect()}
    assert len(audit) == 22
    def q(sql):
        return con.execute(sql).fetchone()[0]

    assert audit[("primary_key", "wallet_txns", "txn_id")] == q("select count(*) - count(distinct txn_id) from wallet_txns")
    assert audit[("primary_key", "loan_positions", "loan_id+period_no")] == q(
        "select count(*) - (select count(*) from (select distinct loan_id, period_no from loan_positions)) from loan_positions"
    )
    assert audit[("foreign_key", "wallet_txns", "customer_id")] == q(
        "select count(*) from wallet_txns where customer_id not in (select customer_id from customer_signups)"
    )
    assert audit[("foreign_key", "wallet_txns", "channel_code")] == q(
        "select count(*) from wallet_txns where channel_code is not null and channel_code not between 1 and 6"
    )
    assert audit[("max_length", "wallet_txns", "failure_reason")] == q(
        "select count(*) from wallet_txns where length(failure_reason) > 100"
    )
    summary = {r["table_name"]: r["row_count"] for r in load_summary(wh.sources).collect()}
    assert summary["wallet_txns"] == q("select count(*) from wallet_txns")
    assert summary["TOTAL"] == sum(v for k, v in summary.items() if k != "TOTAL") and len(summary) == 11


def test_dpd_fold_reproduces_reported_history(wh):
    rolled = servicing.roll_dpd_from_moves(wh)
    assert rolled.where(~(F.col("dpd") == F.col("reported_dpd"))).count() == 0
