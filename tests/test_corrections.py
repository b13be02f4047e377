"""Hand-computed cases of late events, unreported periods, shared names and hot keys."""

from pyspark.sql import functions as F

from builders import D, make_sources, signup, ts, txn
from monedero.operators.rolls import roll_balances
from monedero.streaming.transactions import TransactionIngest, read_fact_sink


def test_balance_follows_period_number_over_gaps(spark):
    rows = [("L1", k, D("1000.00"), D("100.00"), 0.10, dpd) for k, dpd in ((0, 0), (1, 45), (3, 9), (12, 0))]
    periods = spark.createDataFrame(
        rows, "loan_id string, period_no int, principal decimal(14,2), instalment decimal(14,2), probability double, dpd int"
    )
    got = {r["period_no"]: (r["opening_balance"], r["balance"], r["overdue"]) for r in roll_balances(periods).collect()}
    assert got == {
        0: (D("1000.00"), D("905.00"), D("0.00")),
        1: (D("905.00"), D("810.00"), D("45.25")),
        3: (D("715.00"), D("620.00"), D("7.15")),  # period 2 was never reported
        12: (D("0.00"), D("0.00"), D("0.00")),
    }


def test_event_sent_again_after_months_counts_once(spark, tmp_path):
    sources = make_sources(spark, customer_signups=[signup("CLI1", "2022-01-01")])
    ingest = TransactionIngest(spark, sources, str(tmp_path))
    for batch, arrived in enumerate(("2023-01-05 10:00:00", "2023-04-20 10:00:00", "2024-04-20 10:00:00")):
        rows = [txn("T1", "CLI1", "2023-01-05 10:00:00", ingested_at=arrived)]
        ingest.process(make_sources(spark, wallet_txns=rows).wallet_txns, batch)
    assert read_fact_sink(spark, str(tmp_path)).count() == 1


def test_known_customer_join_can_split_a_hot_account(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    from monedero.operators.transactions import rejection_reason

    wh = make_sources(spark, customer_signups=[signup(f"CLI{i}", "2022-01-01") for i in range(50)])
    events = spark.range(40_000).select(
        F.concat(F.lit("CLI"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 50).cast("string")).alias("customer_id"),
        F.col("id").cast("string").alias("txn_id"), F.lit("PRD005").alias("product_id"), F.lit(ts("2023-01-01")).alias("txn_ts"),
    ).repartition(16, "txn_id")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tagged = rejection_reason(wh.customer_signups, wh.products)(events)
        assert len(tagged.where("reason is null").collect()) == 40_000
        joined = tagged.where("reason is null")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
