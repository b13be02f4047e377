"""Streaming jobs: drained sinks equal the batch tables; restarts and replays add nothing.

All rows are made up for the tests.
"""

import glob
import os
import time

from pyspark.sql import functions as F

from builders import day, make_sources, signup, ts, txn
from monedero.plans.warehouse import Warehouse
from monedero.streaming import transactions
from monedero.streaming.positions import WriteOffAlerts
from monedero.streaming.transactions import (
    TransactionIngest,
    read_daily_volume,
    read_fact_sink,
    read_quarantine_sink,
    start_daily_volume,
    start_transaction_ingest,
)


def _land(spark, df, arrival_col, folder, offset):
    """Write rows as one landed file per arrival day, oldest modification time first."""
    days = sorted(r[0] for r in df.select(F.to_date(arrival_col)).distinct().collect())
    for i, d in enumerate(days):
        path = f"{folder}/arrival_day={d.isoformat()}"
        df.where(F.to_date(arrival_col) == F.lit(d)).coalesce(1).write.mode("overwrite").parquet(path)
        stamp = time.time() - 1000 + offset + i
        for f in glob.glob(f"{path}/*.parquet"):
            os.utime(f, (stamp, stamp))
    return f"{folder}/arrival_day=*/*.parquet"


def _events():
    return [
        txn("T1", "C1", "2023-01-05 10:00:00", ingested_at="2023-01-05 10:00:01"),
        txn("T1", "C1", "2023-01-05 10:00:00", amount="77.00", ingested_at="2023-01-05 18:00:00"),
        txn("T2", "C1", "2023-01-05 12:00:00", status="Fallida", ingested_at="2023-01-06 10:00:00"),
        txn("T1", "C1", "2023-01-05 10:00:00", ingested_at="2023-01-09 10:00:00"),
        txn("T3", "C1", "2022-12-01 10:00:00", ingested_at="2023-01-09 11:00:00"),  # late by 39 days
        txn("T4", "C7", "2023-01-09 10:00:00", ingested_at="2023-01-09 12:00:00"),  # unknown customer
        txn("T4", "C7", "2023-01-09 10:00:00", ingested_at="2023-01-10 12:00:00"),
    ]


def test_ingest_restart_and_replay(spark, tmp_path):
    sources = make_sources(spark, customer_signups=[signup("C1", "2022-01-01")], wallet_txns=_events())
    wh = Warehouse(spark, sources)
    events = sources.wallet_txns
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = events.where(F.col("ingested_at") < F.lit(ts("2023-01-08 00:00:00")))
    rest = events.where(F.col("ingested_at") >= F.lit(ts("2023-01-08 00:00:00")))
    glob_path = _land(spark, first, "ingested_at", landing, 0)
    start_transaction_ingest(spark, glob_path, sources, sink, ckpt, 1).awaitTermination()
    # Stop, more files land, restart from the saved progress.
    _land(spark, rest, "ingested_at", landing, 100)
    start_transaction_ingest(spark, glob_path, sources, sink, ckpt, 1).awaitTermination()
    # Forget the last commit: the last micro-batch is replayed and must not repeat rows.
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    start_transaction_ingest(spark, glob_path, sources, sink, ckpt, 1).awaitTermination()
    fact = read_fact_sink(spark, sink)
    cols = [c for c in fact.columns]
    expected = wh.transactions.select(*cols)
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
    rejects = sorted((r["txn_id"], r["reason"]) for r in read_quarantine_sink(spark, sink).collect())
    assert rejects == [("T4", "unknown_customer")]

    volume_dir, vckpt = str(tmp_path / "volume"), str(tmp_path / "vckpt")
    start_daily_volume(spark, sources, sink, volume_dir, vckpt).awaitTermination()
    daily = {(r["txn_date"], r["status"]): r["txn_count"] for r in read_daily_volume(spark, volume_dir).collect()}
    assert daily == {(day("2023-01-05"), "Exitosa"): 1, (day("2023-01-05"), "Fallida"): 1, (day("2022-12-01"), "Exitosa"): 1}


def test_daily_volume_counts_a_replayed_batch_once(spark, tmp_path):
    sink, volume_dir, progress = (str(tmp_path / name) for name in ("sink", "volume", "progress"))
    sources = make_sources(spark, customer_signups=[signup("C1", "2022-01-01")])
    ingest = TransactionIngest(spark, sources, sink)
    batches = [make_sources(spark, wallet_txns=[txn(f"T{i}", "C1", "2023-01-05 10:00:00")]).wallet_txns for i in range(2)]
    for replayed in (0, 0, 1):  # batch 0 is written again after it was counted
        ingest.process(batches[replayed], replayed)
        start_daily_volume(spark, sources, sink, volume_dir, progress).awaitTermination()
    assert [r["txn_count"] for r in read_daily_volume(spark, volume_dir).collect()] == [2]


def test_ingest_broadcasts_neither_events_nor_merchants(spark, tmp_path, monkeypatch):
    priced, price = [], transactions.price_transactions
    monkeypatch.setattr(transactions, "price_transactions", lambda *args: priced.append(price(*args)) or priced[-1])
    sources = make_sources(spark, customer_signups=[signup("C1", "2022-01-01")])
    ingest = TransactionIngest(spark, sources, str(tmp_path))
    for number, ids in enumerate((["T1", "T2"], ["T2", "T3"])):
        events = [txn(i, "C1", "2023-01-05 10:00:00") for i in ids]
        ingest.process(make_sources(spark, wallet_txns=events).wallet_txns, number)
    plan = priced[1]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_merchant_key" in plan and "SortMergeJoin [txn_id" in plan
    assert "BroadcastHashJoin [_merchant_key" not in plan and "BroadcastHashJoin [txn_id" not in plan
    assert sorted(r["txn_id"] for r in read_fact_sink(spark, str(tmp_path)).collect()) == ["T1", "T2", "T3"]


def test_write_off_alerts_need_no_python_per_loan(spark, tmp_path):
    from decimal import Decimal as D

    loans = [(f"L{i}", "C1", "PRD004", 1, day("2023-01-31"), D("1000.00"), D("0.8500"), 360, False, ts("2023-01-31 00:00:00"))
             for i in range(4)]

    def rep(i, k, dpd, reported, on="2023-03-15"):
        return (f"L{i}", k, day(on), D("900.00"), D("0.00"), D("1.0000"), dpd, k, False, ts(reported))

    batches = [
        [rep(0, 1, 0, "2023-03-16 00:00:00"), rep(1, 1, 121, "2023-03-16 00:00:00"), rep(2, 1, 130, "2023-03-16 00:00:00")],
        # Loan 1 is corrected, loan 2 is written off earlier than known, loan 3 for the first time.
        [rep(1, 1, 120, "2023-04-16 00:00:00"), rep(2, 0, 125, "2023-04-16 00:00:00"), rep(3, 2, 150, "2023-04-16 00:00:00")],
    ]
    sources = make_sources(spark, loans=loans)
    alerts = WriteOffAlerts(spark, sources, str(tmp_path / "alerts"))
    for i in (0, 1, 1):  # the last one is replayed
        alerts.process(make_sources(spark, loan_positions=batches[i]).loan_positions, i)
    assert sorted((r["loan_id"], r["period_no"]) for r in alerts.sink.read().collect()) == [("L2", 0), ("L3", 2)]
    plan = alerts.updates(1)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
