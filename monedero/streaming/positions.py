"""Streaming upserts of servicing reports and first write-off alerts.

``start_position_upserts`` merges each micro-batch of landed reports into the
stored snapshot table with the incremental merge rule (a stored key changes only
for a strictly newer report), rewriting only the snapshot months the batch touches
and publishing one version per micro-batch, so replays are skipped and restarts
resume cleanly.

``start_write_off_alerts`` keeps every report it has read, by micro-batch, beside the
alerts. A loan's alert can only change when the loan is reported written off or already
has an alert, so each micro-batch looks up the reports of those loans alone and finds
their earliest written-off period again: a new write-off, or a correction that moves or
removes it, updates the alert. Reports are kept for good, because a late one may still
change which write-off came first. A replayed micro-batch replaces its own reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monedero.functions.columns import BUSINESS_END, BUSINESS_START, in_span
from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.loans import (
    POSITION_COLUMNS,
    WRITE_OFF_DPD,
    WRITTEN_OFF,
    build_loan_terms,
    instalment_count,
    latest_loans,
    latest_reports,
    loan_status,
)
from monedero.plans.incremental import upsert_position_reports
from monedero.sources.reader import Sources
from monedero.sources.schemas import LOAN_POSITIONS
from monedero.sources.versioned import PartitionedTables, VersionedStore
from monedero.streaming.transactions import UpsertSink, landed_stream


class PositionUpserts:
    """Micro-batch N upserts its reports as version N + 1 of the month-partitioned table."""

    def __init__(self, spark: SparkSession, sources: Sources, store_dir: str):
        self.tables = PartitionedTables(VersionedStore(spark, store_dir))
        self.terms = build_loan_terms(sources.loans, sources.channels)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.tables.store.is_published(version):
            return
        upsert_position_reports(self.tables, batch, self.terms, version, {"batch_id": batch_id})

    def read(self) -> DataFrame:
        return self.tables.read("loan_snapshots")


def start_position_upserts(
    spark: SparkSession, landing_glob: str, sources: Sources, store_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    upserts = PositionUpserts(spark, sources, store_dir)
    return (
        landed_stream(spark, landing_glob, LOAN_POSITIONS, files_per_trigger)
        .writeStream.foreachBatch(upserts.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class WriteOffAlerts:
    """Micro-batch N stores its reports and publishes the alerts they change as version N + 1."""

    def __init__(self, spark: SparkSession, sources: Sources, alerts_dir: str, start=BUSINESS_START, end=BUSINESS_END):
        self.spark = spark
        self.reports_dir = f"{alerts_dir.rstrip('/')}/reports"
        self.sink = UpsertSink(spark, alerts_dir, "write_off_alerts", ["loan_id"], delete_col="period_no")
        self.terms = latest_loans(sources.loans).select(
            "loan_id", "customer_id", instalment_count(F.col("term_days")).alias("instalments_total")
        )
        self.start, self.end = start, end

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.sink.store.is_published(batch_id + 1):
            return
        batch.select(*POSITION_COLUMNS).write.mode("overwrite").parquet(f"{self.reports_dir}/batch_id={batch_id}")
        self.sink.process(self.updates(batch_id), batch_id)

    def updates(self, batch_id: int) -> DataFrame:
        """Loans whose alert micro-batch ``batch_id`` may change, with their first written-off period or nulls."""
        reports = self.spark.read.option("basePath", self.reports_dir).parquet(self.reports_dir)
        arrived = reports.where(F.col("batch_id") == batch_id)
        loans = arrived.where(F.col("written_off") | (F.col("dpd") >= WRITE_OFF_DPD)).select("loan_id")
        if self.sink.store.current() is not None:
            loans = loans.unionByName(self.sink.read().select("loan_id").join(arrived, "loan_id", "left_semi"))
        loans = reliable_checkpoint(loans.distinct())

        known = reports.where(F.col("batch_id") <= batch_id).join(loans, "loan_id", "left_semi")
        status = loan_status(F.col("period_no"), F.col("instalments_total"), F.col("dpd"), F.col("written_off"))
        first = (
            latest_reports(known)
            .where((F.col("report") == 1) & in_span(F.col("snapshot_on"), self.start, self.end))
            .join(self.terms, "loan_id")
            .where(status == WRITTEN_OFF)
            .groupBy("loan_id", "customer_id")
            .agg(F.min(F.struct("period_no", "snapshot_on", "dpd")).alias("_first"))
            .select("loan_id", "customer_id", "_first.*")
        )
        return loans.join(first, "loan_id", "left")


def start_write_off_alerts(
    spark: SparkSession, landing_glob: str, sources: Sources, alerts_dir: str, checkpoint: str,
    files_per_trigger: int = 1, start=BUSINESS_START, end=BUSINESS_END,
) -> StreamingQuery:
    """Start the alert stream; the sink keeps one row per loan ever written off."""
    alerts = WriteOffAlerts(spark, sources, alerts_dir, start, end)
    return (
        landed_stream(spark, landing_glob, LOAN_POSITIONS, files_per_trigger)
        .writeStream.foreachBatch(alerts.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
