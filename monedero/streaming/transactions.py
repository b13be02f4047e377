"""Streaming ingestion of wallet events and a streaming daily volume.

``start_transaction_ingest`` reads landed wallet-event files as a stream and writes
each micro-batch to a fact sink and a quarantine sink:

* inside a micro-batch the earliest arrival of each txn_id is chosen exactly (a
  row number by ingested_at), which a streaming dedup operator cannot guarantee;
* across micro-batches a txn_id already taken (accepted, or quarantined for a
  reason) is dropped, however long ago. The sinks themselves are the memory of
  taken ids; only their id column is read;
* each micro-batch writes its own ``batch_id=N`` folders with overwrite, so a
  micro-batch replayed after a failure replaces its own output: a restart from
  the checkpoint neither loses nor repeats rows.

``start_daily_volume`` follows the fact sink as a stream. New files only tell which
ingest batches changed: those are counted again as a whole and replace their earlier
counts, so an ingest batch that is replayed after it was counted still counts once.
``read_daily_volume`` adds the batches up.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.transactions import (
    FACT_COLUMNS,
    RAW_COLUMNS,
    TransactionRules,
    first_arrivals,
    merged_ids,
    price_transactions,
    rejection_reason,
)
from monedero.sources.reader import Sources
from monedero.sources.schemas import WALLET_TXNS
from monedero.sources.versioned import VersionedStore

SINK_FACT_COLUMNS = [c for c in FACT_COLUMNS if c != "is_first_txn"]


def landed_stream(spark: SparkSession, landing_glob: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    """Landed Parquet files as a stream, oldest file first, with a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_glob)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


class TransactionIngest:
    """The per-micro-batch work of the ingestion stream."""

    def __init__(self, spark: SparkSession, sources: Sources, sink_dir: str,
                 rules: TransactionRules = TransactionRules()):
        self.spark = spark
        self.sources = sources
        self.sink_dir = sink_dir.rstrip("/")
        self.tag = rejection_reason(merged_ids(sources.customer_signups), sources.products, rules)

    @property
    def fact_dir(self) -> str:
        return f"{self.sink_dir}/fact"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.sink_dir}/quarantine"

    def _taken_ids(self, batch_id: int) -> DataFrame | None:
        """Ids of all earlier batches: an event sent again counts once however late it comes."""
        parts = []
        fact = _read_or_none(self.spark, self.fact_dir)
        if fact is not None:
            parts.append(fact.where((F.col("batch_id") < batch_id)).select("txn_id"))
        rejects = _read_or_none(self.spark, self.quarantine_dir)
        if rejects is not None:
            parts.append(
                rejects.where((F.col("batch_id") < batch_id)).select("txn_id")
            )
        if not parts:
            return None
        taken = parts[0]
        for p in parts[1:]:
            taken = taken.unionByName(p)
        return taken

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = None
        try:
            if not batch.count():  # keeps the whole batch, which tells the planner its size
                return
            ranked = first_arrivals(batch)
            candidates = ranked.where("arrival = 1").drop("arrival")
            taken = self._taken_ids(batch_id)
            if taken is not None:
                candidates = candidates.join(merged_ids(taken), "txn_id", "left_anti")
            tagged = self.tag(candidates).persist()  # both sinks take their rows from it
            accepted = price_transactions(
                tagged.where(F.col("reason").isNull()).drop("reason"),
                merged_ids(self.sources.merchants),
                self.sources.channels,
            ).select(*SINK_FACT_COLUMNS)
            rejected = tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
            accepted.write.mode("overwrite").parquet(f"{self.fact_dir}/batch_id={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch_id={batch_id}")
        finally:
            if tagged is not None:
                tagged.unpersist()
            batch.unpersist()


def start_transaction_ingest(
    spark: SparkSession,
    landing_glob: str,
    sources: Sources,
    sink_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once the landing is drained."""
    ingest = TransactionIngest(spark, sources, sink_dir)
    writer = (
        landed_stream(spark, landing_glob, WALLET_TXNS, files_per_trigger)
        .writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.option("basePath", f"{sink_dir}/fact").parquet(f"{sink_dir}/fact").select(*SINK_FACT_COLUMNS)


def read_quarantine_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    path = f"{sink_dir}/quarantine"
    return spark.read.option("basePath", path).parquet(path).select(*RAW_COLUMNS, "reason")


def fact_sink_schema(sources: Sources) -> StructType:
    """Schema of the fact sink files, derived from the pricing plan itself."""
    empty = sources.wallet_txns.limit(0)
    return price_transactions(empty, sources.merchants, sources.channels).select(*SINK_FACT_COLUMNS).schema


class UpsertSink:
    """Keyed upsert of streaming updates into a versioned table, once per micro-batch.

    Micro-batch N publishes version N + 1; a replayed micro-batch whose version is
    already published is skipped, so updates are applied exactly once. Rows whose
    ``delete_col`` is null remove their key.
    """

    def __init__(self, spark: SparkSession, store_dir: str, table: str, keys: list[str], delete_col: str | None = None):
        self.store = VersionedStore(spark, store_dir)
        self.table, self.keys, self.delete_col = table, keys, delete_col

    def process(self, updates: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.store.is_published(version):
            return
        current = self.store.current()
        updates = merged = reliable_checkpoint(updates)  # read twice below
        if current is not None:
            stored = self.store.read(self.table, current)
            merged = stored.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(
                updates.select(*stored.columns)
            )
        if self.delete_col:
            merged = merged.where(F.col(self.delete_col).isNotNull())
        self.store.write(merged, version, self.table)
        self.store.publish(version, {"batch_id": batch_id, "tables": [self.table]})

    def read(self) -> DataFrame:
        return self.store.read(self.table)


def start_daily_volume(
    spark: SparkSession, sources: Sources, sink_dir: str, volume_dir: str, checkpoint: str, files_per_trigger: int = 16
) -> StreamingQuery:
    """Stream the fact sink into counts and amounts per ingest batch, txn_date and status.

    Nothing is dropped as late, so a day keeps changing for as long as late events for it
    arrive. A trigger counts at most ``files_per_trigger`` ingest batches again.
    """
    fact_dir = f"{sink_dir}/fact"
    sink = UpsertSink(spark, volume_dir, "daily_volume", ["batch_id"])
    batch_of_file = F.regexp_extract("_metadata.file_path", r"/batch_id=(\d+)/", 1).cast("long")

    def count_again(files: DataFrame, trigger_id: int) -> None:
        changed = [row["batch_id"] for row in files.select("batch_id").distinct().collect()]
        facts = spark.read.option("basePath", fact_dir).parquet(fact_dir).where(F.col("batch_id").isin(changed))
        counts = facts.groupBy(F.col("batch_id").cast("long").alias("batch_id"), "txn_date", "status").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(24,2)").alias("total_amount")
        )
        sink.process(counts, trigger_id)

    return (
        spark.readStream.schema(fact_sink_schema(sources))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("ignoreMissingFiles", "true")  # a replay replaces files that may be listed already
        .parquet(f"{fact_dir}/batch_id=*")
        .select(batch_of_file.alias("batch_id"))
        .writeStream.foreachBatch(count_again)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_volume(spark: SparkSession, volume_dir: str) -> DataFrame:
    """Counts and amounts per txn_date and status over all ingest batches."""
    counts = VersionedStore(spark, volume_dir).read("daily_volume")
    return counts.groupBy("txn_date", "status").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(24,2)").alias("total_amount")
    )
