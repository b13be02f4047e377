"""Read the raw source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monedero.sources.schemas import LOAN_PAYMENTS, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one source table under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema (no inference, no listing surprises)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """The repayment ledger, which only the collection jobs need beside the other sources."""
    return spark.read.schema(LOAN_PAYMENTS).parquet(table_path(root, "loan_payments"))


@dataclass(frozen=True)
class Sources:
    """The ten raw tables of one load, as lazy DataFrames."""

    holidays: DataFrame
    products: DataFrame
    channels: DataFrame
    loan_statuses: DataFrame
    customer_signups: DataFrame
    profile_changes: DataFrame
    merchants: DataFrame
    wallet_txns: DataFrame
    loans: DataFrame
    loan_positions: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {name: self.table(name) for name in SOURCE_SCHEMAS}
        values.update(tables)
        return Sources(**values)


def read_sources(spark: SparkSession, root: str) -> Sources:
    """All source tables found under ``root``, each read with its declared schema."""
    return Sources(**{name: read_table(spark, root, name) for name in SOURCE_SCHEMAS})
