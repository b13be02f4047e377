"""Joins that stay balanced when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join that adaptive execution can split when one key holds many rows of ``left``.

    A side that was just aggregated by the join keys is already partitioned by them, and
    Spark then leaves hot partitions whole. One more key, derived from the others, makes it
    exchange both sides, which is what its skew handling needs.
    """
    spread = F.xxhash64(*keys)
    return (
        left.withColumn("_spread", spread)
        .join(right.withColumn("_spread", spread), [*keys, "_spread"], how)
        .drop("_spread")
    )
