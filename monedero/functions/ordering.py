"""Global row numbers and tiles without funnelling all rows through one task.

``Window.orderBy`` with no partition moves every row into a single task. Here the
rows are range-partitioned on the ordering instead, numbered inside each range,
and shifted by the row counts of the earlier ranges. Only one count per range
(a table whose size is the partition count, not the data size) is broadcast.

The numbered rows are checkpointed before the counts are taken, so the counts
and the numbers always describe the same partitioning, also when tasks are
retried or executors are lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be named by the session: numbering and lineage
    cuts are written where every executor (and a retry of any task) can read them.
    Only a local-mode session, whose executors share the driver's disk, falls back
    to a fresh folder of its own.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    if spark.sparkContext.master.startswith("local"):
        directory = tempfile.mkdtemp(prefix="monedero-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", directory)
        spark.sparkContext.setCheckpointDir(directory)
        return directory
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder for this session")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def with_global_row_number(
    df: DataFrame,
    order: list[Column],
    name: str = "row_number",
    num_partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers to be
    reproducible. With ``total_name`` the row count of the whole DataFrame is added too.
    """
    pid, local = f"_pid_{uuid.uuid4().hex[:8]}", f"_local_{uuid.uuid4().hex[:8]}"
    # Without an explicit count adaptive execution may merge adjacent ranges, which
    # keeps them contiguous and ordered.
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        by_range.sortWithinPartitions(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(local, F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        pid,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    local_index = F.col(local) - F.shiftleft(F.col(pid).cast("long"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), pid)
        .withColumn(name, F.col("_offset") + local_index + 1)
        .withColumnRenamed("_total", total_name or "_total")
        .drop(pid, local, "_offset", *([] if total_name else ["_total"]))
    )


def tile_of_row(row_number: Column, total: Column, tiles: int) -> Column:
    """NTILE of a 1-based row number among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more (7 rows in 3 tiles: 3, 2, 2).
    """
    base = F.floor(total / tiles).cast("long")
    extra = total - base * tiles
    big_rows = extra * (base + 1)
    return (
        F.when(row_number <= big_rows, F.floor((row_number - 1) / (base + 1)) + 1)
        .otherwise(extra + F.floor((row_number - big_rows - 1) / base) + 1)
        .cast("int")
    )


def with_global_tiles(
    df: DataFrame,
    orders: dict[str, list[Column]],
    tiles: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """NTILE(``tiles``) columns over the whole DataFrame, one per named ordering."""
    out = df
    for name, order in orders.items():
        rn, total = f"_rn_{name}", f"_n_{name}"
        out = with_global_row_number(out, order, rn, num_partitions, total_name=total)
        out = out.withColumn(name, tile_of_row(F.col(rn), F.col(total), tiles)).drop(rn, total)
    return out


def with_approximate_tiles(
    df: DataFrame, keys: dict[str, Column], unique: str, tiles: int, accuracy: int = 10_000
) -> DataFrame:
    """NTILE(``tiles``) by each key in ascending order, without ordering all rows.

    The values at the cuts come from quantile summaries, which are off by at most one
    ``accuracy``-th of the rows. Rows that have exactly such a value may be very many: they are
    counted, and only they are numbered, by ``unique``, so that a cut can run through them.
    Keys hold no nulls.
    """
    total = df.count()
    if tiles < 2 or not total:
        return df.withColumns({name: F.lit(1) for name in keys})
    # The first tiles take one row more where the rows don't divide evenly.
    last_rows = [tile * (total // tiles) + min(tile, total % tiles) for tile in range(1, tiles)]
    shares = [(row - 0.5) / total for row in last_rows]
    summary = df.agg(*[F.percentile_approx(key, shares, accuracy).alias(name) for name, key in keys.items()]).first()
    cuts = [(name, F.lit(value), row) for name in keys for value, row in zip(summary[name], last_rows)]
    sides = [F.count(F.when(test, 1)) for name, value, _ in cuts for test in (keys[name] < value, keys[name] == value)]
    counted = df.agg(*[side.alias(f"_{i}") for i, side in enumerate(sides)]).first()

    # Rows at a cut's value are numbered on from those of the cuts before it.
    numbered_before, places = 0, {}
    for i, (_, _, last_row) in enumerate(cuts):
        smaller, equal = counted[2 * i], counted[2 * i + 1]
        if (inside := min(max(last_row - smaller, 0), equal)) > 0:
            places[numbered_before + inside] = i
        numbered_before += equal
    at_cut = F.array(*[F.when(keys[name] == value, i) for i, (name, value, _) in enumerate(cuts)])
    tied = df.select(unique, F.explode(F.array_compact(at_cut)).alias("_cut"))
    numbered = with_global_row_number(tied, [F.col("_cut"), F.col(unique)], "_place")
    last = {places[r["_place"]]: r[unique] for r in numbered.where(F.col("_place").isin(list(places))).collect()}  # one a cut

    tile_of = {name: F.lit(1) for name in keys}
    for i, (name, value, _) in enumerate(cuts):
        tie_after = F.col(unique) > F.lit(last[i]) if i in last else F.lit(True)
        tile_of[name] += ((keys[name] > value) | ((keys[name] == value) & tie_after)).cast("int")
    return df.withColumns(tile_of)


def with_distributed_rank(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    tiebreak_cols: list[str],
    name: str,
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """SQL RANK() of ``value_col`` within ``group_cols`` without one task per group.

    A window partitioned by a handful of groups (four products, say) sends each
    group to a single task however large it is. Here rows get a global row number in
    (group, value, tiebreak) order; a row's rank is the row number of the first row
    with its (group, value) minus the row number where its group starts, plus one.
    Ties share a rank and leave gaps, as RANK does.
    """
    value = F.col(value_col).desc() if descending else F.col(value_col).asc()
    order = [F.col(c).asc() for c in group_cols] + [value] + [F.col(c).asc() for c in tiebreak_cols]
    rn = f"_rn_{name}"
    numbered = with_global_row_number(df, order, rn, num_partitions)
    group_start = numbered.groupBy(*group_cols).agg(F.min(rn).alias("_group_start"))
    tie_start = numbered.groupBy(*group_cols, value_col).agg(F.min(rn).alias("_tie_start"))
    return (
        numbered.join(tie_start, [*group_cols, value_col])
        .join(group_start, group_cols)
        .withColumn(name, (F.col("_tie_start") - F.col("_group_start") + 1).cast("int"))
        .drop(rn, "_tie_start", "_group_start")
    )
