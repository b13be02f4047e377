"""Shared plumbing of the corpus operators: Arrow maps, scratch tables, training samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from monedero.functions.ordering import checkpoint_dir


ROWS_AT_ONCE = 2_000
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """An object that a worker process keeps for later tasks, until it works for another operator."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def map_batches(
    df: DataFrame,
    make: Callable[[pa.RecordBatch], dict],
    schema: str,
    rows_at_once: int | None = None,
    keeps: str | None = None,
) -> DataFrame:
    """Apply ``make`` (batch to dict of columns) to every Arrow batch of ``df``, or to pieces of it.

    ``keeps`` names what ``make`` takes from :func:`kept`; all else kept there is let go.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in _kept.keys() - {keeps}:
            del _kept[name]
        for batch in (piece for batch in batches for piece in _pieces(batch, rows_at_once)):
            columns = make(batch)
            arrays = [_as_array(columns[field.name], field.type) for field in arrow_schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _pieces(batch: pa.RecordBatch, rows: int | None) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), rows or max(1, len(batch))):
        yield batch.slice(start, rows)


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict], added: str) -> DataFrame:
    """Add the columns that ``make`` gives for every Arrow batch, in place of any so named."""
    names = [field.name for field in StructType.fromDDL(added)]
    kept = [name for name in df.columns if name not in names]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in kept), added])
    return map_batches(df, lambda batch: {name: batch[name] for name in kept} | make(batch), schema, ROWS_AT_ONCE)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def scratch_path(df: DataFrame, name: str) -> str:
    """A new folder in the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, survives lost executors, and tells the planner the table's true size,
    so that it can choose between a broadcast and a shuffle join.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_checksum(column: str) -> F.Column:
    """CRC-32 of an id's decimal text, used to split rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows with the smallest hashed keys: the same rows on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(max_rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of a bounded sample of ``labels`` (doc_id, label) rows.

    The sample of ids is at most ``max_rows`` narrow rows, which bounds its broadcast.
    """
    sample = bounded_sample(labels.where("label is not null and doc_id is not null"), "doc_id", max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
