"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from monedero.sources.reader import table_path
from monedero.sources.schemas import SOURCE_SCHEMAS


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*SOURCE_SCHEMAS, "loan_payments"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        f = float(value)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """Assert that the DataFrame and the SQL return the same multiset of rows."""
    cols = columns or spark_df.columns
    spark_rows = normalized([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()])
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    assert duck_cols[: len(cols)] == list(cols), f"columns differ: {duck_cols} vs {cols}"
    duck_rows = normalized([tuple(r[: len(cols)]) for r in duck.fetchall()])
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    mismatches = [
        (a, b) for a, b in zip(spark_rows, duck_rows) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
