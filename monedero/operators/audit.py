"""Constraint audit of the raw sources and load row counts.

Parquet enforces none of the keys, not-null rules, references or lengths the
warehouse schema declares, so they are counted here instead. Each table is
scanned once for its key, null and length rules and once for all its references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.operators.catalogues import channel_positions
from monedero.sources.reader import Sources
from monedero.sources.schemas import SOURCE_SCHEMAS

# Declared keys of the sources (composite keys joined with '+').
PRIMARY_KEYS = {
    "customer_signups": ["customer_id"],
    "merchants": ["merchant_id"],
    "profile_changes": ["change_id"],
    "wallet_txns": ["txn_id"],
    "loans": ["loan_id"],
    "loan_positions": ["loan_id", "period_no"],
}
# Columns the schema declares NOT NULL that the feeds leave empty.
NOT_NULL = {"wallet_txns": ["merchant_id", "channel_code"], "loan_positions": ["overdue"]}
# Declared text lengths, in characters.
MAX_LENGTHS = {
    "wallet_txns": {"failure_reason": 100},
    "merchants": {"merchant_name": 150},
    "customer_signups": {"last_name": 100, "district": 80},
}
# References: (table, column) -> (target table, target column); None marks a channel position.
FOREIGN_KEYS = [
    ("wallet_txns", "customer_id", "customer_signups", "customer_id"),
    ("loans", "customer_id", "customer_signups", "customer_id"),
    ("profile_changes", "customer_id", "customer_signups", "customer_id"),
    ("wallet_txns", "merchant_id", "merchants", "merchant_id"),
    ("wallet_txns", "product_id", "products", "product_id"),
    ("loans", "product_id", "products", "product_id"),
    ("wallet_txns", "channel_code", "channels", None),
    ("loans", "channel_code", "channels", None),
    ("loan_positions", "loan_id", "loans", "loan_id"),
]

AUDIT_COLUMNS = ["rule_type", "table_name", "column_name", "violations"]


def _as_rows(counts: DataFrame, labels: list[tuple[str, str, str]]) -> DataFrame:
    """One row for each column of a one-row aggregate; ``labels`` are in the order of its columns."""
    rows = [
        F.struct(*(F.lit(text).alias(name) for text, name in zip(label, AUDIT_COLUMNS)),
                 F.col(column).cast("long").alias("violations"))
        for label, column in zip(labels, counts.columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _table_rules(sources: Sources, table: str) -> DataFrame:
    """Key, not-null, length and channel violations of one table, counted in one pass."""
    key = PRIMARY_KEYS[table]
    rules = {("primary_key", table, "+".join(key)): F.count(F.lit(1)) - F.count_distinct(F.struct(*key))}
    for column in NOT_NULL.get(table, []):
        rules["not_null", table, column] = F.count_if(F.col(column).isNull())
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        rules["max_length", table, column] = F.count_if(F.char_length(column) > limit)
    for _, column, target, _ in (key for key in FOREIGN_KEYS if key[0] == table and key[3] is None):
        positions = len(channel_positions(sources.table(target)))
        rules["foreign_key", table, column] = F.count_if(~F.col(column).between(1, positions))
    counts = sources.table(table).agg(*(count.alias(f"rule_{i}") for i, count in enumerate(rules.values())))
    return _as_rows(counts, list(rules))


def _reference_rules(sources: Sources, table: str) -> DataFrame:
    """Rows of one table whose references lead nowhere, for all its references in one pass.

    Rows are first counted for each value, so a value that many rows share is looked up once.
    """
    keys = [key for key in FOREIGN_KEYS if key[0] == table and key[3] is not None]
    pairs = F.array(*(F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")) for _, column, _, _ in keys))
    used = sources.table(table).select(F.inline(pairs)).where("value is not null")
    used = used.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    known = reduce(
        DataFrame.unionByName,
        [
            sources.table(target).select(F.lit(column).alias("column_name"), F.col(target_column).alias("value"))
            for _, column, target, target_column in keys
        ],
    )
    orphans = used.join(known, ["column_name", "value"], "left_anti")
    counts = orphans.agg(
        *(F.sum(F.when(F.col("column_name") == column, F.col("rows"))).alias(column) for _, column, _, _ in keys)
    ).na.fill(0)
    return _as_rows(counts, [("foreign_key", table, column) for _, column, _, _ in keys])


def audit_constraints(sources: Sources) -> DataFrame:
    """One row per declared rule with its violation count (0 when the rule holds)."""
    referring = sorted({table for table, _, _, target_column in FOREIGN_KEYS if target_column})
    parts = [_table_rules(sources, table) for table in sorted(PRIMARY_KEYS)]
    parts += [_reference_rules(sources, table) for table in referring]
    return reduce(DataFrame.unionByName, parts).select(*AUDIT_COLUMNS)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table plus a 'TOTAL' row, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    total = counts.agg(F.sum("row_count").alias("row_count")).select(F.lit("TOTAL").alias("table_name"), "row_count")
    return counts.unionByName(total)


def load_summary(sources: Sources) -> DataFrame:
    """Row counts of every source table and their total."""
    return row_counts({name: sources.table(name) for name in SOURCE_SCHEMAS})


# Reference SQL (DuckDB) for the load summary over the source tables.
LOAD_SUMMARY_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_SCHEMAS)
    + ") SELECT table_name, row_count FROM c UNION ALL SELECT 'TOTAL', sum(row_count) FROM c"
)


def _audit_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        cols = ", ".join(key)
        parts.append(
            f"SELECT 'primary_key', '{table}', '{'+'.join(key)}', "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table}))"
        )
    for table, columns in NOT_NULL.items():
        for column in columns:
            parts.append(f"SELECT 'not_null', '{table}', '{column}', count(*) FILTER (WHERE {column} IS NULL) FROM {table}")
    for table, limits in MAX_LENGTHS.items():
        for column, limit in limits.items():
            parts.append(f"SELECT 'max_length', '{table}', '{column}', count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}")
    for table, column, target, target_column in FOREIGN_KEYS:
        if target_column is None:
            orphan = f"{column} NOT BETWEEN 1 AND (SELECT count(*) FROM {target})"
        else:
            orphan = f"{column} NOT IN (SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL)"
        parts.append(f"SELECT 'foreign_key', '{table}', '{column}', count(*) FROM {table} WHERE {column} IS NOT NULL AND {orphan}")
    body = " UNION ALL ".join(parts)
    return f"SELECT col0 AS rule_type, col1 AS table_name, col2 AS column_name, CAST(col3 AS BIGINT) AS violations FROM ({body}) t(col0, col1, col2, col3)"


# Reference SQL (DuckDB) for the constraint audit, one SELECT per declared rule.
AUDIT_CONSTRAINTS_SQL = _audit_sql()
