"""Small fixed catalogues: size-checked collection and lookups as literal maps.

The channels' positions are the codes of the feeds and do not grow with the business.
They are collected once (after checking that they stay small) and turned into literal
expressions, so facts never need a join, let alone a shuffle, to resolve them.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATALOGUE_ROWS = 10_000


def collect_catalogue(df: DataFrame, order_by: str, max_rows: int = MAX_CATALOGUE_ROWS) -> list:
    """Rows of a fixed catalogue, failing instead of pulling a large table to the driver."""
    rows = df.orderBy(order_by).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"catalogue ordered by {order_by} exceeds {max_rows} rows")
    return rows


def literal_map(pairs) -> Column:
    items = []
    for key, value in pairs:
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


# Collected catalogues, per catalogue DataFrame object, for as long as that object lives.
_COLLECTED: "weakref.WeakKeyDictionary[DataFrame, list]" = weakref.WeakKeyDictionary()


def channel_positions(channels: DataFrame) -> list:
    """Channels in channel_id order; position p (1-based) is the code used by the feeds."""
    if channels not in _COLLECTED:
        rows = collect_catalogue(channels.select("channel_id", "op_cost"), "channel_id")
        if not rows:
            raise ValueError("the channel catalogue is empty")
        _COLLECTED[channels] = rows
    return _COLLECTED[channels]


def channel_id_for_code(code: Column, channels: DataFrame) -> Column:
    """Channel id at position ``code``; unknown or null codes give the first channel."""
    rows = channel_positions(channels)
    mapping = literal_map((i + 1, r["channel_id"]) for i, r in enumerate(rows))
    return F.coalesce(F.try_element_at(mapping, code), F.lit(rows[0]["channel_id"]))


def channel_cost_for_id(channel_id: Column, channels: DataFrame) -> Column:
    """Operating cost of a channel id as decimal(10,4)."""
    rows = channel_positions(channels)
    mapping = literal_map((r["channel_id"], r["op_cost"]) for r in rows)
    return F.try_element_at(mapping, channel_id).cast("decimal(10,4)")
