"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.functions.ordering import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` (a, b).

    Every round hangs each node's larger neighbours, then its smaller ones, under the smallest
    node among them, until only stars are left. Tables stay as long as the links, and rounds
    grow with the logarithm of the longest chain. Links with a null end and loops are ignored.
    """
    edges = reliable_checkpoint(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = join_splitting_hot_keys(both.where("v > u"), lowest, ["u"]).select(
            F.col("v").alias("u"), F.col("low").alias("v")
        )
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = join_splitting_hot_keys(large, lowest, ["u"]).where("v != low").select("v", "low")
        edges = reliable_checkpoint(small.union(lowest).toDF("u", "v").distinct())
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
