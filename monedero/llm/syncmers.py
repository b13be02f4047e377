"""Document fingerprints from closed syncmers.

A k-mer (k consecutive bytes) is a closed syncmer when the smallest of its inner s-mers is the
first or the last one. Whether a k-mer is chosen depends on its own bytes alone, so two texts
that share a passage choose the same anchors in it wherever it stands. A fingerprint keeps the
smallest hashes of all anchors of the whole text; the share two fingerprints have in common
estimates the share of common anchors. With their positions, anchors also tell where a text has a
passage of another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.corpus import add_columns, map_batches, stored
from monedero.llm.hashing import Chunk, chunks, mix, running_hash, signed, span_hash

K, S = 16, 4
SLOTS = 64
_HEX = 8  # hexadecimal digits of one slot


def syncmers(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions and 64-bit hashes of all anchors, and each text's first anchor.

    A non-empty text without a syncmer, such as one shorter than K bytes, has itself as its
    only anchor.
    """
    data, bounds = chunk.data, chunk.bounds
    ends = bounds[1:] - 1
    positions = np.zeros(0, dtype=np.int64)
    hashes = np.zeros(0, dtype=np.uint64)
    if len(data) >= K:
        wide = data.astype(np.uint32)
        codes = wide[:-3] | (wide[1:-2] << 8) | (wide[2:-1] << 16) | (wide[3:] << 24)
        order = codes * np.uint32(0x85EBCA6B)
        order ^= order >> np.uint32(15)
        smallest = order
        for step in (1, 2, 4):
            smallest = np.minimum(smallest[:-step], smallest[step:])
        last = K - S
        smallest = np.minimum(smallest[: len(order) - last], smallest[last - 7 :])
        chosen = (smallest == order[: len(smallest)]) | (smallest == order[last:])
        positions = np.flatnonzero(chosen)
        owner = np.searchsorted(bounds, positions, side="right") - 1
        positions = positions[positions + K <= ends[owner]]
        low = codes[positions].astype(np.uint64) | (codes[positions + 4].astype(np.uint64) << np.uint64(32))
        high = codes[positions + 8].astype(np.uint64) | (codes[positions + 12].astype(np.uint64) << np.uint64(32))
        hashes = mix(mix(low) + high)
    first = np.searchsorted(positions, bounds)
    whole = np.flatnonzero((np.diff(first) == 0) & (ends > bounds[:-1]))
    if len(whole):
        own = span_hash(running_hash(data), bounds[whole], ends[whole])
        at = first[whole]
        positions, hashes = np.insert(positions, at, bounds[whole]), np.insert(hashes, at, own)
        first = np.searchsorted(positions, bounds)
    return positions, hashes, first


def fingerprints(texts) -> list[str]:
    """Fingerprint of each text: up to SLOTS smallest anchor hashes in hexadecimal.

    Equal texts have equal fingerprints. Null and empty texts have the empty fingerprint.
    """
    out = []
    for chunk in chunks(texts):
        _, hashes, first = syncmers(chunk)
        short = (hashes >> np.uint64(32)).astype(">u4")
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            values = short[a:b]
            keep = 4 * SLOTS
            while len(values) > keep:  # repeated anchors may leave fewer distinct values than slots
                smallest = np.unique(np.partition(values, keep)[:keep])
                if len(smallest) >= SLOTS:
                    values = smallest
                    break
                keep *= 4
            out.append(np.unique(values)[:SLOTS].tobytes().hex())
    return out


def likeness(a: str, b: str) -> float:
    """Estimated share of common anchors among all anchors of two texts (0 to 1)."""
    if a == b:
        return 1.0
    left = {a[i : i + _HEX] for i in range(0, len(a), _HEX)}
    right = {b[i : i + _HEX] for i in range(0, len(b), _HEX)}
    smallest = sorted(left | right)[:SLOTS]
    return sum(value in left and value in right for value in smallest) / len(smallest)


def anchor_positions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (in UTF-8 bytes) and ``anchor`` hash of every anchor of every text."""

    def locate(batch):
        rows, places, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for chunk in chunks(batch["text"]):
            positions, hashes, first = syncmers(chunk)
            row = np.repeat(np.arange(len(chunk)), np.diff(first))
            rows.append(chunk.first + row)
            places.append(positions - chunk.bounds[row])
            anchors.append(hashes)
        owner = batch["doc_id"].take(pa.array(np.concatenate(rows)))
        return {"doc_id": owner, "position": np.concatenate(places), "anchor": signed(np.concatenate(anchors))}

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    return map_batches(texts, locate, f"doc_id {id_type}, position long, anchor long")


def copied_passages(documents: DataFrame, fewest_anchors: int = 5, widest_gap: int = 64) -> DataFrame:
    """Where texts have a passage that an earlier text (by doc_id) or an earlier part of them has.

    Every anchor is matched with its first occurrence in the corpus, so a passage that many texts
    share gives one row for each text and not for each pair. Matches at the same distance from their
    source that follow each other within ``widest_gap`` bytes are one passage; those with fewer than
    ``fewest_anchors`` anchors are left out. Returns ``doc_id``, ``start`` and ``end`` (in UTF-8
    bytes), ``source_id``, ``source_start`` and the number of ``anchors``. Null and empty texts have
    no passages.
    """
    anchors = stored(anchor_positions(documents), "anchors")
    source = anchors.groupBy("anchor").agg(F.min(F.struct("doc_id", "position")).alias("source"), F.count("*").alias("n"))
    matches = join_splitting_hot_keys(anchors, source.where("n > 1").drop("n"), ["anchor"]).select(
        "doc_id", "position", F.col("source.doc_id").alias("source_id"), F.col("source.position").alias("source_at")
    )
    matches = matches.where("doc_id != source_id or position != source_at")
    matches = matches.withColumn("shift", F.col("position") - F.col("source_at"))
    line = Window.partitionBy("doc_id", "source_id", "shift").orderBy("position")
    opens = F.coalesce(F.col("position") - F.lag("position").over(line) > widest_gap, F.lit(True))
    passages = matches.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(line))
    found = passages.groupBy("doc_id", "source_id", "shift", "passage").agg(
        F.min("position").alias("start"), (F.max("position") + K).alias("end"), F.count("*").alias("anchors")
    )
    return found.where(F.col("anchors") >= fewest_anchors).select(
        "doc_id", "start", "end", "source_id", (F.col("start") - F.col("shift")).alias("source_start"), "anchors"
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of its whole text to every document, in place of any column so named.

    Equal texts have equal fingerprints; those of null and empty texts are empty.
    """
    return add_columns(documents, lambda batch: {"fingerprint": fingerprints(batch["text"])}, "fingerprint string")
