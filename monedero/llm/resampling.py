"""Importance resampling: draw the documents that look most like a target set.

Every run of one to three words is a feature, hashed to a bucket. A bucket that is more frequent
in the target texts than in the corpus has a positive gain; a document's weight is the gain of all
its features. Adding Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the importance of the documents.

Texts are not cut into words one by one: a chunk of texts is joined with separators between them,
one regular expression finds the words of all texts, and the texts' offsets tell which runs would
cross from one text into the next. The CRC-32 of a run is put together from those of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.ordering import with_global_row_number
from monedero.llm.corpus import map_batches, stored
from monedero.llm.hashing import LOWER, Chunk, chunks

BUCKETS = 10_000
LONGEST_RUN = 3
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_POLYNOMIAL = 0xEDB88320  # of CRC-32, bits reversed


def _move(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    moved = table[0, crc & 0xFF]
    for i in range(1, 4):
        moved = moved ^ table[i, (crc >> np.uint32(8 * i)) & 0xFF]
    return moved


@cache
def _zero_runs() -> np.ndarray:
    """[j, i, b]: what value b in byte i of a CRC turns into after 2**j more zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    lowest = byte
    for _ in range(8):
        lowest = np.where(lowest & 1, np.uint32(_POLYNOMIAL) ^ (lowest >> 1), lowest >> 1).astype(np.uint32)
    tables = [np.stack([lowest, byte, byte << np.uint32(8), byte << np.uint32(16)])]
    for _ in range(39):
        tables.append(_move(tables[-1], tables[-1]))
    return np.stack(tables)


def make_room(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 values moved so that XOR with the CRC-32 of ``length`` more bytes appends those."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero((length >> bit) & 1)
        crc[on] = _move(_zero_runs()[bit], crc[on])
    return crc


def word_runs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and CRC-32 of every run of one to three words, and each text's number of words.

    A-Z are lower-cased; the words of a run are joined by one space.
    """
    found = [(match.start(), match[0]) for match in _WORD.finditer(LOWER[chunk.data].tobytes())]
    start = np.fromiter((at for at, _ in found), np.int64, len(found))
    crc = np.fromiter((zlib.crc32(word) for _, word in found), np.uint32, len(found))
    length = np.fromiter((len(word) for _, word in found), np.int64, len(found))
    owner = np.searchsorted(chunk.bounds, start, side="right") - 1
    spaced = make_room(np.full(len(crc), zlib.crc32(b" "), np.uint32), length) ^ crc
    owners, runs, last = [owner], [crc], crc
    for more in range(1, LONGEST_RUN):
        last = make_room(last[:-1], length[more:] + 1) ^ spaced[more:]
        inside = owner[: len(last)] == owner[more:]
        owners.append(owner[: len(last)][inside])
        runs.append(last[inside])
    return np.concatenate(owners), np.concatenate(runs), np.bincount(owner, minlength=len(chunk))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                total += np.bincount(word_runs(chunk)[1] % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long")
    rows = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one row for each bucket at most
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    t, s = target.astype(np.float64), corpus.astype(np.float64)
    n = len(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def importance_sample(
    documents: DataFrame, target: DataFrame, percent: int = 5, fewest_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``fewest_words`` words.

    Takes ``doc_id`` and ``text`` of ``documents`` and ``text`` of ``target``. Returns for every
    document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the
    drawn ones from 1 and is null for all others. Equal scores are drawn by doc_id. Null and empty
    texts have no features and weight 0. The noise depends on ``seed`` and doc_id alone, so rows
    that share a doc_id share it, and a null doc_id has the noise of an empty one.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(documents))

    def weigh(batch):
        columns = {name: [] for name in ("n_words", "n_features", "weight")}
        for chunk in chunks(batch["text"]):
            owner, runs, n_words = word_runs(chunk)
            columns["n_words"].append(n_words)
            columns["n_features"].append(np.bincount(owner, minlength=len(chunk)))
            weight = np.bincount(owner, gains[runs % len(gains)], minlength=len(chunk))
            columns["weight"].append(weight.astype(np.int64))
        return {"doc_id": batch["doc_id"]} | {name: np.concatenate(parts) for name, parts in columns.items()}

    id_type = documents.schema["doc_id"].dataType.simpleString()
    weighed = map_batches(
        documents.select("doc_id", "text"), weigh, f"doc_id {id_type}, n_words long, n_features long, weight long"
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-weights")
    enough = scored.where(F.col("n_words") >= fewest_words)
    ranked = with_global_row_number(enough, [F.col("score").desc(), F.col("doc_id").asc()], "place", total_name="eligible")
    drawn = F.col("place") <= F.floor(F.col("eligible") * percent / 100)
    result = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*result, F.when(drawn, F.col("place")).alias("rank")).union(
        scored.where(F.col("n_words") < fewest_words).select(*result, F.lit(None).cast("long"))
    )
