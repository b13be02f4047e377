"""Importance resampling against a plain count of every run of words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from monedero.llm import resampling
from monedero.llm.hashing import chunks

SCHEMA = "doc_id long, text string, rank string"


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_sample(documents, target, percent, fewest):
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text)[1]) for rows in (documents, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    scored = []
    for doc_id, text in documents:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in map(bucket, own)]
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = sum(gains) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(own), sum(gains), score, len(words)))
    able = sorted((row for row in scored if row[4] >= fewest), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: i for i, row in enumerate(able[: percent * len(able) // 100], 1)}
    return {row[0]: (*row[1:4], rank.get(row[0])) for row in scored}


def test_sample_equals_plain_count(spark):
    rng = random.Random(1)
    words = ["casa", "CASA", "río", "x2", "3", "straße", "ІМ'Я", "中文", "a" * 70, "b" * 300, "don't", "fin."]
    documents = [(i, rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.choice([0, 1, 2, 5, 30, 60])))) for i in range(300)]
    documents += [(900, None), (901, ""), (902, " ,.\n"), (903, "lodo " * 60_000), (904, "z" * 300_000), (905, documents[7][1])]
    target = [(0, "casa río x2 fin " * 20), (1, None), (2, "3")]
    found = resampling.importance_sample(
        spark.createDataFrame([(*row, "kept out") for row in documents], SCHEMA).repartition(5),
        spark.createDataFrame([(*row, None) for row in target], SCHEMA),
        percent=20,
    ).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == plain_sample(documents, target, 20, 20)
    assert len(found) == len(documents)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    row = (1, "uno dos tres " * 10, None)
    table = spark.createDataFrame([row, row, (None, "cuatro " * 30, None), (None, None, None)], SCHEMA)
    found = resampling.importance_sample(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3] and all(r["score"] is not None for r in found)
    assert resampling.importance_sample(table.limit(0), table).count() == 0


def test_runs_stay_inside_their_text():
    texts = ["uno dos", "", "tres cuatro cinco seis", None, "siete"]
    owners, runs, n_words = [], [], []
    for chunk in chunks(pa.array(texts)):
        owner, run, n = resampling.word_runs(chunk)
        owners += (owner + chunk.first).tolist()
        runs += run.tolist()
        n_words += n.tolist()
    expected = [(i, zlib.crc32(f.encode())) for i, text in enumerate(texts) for f in features(text)[1]]
    assert sorted(zip(owners, runs)) == sorted(expected) and n_words == [2, 0, 4, 0, 1]
