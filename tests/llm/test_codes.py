"""Vector codes against plain integer k-means, and the curve that sorts their blocks."""

import itertools
import math
import random

import numpy as np
import pytest

from monedero.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing everything with everything."""
    whole = [
        (i, [math.floor(4096 * x) for x in vector]) for i, vector in rows if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    width = len(whole[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(p, part):
        return min(range(len(books[p])), key=lambda e: (distance(part, books[p][e]), e))

    for _ in range(rounds):
        chosen = {(i, p): nearest(p, cut[i][p]) for i in cut for p in range(parts)}
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if chosen[i, p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    coded = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    errors = {i: sum(distance(cut[i][p], books[p][coded[i][p]]) for p in range(parts)) for i in cut}
    return coded, errors, books


@pytest.mark.parametrize("spread, n", [(0.02, 700), (1.0, 700), (0.0, 40), (0.5, 5)])
def test_codes_equal_plain_kmeans(spark, spread, n):
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(n)]
    odd = [(n + 1, None), (n + 2, [0.5] * 15 + [None]), (n + 3, [0.5] * 15 + [float("nan")]), (n + 4, [float("-inf")] * 16), (n + 5, []), (n + 6, [0.0] * 3)]
    table = spark.createDataFrame([(i, v, None if i % 5 else i % 3, "other") for i, v in rows + odd], SCHEMA).repartition(3)
    found, books = codes.compress_vectors(table, parts=4, entries=8, rounds=3)
    coded, errors, expected = plain_codes(rows, 4, 8, 3)
    assert books.tolist() == expected
    found = found.collect()
    assert {row["vec_id"]: row["code"] for row in found} == coded and len(found) == n
    assert {row["vec_id"]: row["error"] for row in found} == errors


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, None, None), (2, [], 1, None)]):
        found, books = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and books.size == 0


def test_huge_components_and_repeated_ids(spark):
    rows = [(i // 2, [3e38 * (-1) ** i, 0.0], None, None) for i in range(6)] + [(None, [1.0, 1.0], None, None)]
    found, _ = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert found.count() == 7 and all(row["error"] >= 0 for row in found.collect())


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = codes.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(3)
    entries = rng.integers(-20, 20, (16, 4))
    for _ in range(50):
        points = rng.integers(-20, 20, (30, 4)) // rng.integers(1, 9)
        listed = codes.shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert listed[(distances == distances.min(axis=1, keepdims=True)).any(axis=0)].all()


def test_reconstruction_is_close(spark):
    rng = np.random.default_rng(5)
    vectors = rng.choice([-0.5, 0.25], (64, 8))
    found, books = codes.compress_vectors(
        spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], SCHEMA), parts=8
    )
    found = sorted(found.collect())
    assert np.allclose(codes.reconstruct(np.array([row["code"] for row in found]), books), vectors)
