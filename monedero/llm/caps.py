"""Near-duplicate embeddings through spherical caps.

Filters are random directions on the sphere; a vector belongs to every filter whose cap it
lies in. Directions are a product code: a filter is one codeword for each half of a rotated
vector, so all caps that hold a vector are found from two short lists of inner products
instead of one product per filter. Vectors that share a cap are compared exactly.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.components import connected_components
from monedero.llm.corpus import map_batches, stored

CAPS_PER_VECTOR = 10
FEWEST_CAPS = 8
CAP_ROWS = 256  # vectors of one label that a cap holds on average
BLOCK_ROWS = 2_000


class CapCode:
    """Product code of ``codewords`` squared unit directions in ``width`` dimensions."""

    def __init__(self, width: int, codewords: int, caps_per_vector: float):
        random = np.random.default_rng(7)
        self.rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        half = width // 2
        self.halves = [slice(0, half), slice(half, width)]
        self.words = [random.standard_normal((codewords, s.stop - s.start)) for s in self.halves]
        share = min(0.5, caps_per_vector / codewords**2)
        self.bound = NormalDist().inv_cdf(1 - share)

    def caps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and caps of all memberships of unit ``vectors``.

        A vector is in all caps that reach it, and in its FEWEST_CAPS nearest ones anyway. Those
        combine codewords that are among as many best ones in their half.
        """
        turned = vectors @ self.rotation
        left, right = (turned[:, s] @ w.T for s, w in zip(self.halves, self.words))
        n = left.shape[1]
        few = min(FEWEST_CAPS, n)
        a, b = (np.argpartition(-half, few - 1, axis=1)[:, :few] for half in (left, right))
        each = np.arange(len(vectors))[:, None]
        sums = (left[each, a][:, :, None] + right[each, b][:, None, :]).reshape(len(vectors), -1)
        nearest = np.argpartition(-sums, few - 1, axis=1)[:, :few]
        best = (a[each, nearest // few] * n + b[each, nearest % few]).ravel()
        row, i = np.nonzero(left + right.max(axis=1, keepdims=True) >= self.bound)
        rows, found = [np.repeat(np.arange(len(vectors)), few)], [best]
        for start in range(0, len(row), 4096):
            r, a = row[start : start + 4096], i[start : start + 4096]
            k, j = np.nonzero(left[r, a][:, None] + right[r] >= self.bound)
            rows.append(r[k])
            found.append(a[k] * n + j)
        pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(found)], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length one from a column of equally long vectors without nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of equal ``label`` with a cosine of at least ``threshold``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id reachable) and ``kept``, true
    for one vector of each component. Vectors that are null, empty, zero or hold null or
    non-finite numbers, and those with a null label, link with nothing. Labels may differ in
    their number of dimensions. Cosines are exact; caps may miss a link with a probability
    that CAPS_PER_VECTOR keeps below one in a thousand.
    """
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    vectors = embeddings.select("vec_id", "embedding", "label")
    # Equal vectors are one row with a weight, whatever their number.
    distinct = stored(
        vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("name"), F.count("*").alias("n")),
        "distinct-vectors",
    )
    shape = distinct.groupBy("label", F.size("embedding").alias("width")).count()
    largest = shape.groupBy("width").agg(F.max("count").alias("rows")).collect()  # one row for each width
    codes = {
        row["width"]: CapCode(row["width"], max(8, math.isqrt(CAPS_PER_VECTOR * row["rows"] // CAP_ROWS) + 1), CAPS_PER_VECTOR)
        for row in largest
    }

    def assign(batch):
        width = pc.list_value_length(batch["embedding"]).to_numpy()
        rows, caps = [], []
        for size in np.unique(width):
            own = np.flatnonzero(width == size)
            row, cap = codes[int(size)].caps(_unit(batch["embedding"].take(pa.array(own))))
            rows.append(own[row])
            caps.append(cap)
        rows = np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        counts = np.bincount(rows, minlength=len(batch))
        lists = np.split(np.concatenate(caps)[order], np.cumsum(counts)[:-1])
        return {c: batch[c] for c in ("name", "label", "n", "embedding")} | {"caps": lists}

    label_type = embeddings.schema["label"].dataType.simpleString()
    vector_type = embeddings.schema["embedding"].dataType.simpleString()
    members = stored(
        map_batches(
            distinct.select("name", "label", "n", "embedding"),
            assign,
            f"name long, label {label_type}, n long, embedding {vector_type}, caps array<long>",
        ),
        "cap-members",
    )
    spread = members.withColumn("width", F.size("embedding")).withColumn("cap", F.explode("caps"))
    key = ["label", "width", "cap"]
    deals = members.select("label", F.size("embedding").alias("width"), F.explode("caps").alias("cap"))
    deals = deals.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("deals")).where("deals > 1")
    dealt = spread.join(stored(deals, "large-caps"), key, "left").withColumn("deals", F.coalesce("deals", F.lit(1)))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("name"), F.col("deals")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)))
    dealt = dealt.withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")})

    def compare(block: pa.Table) -> pa.Table:
        cap, i, j = (block[c][0].as_py() for c in ("cap", "i", "j"))
        name, weight, mine = (block[c].to_numpy() for c in ("name", "n", "mine"))
        unit = _unit(block["embedding"])
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= mine[:, None] != mine[None, :]
        # A pair counts in the first cap it shares only.
        first = linked & ~_share_earlier_cap(block["caps"], cap) if linked.any() else linked
        links = (first @ weight.astype(np.float64)).astype(np.int64)
        # One link for each vector is not enough to connect a block, a spanning forest is.
        return pa.concat_tables(
            [
                pa.table({"a": name[links > 0], "b": pa.nulls(int((links > 0).sum()), pa.int64()), "n": links[links > 0]}),
                _forest(name, linked),
            ]
        )

    found = stored(
        dealt.select(*key, "i", "j", "mine", "name", "n", "embedding", "caps")
        .groupBy(*key, "i", "j")
        .applyInArrow(compare, "a long, b long, n long"),
        "cap-links",
    )
    joined = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "name")
    counted = found.where("b is null").groupBy(F.col("a").alias("name")).agg(F.sum("n").alias("others"))
    named = distinct.join(counted, "name", "left").join(joined, "name", "left").select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "name").alias("component_id"),
    )
    linked = join_splitting_hot_keys(vectors.where(usable), named, ["label", "embedding"])
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        linked.select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _share_earlier_cap(caps: pa.ChunkedArray, current: int) -> np.ndarray:
    """Whether each pair of vectors also shares a cap numbered below ``current``."""
    row = np.repeat(np.arange(len(caps)), pc.list_value_length(caps).to_numpy())
    flat = pc.list_flatten(caps).to_numpy()
    row, flat = row[flat < current], flat[flat < current]
    known, column = np.unique(flat, return_inverse=True)
    held = np.zeros((len(caps), len(known)), dtype=np.float32)
    held[row, column] = 1
    return held @ held.T > 0


def _forest(name: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Links that connect everything connected in a block, at most one for each vector."""
    left = linked.any(axis=1)
    pairs = []
    for root in np.flatnonzero(left).tolist():
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            current = reached.pop()
            new = np.flatnonzero(linked[current] & left)
            left[new] = False
            pairs += [(current, k) for k in new.tolist()]
            reached += new.tolist()
    ends = name[np.array(pairs, dtype=np.int64).reshape(-1, 2)]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1], "n": pa.nulls(len(pairs), pa.int64())})
