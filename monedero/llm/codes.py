"""Vector codes: product quantisation with integer k-means over boxed blocks.

Components become integers and vectors are cut into parts; a codebook of few entries is learned
for each part position, and a vector is stored as one entry number for each part.

Parts lie in flat blocks. In each page of vectors, the parts of one position are sorted along a
Hilbert curve, so that neighbours in a block are close together, and every block carries the
smallest and largest value of each component (its box) and the sum of its parts. In each round the
distances between box and entries leave a block a short list of entries that can be the nearest of
any of its parts. A block with one candidate adds its stored sum and is not looked into; the others
are compared with their candidates only, in exact integer arithmetic.

Pages are sorted on their own, so vectors are never shuffled: a round moves one sum for each task,
part and entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.llm.corpus import map_batches, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK_ROWS = 128
LARGEST = 1 << 27  # components are held to this size, so that squared distances fit 64 bits
_KEY_BITS = 63


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of points with coordinates of ``bits`` bits.

    Coordinates times bits must not exceed 63. Uses Skilling's transposed form: undo the
    rotations from the highest bit down, then Gray-code across the coordinates.
    """
    axes = [column.copy() for column in points.astype(np.uint64).T]
    levels = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for level in levels:
        below = level - np.uint64(1)
        for i, axis in enumerate(axes):
            inverted = (axis & level) != 0
            swapped = np.where(inverted, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(inverted, below, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), dtype=np.uint64)
    for level in levels:
        turned ^= np.where((axes[-1] & level) != 0, level - np.uint64(1), np.uint64(0))
    keys = np.zeros(len(points), dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | (((axis ^ turned) >> np.uint64(bit)) & np.uint64(1))
    return keys


def _curve_order(points: np.ndarray) -> np.ndarray:
    """Order of integer points along a Hilbert curve through their bounding box."""
    points = points[:, :_KEY_BITS]
    bits = min(16, _KEY_BITS // points.shape[1])
    low, high = points.min(axis=0), points.max(axis=0)
    cells = (points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    return np.argsort(hilbert_keys(cells, bits), kind="stable")


def _block_starts(rows: int) -> np.ndarray:
    return np.arange(0, rows, BLOCK_ROWS)


def _page(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """Sorted parts, their rows in the page, and the boxes and sums of their blocks."""
    flat = {name: [] for name in ("points", "rows", "low", "high", "sums")}
    starts = _block_starts(len(vectors))
    for part in np.split(vectors, parts, axis=1):
        order = _curve_order(part)
        points = part[order]
        flat["points"].append(points.astype(np.int32))
        flat["rows"].append(order.astype(np.int32))
        flat["low"].append(np.minimum.reduceat(points, starts).astype(np.int32))
        flat["high"].append(np.maximum.reduceat(points, starts).astype(np.int32))
        flat["sums"].append(np.add.reduceat(points, starts))
    return {name: np.stack(arrays).tobytes() for name, arrays in flat.items()}


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point in each box (rows), ties included."""
    below, above = low[:, None, :] - entries, entries - high[:, None, :]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest entry of each integer point, the lowest one on ties."""
    return ((entries**2).sum(axis=1) - 2 * (points @ entries.T)).argmin(axis=1)


class _PartBlocks:
    """The blocks of one part position in one page."""

    def __init__(self, page: dict, part: int, parts: int, width: int):
        def read(name: str, dtype: type, columns: int) -> np.ndarray:
            values = np.frombuffer(page[name], dtype=dtype).reshape(parts, -1, columns)
            return values[part].astype(np.int64)

        self.points = read("points", np.int32, width)
        self.rows = read("rows", np.int32, 1)[:, 0]
        self.low, self.high = read("low", np.int32, width), read("high", np.int32, width)
        self.sums = read("sums", np.int64, width)
        self.starts = np.append(_block_starts(len(self.points)), len(self.points))

    def candidates(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks that share a short list, and the entries on it."""
        lists, of_block = np.unique(shortlists(self.low, self.high, entries), axis=0, return_inverse=True)
        for i, listed in enumerate(lists):
            yield np.flatnonzero(of_block.ravel() == i), np.flatnonzero(listed)

    def inside(self, blocks: np.ndarray) -> np.ndarray:
        """Places of all points of the given blocks."""
        return np.concatenate([np.arange(self.starts[b], self.starts[b + 1]) for b in blocks.tolist()])

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the sum of the points nearest to it and, last, their number."""
        found = np.zeros((len(entries), entries.shape[1] + 1), dtype=np.int64)
        for blocks, listed in self.candidates(entries):
            if len(listed) == 1:
                found[listed[0], :-1] += self.sums[blocks].sum(axis=0)
                found[listed[0], -1] += (self.starts[blocks + 1] - self.starts[blocks]).sum()
                continue
            points = self.points[self.inside(blocks)]
            chosen = nearest_entries(points, entries[listed])
            member = (np.arange(len(listed))[:, None] == chosen).astype(np.int64)
            found[listed, :-1] += member @ points
            found[listed, -1] += member.sum(axis=1)
        return found

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance to it, in the order of the page's rows."""
        code, error = (np.zeros(len(self.points), dtype=np.int64) for _ in range(2))
        for blocks, listed in self.candidates(entries):
            places = self.inside(blocks)
            points = self.points[places]
            chosen = listed[nearest_entries(points, entries[listed])]
            code[self.rows[places]] = chosen
            error[self.rows[places]] = ((points - entries[chosen]) ** 2).sum(axis=1)
        return code, error


def _integers(vectors: pa.Array | pa.ChunkedArray, length: int, scale: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def compress_vectors(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector, and the codebooks (part, entry, component) that the codes refer to.

    Takes ``vec_id``, ``embedding`` and ``label``. Components become floor(scale * x). The
    codebooks start from the vectors with the smallest vec_ids and are refined in ``rounds``
    rounds of assigning all parts and averaging, rounded down; entries without parts stay.
    Returns one row per vector: ``vec_id``, ``label``, ``code`` (entry of each part) and
    ``error`` (squared distance of all parts to their entries).

    Left out are vectors that are null or hold null or non-finite components, and those whose
    length is not a multiple of ``parts`` or differs from that of the first vector. Rows that
    share a vec_id are all coded; one of them can start an entry. With fewer vectors than
    ``entries`` the codebooks are shorter, without any they are empty.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    kept = embeddings.select("vec_id", "embedding", "label").where(F.coalesce(finite, F.lit(False)) & whole)
    ids = kept.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()
    first = kept.where(F.col("vec_id").isin([row["vec_id"] for row in ids]))
    first = first.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").toArrow()
    length = len(first["embedding"][0]) if len(first) else parts
    same = [len(vector) == length for vector in first["embedding"]]
    start = _integers(first["embedding"].filter(pa.array(same, pa.bool_())), length, scale).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2).copy()

    kinds = {name: embeddings.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    columns = ["points", "rows", "low", "high", "sums"]

    def page(batch):
        flat = _page(_integers(batch["embedding"], length, scale), parts)
        own = {name: pa.ListArray.from_arrays([0, len(batch)], batch[name]) for name in kinds}
        return own | {name: [flat[name]] for name in columns}

    schema = ", ".join([f"{name} array<{kind}>" for name, kind in kinds.items()] + [f"{name} binary" for name in columns])
    pages = stored(map_batches(kept.where(F.size("embedding") == length), page, schema), "vector-blocks")

    for _ in range(rounds if books.size else 0):
        totals = _totals(pages.select(*columns), books)
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]

    def assign(batch):
        code, error = [], []
        for row in batch.select(columns).to_pylist():
            found = [_PartBlocks(row, i, parts, books.shape[2]).assigned(books[i]) for i in range(parts)]
            code.append(np.stack([c for c, _ in found], axis=1))
            error.append(sum(e for _, e in found))
        return {name: batch[name].flatten() for name in kinds} | {
            "code": list(np.concatenate(code)), "error": np.concatenate(error)
        }

    schema = ", ".join([f"{name} {kind}" for name, kind in kinds.items()] + ["code array<int>", "error long"])
    return map_batches(pages, assign, schema), books


def _totals(pages: DataFrame, books: np.ndarray) -> np.ndarray:
    """Sum and number of the parts nearest to each entry; at most one row each reaches the driver."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for i in range(parts):
                    found[i] += _PartBlocks(row, i, parts, width).totals(books[i])
        cell = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(found.ravel()[cell])], names=["cell", "total"])

    sums = pages.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros(books.shape[0] * entries * (width + 1), dtype=np.int64)
    found[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return found.reshape(parts, entries, width + 1)


def reconstruct(codes: np.ndarray, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Approximate vectors of ``codes`` (one row each)."""
    return books[np.arange(books.shape[0]), codes].reshape(len(codes), -1) / scale
