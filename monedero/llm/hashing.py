"""Vectorised hashing of words and byte n-grams over Arrow text columns.

Operators that only need to compare or look up words never build Python strings:
they read the UTF-8 buffer of an Arrow batch as one numpy array and hash all its words
at once. A word's hash is a polynomial over its bytes taken from a running sum, so the
cost is a few array passes per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19  # text hashed at once; a longer single text is one chunk of its own
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)

# Word separators: space and the control characters 0x09 to 0x0D.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> _32)) * _MIX
    x = (x ^ (x >> _32)) * _MIX
    return x ^ (x >> _32)


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if length <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


@dataclass
class Chunk:
    """Consecutive texts of a batch as bytes, with one separator after each text.

    ``bounds[i]:bounds[i + 1]`` are text i's bytes, its closing separator included.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Split a string column into chunks of about CHUNK_BYTES; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = done = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
        part = texts.slice(start, stop - start).cast(pa.string())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), " ")
        data = np.frombuffer(joined.cast(pa.binary())[0].as_buffer(), dtype=np.uint8)
        yield Chunk(start, np.append(data, np.uint8(0x20)), np.concatenate([[0], ends[start:stop] - done]))
        start, done = stop, int(ends[stop - 1])


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any byte span."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts:ends``; equal bytes give equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def word_spans(data: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separator[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def words(chunk: Chunk, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) and the index of each text's first word."""
    data = LOWER[chunk.data]
    starts, ends = word_spans(data, separator)
    return span_hash(running_hash(data), starts, ends), np.searchsorted(starts, chunk.bounds)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; 0 for empty ranges."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]
