"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Each word contributes itself, its pair with the previous word (all immediate repetitions
share one feature) and its last three bytes, which tell markup debris from prose. A text's
feature value is its share of the text's features, so a score is the mean weight of the
features: a sparse dot product of one lookup per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monedero.llm.corpus import add_columns, labelled_texts, map_batches
from monedero.llm.hashing import LOWER, Chunk, chunks, mix, running_hash, span_hash, sums_between, word_spans

BUCKET_BITS = 18
TRAINING_ROWS = 8_000
FEATURE_SCALE = 10.0
_TEXT_START, _REPEATED, _ENDING = np.uint64(7), np.uint64(11), np.uint64(13)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets, three for each word, and the index of each text's first word."""
    data = LOWER[chunk.data]
    starts, ends = word_spans(data)
    sums = running_hash(data)
    word = span_hash(sums, starts, ends)
    first = np.searchsorted(starts, chunk.bounds)
    previous = np.empty_like(word)
    previous[1:] = word[:-1]
    previous[first[:-1][first[:-1] < len(word)]] = _TEXT_START
    pair = np.where(previous == word, mix(np.full_like(word, _REPEATED)), mix(word * np.uint64(3) + previous))
    ending = mix(span_hash(sums, np.maximum(starts, ends - 3), ends) + _ENDING)
    return (np.stack([word, pair, ending], axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader updates of a logistic regression.

    The last coordinate is the bias, whose feature is always 1.
    """

    def __init__(self, size: int, rate: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead = np.zeros(size + 1)
        self.squares = np.zeros(size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        lead = self.lead[at]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30))) - label
        squares = self.squares[at] + (error * x) ** 2
        self.lead[at] += error * x - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = squares


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, passes: int = 2) -> QualityModel:
    """Learn from ``labels`` (doc_id, label 0/1); at most ``max_rows`` documents are used.

    Executors turn texts into sparse counts; the updates, which are sequential, run over
    that bounded sample in one place. Null labels are ignored.
    """

    def count(batch):
        rows = []
        for chunk in chunks(batch["text"]):
            found, first = features(chunk)
            for i in range(len(chunk)):
                bucket, n = np.unique(found[first[i] : first[i + 1]], return_counts=True)
                rows.append((bucket, (n * (FEATURE_SCALE / max(1, n.sum()))).astype(np.float32)))
        return {"bucket": [b for b, _ in rows], "x": [x for _, x in rows], "label": batch["label"]}

    sample = map_batches(
        labelled_texts(documents, labels, max_rows), count, "bucket array<int>, x array<float>, label int"
    ).toArrow()
    learner = FollowTheLeader(1 << BUCKET_BITS)
    order = np.random.default_rng(0).permutation(len(sample))
    buckets, values, label = sample["bucket"], sample["x"], sample["label"].to_numpy()
    for _ in range(passes):
        for i in map(int, order):
            at = np.append(_numbers(buckets[i]), 1 << BUCKET_BITS)
            learner.learn(at, np.append(_numbers(values[i]), 1.0), int(label[i]))
    weights = learner.weights()
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def _numbers(cell: pa.ListScalar) -> np.ndarray:
    return cell.values.to_numpy(zero_copy_only=False)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) to every document, from its whole text.

    Null, empty and blank texts have no features and get the model's prior.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2^18 weights: 1 MB

    def score(batch):
        margin = np.empty(len(batch))
        for chunk in chunks(batch["text"]):
            found, first = features(chunk)
            total = sums_between(shared.value.weights[found].sum(axis=1), first)
            margin[chunk.first : chunk.first + len(chunk)] = total / np.maximum(1, 3 * np.diff(first))
        margin = FEATURE_SCALE * margin + shared.value.bias
        return {"quality": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))}

    return add_columns(documents, score, "quality double")
