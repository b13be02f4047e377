"""Toxic passages: maximal-scoring segments of word log-odds with extreme-value calibration.

Training counts the toxic and clean texts that hold each word. In scripts written without
spaces, every pair of adjacent characters counts as a word. A word's score is the lower
confidence bound of its log-odds, less a fixed drift, so that ordinary words score below zero.
The prior is centred on the share of toxic texts among other words with the same first letters:
it decides for rare words and fades for common ones. Words unseen in training prove nothing.
A linear scan
then finds all disjoint maximal-scoring runs of words. A run of score S in a text of n words
is expected n * exp(-lambda * S) times by chance; what exceeds that is summed per document
and mapped to a probability by a logistic curve fitted on the training texts.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.llm.corpus import add_columns, labelled_texts, map_batches
from monedero.llm.hashing import LOWER, Chunk, chunks, running_hash, span_hash

BUCKET_BITS = 20
STEM_LETTERS = 4
PRIOR_TEXTS = 10.0
DRIFT = 1.0
TRAINING_ROWS = 20_000

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = [(0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00),
             (0x20000, 0x40000)]
_LETTER, _SIGN = 1, 2


@dataclass
class ToxicityModel:
    """Scores per hashed word, the decay of chance scores, and the logistic curve."""

    scores: np.ndarray
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -30, 30)))


@cache
def _kinds() -> np.ndarray:
    """For every code point: part of a word, a sign that needs no space around it, or neither (0)."""
    kinds = np.zeros(1 << 21, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))
        if category[0] in "LM" or code in (0x200C, 0x200D):  # joiners stand inside words
            kinds[code] = _LETTER
        elif category == "So":
            kinds[code] = _SIGN
    for start, stop in _UNSPACED:
        kinds[start:stop][kinds[start:stop] == _LETTER] = _SIGN
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and code points of UTF-8 text."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[at].astype(np.int64)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0x100)):
        wide = np.flatnonzero((codes >= low) & (codes < high) & (data[at] >= low))
        code = codes[wide] & (0x7F >> size)
        for step in range(1, size):
            code = (code << 6) | (data.take(at[wide] + step, mode="clip") & 0x3F)
        codes[wide] = code
    return at, codes


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts of all words, the ends of their first STEM_LETTERS letters, and their ends."""
    at, codes = _characters(data)
    kinds = np.concatenate([[0], _kinds()[codes], [0]])
    before, own, after = kinds[:-2], kinds[1:-1], kinds[2:]
    opens = np.flatnonzero((own == _SIGN) | ((own == _LETTER) & (before != _LETTER)))
    last = np.flatnonzero((own == _SIGN) | ((own == _LETTER) & (after != _LETTER)))
    last += (own[last] == _SIGN) & (after[last] == _SIGN)
    stops = np.append(at[1:], len(data))
    return at[opens], stops[np.minimum(opens + STEM_LETTERS - 1, last)], stops[last]


def _buckets(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (span_hash(sums, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a score sequence, in linear time.

    Keeps candidate segments with the running total before and after each, and the nearest
    earlier candidate that starts from a lower total. A new positive score is merged with
    that candidate while it also ends lower.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, high = i, before, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, high, j))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _evidence(model: ToxicityModel, texts) -> tuple[np.ndarray, list[list[dict]]]:
    """Summed excess evidence and the significant passages of each text."""
    evidence, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for chunk in chunks(texts):
        data = LOWER[chunk.data]
        starts, _, ends = _spans(data)
        first = np.searchsorted(starts, chunk.bounds)
        scores = model.scores[_buckets(running_hash(data), starts, ends)]
        points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
        for i in np.unique(np.searchsorted(first, np.flatnonzero(scores > 0), side="right") - 1):
            own = scores[first[i] : first[i + 1]]
            chance = np.log(len(own))
            for a, b, score in maximal_segments(own.tolist()):
                excess = model.decay * score - chance
                if excess > 0:
                    evidence[chunk.first + i] += excess
                    begin, end = points[[starts[first[i] + a], ends[first[i] + b - 1]]] - points[chunk.bounds[i]]
                    passages[chunk.first + i].append({"start": int(begin), "end": int(end), "score": excess})
    return evidence, passages


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label 0/1) a model for the texts of ``documents``.

    At most ``max_rows`` labelled documents are used; null labels are ignored. The driver
    receives one count per hashed word and one figure per training text. Without examples of
    both labels nothing is toxic.
    """
    texts = labelled_texts(documents, labels, max_rows).persist()
    try:
        counts = _word_counts(texts)
        model = _weigh(*counts)
        rows = map_batches(
            texts,
            lambda batch: {"evidence": _evidence(model, batch["text"])[0], "label": batch["label"]},
            "evidence double, label int",
        ).toArrow()
    finally:
        texts.unpersist()
    model.slope, model.offset = _logistic(np.log1p(rows["evidence"].to_numpy()), rows["label"].to_numpy())
    return model


def _word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Toxic and clean texts that hold each hashed word, and the word's hashed first letters."""

    def count(batch):
        label = batch["label"].to_numpy(zero_copy_only=False) == 1
        totals, stems = np.zeros(2 << BUCKET_BITS, dtype=np.int64), np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for chunk in chunks(batch["text"]):
            data = LOWER[chunk.data]
            sums, (starts, stem_ends, ends) = running_hash(data), _spans(data)
            words = _buckets(sums, starts, ends)
            stems[words] = _buckets(sums, starts, stem_ends)
            text = np.repeat(np.arange(len(chunk)), np.diff(np.searchsorted(starts, chunk.bounds)))
            text, words = np.divmod(np.unique((text << BUCKET_BITS) + words), 1 << BUCKET_BITS)
            toxic = label[chunk.first + text].astype(np.int64)
            totals += np.bincount(words + (toxic << BUCKET_BITS), minlength=len(totals))
        seen = np.flatnonzero(totals)
        return {"cell": seen, "n": totals[seen], "stem": stems[seen % len(stems)]}

    rows = map_batches(texts, count, "cell int, n long, stem int")
    rows = rows.groupBy("cell").agg(F.sum("n").alias("n"), F.max("stem").alias("stem")).toArrow()
    totals, stems = np.zeros(2 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS, dtype=np.int32)
    for batch in rows.to_batches():  # up to 2^21 rows, never held as Python objects
        cells = batch["cell"].to_numpy()
        totals[cells] = batch["n"].to_numpy()
        np.maximum.at(stems, cells % len(stems), batch["stem"].to_numpy())
    return totals[1 << BUCKET_BITS :], totals[: 1 << BUCKET_BITS], stems


def _weigh(toxic: np.ndarray, clean: np.ndarray, stems: np.ndarray) -> ToxicityModel:
    scores = np.full(len(toxic), -DRIFT, dtype=np.float32)
    if not toxic.sum() or not clean.sum():
        return ToxicityModel(scores, 1.0)
    share = toxic.sum() / (toxic.sum() + clean.sum())
    seen = np.flatnonzero(toxic + clean)
    toxic, clean, stems = toxic[seen], clean[seen], stems[seen]
    other_toxic = np.bincount(stems, toxic)[stems] - toxic
    other_clean = np.bincount(stems, clean)[stems] - clean
    expected = (other_toxic + PRIOR_TEXTS * share) / (other_toxic + other_clean + PRIOR_TEXTS)
    in_toxic, in_clean = toxic + PRIOR_TEXTS * expected, clean + PRIOR_TEXTS * (1 - expected)
    log_odds = np.log(in_toxic / in_clean) - np.log(share / (1 - share))
    bound = log_odds - np.sqrt(1 / in_toxic + 1 / in_clean)
    scores[seen] = np.maximum(bound, 0) - DRIFT
    # The decay of chance scores solves sum(p * exp(decay * score)) = 1 over clean words.
    p = in_clean / in_clean.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if p @ np.exp(middle * scores[seen]) < 1 else (low, middle)
    return ToxicityModel(scores, max(low, 1e-3))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a ridge-penalised logistic curve, by Newton steps."""
    if not len(y) or y.min() == y.max():
        return 0.0, -5.0
    scale = max(float(x.std()), 1e-9)
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + ridge * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        weights -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(weights[0] / scale), float(weights[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the toxic ``passages`` to every document.

    Passages carry code-point offsets and their evidence beyond chance. Whole texts are
    scanned. Null and empty texts have no passage and the lowest score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2^20 scores: 4 MB

    def score(batch):
        evidence, passages = _evidence(shared.value, batch["text"])
        return {"toxicity": shared.value.probability(evidence), "passages": passages}

    return add_columns(documents, score, "toxicity double, passages array<struct<start:int,end:int,score:double>>")
