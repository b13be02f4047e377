"""Language identification: the language family first, then its closest languages.

Texts become square roots of the relative frequencies of hashed byte trigrams inside words,
which are vectors of length one. One-versus-one linear support vector machines first choose
the family; those between the languages of that family then choose the language. Each
machine only has to tell two things apart, and trains in a task of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.llm.corpus import add_columns, map_batches
from monedero.llm.hashing import LOWER, chunks

FEATURES = 2048
TRAINING_ROWS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"

NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False

# Families of ISO 639-1 codes; a language not listed here is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk pl cs sk bg sr hr sl",
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members.split()), language)


@dataclass
class LanguageModel:
    """Weights and bias of every pair of classes, by family or by language."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]

    def choose(self, classes: list[str], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best class for each row, and how clearly it beats the next (0 to 1)."""
        support = np.zeros((len(x), len(classes)))
        for (i, a), (j, b) in combinations(enumerate(classes), 2):
            weights, bias = self.machines.get((a, b), (np.zeros(FEATURES), 0.0))
            for_b = 1 / (1 + np.exp(-np.clip(2 * (x @ weights + bias), -30, 30)))
            support[:, i] += 1 - for_b
            support[:, j] += for_b
        best = support.argmax(axis=1)
        return best, support.max(axis=1) / max(1, len(classes) - 1) if len(classes) > 1 else np.ones(len(x))


def trigram_vectors(texts) -> np.ndarray:
    """One row of FEATURES trigram weights for each text; zeros without any letter."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for chunk in chunks(texts):
        letters = np.where(NOT_LETTER[chunk.data], np.uint8(0x20), LOWER[chunk.data]).astype(np.uint32)
        padded = np.concatenate([[np.uint32(0x20)], letters, [np.uint32(0x20)]])
        codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
        inside = np.flatnonzero(letters != 0x20)
        buckets = (codes[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        row = np.repeat(np.arange(len(chunk)), np.diff(np.searchsorted(inside, chunk.bounds)))
        counts = np.zeros((len(chunk), FEATURES), dtype=np.float32)
        for start in range(0, len(chunk), 256):  # keeps the counting table small
            a, b = np.searchsorted(row, [start, start + 256])
            rows = min(256, len(chunk) - start)
            cells = np.bincount((row[a:b] - start) * FEATURES + buckets[a:b], minlength=rows * FEATURES)
            counts[start : start + rows] = cells.reshape(rows, FEATURES)
        out[chunk.first : chunk.first + len(chunk)] = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    return out


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit(documents: DataFrame, max_rows: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; about ``max_rows`` texts of each language are used.

    Rows with a null language or text are ignored. The table of languages and their counts
    is the only thing that reaches the driver besides the weights.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for language in sorted(sizes):
        families.setdefault(family_of(language), []).append(language)
    if len(sizes) < 2:
        return LanguageModel(families, {})
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, max_rows / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    pairs = [(name, a, b) for name, own in families.items() for a, b in combinations(own, 2)]
    pairs += [("", a, b) for a, b in combinations(sorted(families), 2)]
    # Every example goes to the machines of its family and of its language.
    duties = {
        language: [
            {"a": a, "b": b, "y": 1.0 if b in (name, language) else -1.0}
            for family, a, b in pairs
            if (language if family else name) in (a, b) and family in ("", name)
        ]
        for name, own in families.items()
        for language in own
    }

    def examples(batch):
        return {"x": list(trigram_vectors(batch["text"])), "duty": [duties[lang.as_py()] for lang in batch["lang"]]}

    def train(rows: pa.Table) -> pa.Table:
        x = np.stack([row.values.to_numpy() for row in rows["x"]])
        weights = support_vector_machine(x, rows["y"].to_numpy())
        return pa.table({"a": rows["a"][:1], "b": rows["b"][:1], "weights": [weights]})

    trained = (
        map_batches(sample, examples, "x array<float>, duty array<struct<a:string,b:string,y:double>>")
        .select("x", F.inline("duty"))
        .groupBy("a", "b")
        .applyInArrow(train, "a string, b string, weights array<double>")
        .collect()
    )
    machines = {(row["a"], row["b"]): (np.array(row["weights"][:-1]), row["weights"][-1]) for row in trained}
    return LanguageModel(families, machines)


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights, the bias last, of a linear machine for labels -1 and 1, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    squares = (x * x).sum(axis=1)
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(x)):
            new = min(max(dual[i] - (y[i] * (x[i] @ weights) - 1) / squares[i], 0.0), cost)
            weights += (new - dual[i]) * y[i] * x[i]
            dual[i] = new
    return weights


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` and ``confidence`` (0 to 1) to every document, from its whole text.

    Null texts and texts without any letter are UNDETERMINED with confidence 0; so is
    everything when the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2048 weights for each pair

    def identify(batch):
        model, texts = shared.value, batch["text"]
        x = trigram_vectors(texts)
        names = sorted(model.families)
        language = np.full(len(texts), UNDETERMINED, dtype=object)
        confidence = np.zeros(len(texts))
        if names:
            family, sure = model.choose(names, x)
            for i, name in enumerate(names):
                rows = np.flatnonzero(family == i)
                best, clear = model.choose(model.families[name], x[rows])
                language[rows] = np.array(model.families[name], dtype=object)[best]
                confidence[rows] = sure[rows] * clear
        # Only texts without an ASCII letter need the full Unicode test.
        plain = x.any(axis=1)
        for i in np.flatnonzero(~plain | _only_high_bytes(texts)):
            if not _has_letter(texts[i].as_py()):
                language[i], confidence[i] = UNDETERMINED, 0.0
        return {"language": language, "confidence": confidence}

    return add_columns(documents, identify, "language string, confidence double")


def _only_high_bytes(texts) -> np.ndarray:
    """Whether each text has no ASCII letter."""
    out = np.ones(len(texts), dtype=bool)
    for chunk in chunks(texts):
        low = np.cumsum(np.append(0, ~NOT_LETTER[chunk.data] & (chunk.data < 128)))
        out[chunk.first : chunk.first + len(chunk)] = low[chunk.bounds[1:]] == low[chunk.bounds[:-1]]
    return out
