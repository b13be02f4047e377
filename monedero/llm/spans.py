"""Substring deduplication by sliding runs of consecutive sentences.

The shortest run of sentences with enough words is hashed from every sentence on and up to every
sentence, so that the runs inside a passage cover it from its first sentence to its last. Runs
that occur more than once anywhere in the corpus mark repeated passages: the first occurrence,
by doc_id and position, stays, and the sentences under every other one are removed.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.corpus import add_columns, map_batches, stored
from monedero.llm.hashing import LOWER, SEPARATOR, Chunk, chunks, mix, running_hash, span_hash, word_spans

RUN_WORDS = 12
_ORDER = np.uint64(0xC2B2AE3D27D4EB4F)
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord("."), ord("!"), ord("?")]] = True


def sentences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each sentence starts, its number of words, and each text's first sentence.

    A sentence ends at a line end or at white space after a full stop, exclamation or question
    mark. It owns the white space that follows, so a text is exactly its sentences in a row.
    """
    data = chunk.data
    starts, _ = word_spans(data)
    before = np.maximum(starts - 1, 0)
    # A word opens a sentence when the last word before it closed one, or a new line lies between.
    gap_start = np.concatenate([[0], word_spans(data)[1][:-1]]) if len(starts) else starts
    lines = np.cumsum(np.append(0, data == 0x0A))
    opens = _ENDS_SENTENCE[data[np.maximum(gap_start - 1, 0)]] | (lines[before + 1] > lines[gap_start])
    first_word = np.searchsorted(starts, chunk.bounds)
    opens[first_word[:-1][np.diff(first_word) > 0]] = True
    at = np.flatnonzero(opens)
    n_words = np.diff(np.append(at, len(starts)))
    return starts[at], n_words, np.searchsorted(starts[at], chunk.bounds)


def _runs(batch, run_words: int) -> dict:
    """Hash, document, first sentence and length of every run in a batch."""
    out = {name: [] for name in ("run", "row", "sentence", "length")}
    for chunk in chunks(batch["text"]):
        starts, n_words, first = sentences(chunk)
        if not len(starts):
            continue
        data = LOWER[chunk.data]
        inside = np.cumsum(np.append(0, ~SEPARATOR[data]))
        ends = np.append(starts[1:], len(data))
        last_byte = np.searchsorted(inside, inside[ends], side="left")  # drops trailing white space
        own = span_hash(running_hash(data), starts, last_byte)
        row = np.repeat(np.arange(len(chunk)), np.diff(first))
        words = np.concatenate([[0], np.cumsum(n_words)])
        stop = np.searchsorted(words, words[:-1] + run_words)  # first sentence after the run
        whole = np.flatnonzero(stop <= first[row + 1])
        begin = np.searchsorted(words, words[1:] - run_words, side="right") - 1  # first sentence of the run up to each
        closed = np.flatnonzero(begin >= first[row])
        closed = closed[stop[begin[closed]] <= closed]  # the others are runs from their first sentence on
        length = np.concatenate([stop[whole] - whole, closed + 1 - begin[closed]])
        whole = np.concatenate([whole, begin[closed]])
        run = np.zeros(len(whole), dtype=np.uint64)
        for step in range(int(length.max(initial=0))):
            more = length > step
            run[more] = mix(run[more] * _ORDER + own[whole[more] + step])
        out["run"].append(run.view(np.int64))
        out["row"].append(chunk.first + row[whole])
        out["sentence"].append(whole - first[row[whole]])
        out["length"].append(length)
    joined = {name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in out.items()}
    return {"doc_id": batch["doc_id"].take(joined.pop("row"))} | joined


def repeated_sentences(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id`` and its ``repeats``: (sentence, length) runs seen earlier in the corpus."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    runs = stored(
        map_batches(
            documents.where("doc_id is not null").select("doc_id", "text"),
            lambda batch: _runs(batch, run_words),
            f"doc_id {id_type}, run long, sentence int, length int",
        ),
        "sentence-runs",
    )
    repeated = (
        runs.groupBy("run")
        .agg(F.min(F.struct("doc_id", "sentence")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("run", "first")
    )
    return (
        join_splitting_hot_keys(runs, repeated, ["run"])
        .where("doc_id != first.doc_id or sentence != first.sentence")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("sentence", "length")).alias("repeats"))
    )


def remove_repeated_passages(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every document with later copies of repeated passages cut from its ``text``.

    Adds ``n_sentences`` and ``n_removed``, in place of any so named; other columns stay as they are. A passage counts when it
    spans whole sentences with at least ``run_words`` words together; shorter lines may repeat
    freely. Copies inside one document count too. Null texts stay null; a text that is all
    copies becomes empty. Rows that share a doc_id are the same document.
    """

    def cut(batch):
        texts, total, removed = batch["text"].to_pylist(), np.zeros(len(batch), int), np.zeros(len(batch), int)
        repeats = batch[found].to_pylist()
        for chunk in chunks(batch["text"]):
            starts, _, first = sentences(chunk)
            total[chunk.first : chunk.first + len(chunk)] = np.diff(first)
            for i in range(len(chunk)):
                if spans := repeats[chunk.first + i]:
                    gone = np.zeros(first[i + 1] - first[i], dtype=bool)
                    for span in spans:
                        gone[span["sentence"] : span["sentence"] + span["length"]] = True
                    begin = starts[first[i] : first[i + 1]].copy()
                    begin[0] = chunk.bounds[i]
                    end = np.append(begin[1:], chunk.bounds[i + 1] - 1)
                    kept = b"".join(chunk.data[a:b].tobytes() for a, b in zip(begin[~gone], end[~gone]))
                    texts[chunk.first + i] = kept.decode()
                    removed[chunk.first + i] = gone.sum()
        return {"text": texts, "n_sentences": total, "n_removed": removed}

    found = f"repeats_{uuid.uuid4().hex}"  # documents may have a column of any name
    repeats = repeated_sentences(documents, run_words).withColumnRenamed("repeats", found)
    marked = documents.join(repeats, "doc_id", "left")
    return add_columns(marked, cut, "text string, n_sentences int, n_removed int").drop(found)
