"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns what it keeps, with the columns of
``documents``; the last returns the packed pieces. Every stage is written as Parquet before
the next one reads it, so that each works on exactly what its predecessor kept.

Columns of documents may have any names and hold nulls: stages add theirs under other names. Null
and empty texts are in no language and go in the second stage. Rows that share a doc_id are one
document, of which the third stage keeps one row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monedero.llm import jaccard, language, packing, spans, toxicity
from monedero.llm.corpus import stored
from monedero.llm.queries import tokenizer_file
from monedero.sources.reader import table_path

TOXIC_FROM = 0.7
ADDED = {"toxicity", "passages", "language", "confidence", "n_sentences", "n_removed"}  # by the operators


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns named like those of an operator renamed, and what restores them."""
    names = {name: f"own_{uuid.uuid4().hex}" if name.lower() in ADDED else name for name in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{own}`").alias(name) for name, own in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the model of the ``labels`` table finds toxic."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    docs, columns = _set_aside(docs)
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*columns)


def drop_unreadable(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no language; a missing ``lang`` is filled with the language found."""
    model = language.fit(docs)
    docs, columns = _set_aside(docs)
    found = language.identify_language(docs, model).where(F.col("language") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "language")).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    groups = jaccard.jaccard_components(docs)
    surplus = stored(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = stored(repeated, "repeated-ids")  # few, if any
    once = docs.join(repeated, "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(first).join(surplus, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else go."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    docs, columns = _set_aside(docs)
    cut = spans.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_sentences")
    return cut.withColumn("n_chars", length).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize, cut and pack into sequences; each row places one piece of a document.

    A sequence is the ``ids`` (little-endian unsigned 32-bit) of its pieces in order of ``offset``.
    """
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
