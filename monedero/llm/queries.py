"""Corpus jobs: each takes a session and the folder of source tables.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet
datasets.
Tokenizer files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monedero.llm import caps, codes, jaccard, language, packing, quality, resampling, spans, tokenization, toxicity, urls, warc
from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.corpus import id_checksum, scratch_path, stored
from monedero.sources.reader import table_path

URL_RULES = [
    urls.Rule("com", "/", urls.ALLOW),
    urls.Rule("example.com", "/en/", urls.BLOCK),
    urls.Rule("www.example.com", "/en/", urls.ALLOW),
    urls.Rule("net", "/es/", urls.BLOCK),
    urls.Rule("net", "/fr/", urls.BLOCK),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into sequences of 2048."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    )


def _trained(spark: SparkSession, source_dir: str, label: str, fit, folds: int, held: int):
    """A model of the labels outside the held-out fold, and all documents with their fold."""
    documents, labels = (_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(id_checksum("doc_id"), F.lit(folds)) == held
    model = fit(documents, labels.where(~held_out).select("doc_id", F.col(label).alias("label")))
    return model, documents.select("doc_id", "text", held_out.alias("held_out"))


def _predicted(score: str, bound: float) -> list[Column]:
    return ["doc_id", "held_out", F.col(score).alias("score"), (F.col(score) >= bound).cast("int").alias("predicted")]


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages; a third of the ids is held out."""
    model, documents = _trained(spark, source_dir, "toxic", toxicity.fit, folds=3, held=1)
    return toxicity.score_toxicity(documents, model).select(*_predicted("toxicity", 0.7), "passages")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of training."""
    model, documents = _trained(spark, source_dir, "quality", quality.fit, folds=5, held=0)
    return quality.score_quality(documents, model).select(*_predicted("quality", 0.3))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of training."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.pmod(id_checksum("doc_id"), F.lit(3)) == 1
    model = language.fit(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score")
    )


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = tokenization.encode_documents(_table(spark, source_dir, "documents"), path)
    return tokenization.decode_documents(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return spans.remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard.jaccard_components(_table(spark, source_dir, "documents"), width=3, percent=90)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC files and read back, with what each record holds."""
    pages = _table(spark, source_dir, "pages")
    path = scratch_path(pages, "warc")
    warc.write_warc(pages, path)
    # Revisit records hold no payload: their headers tell its size and digest.
    full = F.col("record_type") == "response"
    return warc.read_warc(spark, path).select(
        warc.page_id_of(F.col("record_id")).alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(full, warc.base32_of_hex(F.sha1("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        warc.page_id_of(F.col("refers_to")).alias("refers_to"),
    )


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links of cosine 0.98 and their components."""
    return caps.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings as codes of eight entries, with their errors and those of their whole label."""
    coded, books = codes.compress_vectors(_table(spark, source_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(coded, "vector-codes").withColumns(
        {"known": F.col("label").isNotNull(), "of_label": F.coalesce("label", F.lit(0))}
    )
    label = ["known", "of_label"]
    errors = coded.groupBy(*label).agg(F.sum("error").alias("label_error"))
    hexadecimal = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return join_splitting_hot_keys(coded, errors, label).select(
        "vec_id", F.concat_ws("", hexadecimal).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def allowed_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL with the rule or, where none fits, the models' verdict on it."""
    return urls.filter_urls(_table(spark, source_dir, "pages"), URL_RULES)


def target_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much their wording is like the benchmark's."""
    return resampling.importance_sample(*(_table(spark, source_dir, name) for name in ("documents", "benchmark")))
