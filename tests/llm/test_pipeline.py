"""All stages on a table with repeated rows, odd texts and column names that operators use too."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone cloud winter garden window letter market bridge morning forest silver paper candle".split()
CLASHING = ["toxicity", "passages", "language", "confidence", "repeats", "n_sentences", "n_removed", "component_id"]
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{name} string" for name in CLASHING)


def prose(seed: int, length: int = 60) -> str:
    words = random.Random(seed).choices(WORDS, k=length)
    return ". ".join(" ".join(words[i : i + 15]) for i in range(0, length, 15)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: every fourth one holds insults."""
    texts = {i: prose(i) + (" blithering nincompoop." if i % 4 == 0 else "") for i in range(200)}
    copied = prose(9_000, 45)
    texts |= {300: texts[1], 301: f"{prose(301)} {copied}", 302: f"{prose(302)} {copied}", 303: None, 304: "", 305: "1 2 3"}
    rows = [(i, text, "en", len(text or ""), *[f"{name} of {i}" for name in CLASHING]) for i, text in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), texts, copied


def test_stages_keep_columns_and_take_out_what_they_reject(spark, corpus):
    folder, texts, copied = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], docs.schema)
        assert all(row[column] == f"{column} of {row['doc_id']}" for row in kept[name] for column in CLASHING)
    clean = {i for i in texts if i % 4 or i >= 200}
    assert {row["doc_id"] for row in kept["toxicity"]} == clean
    assert {row["doc_id"] for row in kept["language"]} == clean - {303, 304, 305}
    ids = [row["doc_id"] for row in kept["near_duplicates"]]
    assert sorted(ids) == sorted(clean - {300, 303, 304, 305})
    cut = {row["doc_id"]: row for row in kept["repeated_passages"]}
    assert copied in cut[301]["text"] and copied not in cut[302]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in cut.values())


def test_run_packs_each_document_once(spark, corpus):
    folder, texts, _ = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = [row["doc_id"] for row in pieces]
    assert len(ids) == len(set(ids)) and set(ids) == {i for i in texts if i % 4 or i >= 200} - {300, 303, 304, 305}


def test_empty_documents_pass_all_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus[0])
        assert docs.count() == 0
