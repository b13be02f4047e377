"""Toxicity, quality, language, fingerprints and tokenization on small tables built here."""

import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from monedero.llm import language, packing, quality, syncmers, tokenization, toxicity

SCHEMA = "doc_id long, text string, label int, passages string"
WORDS = "river stone cloud winter garden window letter market bridge morning".split()


def prose(seed: int, length: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=length))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every third one holds insults (label 1), the others do not."""
    rows = []
    for i in range(240):
        insult = " blithering nincompoop " if i % 3 == 0 else " "
        rows.append((i, prose(i, 20) + insult + prose(i + 1000, 20), int(i % 3 == 0), "kept"))
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n "), (903, "river " * 50_000), (903, "river " * 50_000), (None, "stone")]


def odd_rows(spark):
    return spark.createDataFrame([(i, text, None, None) for i, text in ODD], SCHEMA)


def test_maximal_segments_match_definition():
    assert toxicity.maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.maximal_segments([-1.0, -2.0]) == toxicity.maximal_segments([]) == []


def plain_segments(scores, start, stop):
    """The best-scoring run of ``start:stop``, then those on both sides of it."""
    runs = [(sum(scores[a:b]), a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    score, a, b = max(runs, default=(0, 0, 0))
    return [*plain_segments(scores, start, a), (a, b, score), *plain_segments(scores, b, stop)] if score > 0 else []


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments_equal_plain_search(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 40).tolist()
    found = toxicity.maximal_segments(scores)
    expected = plain_segments(scores, 0, len(scores))
    assert [run[:2] for run in found] == [run[:2] for run in expected]
    assert [run[2] for run in found] == pytest.approx([run[2] for run in expected])


def test_toxic_passages_stand_where_they_say(spark, labelled):
    model = toxicity.fit(labelled, labelled.select("doc_id", "label"))
    text = "río 🙂 " + (prose(1, 30) + " blithering nincompoop 中文 ") * 50
    found = toxicity.score_toxicity(spark.createDataFrame([(1, text, None, None)], SCHEMA), model).first()["passages"]
    assert len(found) == 50 and all("blithering nincompoop" in text[p["start"] : p["end"]] for p in found)


def test_toxicity_finds_unseen_documents_and_their_passages(spark, labelled):
    model = toxicity.fit(labelled.where("doc_id < 160"), labelled.select("doc_id", "label"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 160"), model).collect()
    assert all((row["toxicity"] >= 0.7) == bool(row["label"]) for row in scored)
    found = next(row for row in scored if row["label"])
    span = found["passages"][0]
    assert "nincompoop" in found["text"][span["start"] : span["end"]]
    odd = toxicity.score_toxicity(odd_rows(spark), model).collect()
    assert len(odd) == len(ODD) and all(row["toxicity"] < 0.1 and row["passages"] == [] for row in odd)


@pytest.mark.parametrize(
    "words, space, toxic, clean",
    [
        (WORDS, " ", "“worthless, pathetic loser”", "worth path lose"),
        ("река камень облако зима сад окно письмо рынок мост утро".split(), " ", "дурак тупица", "дуга туман"),
        ("河流 石头 白云 冬天 花园 窗户 书信 市场 桥梁 早晨".split(), "", "笨蛋傻瓜", "鸡蛋西瓜"),
    ],
)
def test_toxicity_tells_words_apart_that_begin_alike(spark, words, space, toxic, clean):
    """Made-up texts: every third one holds insults."""
    rows = []
    for i in range(240):
        text = random.Random(i).choices(words, k=40)
        rows.append((i, space.join([*text[:20], clean if i % 3 else toxic, *text[20:]]), int(i % 3 == 0), None))
    documents = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(documents.where("doc_id < 160"), documents.select("doc_id", "label"))
    scored = toxicity.score_toxicity(documents.where("doc_id >= 160"), model).collect()
    assert all((row["toxicity"] >= 0.7) == bool(row["label"]) for row in scored)


def test_toxicity_counts_many_words_in_little_memory(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)]
    texts = spark.createDataFrame([(" ".join(words[i::200]), i % 2) for i in range(200)], "text string, label int")
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        toxic, clean, _ = toxicity._word_counts(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    assert toxic.sum() + clean.sum() > 0.99 * len(words)  # a few share a hash
    assert peak < 50e6


def test_toxicity_without_labels_marks_nothing(spark, labelled):
    model = toxicity.fit(labelled.limit(0), labelled.select("doc_id", "label"))
    assert toxicity.score_toxicity(labelled, model).where("toxicity >= 0.5").count() == 0


def test_quality_separates_repetition_from_prose(spark):
    rows = [(i, prose(i) if i % 2 else f"{WORDS[i % 10]} " * 40, i % 2, None) for i in range(200)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = quality.fit(documents.where("doc_id < 150"), documents.select("doc_id", "label"))
    scored = quality.score_quality(documents.where("doc_id >= 150"), model).collect()
    assert all((row["quality"] >= 0.5) == bool(row["label"]) for row in scored)
    assert all(0 <= row["quality"] <= 1 for row in quality.score_quality(odd_rows(spark), model).collect())


def test_language_by_family_then_pair(spark):
    samples = {
        "en": "the weather is nice and they were walking through the old town with their friends",
        "de": "das wetter ist schön und sie gingen mit ihren freunden durch die alte stadt",
        "fr": "le temps est beau et ils marchaient dans la vieille ville avec leurs amis",
        "es": "el tiempo es bueno y caminaban por la ciudad vieja con sus amigos",
    }
    rows = []
    for lang, text in samples.items():
        for i in range(40):
            words = random.Random(i).sample(text.split(), 10)
            rows.append((len(rows), " ".join(words), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(documents.where("doc_id % 4 > 0"))
    found = language.identify_language(documents.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([row["language"] == row["lang"] for row in found]) >= 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — ?!"), (4, "é")], "doc_id long, text string")
    kinds = {row["doc_id"]: row["language"] for row in language.identify_language(odd, model).collect()}
    assert [kinds[i] for i in (1, 2, 3)] == ["und"] * 3 and kinds[4] != "und"


def test_syncmers_match_definition_and_ignore_context():
    text = prose(5, 30)
    k, s = syncmers.K, syncmers.S
    chunk = next(syncmers.chunks(pa.array([text])))
    found = set(syncmers.syncmers(chunk)[0].tolist())

    def order(i):
        value = (int.from_bytes(text[i : i + s].encode(), "little") * 0x85EBCA6B) & 0xFFFFFFFF
        return value ^ (value >> 15)

    expected = set()
    for i in range(len(text) - k + 1):
        inner = [order(i + j) for j in range(k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            expected.add(i)
    assert found == expected
    moved = next(syncmers.chunks(pa.array(["another beginning " + text])))
    assert {i + 18 for i in expected} <= set(syncmers.syncmers(moved)[0].tolist())


def test_copied_passages_are_located(spark):
    passage, other = prose(7, 60), prose(8, 40)
    texts = {1: f"{prose(1, 50)} é {passage} {prose(2, 50)}", 2: prose(3, 80), 3: f"{prose(4, 30)} {passage}", 4: f"{other}. {other}"}
    rows = [(i, text, None, None) for i, text in [*texts.items(), (5, None), (6, ""), (7, "stone"), (None, texts[1])]]
    found = syncmers.copied_passages(spark.createDataFrame(rows, SCHEMA), fewest_anchors=20).collect()
    assert sorted((row["doc_id"], row["source_id"]) for row in found) == [(3, 1), (4, 4)]
    for row in found:
        copy, source = (texts[row[name]].encode() for name in ("doc_id", "source_id"))
        length = row["end"] - row["start"]
        assert copy[row["start"] : row["end"]] == source[row["source_start"] :][:length]
        assert length > 0.9 * len(passage if row["doc_id"] == 3 else other)


def test_fingerprints_of_edits_and_odd_texts():
    a, b = prose(1, 400), prose(2, 400)
    prints = syncmers.fingerprints(pa.array([a, a, a[:-200] + b[:200], None, "", "x", "x"]))
    assert prints[0] == prints[1] and prints[3] == prints[4] == "" and prints[5] == prints[6] != ""
    assert syncmers.likeness(prints[0], prints[2]) > 0.6
    assert syncmers.likeness(prints[3], prints[0]) == 0.0


def odd_strings(n: int) -> list[str]:
    """Made-up strings of pieces that tokenizers treat differently."""
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "ß", "中", "🙂", "'s", "23", "\x1c", "the", " the", "=====", "aaaa",
             "<|endoftext|>", "\r\n", ".", ",", "İ", "\x85", "ﬁ", "̀", "The", "It's"]
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)] + ["", "a" * 2000]


def test_automaton_equals_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    texts = odd_strings(0)
    documents = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = tokenization.encode_documents(documents, path)
    rows = {row["doc_id"]: row for row in tokenization.decode_documents(encoded, path).collect()}
    assert rows[-1]["ids"] == [] and rows[-1]["text"] == ""
    for i, expected in enumerate(reference.encode_batch(texts, add_special_tokens=False)):
        assert rows[i]["ids"] == expected.ids
        assert rows[i]["text"] == texts[i]


def test_word_encoder_equals_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_strings(1)
    expected = [encoded.ids for encoded in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordEncoder(path).encode(texts)] == expected


def test_word_encoder_cuts_words_only_where_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [  # made up for the test: marks that compose or follow case folding, endings, special tokens
        "J\u030cJ, j\u030c", "\u0130-\u0130.", "\u095c~~", "a=\u0338b", "IT'S it's' 'Sand ('sand) 're've", "well-known.,(x)",
        "\u03a3\u0391\u03a3, \u03c3\u03b1\u03c2", "a<|endoftext|>b c", "a\x1cb\u00a0c\x85d", "12.5%,3", " ", "",
    ]
    expected = [encoded.ids for encoded in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordEncoder(path).encode(texts)] == expected


def test_word_encoder_sends_letters_straight_to_the_model(monkeypatch):
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Stone, river. (SAND) well-known \u00c9cole; \u0440\u0435\u043a\u0430!"
    expected, whole, slow = encoder.encode([text]), encoder._whole, []
    monkeypatch.setattr(encoder, "_whole", lambda part: slow.append(part) or whole(part))
    assert encoder.encode([text]) == expected
    assert not any(map(str.isalpha, "".join(slow)))


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    used, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, n in enumerate(used) if n + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        expected[i] = (at, used[at])
        used[at] += lengths[i]
    assert {i: (bins[i], offsets[i]) for i in expected} == expected


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, prose(i, 5 + i * 7 % 900)) for i in range(60)] + [(100, None), (101, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    placed = packing.pack(packing.token_pieces(documents, path, capacity=256), 256, group_pieces=50).toPandas()
    assert set(placed["doc_id"]) == {i for i, _ in rows}
    assert (placed.groupby("doc_id")["length"].sum() == placed.groupby("doc_id")["doc_tokens"].first()).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    assert packing.pack(packing.token_pieces(documents.limit(0), path)).count() == 0


def test_training_sequences_hold_their_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, prose(i, 5 + i * 7 % 900)) for i in range(40)] + [(50, prose(50, 5000)), (1, "stone"), (None, "river"), (60, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    placed = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    cut = packing.token_pieces(documents, path).collect()
    key = ["doc_id", "start", "length", "ids"]
    assert Counter(tuple(map(str, map(row.__getitem__, key))) for row in placed) == Counter(
        tuple(map(str, map(row.__getitem__, key))) for row in cut
    )
    assert all(len(row["ids"]) == 4 * row["length"] for row in placed)
