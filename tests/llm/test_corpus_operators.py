"""Deduplication, components, embeddings and archives against brute force on small tables."""

import base64
import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monedero.llm import caps, components, jaccard, spans, warc

DOCUMENTS = "doc_id long, text string, component_id string"


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    rows = components.connected_components(spark.createDataFrame([*links, (5, None)], "a long, b long")).collect()
    expected = smallest_reachable({n for link in links for n in link} - {200}, [x for x in links if x != (200, 200)])
    assert {row["node"]: row["component"] for row in rows} == expected and len(rows) == len(expected)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent, block_shingles", [(3, 90, 10**6), (5, 80, 10**6), (5, 80, 300)])
def test_jaccard_groups_equal_brute_force(spark, width, percent, block_shingles):
    rng = random.Random(width * percent)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {}
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 15, 40, 200]))
        for _ in range(8):  # copies with up to four words changed
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(words)
    for text in (None, "", " \n", "", "one", "ONE", "one two", texts[0].upper(), "long " * 30_000, "long " * 30_000):
        texts[len(texts)] = text
    sets = {i: shingles(text, width) for i, text in texts.items()}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    documents = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], DOCUMENTS)
    rows = jaccard.jaccard_components(documents, width, percent, block_shingles).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest_reachable(sets, links)


def test_group_of_near_copies_larger_than_a_task(spark):
    """One group dealt to many tasks, with rows that only some copies link to and rows that none does."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(300):
        words = list(base)
        for _ in range(rng.choice([1, 1, 2, 2, 4, 6])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        texts[i] = " ".join(words)
    sets = {i: shingles(text, 3) for i, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    documents = spark.createDataFrame([(i, text, None) for i, text in texts.items()], DOCUMENTS)
    expected = smallest_reachable(sets, links)
    assert 1 < len(set(expected.values())) < 290
    rows = jaccard.jaccard_components(documents, 3, 85, block_shingles=1_500).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_passages_in_common_chain_no_blocks(spark, monkeypatch):
    """Documents that share passages but are no near copies are not compared as one large block."""
    rng = random.Random(5)
    passages = [[f"p{i}x{j}" for j in range(40)] for i in range(10)]
    texts = [[f"w{rng.randrange(10**9)}" for _ in range(160)] + rng.choice(passages) for _ in range(400)]
    texts += [["changed", *words[1:]] for words in texts[:20]]
    documents = spark.createDataFrame([(i, " ".join(words), None) for i, words in enumerate(texts)], DOCUMENTS)
    large = []
    split = jaccard._split_by_rare_shingles
    monkeypatch.setattr(jaccard, "_split_by_rare_shingles", lambda *args: large.append(args) or split(*args))
    rows = jaccard.jaccard_components(documents, 5, 80, block_shingles=2_000).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - 400 if i >= 400 else i for i in range(420)}
    assert not large


@pytest.mark.parametrize("top_level", [2, 12])
def test_common_cells_over_batches(monkeypatch, top_level):
    monkeypatch.setattr(jaccard, "TOP_LEVEL", top_level)
    rng = np.random.default_rng(top_level)
    cell = np.sort(np.concatenate([rng.integers(0, 60, 150), np.full(90, 30), np.full(20, 61)]))
    cuts = [0, *np.sort(rng.integers(0, len(cell), 9)).tolist(), len(cell)]
    batches = [pa.RecordBatch.from_pydict({"cell": cell[a:b], "name": np.arange(a, b)}) for a, b in zip(cuts, cuts[1:])]
    found = pa.Table.from_batches(list(jaccard.common_cells(iter(batches)))).to_pydict()
    counts = np.bincount(cell)
    kept = [i for i in range(len(cell)) if counts[cell[i]] > 1]
    assert found["name"] == kept
    assert found["level"] == [min(top_level, int(np.log2(counts[cell[i]]))) for i in kept]


def test_no_documents_no_groups(spark):
    assert jaccard.jaccard_components(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert spans.remove_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_repeated_passages_stay_once(spark):
    def sentence(seed, n=9):
        return " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n)) + "."

    passage = " ".join(sentence(i) for i in range(6))
    own = {i: " ".join(sentence(100 * i + j) for j in range(5)) for i in range(1, 6)}
    rows = [
        (3, f"{own[3]}\n{passage}\n{own[1]}"),
        (2, f"{own[2]} {passage}"),
        (4, f"{own[4]}\n{sentence(0)}"),  # one short sentence may repeat
        (5, passage),
        (6, None),
        (7, ""),
        (8, f"{own[5]}\n{own[5]}"),
    ]
    documents = spark.createDataFrame([(i, text, "clash") for i, text in rows], DOCUMENTS)
    got = {row["doc_id"]: row for row in spans.remove_repeated_passages(documents).collect()}
    assert got[2]["text"] == f"{own[2]} {passage}" and got[4]["text"] == f"{own[4]}\n{sentence(0)}"
    assert got[3]["text"] == f"{own[3]}\n{own[1]}" and got[3]["n_removed"] == 6
    assert got[5]["text"] == "" and got[6]["text"] is None and got[7]["text"] == ""
    assert got[8]["text"].strip() == own[5] and got[8]["component_id"] == "clash"


def test_repeated_passages_go_to_their_last_sentence(spark):
    def sentence(seed, n):
        return " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n)) + "."

    closing, short = f"{sentence(1, 30)} {sentence(2, 8)} {sentence(3, 3)}", f"{sentence(4, 7)} {sentence(5, 9)}"
    own = [sentence(10 + i, 20) for i in range(6)]
    rows = [(1, f"{own[0]} {closing} {own[1]}"), (2, f"{own[2]} {closing} {own[3]}"), (3, f"{short} {own[4]}"), (4, f"{own[5]} {short}")]
    documents = spark.createDataFrame([(i, text, None) for i, text in rows], DOCUMENTS)
    got = {row["doc_id"]: row["text"].strip() for row in spans.remove_repeated_passages(documents).collect()}
    assert got == {1: rows[0][1], 2: f"{own[2]} {own[3]}", 3: rows[2][1], 4: own[5]}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for family in range(30):
        base = rng.standard_normal(16)
        for _ in range(12):
            rows.append([float(x) for x in (base + rng.standard_normal(16) * 0.12).astype(np.float32)])
    table = [(i, vector, i % 2) for i, vector in enumerate(rows)]
    table += [(1000, rows[0], 0), (1001, rows[0], 0), (1002, rows[0], None), (1003, None, 0), (1004, [0.0] * 16, 0)]
    table += [(1005, [float("nan")] * 16, 0), (1006, [None] * 16, 0), (1007, [], 0), (1008, rows[0][:5], 0)]
    got = caps.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int"))
    usable = {i: (np.array(v, float), label) for i, v, label in table if i < 1002}
    links = []
    for a, b in combinations(usable, 2):
        (x, one), (y, other) = usable[a], usable[b]
        if one == other and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    rows = {row["vec_id"]: row for row in got.collect()}
    assert len(rows) == len(table) and len(links) > 100
    found = sum(row["n_links"] for row in rows.values()) / 2
    assert 0.99 * len(links) <= found <= len(links)
    if found == len(links):
        label = smallest_reachable([i for i, _, _ in table], links)
        assert {i: row["component_id"] for i, row in rows.items()} == label


def test_archives_keep_payloads_that_look_like_records(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to mislead the reader
    pages = [(i, f"http://x/{i}", f"<p>{i} é</p>" * (i % 7)) for i in range(40)]
    pages += [(50, None, inner), (51, "http://y z", "x" + inner * 3 + "WARC/1.0\r\n"), (52, "u", inner), (53, "u", None)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, refers_to string")
    warc.write_warc(table.repartition(3), str(tmp_path / "archive"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")  # many splits for each file
    try:
        rows = warc.read_warc(spark, str(tmp_path / "archive")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for page_id, _, html in sorted(pages):
        first.setdefault(html or "", page_id)
    assert len(rows) == len(pages)
    got = {int(row["record_id"].rpartition(":")[2]): row for row in rows}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first[html or ""] == page_id:
            assert row["record_type"] == "response" and bytes(row["payload"]) == payload and row["refers_to"] is None
        else:
            assert row["record_type"] == "revisit" and row["refers_to"] == f"urn:page:{first[html or '']}"


def test_archives_keep_pages_after_a_long_url(spark, tmp_path):
    pages = [(i, f"http://x/{i}" + "a" * 70_000 * (i == 3), f"<p>{i}</p>") for i in range(20)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "archive"))
    rows = warc.read_warc(spark, str(tmp_path / "archive")).collect()
    assert len(rows) == len(pages)
    assert {(row["url"], bytes(row["payload"]).decode()) for row in rows} == {page[1:] for page in pages}


def test_archives_keep_pages_without_an_id(spark, tmp_path):
    pages = [(None if i % 5 == 2 else i, f"http://x/{i}", f"<p>{i % 18}</p>") for i in range(20)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "archive"))
    rows = warc.read_warc(spark, str(tmp_path / "archive")).withColumn("page_id", warc.page_id_of(F.col("record_id"))).collect()
    assert len(rows) == len(pages) == len({row["record_id"] for row in rows})
    assert {(row["page_id"], row["url"]) for row in rows} == {page[:2] for page in pages}
    assert all(bytes(row["payload"]).decode() == pages[int(row["url"][9:])][2] for row in rows if row["record_type"] == "response")


def test_archives_keep_both_payloads_of_a_repeated_id(spark, tmp_path):
    pages = [(1, "a", "<p>one</p>"), (5, "b", "<p>one</p>"), (5, "c", "<p>own</p>"), (7, "d", "<p>own</p>"), (7, "d", "<p>own</p>")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    rows = warc.read_warc(spark, str(tmp_path / "archive")).collect()
    assert sorted((row["url"], row["record_type"], row["refers_to"], bytes(row["payload"]).decode()) for row in rows) == [
        ("a", "response", None, "<p>one</p>"),
        ("b", "revisit", "urn:page:1", ""),
        ("c", "response", None, "<p>own</p>"),
        ("d", "revisit", "urn:page:5", ""),
        ("d", "revisit", "urn:page:5", ""),
    ]


def test_archives_stay_whole_when_the_number_of_cores_changes(spark, tmp_path):
    """Splits follow the number of cores, for which the smallest number of splits stands here."""
    pages = [(i, None, f"<p>{i}</p>" * (1 + i % 50)) for i in range(60)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "archive"))
    name, cost = "spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes"
    spark.conf.set(cost, "100")
    try:
        archive = warc.read_warc(spark, str(tmp_path / "archive"))
        spark.conf.set(name, "23")
        rows = archive.collect()
    finally:
        spark.conf.unset(name)
        spark.conf.unset(cost)
    assert sorted(bytes(row["payload"]).decode() for row in rows) == sorted(html for _, _, html in pages)
