"""N-gram Jaccard join: which documents share at least a given share of their word shingles.

The shingle sets of all documents are a sparse matrix of documents by n-grams. Two rows link
when their overlap is large enough for their sizes, so the product of the matrix with its
transpose is only needed inside blocks of rows that can overlap enough:

1. Sizes bound how many n-grams two linked sets can differ in. Each set is cut by hash value
   into more parts than that, so linked sets have a known number of parts in common, and at least
   one of their rarest. Documents that share the hash of such a part are candidates; chains of
   candidates are blocks. A passage common to many documents fills too few parts to chain them.
2. Blocks that are still large are split in the same way by single n-grams: linked sets share
   one of their rarest, whatever the order of rarity, as long as it is the same for both.
3. In each block, a row of the matrix is multiplied with all rows not reached yet. Overlaps
   are summed, pairs under the size bound are dropped, and reached rows are multiplied next.
4. A group of near copies too large for one task is dealt into parts that have a few pivot rows
   in common. Most copies are linked to a pivot and so to each other; only the rest, copied to
   all parts, is multiplied again.

No link is lost, and no table holds all pairs of a group of copies: equal sets are one row,
parts link to one representative, and a reached row is not compared again.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.components import connected_components
from monedero.llm.corpus import ROWS_AT_ONCE, map_batches, stored
from monedero.llm.hashing import Chunk, chunks, mix, signed, words

BLOCK_SHINGLES = 1_000_000  # of all rows of a block: 8 MB, and some times that to multiply it
PIVOTS = 8
TOP_LEVEL = 12  # shingles in 2**12 rows and more count as equally common
_IS_DOCUMENT = -1  # in place of a size class
_SIZE_STEP = 1.25
_ORDER, _PART = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def shingle_sets(chunk: Chunk, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    word, first = words(chunk)
    count = max(0, len(word) - width + 1)
    runs = word[:count]
    for step in range(1, width):
        runs = runs * _ORDER + word[step : count + step]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole * _ORDER + word[i : i + 1])
            sets.append(whole)
    return sets


@cache
def _size_classes() -> list[int]:
    """Upper bounds of the size classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _SIZE_STEP)))
    return bounds


@cache
def _parts(size_class: int, percent: int) -> tuple[np.ndarray, int] | None:
    """Where to cut the hash range for sets of this class, and how many parts may be empty.

    Linked sets of at most n shingles differ in at most 2n(1 - t) / (1 + t). There is one part
    more than that, plus as many as are likely to be empty in both. None: only equal sets link.
    """
    bounds = _size_classes()
    differing = 2 * bounds[size_class] * (100 - percent) // (100 + percent)
    if not differing:
        return None
    smallest = max(1.0, (bounds[size_class - 1] + 1 if size_class else 1) * percent / 100)
    parts = differing + 1
    for _ in range(4):
        empty = parts * math.exp(-smallest / parts)
        spare = math.ceil(empty + 3 * math.sqrt(empty))
        parts = differing + 1 + spare
    return (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64), spare


def part_hashes(shingles: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """Size classes that the larger of a set and its partner can have, each with the set's parts.

    Between class and hashes stands how many of these hashes every linked set shares at least,
    which is one or more. Empty parts only count in sets with more of them than expected, which
    are rare.
    """
    size = len(shingles)
    if not size:
        return []
    bounds = _size_classes()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    found = []
    for size_class in range(bisect_left(bounds, size), bisect_left(bounds, size * 100 // percent) + 1):
        if (cut := _parts(size_class, percent)) is not None:
            ends = np.concatenate([[0], np.searchsorted(shingles, cut[0]), [size]])
            content = sums[ends[1:]] - sums[ends[:-1]]
            hashes = mix(content + np.arange(1, len(ends), dtype=np.uint64) * _PART + np.uint64(size_class + 1))
            filled = np.diff(ends) > 0
            empty = len(filled) - int(filled.sum())
            largest = min(bounds[size_class], size * 100 // percent)
            differing = (size + largest) * (100 - percent) // (100 + percent)
            needed = len(filled) - differing - min(empty, cut[1])
            found.append((size_class, needed, hashes if empty > cut[1] else hashes[filled]))
    return found


def _digest(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of two kinds: all documents, and the parts that more than one set has.

    A document's ``cell`` is its doc_id, its ``number`` the size of its ``set``. A part's ``cell``
    is its hash, its ``number`` how many parts of its ``size_class`` linked sets share at least.
    """

    def digest(batch):
        own, sizes, parts = [], [], {}
        for chunk in chunks(batch["text"]):
            for shingles in shingle_sets(chunk, width):
                name = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]
                own.append(name)
                sizes.append(len(shingles))
                if name not in parts:
                    parts[name] = part_hashes(shingles, percent)
        rows = [(name, *part) for name, found in parts.items() for part in found]
        lengths = [len(hashes) for *_, hashes in rows]
        cells = np.concatenate([np.zeros(0, np.uint64), *(hashes for *_, hashes in rows)])

        def column(of_documents, place, kind):
            of_parts = np.repeat(np.array([row[place] for row in rows], dtype=kind), lengths)
            return np.concatenate([np.array(of_documents, dtype=kind), of_parts])

        return {
            "cell": pa.concat_arrays([batch["doc_id"].cast(pa.int64()), pa.array(signed(cells))]),
            "set": signed(column(own, 0, np.uint64)),
            "number": column(sizes, 2, np.int64),
            "size_class": column([_IS_DOCUMENT] * len(own), 1, np.int32),
        }

    schema = "cell long, set long, number long, size_class int"
    every = map_batches(documents.select("doc_id", "text"), digest, schema, ROWS_AT_ONCE)
    return every.repartition("cell").sortWithinPartitions("cell", "set").mapInArrow(_shared_parts, f"{schema}, level int")


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All documents, and the parts of more than one set with their level, of rows sorted by cell and set."""
    documents = []

    def parts() -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            is_document = pc.equal(batch["size_class"], _IS_DOCUMENT)
            rows = batch.filter(is_document)
            documents.append(rows.append_column("level", pa.array(np.zeros(len(rows), np.int32))))
            rows = batch.filter(pc.invert(is_document))
            if len(rows):  # copies of a text have the same parts
                row = np.stack([rows["cell"].to_numpy(), rows["set"].to_numpy()], axis=1)
                new = np.append(last is None or (row[0] != last).any(), (row[1:] != row[:-1]).any(axis=1))
                last = row[-1]
                rows = rows.filter(pa.array(new))
            yield rows

    for shared in common_cells(parts()):
        yield shared
        while documents:
            yield documents.pop()
    yield from documents


def _candidates(rare: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all names with a ``cell`` in common."""

    def link(batches):
        last_cell = last_name = None
        for batch in batches:
            if not len(batch):
                continue
            cell, name = batch["cell"].to_numpy(), batch["name"].to_numpy()
            starts, stops = _edges(cell)
            leader = np.repeat(name[starts], stops - starts)
            if last_cell is not None:
                leader = np.where(cell == last_cell, last_name, leader)
            last_cell, last_name = cell[-1], leader[-1]
            near = name != leader
            pairs = np.unique(np.stack([name[near], leader[near]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return rare.select("cell", "name").repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def _chains(shared: DataFrame, holder: list[str]) -> DataFrame:
    """``node`` and ``component`` of all names that rare cells connect.

    ``shared`` has the cells of more than one name and how common they are (``level``). Of the
    cells of one ``holder``, every linked one has at least ``needed``, so one fewer than that,
    the most common, can be left out. Cells of one name alone would come before all others.
    """
    of_holder = Window.partitionBy(*holder)
    rare = (
        shared.withColumn("common", F.count("*").over(of_holder))
        .withColumn("place", F.row_number().over(of_holder.orderBy("level", "cell")))
        .where("place <= common - needed + 1")
    )
    return connected_components(_candidates(rare))


def _rarest(size: int, percent: int) -> int:
    """How many of a set's rarest shingles every linked set shares at least one of."""
    return size - -(-percent * size // 100) + 1


def _split_by_rare_shingles(matrix: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the rows (``name``, ``shingles``) that share a rare shingle.

    Rows meet at their shingles, where it shows how many rows each is in.
    """
    needed = F.expr(f"({percent} * cast(size(shingles) as long) + 99) div 100")
    every = matrix.select(F.explode("shingles").alias("cell"), "name", needed.alias("needed"))
    by_cell = every.repartition("cell").sortWithinPartitions("cell")
    return _chains(by_cell.mapInArrow(common_cells, "cell long, name long, needed long, level int"), ["name"])


def _edges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(values)) if len(starts) else starts


def common_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``cell``, those whose cell occurs more than once.

    Adds ``level``, the binary logarithm of how often, up to TOP_LEVEL. Only the rows of the last
    cell wait for the next batch, and no more of them than decide on the top level.
    """

    def levelled(rows: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
        level = np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int32), TOP_LEVEL)
        return rows.append_column("level", pa.array(level)).filter(pa.array(counts > 1))

    waiting, topped = None, None
    for batch in batches:
        if not len(batch):
            yield levelled(batch, np.zeros(0, dtype=np.int64))
            continue
        if waiting is not None:
            batch = pa.concat_batches([waiting, batch])
        cell = batch["cell"].to_numpy()
        starts, stops = _edges(cell)
        counts = stops - starts
        if cell[0] == topped:
            counts[0] = 1 << TOP_LEVEL
        last = int(starts[-1])
        if counts[-1] >= 1 << TOP_LEVEL:
            topped, last = cell[-1], len(batch)
        yield levelled(batch.slice(0, last), np.repeat(counts, stops - starts)[:last])
        waiting = batch.slice(last) if last < len(batch) else None
    if waiting is not None:
        yield levelled(waiting, np.full(len(waiting), len(waiting)))


def linked_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows of a block which reach each other.

    Multiplies one row at a time with the rows not reached yet. Two linked rows share a column
    among the rarest few of each, as the rest is smaller than the overlap they need; only rows
    found through those columns are multiplied, so a passage common to the block costs nothing.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    columns, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    by_rarity = np.argsort(np.argsort(count, kind="stable"), kind="stable")
    columns = by_rarity[columns]
    rare = []
    for i, size in enumerate(sizes.tolist()):
        rare.append(np.sort(columns[starts[i] : starts[i + 1]])[: _rarest(size, percent)])
    owner = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
    flat = np.concatenate(rare)
    order = np.argsort(flat, kind="stable")
    holders, first = owner[order], np.searchsorted(flat[order], np.arange(len(count) + 1))

    left, row, links = np.ones(len(sets), dtype=bool), np.zeros(len(count), dtype=np.int32), []
    for root in range(len(sets)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            current = reached.pop()
            near = np.concatenate([holders[first[c] : first[c + 1]] for c in rare[current].tolist()])
            near = np.unique(near[left[near]])
            if len(near):
                cells = np.concatenate([columns[starts[i] : starts[i + 1]] for i in near.tolist()])
                own = columns[starts[current] : starts[current + 1]]
                row[own] = 1
                overlap = np.add.reduceat(row[cells], np.cumsum(sizes[near]) - sizes[near])
                row[own] = 0
                near = near[100 * overlap >= percent * (sizes[current] + sizes[near] - overlap)]
                left[near] = False
                links += [(current, i) for i in near.tolist()]
                reached += near.tolist()
    return links


def _larger_than(shingles: int, rows: DataFrame) -> DataFrame:
    """``component`` and number of ``parts`` of those with more than so many shingles in all."""
    total = F.sum("size")
    sizes = rows.groupBy("component").agg(total.alias("shingles_in"), F.ceil(total / shingles).cast("int").alias("parts"))
    return stored(sizes.where(F.col("shingles_in") > shingles).select("component", "parts"), "large-blocks")


def _multiply(rows: DataFrame, block: list[str], percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is linked within each block, each in one task."""

    def multiply(rows: pa.Table) -> pa.Table:
        name = rows["name"].to_numpy()
        stops = np.cumsum(pc.list_value_length(rows["shingles"]).to_numpy())
        cells = pc.list_flatten(rows["shingles"]).to_numpy().view(np.uint64)
        links = linked_rows(np.split(cells, stops[:-1]), percent)
        pairs = name[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.select(*block, "name", "shingles").groupBy(*block).applyInArrow(multiply, "a long, b long")


def _links_in_parts(groups: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links that connect each group (``component``) of rows too large for one task.

    Every part is multiplied with the group's pivots. Rows that are then not connected with the
    largest share of the group are the rest: they meet all parts.
    """
    spread = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    every = groups.withColumn("part", spread)
    order = Window.partitionBy("component").orderBy(F.xxhash64("name", F.lit(1)), "name")
    narrow = groups.select("component", "name", F.size("shingles").cast("long").alias("size"))
    pivots = narrow.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS).select("component", "name")
    copied = groups.join(pivots, ["component", "name"]).withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    copied = copied.where(F.col("to") != spread).drop("part").withColumnRenamed("to", "part")
    first = stored(_multiply(every.unionByName(copied), ["component", "part"], percent), "links-with-pivots")

    found = connected_components(first).withColumnRenamed("component", "cluster").withColumnRenamed("node", "name")
    clustered = narrow.join(found, "name", "left").withColumn("cluster", F.coalesce("cluster", "name"))
    sizes = clustered.groupBy("component", "cluster").agg(F.sum("size").alias("size"))
    main = sizes.groupBy("component").agg(F.max_by("cluster", F.struct("size", "cluster")).alias("main"))
    rest = clustered.join(main, "component").where("cluster != main").select("component", "name", "size")
    deals = rest.groupBy("component").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("deals"))
    deals, rest = stored(deals, "rest-parts"), rest.select("component", "name")
    left = every.join(deals, "component").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)))
    right = groups.join(rest, ["component", "name"]).join(deals, "component")
    right = right.withColumn("with", F.pmod(F.xxhash64("name"), F.col("deals")).cast("int"))
    right = right.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where(F.col("part") != spread)
    return first.union(_multiply(left.unionByName(right), ["component", "part", "with"], percent))


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (integer) and ``text``; returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links. Null, empty and blank texts
    have no shingles and link with nothing. Sets are named by 64-bit hashes. Blocks with more
    than ``block_shingles`` in all are split by their rare shingles; groups that stay larger
    are dealt to several tasks.
    """
    digest = stored(_digest(documents, width, percent), "shingle-digest")
    is_document = F.col("size_class") == _IS_DOCUMENT
    own = digest.where(is_document).select(F.col("cell").alias("doc_id"), "set", F.col("number").alias("size"))
    parts = digest.where(~is_document).withColumnsRenamed({"set": "name", "number": "needed"})
    blocks = _chains(parts, ["name", "size_class"])
    names = own.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("name"), F.max("size").alias("size"))
    rows = stored(names.join(blocks, names["set"] == blocks["node"]).select("name", "component", "size"), "shingle-blocks")

    def incidence(batch):
        sets = [signed(s) for chunk in chunks(batch["text"]) for s in shingle_sets(chunk, width)]
        return {"name": batch["name"], "component": batch["component"], "shingles": sets}

    # Candidates grow with the corpus, so the join is a merge at every size.
    texts = documents.select(F.col("doc_id").alias("name"), "text").join(rows.drop("size").hint("merge"), "name")
    matrix = stored(map_batches(texts, incidence, "name long, component long, shingles array<long>", ROWS_AT_ONCE), "shingle-matrix")
    large = _larger_than(block_shingles, rows)
    small = matrix.join(large, "component", "left_anti").withColumn("part", F.lit(0))
    links = _multiply(small, ["component", "part"], percent)
    if not large.isEmpty():
        in_large = matrix.join(large, "component", "left_semi").select("name", "shingles")
        finer = stored(_split_by_rare_shingles(in_large, percent).toDF("name", "component"), "finer-blocks")
        large = _larger_than(block_shingles, finer.join(rows.select("name", "size"), "name"))
        finer = in_large.join(finer, "name").select("name", "component", "shingles")
        whole = finer.join(large, "component", "left_anti").withColumn("part", F.lit(0))
        links = links.union(_multiply(whole, ["component", "part"], percent))
        if not large.isEmpty():
            links = links.union(_links_in_parts(stored(finer.join(large, "component"), "large-groups"), percent, block_shingles))
    joined = connected_components(links).withColumnRenamed("node", "name")
    of_set = names.join(joined, "name", "left").select("set", F.coalesce("component", "name").alias("component_id"))
    return join_splitting_hot_keys(own, of_set, ["set"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
