"""WARC archives: written by Spark as text, read back in parallel with verified boundaries.

A WARC file can only be read in parallel if a task that starts in the middle finds where
records begin, and the magic line that opens a record may also stand inside a payload. Tasks
therefore treat every magic line as a candidate and note where its declared length says the
next record begins. Starting from each file's first byte, the chain of these offsets is
followed: inside a split by one pass, across splits by pointer jumping, which doubles the
length of the jumps each round. Only records on the chain are real.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.functions.ordering import reliable_checkpoint
from monedero.llm.corpus import stored

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
CAPTURED = "2024-01-01T00:00:00Z"
_ID = "urn:page:"
_BLOCK = ["file", "block"]


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of a hexadecimal digest whose length is a multiple of 5 digits.

    Five hexadecimal digits are four base32 ones. Spark writes those as 0-9A-V.
    """
    parts = F.transform(
        F.sequence(F.lit(0), (F.length(digest) / 5).cast("int") - 1),
        lambda i: F.lpad(F.conv(F.substring(digest, (i * 5 + 1).cast("int"), F.lit(5)), 16, 32), 4, "0"),
    )
    return F.translate(F.concat_ws("", parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(pages: DataFrame, smallest: int) -> DataFrame:
    """Payloads that a page with a smaller id has too: ``page_id``, ``digest`` and ``refers_to``."""
    payload = F.coalesce("html", F.lit(""))
    narrow = stored(
        pages.select("page_id", F.octet_length(payload).alias("bytes"), _digest(payload).alias("digest")),
        "payload-digests",
    ).where(F.col("bytes") >= smallest)
    first = narrow.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    joined = join_splitting_hot_keys(narrow, first.where("n > 1"), ["digest", "bytes"])
    return stored(joined.where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")


def _digest(payload: Column) -> Column:
    return F.sha1(payload.cast("binary"))


def write_warc(pages: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to a new folder.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    smallest page_id becomes a response record and the others revisit records without the
    payload. A null html is an empty payload; a null url leaves the target out. A page without
    a page_id is always a response record and gets a random UUID as its record id. Rows that share
    a page_id are records of their own, each with its own payload.
    """
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload)
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    new = F.col("refers_to").isNull()
    record = F.concat(
        F.lit(MAGIC),
        F.when(new, F.lit("WARC-Type: response\r\n")).otherwise(
            F.concat(F.lit(f"WARC-Type: revisit\r\nWARC-Refers-To: <{_ID}"), "refers_to", F.lit(">\r\n"))
        ),
        F.lit("WARC-Record-ID: <"), F.coalesce(F.concat(F.lit(_ID), "page_id"), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))),
        F.lit(f">\r\nWARC-Date: {CAPTURED}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), base32_of_hex(F.col("digest")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(head) + F.when(new, size).otherwise(0),
        F.lit(RECORD_END), head, F.when(new, payload).otherwise(""),
    )
    joined = pages.select("page_id", "url", "html", _digest(payload).alias("digest"))
    joined = joined.join(_revisits(pages, smallest_revisit), ["page_id", "digest"], "left")
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


_BLANK = re.compile(RECORD_END.encode())
_LENGTH = re.compile(rb"(?i)^content-length:[ \t]*(\d+)[ \t]*\r?$", re.MULTILINE)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that cuts files into the same splits whenever it reads them.

    By default splits depend on the number of cores, which changes when executors come and go.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    if not session.conf.get("spark.sql.files.minPartitionNum", None):
        session.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return session


def _candidates(spark: SparkSession, path: str, with_value: bool) -> DataFrame:
    """What follows each magic line up to the next, with its place in its split.

    ``at`` is the offset of the text after the magic line from the first such text in the
    split; ``next`` is where the next record would begin, null without a readable header.
    ``head`` and ``http`` are the lengths of the text up to the end of the record's own and
    of the embedded HTTP header, ``size`` that up to the next magic line's end.
    """
    found = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("value"),
        )
    )

    def place(batches):
        current, end = None, 0
        for batch in batches:
            rows = []
            for file, block, value in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), batch["value"]):
                if (file, block) != current:
                    current, end = (file, block), 0
                text = memoryview(value.as_buffer())
                blank = _BLANK.search(text)
                head = blank.end() if blank else 0
                length = _LENGTH.search(text, 0, head - 2) if blank else None
                status = _BLANK.search(text, head) if length else None
                http = status.end() if status else head
                following = end + head + int(length[1]) + 4 + len(MAGIC) if length else None
                rows.append((end, following, head, http, len(text) + len(MAGIC)))
                end += rows[-1][-1]
            numbers = [pa.array(column, pa.int64()) for column in zip(*rows)]
            kept = [batch["value"]] if with_value else []
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], *numbers, *kept], names=names)

    schema = "file string, block long, at long, next long, head long, http long, size long"
    schema += ", value binary" if with_value else ""
    names = [column.split()[0] for column in schema.split(", ")]
    return found.mapInArrow(place, schema)


def _true_records(narrow: DataFrame) -> DataFrame:
    """``file``, ``block``, ``at`` and ``record`` of every candidate: the start, counted over
    the file, of the real record that it opens or continues."""
    narrow = stored(narrow.select("file", "block", "at", "next", "size"), "warc-candidates")
    # Offsets over the whole file: splits are few, so one row for each is summed up by file.
    splits = narrow.groupBy(*_BLOCK).agg(F.sum("size").alias("size"))
    before = F.expr("sum(size) over (partition by file order by block rows between unbounded preceding and 1 preceding)")
    splits = splits.select(*_BLOCK, F.coalesce(before, F.lit(0)).alias("base"), "size")
    placed = stored(
        narrow.drop("size").join(splits, _BLOCK).select(
            *_BLOCK, "at", "base", (F.col("base") + F.col("at")).alias("start"),
            (F.col("base") + F.col("next")).alias("next"), (F.col("base") + F.col("size")).alias("end"),
        ),
        "warc-offsets",
    )

    def leave(split: pa.Table) -> pa.Table:
        """For each candidate, the first offset after this split that its chain reaches."""
        start, following = split["start"].to_numpy(), split["next"].to_pylist()
        exits = dict[int, int]()
        for i in np.argsort(-start):
            if (to := following[i]) is not None:
                exits[int(start[i])] = to if to >= split["end"][0].as_py() else exits.get(to)
        known = [(at, to) for at, to in exits.items() if to is not None]
        file = pa.array([split["file"][0].as_py()] * len(known), pa.string())
        return pa.table({"file": file, "start": [a for a, _ in known], "next": [b for _, b in known]},
                        schema=pa.schema([("file", pa.string()), ("start", pa.int64()), ("next", pa.int64())]))

    jumps = reliable_checkpoint(placed.groupBy(*_BLOCK).applyInArrow(leave, "file string, start long, next long"))
    # A file opens with a magic line, before which there is an empty text.
    entries = placed.select("file", F.lit(len(MAGIC)).cast("long").alias("start")).distinct()
    entries, reached = reliable_checkpoint(entries), 0
    while (count := entries.count()) > reached:
        reached = count
        further = entries.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        entries = reliable_checkpoint(entries.union(further).distinct())
        then = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = reliable_checkpoint(jumps.join(then, ["file", "next"]).select("file", "start", F.col("after").alias("next")))

    def walk(key: tuple, split: pa.Table, entry: pa.Table) -> pa.Table:
        """Follow the chain from where it enters the split."""
        split = split.sort_by("start")
        start = split["start"].to_numpy()
        following = dict(zip(start.tolist(), split["next"].to_pylist()))
        real = set()
        for at in entry["start"].to_pylist():
            while at in following and at not in real:
                real.add(at)
                at = following[at]
        own = np.array([at if at in real else -1 for at in start.tolist()], dtype=np.int64)
        return pa.table({"file": split["file"], "block": split["block"], "at": split["at"], "start": start,
                         "record": np.maximum.accumulate(own)})

    inside = entries.join(splits, "file").where("start >= base and start < base + size").select(*_BLOCK, "start")
    walked = placed.groupBy(*_BLOCK).cogroup(inside.groupBy(*_BLOCK)).applyInArrow(
        walk, "file string, block long, at long, start long, record long"
    )
    walked = stored(walked, "warc-records")
    # A payload may run on into the next splits.
    last = walked.groupBy(*_BLOCK).agg(F.max("record").alias("last"))
    carried = F.expr("max(last) over (partition by file order by block rows between unbounded preceding and 1 preceding)")
    last = last.select(*_BLOCK, carried.alias("carried"))
    return walked.join(last, _BLOCK).select(
        *_BLOCK, "at", "start", F.when(F.col("record") >= 0, F.col("record")).otherwise(F.col("carried")).alias("record")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path`` (uncompressed WARC files, read in parallel splits).

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest`` and
    ``payload_bytes`` as the headers state them, and the binary ``payload`` after the HTTP
    header. Magic lines inside payloads stay payload.
    """
    reader = _with_fixed_splits(spark)  # rows of both reads are matched by their place in a split
    candidates = _candidates(reader, path, with_value=True)
    records = _true_records(_candidates(reader, path, with_value=False))
    # Few texts are not records of their own; only those are regrouped.
    pieces = records.where("record is not null").groupBy("file", "record").agg(F.count("*").alias("pieces"))
    pieces = stored(records.join(pieces.where("pieces > 1"), ["file", "record"]), "warc-pieces")
    key = [*_BLOCK, "at"]
    whole = candidates.where("next is not null").join(pieces.select(*key), key, "left_anti")
    parts = candidates.join(pieces, key).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "head", "http", "value"))).alias("parts")
    )
    magic = F.lit(MAGIC).cast("binary")
    rebuilt = F.aggregate(
        F.slice("parts", F.lit(2), F.size("parts")), F.col("parts")[0]["value"], lambda text, part: F.concat(text, magic, part["value"])
    )
    first = F.col("parts")[0]
    return _parse(
        whole.select("head", "http", "value").union(parts.select(first["head"], first["http"], rebuilt.alias("value")))
    )


def _parse(records: DataFrame) -> DataFrame:
    """Headers and payload of record texts (without the magic line)."""

    def cut(start: Column, end: Column) -> Column:
        return F.substring("value", (start + 1).cast("int"), (end - start).cast("int"))

    parts = records.select(
        cut(F.lit(0), F.col("head")).cast("string").alias("header"),
        cut(F.col("head"), F.col("http")).cast("string").alias("status"),
        cut(F.col("http"), F.octet_length("value") - 4).alias("payload"),
    )

    def field(source: str, name: str, pattern: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract(source, rf"(?im)^{name}:[ \t]*{pattern}\r?$", 1)
        return F.when(found != "", found)

    return parts.select(
        field("header", "WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        field("header", "WARC-Type").alias("record_type"),
        field("header", "WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        field("header", "WARC-Target-URI").alias("url"),
        field("header", "WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("payload_digest"),
        field("status", "Content-Length").cast("long").alias("payload_bytes"),
        "payload",
    )


def page_id_of(record_id: Column) -> Column:
    """The page_id in a record id written by :func:`write_warc`; null if the page had none."""
    return F.when(record_id.startswith(_ID), F.substring_index(record_id, ":", -1).cast("long"))
