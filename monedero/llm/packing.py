"""Packing token sequences: first-fit decreasing over a tournament tree of bin capacities.

Documents are tokenized and cut into pieces no longer than a sequence. Pieces are dealt into
random groups and each group is packed on its own, largest piece first, into the first bin
with room. A tournament tree holds the largest free capacity under each node, so the first
fitting bin is found by one walk from the root.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.llm.corpus import kept, map_batches, stored

CAPACITY = 2048
GROUP_PIECES = 8_192
_TEXT_BYTES = 1 << 23  # tokenized together: more share more words, but take more memory


class WordEncoder:
    """Token ids of a tokenizer that drops white space, joined from those of distinct words.

    Such a tokenizer never joins tokens across white space, so a text's ids are those of its
    words in order, and many texts together tokenize each distinct word once. When the tokenizer
    also folds case and separates letters from punctuation, words are cut there as well, and what
    is only letters goes straight to its model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # Special tokens may hold or touch white space: texts with one are tokenized whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts_words = self._whole("Ab.,c-(D)") == self._whole("ab ., c -( d )")
        self.symbols = self._letter_symbols()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null is an empty text."""
        texts = [text or "" for text in texts]
        encode_words = self._encode_words if self.cuts_words else self._encode_parts
        encoded = _joined(pc.ascii_split_whitespace(pa.array(texts, pa.string())), encode_words).to_pylist()
        for i, text in enumerate(texts):
            if any(mark in text for mark in self.special):
                encoded[i] = np.array(self._whole(text), dtype="<u4").tobytes()
        return encoded

    def _encode_words(self, words: pa.StringArray) -> pa.Array:
        """Ids of words by those of their parts.

        A part may begin with an apostrophe, as in "it's": tokenizers keep some such endings together.
        """
        # With a combining mark, a small letter may compose where its capital does not.
        words = pc.if_else(pc.match_substring_regex(words, r"\pM"), words, pc.ascii_lower(words))
        # Other letters may turn into a letter and a mark, which stays with the punctuation after it.
        letter = f"([0-9{''.join(self.symbols)}])"
        words = pc.replace_substring_regex(words, letter + r"([!-/:-@\[-`{-~])", r"\1 \2")
        words = pc.replace_substring_regex(words, r"([!-&(-/:-@\[-`{-~])" + letter, r"\1 \2")
        return _joined(pc.ascii_split_whitespace(words), self._encode_parts)

    def _encode_parts(self, parts: pa.StringArray) -> pa.Array:
        ids, ends, symbol = array("I"), array("q", [0]), self.symbols.__getitem__
        for part in parts.to_pylist():
            try:
                letters = "".join(map(symbol, part))
            except KeyError:
                ids.extend(self._whole(part))
            else:
                ids.extend([token.id for token in self.model.tokenize(letters)])
            ends.append(4 * len(ids))
        return _binary(ends, pa.py_buffer(np.array(ids, dtype="<u4")))

    def _letter_symbols(self) -> dict[str, str]:
        """What the model reads for each Latin, Greek or Cyrillic letter; empty if that depends on its place."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return {}
        found = {}
        for letter in filter(str.isalpha, map(chr, range(0x530))):
            pieces = splitter.pre_tokenize_str(normalizer.normalize_str(letter))
            if len(pieces) == 1:
                found[letter] = pieces[0][0]
        words = [f"a{letter}b" for letter in found]
        read = [token.id for word in words for token in self.model.tokenize("".join(map(found.get, word)))]
        return found if read == self._whole(" ".join(words)) else {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _joined(lists: pa.ListArray, encode: Callable[[pa.StringArray], pa.Array]) -> pa.Array:
    """The ids of each list of words, one after another; ``encode`` gets every distinct word once."""
    words = lists.values.dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)
    return _binary(ends[lists.offsets.to_numpy()], ids.buffers()[2])


def _binary(ends: np.ndarray | array, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut each document into pieces of at most ``capacity`` ids.

    ``end_id`` closes every document, so null and empty texts give one piece of one id.
    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). The tokenizer file must be
    present on every executor under the same path.
    """
    if not Path(tokenizer_path).is_file():
        raise FileNotFoundError(f"no tokenizer at {tokenizer_path}")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batch):
        encoder = kept(tokenizer_path, lambda: WordEncoder(tokenizer_path))
        owner, start, length, total, ids = [], [], [], [], []
        rows = max(1, len(batch) * _TEXT_BYTES // max(1, batch["text"].nbytes))
        for begin in range(0, len(batch), rows):
            for i, encoded in enumerate(encoder.encode(batch["text"][begin : begin + rows].to_pylist())):
                encoded += end
                for at in range(0, len(encoded), 4 * capacity):
                    piece = encoded[at : at + 4 * capacity]
                    owner.append(begin + i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    total.append(len(encoded) // 4)
                    ids.append(piece)
        doc_id = batch["doc_id"].take(pa.array(owner, type=pa.int64()))
        return {"doc_id": doc_id, "start": start, "length": length, "doc_tokens": total, "ids": ids}

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return map_batches(documents.select("doc_id", "text"), cut, schema, keeps=tokenizer_path)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ties keep their order."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece (``doc_id``, ``start``, ``length``, any other columns) to a sequence.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each other without
    gaps from offset 0. Pieces of full length are sequences by themselves. Groups hold about
    ``group_pieces`` pieces whatever the size of the corpus. The grouping depends only on
    (doc_id, start), so a repeated run packs alike. Lengths must lie in 1 to ``capacity``.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    grouped = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("sequence_id"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema) + ", offset long"

    def assign(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        bins, group["offset"] = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["sequence_id"] * (1 << 32) + bins
        return group

    return grouped.groupBy("sequence_id").applyInPandas(assign, schema)
