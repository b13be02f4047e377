"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that the merge rules produce. It
starts as one state that accepts any sequence of bytes. Each merge (a, b) -> ab adds a gadget:
an arc labelled ab that enters where a enters and leaves to where b leaves, while the arc b
disappears after a, which gets a state of its own for that. States and labels that behave
alike share a row or a column, so the transition table stays at a few dozen megabytes for
tens of thousands of merges.

Every prefix of a correct sequence is correct, and every byte string has one correct sequence.
Encoding a word therefore keeps one state per byte position and follows the table, for many
words at once; decoding emits the bytes on the arcs.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from monedero.llm.corpus import add_columns, map_batches

# How byte-level vocabularies split text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_WORDS = 1_000_000
_LONG_WORD = 64  # bytes; longer words are rare and encoded one by one


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Automaton:
    """Transition table, with one bit for each state and label class.

    ``state[t]`` is where token t leads, ``column[t]`` its label class.
    """

    table: bytes
    stride: int
    state: list[int]
    column: list[int]
    tokens: dict[bytes, int]
    special: dict[str, int]
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.tokens), default=1)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word."""
        last, begin = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        table, stride, state, column, tokens = self.table, self.stride, self.state, self.column, self.tokens
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = tokens.get(word[start:end])
                if token is not None:
                    at = state[last[start]] if start else 0
                    label = column[token]
                    if table[at * stride + (label >> 3)] >> (label & 7) & 1:
                        last[end], begin[end] = token, start
                        break
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = begin[end]
        return ids[::-1]


class WordTable:
    """Encodes many words at once: all words take the same step along the table together.

    Tokens are found with a prefix tree. Only its inner nodes have a row of children, so they
    are numbered first.
    """

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        tokens = automaton.tokens
        inner = {token[:i] for token in tokens for i in range(len(token))}
        number = {prefix: i for i, prefix in enumerate([*sorted(inner), *(t for t in tokens if t not in inner)])}
        self.child = np.zeros((len(inner), 256), dtype=np.int32)  # 0, the root, is no child
        for prefix, node in number.items():
            if prefix:
                self.child[number[prefix[:-1]], prefix[-1]] = node
        self.token = np.full(len(number), -1, dtype=np.int32)
        self.token[[number[token] for token in tokens]] = list(tokens.values())
        self.bits = np.frombuffer(automaton.table, dtype=np.uint8)
        self.state, self.column = np.array(automaton.state), np.array(automaton.column)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as 32-bit integers."""
        short = [word for word in words if 0 < len(word) <= _LONG_WORD]
        found = iter(self._encode_short(short) if short else [])
        return [
            next(found) if 0 < len(word) <= _LONG_WORD else _packed(self.automaton.encode_word(word)) for word in words
        ]

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        size = np.array([len(word) for word in words])
        ends = np.cumsum(size)
        starts = ends - size
        # The token that ends at each byte in a correct sequence, and where it starts.
        last, begin = np.zeros(len(data), dtype=np.int32), np.zeros(len(data), dtype=np.int64)
        for step in range(size.max()):
            origin = (starts + step)[size > step]
            end = ends[size > step]
            row = self.state[last[origin - 1]] if step else np.zeros(len(origin), dtype=np.int64)
            at, node = origin, np.zeros(len(origin), dtype=np.int32)
            while len(at):
                node = self.child[node, data[at]]
                token = self.token[node]
                some = np.flatnonzero((node > 0) & (token >= 0))
                label = self.column[token[some]]
                fits = self.bits[row[some] * self.automaton.stride + (label >> 3)] >> (label & 7) & 1
                some = some[fits.astype(bool)]
                last[at[some]], begin[at[some]] = token[some], origin[some]
                on = np.flatnonzero((node > 0) & (node < len(self.child)) & (at + 1 < end))
                origin, end, row, at, node = origin[on], end[on], row[on], at[on] + 1, node[on]
        used, at, start = np.zeros(len(data), dtype=bool), ends - 1, starts
        while len(at):
            used[at] = True
            at = begin[at] - 1
            at, start = at[at >= start], start[at >= start]
        ids = last[used].tobytes()
        bounds = [0, *(4 * np.cumsum(np.add.reduceat(used, starts, dtype=np.int64))).tolist()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


def arc_labels(path: str) -> list[bytes]:
    """The bytes that each token id of a byte-level BPE tokenizer file stands for."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    symbols = byte_symbols()
    texts = {token: bytes(map(symbols.get, text)) for text, token in tokenizer["model"]["vocab"].items()
             if symbols.keys() >= set(text)}
    texts |= {token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]}
    return [texts.get(token, b"") for token in range(max(texts) + 1)]


def compile_merges(path: str) -> Automaton:
    """Build the automaton of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary = tokenizer["model"]["vocab"]
    symbols = byte_symbols()
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in tokenizer["model"]["merges"]]
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}

    size = max([*vocabulary.values(), *special.values()]) + 1
    # Most merges need no row or column of their own: untouched memory is never allocated.
    table = np.zeros((len(merges) + 1, len(merges) // 4 + 1), dtype=np.uint8)
    table[0, 0] = 1
    state, column = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    row_users, column_users = [size], [size]
    tokens = {bytes([byte]): vocabulary[symbol] for symbol, byte in symbols.items() if symbol in vocabulary}

    def remove_arc(before: int, token: int) -> None:
        """Forbid ``token`` after ``before``, giving each a row or column it shares with no other."""
        row, label = int(state[before]), int(column[token])
        if row_users[row] > 1:
            row_users[row] -= 1
            state[before] = len(row_users)
            table[len(row_users)] = table[row]
            row_users.append(1)
        if column_users[label] > 1:
            column_users[label] -= 1
            column[token] = new = len(column_users)
            rows = len(row_users)
            table[:rows, new >> 3] |= ((table[:rows, label >> 3] >> (label & 7)) & 1) << (new & 7)
            column_users.append(1)
        table[state[before], column[token] >> 3] &= 255 ^ (1 << int(column[token] & 7))

    for left, right in merges:
        a, b, merged = vocabulary[left], vocabulary[right], vocabulary[left + right]
        if not table[state[a], column[b] >> 3] >> (column[b] & 7) & 1:
            continue  # earlier merges never leave this pair behind
        tokens[bytes(symbols[c] for c in left + right)] = merged
        state[merged], column[merged] = state[b], column[a]
        row_users[state[b]] += 1
        column_users[column[a]] += 1
        remove_arc(a, b)
        if a == b:  # of three equal tokens the first two merge
            remove_arc(a, merged)
    stride = (len(column_users) + 7) // 8
    table = table[: len(row_users), :stride]

    return Automaton(table.tobytes(), stride, state.tolist(), column.tolist(), tokens, special)


class TextEncoder:
    """Splits texts into words, encodes new ones together, and remembers them."""

    def __init__(self, automaton: Automaton):
        self.table = WordTable(automaton)
        self.special = automaton.special
        self.words = regex.compile(WORD_PATTERN)
        self.unusual_space = re.compile(r"[^\S\n ]")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers; special tokens count wherever they stand."""
        if not self.known or len(self.known) > _CACHED_WORDS:
            self.known = {mark: _packed([token]) for mark, token in self.special.items()}
        cuttings = [self._cut(text) for text in texts]
        self._learn(set().union(*cuttings).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in cuttings]

    def _cut(self, text: str) -> list[str]:
        """Cut between words, and around special tokens.

        A single space between other characters always opens a new word, so ordinary texts
        are cut there, and only cuttings not seen before go through the pattern.
        """
        if any(mark in text for mark in self.special):
            parts = self.marks.split(text)
            return [c for part in parts for c in ([part] if part in self.special else self._cut(part))]
        if "  " in text or " \n" in text or "\n " in text or "\0" in text or self.unusual_space.search(text):
            return self.words.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, cuttings: set[str]) -> None:
        words = {cutting: self.words.findall(cutting) for cutting in cuttings}
        new = list(set().union(*words.values()).difference(self.known))
        self.known.update(zip(new, self.table.encode([word.encode() for word in new])))
        known = self.known.__getitem__
        self.known.update({cutting: b"".join(map(known, own)) for cutting, own in words.items() if len(own) != 1})


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


_encoders: dict[str, TextEncoder] = {}


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document's whole text; null is an empty text.

    The automaton is compiled once and shared with the executors; its size depends only on
    the vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(compile_merges(tokenizer_path))
    key = uuid.uuid4().hex

    def encode(batch):
        if key not in _encoders:  # one encoder for all tasks of a Python worker
            _encoders.clear()
            _encoders[key] = TextEncoder(shared.value)
        encoder = _encoders[key]
        ids = []
        for start in range(0, len(batch), 256):
            ids += encoder.encode([text or "" for text in batch["text"][start : start + 256].to_pylist()])
        offsets = np.concatenate([[0], np.cumsum([len(own) // 4 for own in ids])]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
        return {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(offsets, values)}

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``; bytes that are not valid UTF-8 become U+FFFD.

    Null ids decode to null. An id outside the vocabulary stops the job.
    """
    labels = encoded.sparkSession.sparkContext.broadcast(arc_labels(tokenizer_path))

    def decode(batch):
        label = labels.value.__getitem__
        texts = []
        for start in range(0, len(batch), 256):
            for ids in batch["ids"][start : start + 256]:
                own = ids.values
                texts.append(
                    None if own is None else b"".join(map(label, own.to_numpy().tolist())).decode("utf-8", "replace")
                )
        return {"text": texts}

    return add_columns(encoded, decode, "text string")
