"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

The encoding of a word ends in exactly one token for each of its prefixes. An automaton over the vocabulary
finds all tokens that end at a position; the right one is the one that can stand next to the last token
of the prefix before it. Following these last tokens back from the end gives the ids, in time
linear in the length of the word and without applying merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tokens import bounded_slices

# How byte-level vocabularies split text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 characters for
    themselves, the other bytes in order for the characters from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library, given as text."""

    def __init__(self, definition: str, remember: int = 400_000):
        data = json.loads(definition)
        self.vocabulary: dict[str, int] = data["model"]["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in data["model"]["merges"]]
        ids = self.vocabulary
        self.rank = {ids[a] << 32 | ids[b]: r for r, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], r))
        letters = byte_letters()
        self.letters = {b: letter for b, letter in enumerate(letters)}
        self.automaton = ahocorasick.Automaton()
        for token, number in ids.items():
            if len(token) == 1 or number in self.parts:
                self.automaton.add_word(token, (number, len(token)))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(SPLIT)
        back = {letter: b for b, letter in enumerate(letters)}
        self.bytes: list[bytes] = [b""] * (max([*ids.values(), *self.special.values()], default=-1) + 1)
        for token, number in ids.items():
            self.bytes[number] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.remember, self.known, self.neighbours, self.edges = remember, {}, {}, ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that were at the left (0) or right (1) edge while ``token`` was merged together, each with
        the rank of the merge that ended it."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part, end = self.edges[side].setdefault(token, []), token, NEVER
            edge.append((part, end))
            while part in self.parts:
                end, part = self.parts[part][2], self.parts[part][side]
                edge.append((part, end))
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives the two tokens: no merge across the border comes first."""
        rank, borders = self.rank, self._edge(right, 0)
        for a, end_a in self._edge(left, 1):
            for b, end_b in borders:
                # Of equal merges the leftmost goes first, so a tie is lost to the left token's own merge only.
                merge = rank.get(a << 32 | b)
                if merge is not None and merge < end_a and merge <= end_b:
                    return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        letters = word.encode().decode("latin-1").translate(self.letters)
        whole = self.vocabulary.get(letters)
        if whole is not None:
            return (whole,)
        neighbours = self.neighbours
        if len(neighbours) > 4 * self.remember:
            neighbours.clear()
        last = [-1] * (len(letters) + 1)  # the last token of each prefix
        sizes = last.copy()
        for end, (token, size) in self.automaton.iter(letters):
            end += 1
            if last[end] >= 0:
                continue
            if end > size:
                key = last[end - size] << 32 | token
                fits = neighbours.get(key)
                if fits is None:
                    fits = neighbours[key] = self.compatible(last[end - size], token)
                if not fits:
                    continue
            last[end], sizes[end] = token, size
        found, at = [], len(letters)
        while at:
            found.append(last[at])
            at -= sizes[at]
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        found: list[int] = []
        for piece in self.marks.split(text) if self.marks else [text]:
            if piece in self.special:
                found.append(self.special[piece])
                continue
            for word in self.words.findall(piece):
                ids = self.known.get(word)
                if ids is None:
                    if len(self.known) >= self.remember:
                        self.known.clear()
                    ids = self.known[word] = self.encode_word(word)
                found += ids
        return found

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per Python worker, however many tasks it runs."""
    return Codec(definition)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text; ``vocabulary`` is the path of the file on the driver.

    Null and empty texts have no ids. The names of special tokens in a text become these tokens. Every input
    row has a row in the result; further columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition.value)
        for batch in bounded_slices(batches, "text"):
            found = [np.array(coder.encode(text or ""), np.int32) for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; bytes that are not UTF-8 become U+FFFD."""
    definition = encoded.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(codec(definition.value).bytes, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = part.column("ids")
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pieces.take(ids.flatten()))
                text = pc.binary_join(tokens, b"").to_pylist()
                yield part.append_column("text", pa.array([t.decode("utf-8", "replace") for t in text], pa.string()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
