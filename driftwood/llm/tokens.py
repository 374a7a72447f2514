"""Columnar word splitting and 64-bit hashing of whole texts, for functions that see Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass
class Words:
    """The words of a run of texts: ``codes`` index ``vocabulary``; text i owns ``lengths[i]`` of them."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words are runs of characters other than ASCII white space; A-Z become a-z. Null texts have none."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:
        real = codes != blank
        codes, owner = codes[real], owner[real]
    return Words(coded.dictionary, codes, np.bincount(owner, minlength=len(texts)).astype(np.int64))


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection with full avalanche)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bounded_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``max_bytes`` of text (a longer single text
    is a run of its own), so that the memory of a function follows the longest text, not the batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
