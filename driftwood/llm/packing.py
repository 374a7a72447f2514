"""Packing documents into training sequences of a fixed length, without related documents side by side.

Documents are dealt at random into shards, which are packed on their own by best fit, longest first. Two
documents from the same cluster of duplicates never share a sequence, nor do two from the same source. A
source with more documents than there need be sequences is split into as few parts as leave room for it, and
its parts count as sources of their own.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


class Bins:
    """Open sequences ordered by the room they have left.

    ``sources`` and ``clusters`` hold a bitmap per bin. ``full`` has, for a source or cluster, the rooms
    at which every bin already holds it, so that a search skips them at once.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0  # bit r is set when a bin has room r
        self.at: dict[int, list[int]] = defaultdict(list)
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.full: tuple[dict[int, int], dict[int, int]] = (defaultdict(int), defaultdict(int))

    def _place(self, bin_: int, room: int, add: bool) -> None:
        before = self._shared(room)
        (self.at[room].append if add else self.at[room].remove)(bin_)
        self.rooms = self.rooms | 1 << room if self.at[room] else self.rooms & ~(1 << room)
        for full, old, new in zip(self.full, before, self._shared(room)):
            changed = old ^ new
            while changed:
                bit = changed & -changed
                full[bit] ^= 1 << room
                changed ^= bit

    def _shared(self, room: int) -> tuple[int, int]:
        bins = self.at[room]
        if not bins:
            return 0, 0
        source, cluster = self.sources[bins[0]], self.clusters[bins[0]]
        for b in bins[1:]:
            source &= self.sources[b]
            cluster &= self.clusters[b]
        return source, cluster

    def add(self, size: int, source: int, cluster: int) -> int:
        """Put a document into the tightest bin that fits and holds no relative of it, else into a new one."""
        open_ = self.rooms & ~self.full[0].get(source, 0) & ~self.full[1].get(cluster, 0) >> size << size
        while open_:
            room = (open_ & -open_).bit_length() - 1
            for b in self.at[room]:
                if not (self.sources[b] & source or self.clusters[b] & cluster):
                    self._place(b, room, False)
                    self.sources[b] |= source
                    self.clusters[b] |= cluster
                    self._place(b, room - size, True)
                    return b
            open_ &= open_ - 1
        self.sources.append(source)
        self.clusters.append(cluster)
        self._place(len(self.sources) - 1, self.capacity - size, True)
        return len(self.sources) - 1


def split_sources(sources: np.ndarray, sequences: int) -> np.ndarray:
    """Number the sources from 0, with those of over three quarters of ``sequences`` documents dealt into parts."""
    _, source, counts = np.unique(sources, return_inverse=True, return_counts=True)
    parts = np.maximum(1, np.ceil(counts / (0.75 * max(sequences, 1)))).astype(np.int64)
    grouped = np.argsort(source, kind="stable")
    rank = np.empty(len(sources), np.int64)
    rank[grouped] = np.arange(len(sources)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.cumsum(parts)[source] - parts[source] + rank % parts[source]


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each document (at most ``capacity`` long), packed from the longest to the shortest."""
    order = np.argsort(-sizes, kind="stable")
    source = split_sources(sources[order], -(-int(sizes.sum()) // capacity))[np.argsort(order, kind="stable")]
    _, cluster, copies = np.unique(clusters, return_inverse=True, return_counts=True)
    number = np.cumsum(copies > 1) - 1  # only clusters of several documents need a bit
    bits = np.where(copies[cluster] > 1, number[cluster], -1)
    bins, out = Bins(capacity), np.empty(len(sizes), np.int64)
    for i in order.tolist():
        out[i] = bins.add(int(sizes[i]), 1 << int(source[i]), 1 << int(bits[i]) if bits[i] >= 0 else 0)
    return out


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster_col: str | None = None, shard_docs: int = 10_000) -> DataFrame:
    """Assign every document to sequences of at most ``capacity`` words, one of which ends each document.

    Returns a row per piece: ``sequence_id``, ``position`` in the sequence, ``doc_id``, ``first_word`` and
    ``n_words`` (with the end mark, if the piece holds it). Documents longer than a sequence
    fill whole sequences with their beginning; their last piece is packed like a short document. Null
    and blank texts are a lone end mark.

    ``cluster_col`` names the duplicate clusters; without it, texts equal up to letter case form one.
    Rows without source or cluster count as related to each other.
    """
    shards = max(1, -(-docs.count() // shard_docs))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), (F.regexp_count(text, F.lit(WORD)) + 1).cast("long").alias("n"),
        F.xxhash64(source_col).alias("source"), F.xxhash64(F.col(cluster_col) if cluster_col else F.lower(text)).alias("cluster"),
        F.pmod(F.xxhash64(F.lit("shard"), id_col), F.lit(shards)).alias("shard"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("cluster", "ascending")])
        ids, n, source, cluster, shard = (table.column(c).to_numpy() for c in ("id", "n", "source", "cluster", "shard"))
        whole = (n - 1) // capacity
        rest = best_fit(n - whole * capacity, source, cluster, capacity)
        owner = np.repeat(np.arange(len(n)), whole)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
        sequence = np.concatenate([rest, rest.max() + 1 + np.arange(len(owner))])
        owner, first = np.concatenate([np.arange(len(n)), owner]), np.concatenate([whole, piece]) * capacity
        order = np.lexsort((first, owner, sequence))
        sequence, owner, first = sequence[order], owner[order], first[order]
        starts = np.searchsorted(sequence, sequence)
        return pa.table({
            "sequence_id": (shard[0] << 40) + sequence, "position": np.arange(len(order)) - starts, "doc_id": ids[owner],
            "first_word": first, "n_words": np.minimum(n[owner] - first, capacity)})

    return rows.groupBy("shard").applyInArrow(
        pack, "sequence_id long, position long, doc_id long, first_word long, n_words long")
