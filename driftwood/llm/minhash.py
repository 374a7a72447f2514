"""Near-duplicate documents by fast similarity sketches of word shingles.

Every text becomes the set of its distinct word shingles. Documents with equal sets form a class, and
one of them stands for the class. Sketches of the sets are cut into bands; classes that share a band are
candidates. Candidates connected with each other form a family, and full shingle sets are compared
within families, so that a link never rests on a sketch alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.llm.components import connected_components
from driftwood.llm.tokens import Words, bounded_slices, hash_strings, mix, split_words

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
STEP = 0x9E3779B97F4A7C15
PIVOTS = 16


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, as one array sorted by (text, hash), and the set sizes.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    n = len(words.lengths)
    if not len(words.codes):
        return np.empty(0, np.uint64), np.zeros(n, np.int64)
    hashed = hash_strings(words.vocabulary)[words.codes]
    count = np.where(words.lengths >= size, words.lengths - size + 1, np.minimum(words.lengths, 1))
    ends = np.cumsum(count)
    owner = np.repeat(np.arange(n), count)
    first = np.repeat(words.starts - (ends - count), count) + np.arange(len(owner))
    short = words.lengths[owner] < size
    length = words.lengths[owner[short]]
    rolled = np.full(len(owner), size, np.uint64)
    rolled[short] = length
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    for k in range(size):
        step = mix(rolled + np.uint64(STEP)) ^ padded[first + k]
        step[short] = np.where(length > k, step[short], rolled[short])
        rolled = step
    rolled = mix(rolled)
    for start, end in zip((ends - count).tolist(), ends.tolist()):
        rolled[start:end].sort()
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[fresh], np.bincount(owner[fresh], minlength=n).astype(np.int64)


def similarity_sketch(values: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Sketch each set in ``bins`` coordinates; two sets agree in a coordinate with probability equal
    to their Jaccard similarity.

    In each of the first ``bins`` rounds every element falls into a hashed bin with a hashed value, and
    a bin keeps its least (round, value). Later rounds place all elements in one given bin each, so that
    every coordinate of a non-empty set fills. A set leaves as soon as its bins are full, because
    later rounds cannot lower a filled bin.
    """
    n = len(sizes)
    sketch = np.full(n * bins, EMPTY)
    owner = np.repeat(np.arange(n), sizes)
    for turn in range(2 * bins):
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * STEP & 0xFFFFFFFFFFFFFFFF))
        if turn < bins:
            place = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - bins
        np.minimum.at(sketch, owner * bins + place, np.uint64(turn << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        unfilled = (sketch.reshape(n, bins) == EMPTY).any(axis=1)[owner]
        values, owner = values[unfilled], owner[unfilled]
    return sketch.reshape(n, bins)


def band_hashes(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of equally many coordinates; the band's number is part of the hash."""
    rows = sketch.shape[1] // bands
    hashes = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        hashes = mix(hashes + np.uint64(STEP)) ^ sketch[:, k * bands:(k + 1) * bands]
    return mix(hashes)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                     bands: int = 24, rows: int = 5) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit fingerprint of the shingle set (``f1``, ``f2``) and its ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            values, sizes = shingle_sets(split_words(batch.column("text")), shingle)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            prints = []
            for salt in (1, 2):
                total = np.zeros(len(sizes), np.uint64)
                np.add.at(total, owner, mix(values ^ np.uint64(salt * STEP & 0xFFFFFFFFFFFFFFFF)))
                prints.append(pa.array(total.view(np.int64)))
            hashes = band_hashes(similarity_sketch(values, sizes, bands * rows), bands)
            filled = np.where(sizes > 0, bands, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), *prints, _lists(hashes[sizes > 0].ravel(), filled)],
                ["id", "n_shingles", "f1", "f2", "bands"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(sketch, "id long, n_shingles long, f1 long, f2 long, bands array<long>")


def link_sets(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set, where sets link if 100 * intersection >= percent * union.

    A pivot is compared with all sets outside its component at once; components that have met are
    not compared again. Small components go first, so a large group of copies takes few passes.
    """
    k = len(sizes)
    component, waiting = np.arange(k), sizes > 0
    codes = np.unique(values, return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(k), sizes)
    marked = np.zeros(len(values) + 1, bool)
    while True:
        ready = np.flatnonzero(waiting)
        if not len(ready) or (component[ready] == component[ready[0]]).all():
            return component
        pivot = ready[np.argmin(np.bincount(component, minlength=k)[component[ready]])]
        own = codes[starts[pivot]:starts[pivot + 1]]
        marked[own] = True
        shared = np.bincount(owner[marked[codes]], minlength=k)
        marked[own] = False
        linked = waiting & (100 * shared >= percent * (sizes + sizes[pivot] - shared))
        met = np.unique(component[linked])
        component[np.isin(component, met)] = met[0]
        waiting[pivot] = False


def _link_groups(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that span the components found among the texts sharing a ``family`` in a ``task``."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("id", "ascending")])
        ids, family = (table.column(c).to_numpy() for c in ("id", "family"))
        sets = [shingle_sets(split_words(b.column("text")), shingle) for b in bounded_slices(table.to_batches(), "text")]
        values, sizes = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
        ends = np.cumsum(sizes)
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        edges = [0, *(np.flatnonzero(np.diff(family)) + 1).tolist(), len(ids)]
        for i, j in zip(edges, edges[1:]):
            if j - i > 1:
                component = link_sets(values[ends[i] - sizes[i]:ends[j - 1]], sizes[i:j], percent)
                roots = np.unique(component, return_index=True, return_inverse=True)
                pairs.append((ids[i:j], ids[i:j][roots[1]][roots[2]]))
        a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, np.int64)]) for i in (0, 1))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return rows.groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, bands: int = 24, rows: int = 5, task_shingles: int = 2_000_000) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent``/100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that id).

    A-Z count as a-z; words are separated by ASCII white space. Null and blank texts have an
    empty set and link with nothing. Texts of fewer than ``shingle`` words have one shingle, the whole
    sequence. Rows that repeat an id stay in the result. Further columns are ignored.

    With 24 bands of 5 coordinates, a pair of similarity 0.8 shares no band with probability below
    1e-4. Families above ``task_shingles`` are compared in blocks: first each block with a few
    pivots, then what is still outside the largest component with every block.
    """
    sketches = sketch_documents(docs, id_col, text_col, shingle, bands, rows).checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("f1", "f2", "n_shingles")
               .agg(F.min("id").alias("node")).checkpoint())
    nodes = classes.select("f1", "f2", F.col("node").alias("id"))
    banded = sketches.join(nodes, ["id", "f1", "f2"], "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    families = connected_components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("lead").alias("b")))
    members = (families.withColumnRenamed("component_id", "family")
               .join(classes.groupBy(F.col("node").alias("id")).agg(F.sum("n_shingles").alias("n")), "id").checkpoint())
    loads = members.groupBy("family").agg(F.sum("n").alias("load"))
    total = loads.agg(F.sum("load")).first()[0] or 0
    tasks = max(1, -(-total // task_shingles))
    blocks = F.ceil(F.col("load") / task_shingles).cast("long")
    members = members.join(loads.select("family", blocks.alias("blocks")), "family")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Small families share tasks; the block of a member of a large one is drawn from its id.
    small = F.concat_ws("/", F.lit("s"), F.pmod(F.xxhash64("family"), F.lit(tasks)))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    split = F.concat_ws("/", F.lit("b"), "family", block)
    placed = members.withColumn("task", F.when(F.col("blocks") == 1, small).otherwise(split))
    large = members.where("blocks > 1").checkpoint()
    has_large = not large.isEmpty()
    if has_large:
        order = Window.partitionBy("family").orderBy(F.xxhash64("id", F.lit(1)), "id")
        pivots = large.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS).drop("rank")
        everywhere = pivots.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        everywhere = everywhere.where(F.col("block") != block)
        placed = placed.unionByName(everywhere.withColumn("task", F.concat_ws("/", F.lit("b"), "family", "block")).drop("block"))

    def with_text(placed: DataFrame) -> DataFrame:
        return placed.select("id", "family", "task").hint("shuffle_hash").join(texts, "id")

    links = _link_groups(with_text(placed), shingle, percent).checkpoint()
    if has_large:
        links = links.unionByName(_outside_links(large, links, with_text, shingle, percent))
    found = connected_components(links)
    component = F.coalesce("component_id", "node", "id")
    known = classes.join(found.withColumnRenamed("id", "node"), "node", "left").select("f1", "f2", "n_shingles", "node", "component_id")
    return (sketches.drop("bands").join(known, ["f1", "f2", "n_shingles"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def _outside_links(large: DataFrame, links: DataFrame, with_text, shingle: int, percent: int) -> DataFrame:
    """Links between members of large families that the pivots have not brought together."""
    joined = large.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    joined = joined.drop("component_id").checkpoint()
    sizes = joined.groupBy("family", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    joined = joined.join(main, "family")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    outside = joined.where("component != main")
    groups = outside.groupBy("family").agg(F.sum("n").alias("rest"), F.max("blocks").alias("b"))
    per_block = joined.groupBy("family").agg((F.sum("n") / F.max("blocks")).alias("unit"))
    groups = groups.join(per_block, "family").select("family", F.ceil(F.col("rest") / F.col("unit")).cast("long").alias("groups"))
    every = joined.join(groups, "family").withColumn("g", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    every = every.withColumn("h", block)
    own = F.pmod(F.xxhash64("id", F.lit(2)), F.col("groups"))
    some = outside.join(groups, "family").withColumn("g", own).withColumn("h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = F.concat_ws("/", "family", "g", "h").alias("task")
    placed = every.select("id", "family", key).unionByName(some.select("id", "family", key))
    return _link_groups(with_text(placed.distinct()), shingle, percent)
