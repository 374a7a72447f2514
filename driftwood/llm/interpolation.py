"""Language-model scores by deleted interpolation of word n-grams.

Texts are cut into blocks of bounded size. A block asks once for the counts of its distinct words and word
pairs; the requests are dealt by hash to shards, which add up the counts over the whole corpus and answer
each block. So tables of any size are counted and looked up without a row per word.

The probability of a word mixes its share after the previous word, its share overall and a uniform
share for unseen words. How much each counts depends on how often the previous word was seen; these weights are
learned by expectation-maximisation on training texts that are deleted from the counts for that purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tokens import bounded_slices, hash_strings, mix, split_words

COUNTED, DELETED, UNSEEN = 0, 1, 2  # parts of the corpus: for counts, for mixture weights, for neither
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and before its first word
STEPS = 4  # histogram cells per doubling of a probability
BLOCK = "block long, part int, n_tokens long, ids binary, lengths binary, vocabulary binary, codes binary"


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array, the low bytes of all values first."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of coded texts from rows of ``id``, ``text`` and ``part``; deleted texts have blocks of their own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            part = batch.column("part").to_numpy()
            for rows in (np.flatnonzero(part == DELETED), np.flatnonzero(part != DELETED)):
                if not len(rows):
                    continue
                own = batch.take(pa.array(rows))
                words = split_words(own.column("text"))
                size = len(words.vocabulary)
                codes = np.insert(words.codes, np.cumsum(words.lengths), size).astype(np.int32)
                vocabulary = np.append(hash_strings(words.vocabulary), END)
                # Unseen texts have negative lengths.
                lengths = (words.lengths + 1) * np.where(part[rows] == UNSEEN, -1, 1)
                ids = own.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "part": int(part[rows[0]] == DELETED), "n_tokens": int(lengths[lengths > 0].sum()), "ids": _pack(ids),
                    "lengths": _pack(lengths), "vocabulary": _pack(vocabulary), "codes": _pack(codes)}],
                    schema=pa.schema([("part", pa.int32()), ("n_tokens", pa.int64()), *((c, pa.binary()) for c in (
                        "ids", "lengths", "vocabulary", "codes"))]))

    coded = docs.mapInArrow(encode, BLOCK.replace("block long, ", ""))
    return coded.select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()


class _Grams:
    """The tokens of a block with its distinct words (level 0) and pairs (level 1), in order of their shards."""

    def __init__(self, row: dict, shards: int):
        self.lengths = _unpack(row["lengths"], np.int64)
        self.codes = _unpack(row["codes"], np.int32).astype(np.int64)
        vocabulary = _unpack(row["vocabulary"], np.uint64)
        self.before = np.concatenate([[len(vocabulary) - 1], self.codes[:-1]])
        pairs, self.pair = np.unique(self.before * len(vocabulary) + self.codes, return_inverse=True)
        first, second = np.divmod(pairs, len(vocabulary))
        self.keys = [mix(vocabulary), mix(mix(vocabulary[first]) + vocabulary[second])]
        self.shard = [((k >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64) for k in self.keys]
        self.order = [np.argsort(k) for k in self.keys]  # shards are ranges of keys

    def requests(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Level, shard, keys and this block's own training counts of them."""
        counted = np.repeat(self.lengths > 0, np.abs(self.lengths))
        for level, code in enumerate((self.codes, self.pair)):
            counts = np.bincount(code[counted], minlength=len(self.keys[level]))
            order = self.order[level]
            shard, cuts = np.unique(self.shard[level][order], return_index=True)
            for s, rows in zip(shard.tolist(), np.split(order, cuts[1:])):
                yield level, s, self.keys[level][rows], counts[rows]

    def answers(self, rows: list[dict], name: str) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of the block's words and pairs."""
        out = []
        for level in (0, 1):
            got = sorted((r["shard"], r[name]) for r in rows if r["level"] == level)
            counts = np.empty(len(self.keys[level]), np.int64)
            counts[self.order[level]] = np.concatenate([_unpack(x, np.int64) for _, x in got])
            out.append(counts)
        return out[0], out[1]


def _corpus_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """Answers per block, level and shard: counts over the counted texts (``a``, for deleted texts only) and over
    all training texts (``b``). ``words_a`` and ``words_b`` are the shard's distinct words with such a count, on one row per shard."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                asked = list(_Grams(row, shards).requests())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(asked)), pa.array([row["part"]] * len(asked), pa.int32()),
                     pa.array([x[0] for x in asked], pa.int32()), pa.array([x[1] for x in asked], pa.int64()),
                     pa.array([_pack(np.diff(x[2], prepend=np.uint64(0))) for x in asked], pa.binary()), pa.array([_pack(x[3]) for x in asked], pa.binary())],
                    ["block", "part", "level", "shard", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        rows = {c: table.column(c).to_pylist() for c in ("part", "keys", "counts")}
        keys = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in rows["keys"]]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        distinct, code = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(x, np.int64) for x in rows["counts"]])
        kept = np.repeat(np.array(rows["part"]) != DELETED, [len(k) for k in keys])
        sums = [np.bincount(code, c, len(distinct)).astype(np.int64) for c in (counts * kept, counts)]
        once = [[int((s > 0).sum())] + [0] * (len(keys) - 1) for s in sums]
        return pa.table({
            "block": table.column("block"), "part": table.column("part"), "level": table.column("level"), "shard": table.column("shard"),
            "a": pa.array([_pack(x) if p == DELETED else None for x, p in zip(np.split(sums[0][code], cuts), rows["part"])], pa.binary()),
            "b": pa.array([_pack(x) for x in np.split(sums[1][code], cuts)], pa.binary()),
            "words_a": once[0], "words_b": once[1]})

    asked = blocks.mapInArrow(ask, "block long, part int, level int, shard long, keys binary, counts binary")
    return asked.groupBy("level", "shard").applyInArrow(
        add_up, "block long, part int, level int, shard long, a binary, b binary, words_a long, words_b long").checkpoint()


def _shares(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its share after the previous word, its share overall, and the bucket of the previous word.

    Without sight of the previous word, the overall share stands in.
    """
    overall = word / max(tokens, 1)
    after = np.where(before > 0, pair / np.maximum(before, 1), overall)
    return after, overall, np.ceil(np.log2(before + 1)).astype(np.int64)


def mixture_weights(cells: np.ndarray, uniform: float, steps: int = 100) -> np.ndarray:
    """Weights of (after previous word, overall, uniform) per bucket, from rows of (bucket, after, overall, count).

    ``after`` and ``overall`` are probabilities; the weights maximise the likelihood of the counts.
    Buckets without counts take the weights of the nearest lower bucket that has some.
    """
    weights = np.tile([0.5, 0.4, 0.1], (64, 1))
    last = weights[0]
    for bucket in range(64):
        rows = cells[cells[:, 0] == bucket]
        if len(rows):
            chance = np.column_stack([rows[:, 1:3], np.full(len(rows), uniform)])
            last = np.array([0.5, 0.4, 0.1])
            for _ in range(steps):
                share = chance * last
                share *= (rows[:, 3] / share.sum(axis=1))[:, None]
                last = (share.sum(axis=0) + [0.0, 0.0, 1e-3]) / (rows[:, 3].sum() + 1e-3)
        weights[bucket] = last
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                shard_tokens: int = 4_000_000) -> DataFrame:
    """Score whole texts under a model of the rows for which ``training`` holds.

    A-Z count as a-z; tokens are the words between ASCII white space, then one end. Returns per
    input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by word counts plus one) and ``score`` (log10 probability by the mixture).

    Null and empty texts are a lone end. Without training text every token has probability one. Rows that
    repeat an id are scored each on its own; further columns are ignored.
    """
    deleted = F.pmod(F.xxhash64(F.lit("deleted"), id_col), F.lit(10)) == 0
    part = F.when(~F.coalesce(training, F.lit(False)), UNSEEN).when(deleted, DELETED).otherwise(COUNTED)
    blocks = _blocks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), part.alias("part")))
    tokens = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    counted, trained = tokens.get(COUNTED, 0), sum(tokens.values())
    shards = max(1, -(-trained // shard_tokens))
    counts = _corpus_counts(blocks, shards)
    words = counts.where("level = 0").agg(F.sum("words_a").alias("a"), F.sum("words_b").alias("b")).first()
    words_counted, words_trained = words.a or 0, words.b or 0

    def with_answers(part_filter: str, name: str) -> DataFrame:
        answers = counts.where(part_filter).groupBy("block").agg(F.collect_list(F.struct("level", "shard", name)).alias("answers"))
        return blocks.where(part_filter).join(answers, "block")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                grams = _Grams(row, shards)
                word, pair = grams.answers(row["answers"], "a")
                after, overall, bucket = _shares(pair[grams.pair], word[grams.before], word[grams.codes], counted)
                with np.errstate(divide="ignore"):
                    level = [np.where(p > 0, np.round(-STEPS * np.log2(p)), -1).astype(np.int64) for p in (after, overall)]
                cells, n = np.unique((bucket * 1024 + level[0] + 1) * 1024 + level[1] + 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    tallied = with_answers(f"part = {DELETED}", "a").mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.array([(r.cell, r.n) for r in tallied.collect()], np.int64).reshape(-1, 2)
    levels = np.column_stack([cells[:, 0] // 1024 % 1024, cells[:, 0] % 1024]) - 1
    chances = np.where(levels >= 0, 2.0 ** (-levels / STEPS), 0.0)
    weights = mixture_weights(np.column_stack([cells[:, 0] >> 20, chances, cells[:, 1]]), 1 / (words_counted + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                grams = _Grams(row, shards)
                word, pair = grams.answers(row["answers"], "b")
                own = word[grams.codes]
                after, overall, bucket = _shares(pair[grams.pair], word[grams.before], own, trained)
                mixed = np.einsum("ij,ij->i", weights[bucket], np.column_stack([after, overall, np.full(len(own), 1 / (words_trained + 1))]))
                mixed = np.log10(mixed) if trained else np.zeros(len(own))
                base = np.log10((own + 1) / (trained + words_trained + 1))
                lengths = np.abs(grams.lengths)
                starts = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), base, mixed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_unpack(row["ids"], np.int64)), pa.array(lengths), pa.array(sums[0]),
                     pa.array(np.full(len(lengths), trained)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return with_answers("true", "b").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
