"""Text quality without hand-made labels: heuristic labellers, weighed against each other, teach a scorer.

Each labeller votes good, bad or nothing on a text. Expectation-maximisation estimates from their
agreement on all texts how often each is right, which gives every text a probability of being good. A linear
model over hashed word shapes learns these probabilities from a sample and then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.linear import fit_logistic, sigmoid
from driftwood.llm.tokens import bounded_slices, hash_strings, mix, split_words

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """the of and to in is that a for was on are with as by this be at from or an it
der die das und ist in zu den nicht von mit für auf ein eine im sich des
le la les de des et un une en du que qui dans pour sur est par au
el los las y del se por con para una como su al""".split()

#: Statistics per text, in the order of the columns that ``text_statistics`` returns.
STATISTICS = ("words", "repeated", "distinct", "shouted", "symbols", "bars", "numbers", "function", "length", "closed")

#: Labellers: statistic, votes bad at or above, votes good at or below (shares of the words).
HIGH_IS_BAD = (("repeated", 0.1, 0.02), ("shouted", 0.3, 0.05), ("symbols", 0.15, 0.02), ("bars", 0.1, 0.0), ("numbers", 0.3, 0.1))
#: Labellers: statistic, votes bad at or below, votes good at or above.
LOW_IS_BAD = (("function", 0.05, 0.15), ("distinct", 0.15, 0.4), ("closed", 0.0, 0.04))

#: Texts get this many words of average good text added, so that a few odd words do not condemn a short one.
PADDING = 20


@dataclass
class QualityModel:
    """``weights`` of the hashed shapes, intercept last; ``usual`` is the shapes' share of the words of good
    texts; ``accuracy`` holds per labeller the chance of (bad, no, good) votes on bad and on good texts."""

    weights: np.ndarray
    usual: np.ndarray
    accuracy: np.ndarray = field(default_factory=lambda: np.empty((0, 2, 3)))


def _share(words, flag: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
    return np.bincount(owner, flag, len(words.lengths)) / np.maximum(words.lengths, 1)


def _matches(vocabulary: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False).astype(float)


def text_statistics(words) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are of its words."""
    vocabulary, codes = words.vocabulary, words.codes
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    once = np.unique(owner * max(len(vocabulary), 1) + codes) // max(len(vocabulary), 1)
    distinct = np.bincount(once, minlength=len(words.lengths)) / np.maximum(np.minimum(words.lengths, 1000), 1)
    known = pc.is_in(pc.utf8_lower(vocabulary), pa.array(FUNCTION_WORDS, vocabulary.type)).to_numpy(zero_copy_only=False)
    flags = [_matches(vocabulary, p) for p in (
        r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$", r"[^\p{L}\p{N}\s]{2,}", r"^[|>»·•]+$", r"^[\p{N}\P{L}]*\p{N}[\p{N}\P{L}]*$")]
    lengths = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(float)
    closed = _matches(vocabulary, r"[\p{L}][.!?]$")
    return np.column_stack([
        words.lengths, _share(words, again), distinct, *(_share(words, f[codes]) for f in flags),
        _share(words, known.astype(float)[codes]), _share(words, lengths[codes]), _share(words, closed[codes])])


def votes(statistics: np.ndarray) -> np.ndarray:
    """-1 (bad), 0 (no opinion) or 1 (good) of each labeller on each text."""
    columns = []
    for rules, sign in ((HIGH_IS_BAD, 1), (LOW_IS_BAD, -1)):
        for name, bad, good in rules:
            x = sign * statistics[:, STATISTICS.index(name)]
            columns.append(np.where(x >= sign * bad, -1, np.where(x <= sign * good, 1, 0)))
    return np.column_stack(columns)


def agreed_labels(cast: np.ndarray, texts: np.ndarray, good_share: float = 0.8, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a text is good for each combination of votes, which ``texts`` many texts got, and each labeller's
    vote chances on bad and good texts.

    Expectation-maximisation for labellers that err independently given the truth. It starts from
    the belief that any bad vote is usually right, which fixes which of the two classes is the good one.
    """
    good = np.where((cast < 0).any(axis=1), 0.1, 0.95)
    one_hot = np.stack([(cast == v) for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(steps):
        weight = np.stack([1 - good, good]) * texts
        chance = np.einsum("cn,nlv->lcv", weight, one_hot) + np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
        chance /= chance.sum(axis=2, keepdims=True)
        score = np.einsum("nlv,lcv->nc", one_hot, np.log(chance)) + np.log([1 - good_share, good_share])
        new = sigmoid(score[:, 1] - score[:, 0])
        if np.abs(new - good).max() < 1e-6:
            break
        good, good_share = new, float(np.clip(np.average(new, weights=texts), 0.01, 0.99))
    return good, chance


def shape_counts(words, size: int) -> np.ndarray:
    """Counts of hashed word shapes, one row per text; a repeat of the previous word is a shape too.

    A shape keeps the kinds of characters: "Hello," is "Aa," and "WOW!!!" is "A!!".
    """
    shapes = words.vocabulary
    for pattern, kind in ((r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"), (r"[!?]{2,}", "!!"), (r"[^\p{L}\p{N}!?]{2,}", "##")):
        shapes = pc.replace_substring_regex(shapes, pattern, kind)
    shapes = shapes.dictionary_encode()
    bucket = (mix(hash_strings(shapes.dictionary)) % np.uint64(size - 1)).astype(np.int64) + 1
    bucket = bucket[shapes.indices.to_numpy(zero_copy_only=False)][words.codes] if len(words.codes) else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
    again = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    counts = np.bincount(owner * size + bucket, minlength=len(words.lengths) * size).reshape(-1, size).astype(float)
    counts[:, 0] = np.bincount(owner[again], minlength=len(words.lengths))
    return counts


def shape_features(counts: np.ndarray, lengths: np.ndarray, usual: np.ndarray) -> np.ndarray:
    return np.sqrt((counts + PADDING * usual) / (lengths + PADDING)[:, None])


def _combination(cast: np.ndarray) -> np.ndarray:
    """A number for each combination of votes."""
    return (cast + 1) @ 3 ** np.arange(cast.shape[1])


def vote_totals(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each combination of votes among all ``texts`` with words, the number of texts, and the sum of their shares of word shapes.

    There are at most 3 ** 8 combinations of the eight labellers' votes, however many texts there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in bounded_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=False)
            some = words.lengths > 0
            shares = shape_counts(words, buckets)[some] / words.lengths[some, None]
            found, at = np.unique(_combination(votes(text_statistics(words)))[some], return_inverse=True)
            for i, number in enumerate(found.tolist()):
                own = shares[at == i]
                totals[number] = totals.get(number, 0) + np.append(own.sum(axis=0), len(own))
        if totals:
            numbers, sums = np.array(list(totals)), np.stack(list(totals.values()))
            row, column = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[row]), pa.array(column), pa.array(sums[row, column])], ["votes", "part", "total"])

    parts = texts.mapInArrow(add_up, "votes long, part long, total double")
    rows = parts.groupBy("votes", "part").agg(F.sum("total").alias("total")).toPandas()
    numbers, at = np.unique(rows["votes"].to_numpy(np.int64), return_inverse=True)
    sums = np.zeros((len(numbers), buckets + 1))
    sums[at, rows["part"].to_numpy(np.int64)] = rows["total"]
    cast = numbers[:, None] // 3 ** np.arange(len(HIGH_IS_BAD) + len(LOW_IS_BAD)) % 3 - 1
    return cast, sums[:, -1], sums[:, :-1]


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 10_000,
                buckets: int = 256) -> QualityModel:
    """Weigh the labellers and find the usual word shapes on all texts; fit the linear scorer on all of them, or on about
    ``max_docs``, chosen by a hash of the id.

    Without any text that has words, the model calls every text good.
    """
    share = min(1.0, max_docs / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64(F.lit("quality"), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=False)
            flat = [pa.array(list(x), pa.list_(t)) for x, t in (
                (votes(text_statistics(words)), pa.int8()), (shape_counts(words, buckets), pa.float32()))]
            yield pa.RecordBatch.from_arrays([pa.array(words.lengths), *flat], ["n", "votes", "shapes"])

    text = F.col(text_col).cast("string").alias("text")
    cast, texts, shares = vote_totals(docs.select(text), buckets)
    rows = docs.where(chosen).select(text).mapInArrow(describe, "n long, votes array<byte>, shapes array<float>").where("n > 0").toPandas()
    if not len(rows):
        return QualityModel(np.append(np.zeros(buckets), 10.0), np.zeros(buckets))
    likely, accuracy = agreed_labels(cast, texts)
    usual = likely @ shares / (likely @ texts)
    good = likely[np.searchsorted(_combination(cast), _combination(np.stack(rows.votes.to_numpy()).astype(np.int64)))]
    counts, lengths = np.stack(rows.shapes.to_numpy()), rows.n.to_numpy()
    return QualityModel(fit_logistic(shape_features(counts, lengths, usual), good), usual, accuracy)


def _quality(texts: pa.Array, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and quality of each text."""
    words = split_words(texts, lower=False)
    shapes = shape_features(shape_counts(words, len(model.usual)), words.lengths, model.usual)
    good = sigmoid(shapes @ model.weights[:-1] + model.weights[-1])
    return words.lengths, np.where(words.lengths > 0, good, 0.0)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``quality``, the probability that the text is good.

    Null and blank texts have no words and quality 0. Every input row has a row in the result; further
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            found = map(pa.array, _quality(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "n_words", "quality"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, quality double")


def filter_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``least``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, text_col):
            yield batch.filter(pa.array(_quality(batch.column(text_col), model)[1] >= least))

    return docs.mapInArrow(keep, docs.schema)
