"""Toxic passages: significant maximum-scoring segments over token log-odds.

Words, and word beginnings for words too rare to judge, get a log-odds between toxic and other
texts under a Dirichlet prior centred on the whole corpus. Every maximal run of words whose sum of log-odds
is positive and cannot be extended is a candidate passage. Extreme-value theory says how high the best
passage of a harmless text of that length reaches by chance; what exceeds it makes the text toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.linear import fit_logistic, sigmoid
from driftwood.llm.minhash import shingle_sets
from driftwood.llm.tokens import bounded_slices, split_words

PREFIXES = (5, 4)
PRIOR = 0.05
PASSAGES = "array<struct<first_word:long,last_word:long,score:double>>"


@dataclass
class ToxicityModel:
    """``tables`` holds (terms, log-odds) for whole words and for beginnings of each length in ``PREFIXES``.

    A passage of score s in a text of n words arises by chance about ``scale * n * exp(-decay * s)`` times.
    ``calibration`` turns the best passage's surprise and the share of toxic passages into a probability.
    """

    tables: list[tuple[list[str], list[float]]] = field(default_factory=lambda: [([], [])] * 3)
    gap: float = 0.2
    decay: float = 1.0
    scale: float = 1.0
    calibration: tuple[float, ...] = (0.0, 0.0, -20.0)


def _terms(vocabulary: pa.Array) -> list[pa.Array]:
    """The words, and their beginnings where these are shorter than the word."""
    longer = [pc.greater(pc.utf8_length(vocabulary), n) for n in PREFIXES]
    cut = [pc.if_else(m, pc.utf8_slice_codeunits(vocabulary, 0, n), None) for m, n in zip(longer, PREFIXES)]
    return [vocabulary, *cut]


def word_weights(vocabulary: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Log-odds per word: its own, else that of its longest known beginning, else minus ``gap``."""
    weights = np.full(len(vocabulary), -model.gap)
    for terms, (known, odds) in list(zip(_terms(vocabulary), model.tables))[::-1]:
        if known:
            at = pc.fill_null(pc.index_in(terms, pa.array(known, terms.type)), -1).to_numpy(zero_copy_only=False)
            weights = np.where(at >= 0, np.asarray(odds)[at], weights)
    return weights


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in order; linear in the number of scores.

    A segment is maximal when its score is positive, every proper part of it scores less, and no
    longer segment with that property holds it.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    # first, last, running sum before and after, and the nearest earlier segment with a lower sum before it
    found: list[tuple[int, int, float, float, int]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        first, left, right = k, total[k], total[k + 1]
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= left:
                near = found[near][4]
            if near < 0 or found[near][3] >= right:
                break
            first, _, left, _, lower = found[near]
            del found[near:]
            near = lower
        found.append((first, k, left, right, near))
    return [(a, b, r - l) for a, b, l, r, _ in found]


def _passages(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    words = split_words(texts)
    weights = word_weights(words.vocabulary, model)[words.codes] if len(words.codes) else np.empty(0)
    ends, found = np.cumsum(words.lengths), [[] for _ in words.lengths]
    for i in np.unique(np.searchsorted(ends, np.flatnonzero(weights > 0), side="right")).tolist():
        found[i] = maximal_segments(weights[ends[i] - words.lengths[i]:ends[i]])
    return words.lengths, found


def _evidence(lengths: np.ndarray, found: list, model: ToxicityModel) -> np.ndarray:
    """Per text: the surprise (minus log of the chance count) of its best passage, and of all significant ones."""
    out = np.zeros((len(found), 2))
    for i, passages in enumerate(found):
        if passages:
            chance = math.log(model.scale * max(lengths[i], 1))
            surprise = [max(0.0, model.decay * s - chance) for _, _, s in passages]
            out[i] = min(max(surprise), 50.0), min(math.log1p(sum(surprise)), 10.0)
    return out


def _without_copies(texts: DataFrame) -> DataFrame:
    """One text for each least shingle hash: most near copies go, which would make their rare words look telling."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            values, sizes = shingle_sets(split_words(batch.column("text")), 4)
            first = np.concatenate([values, [0]]).astype(np.uint64)[np.cumsum(sizes) - sizes].view(np.int64)
            yield batch.append_column("least", pa.array(np.where(sizes > 0, first, 0)))

    return texts.mapInArrow(least, "text string, toxic int, least long").dropDuplicates(["least", "toxic"]).drop("least")


def _term_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words = split_words(batch.column("text"))
            owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(float)
            for level, terms in enumerate(_terms(words.vocabulary)):
                coded = terms.dictionary_encode()
                code = pc.fill_null(coded.indices, len(coded.dictionary)).to_numpy(zero_copy_only=False)[words.codes]
                once = np.unique(owner * (len(coded.dictionary) + 1) + code)  # a text counts a term once
                text, code = np.divmod(once, len(coded.dictionary) + 1)
                size = len(coded.dictionary) + 1
                hits = [np.bincount(code, w[text], size)[:-1] for w in (toxic, 1 - toxic)]
                table = pa.table({"term": coded.dictionary, "toxic": hits[0], "other": hits[1]})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(table), level, np.int32)), *(table.column(c).combine_chunks().cast(t) for c, t in (
                        ("term", pa.string()), ("toxic", pa.float64()), ("other", pa.float64())))],
                    ["level", "term", "toxic", "other"])

    return (texts.mapInArrow(count, "level int, term string, toxic double, other double")
            .where("term is not null").groupBy("level", "term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", gap: float = 0.2,
                 certainty: float = 4.5, max_terms: int = 50_000) -> ToxicityModel:
    """Learn from labelled texts (label 1: toxic, 0: not; null labels are left out).

    Three quarters of the texts give the log-odds, the others the calibration. Only terms whose log-odds differs
    from zero by ``certainty`` standard deviations enter the model, at most ``max_terms`` of each
    length, the surest first. Without texts of both kinds the model calls nothing toxic.
    """
    texts = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    texts = _without_copies(texts.where("toxic is not null and text is not null"))
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))).checkpoint()
    counts = _term_counts(texts.where("part > 0")).checkpoint()
    totals = counts.where("level = 0").agg(F.sum("toxic"), F.sum("other")).first()
    if not totals[0] or not totals[1]:
        return ToxicityModel()
    toxic, other = totals
    # Both sides start with PRIOR of the whole corpus, so terms with few occurrences stay near zero.
    prior = (F.col("toxic") + F.col("other")) * PRIOR
    mass = (toxic + other) * PRIOR
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(a / F.lit(toxic + mass)) - F.log(b / F.lit(other + mass))
    # Twice the log-likelihood ratio against an even spread is a squared normal deviate.
    spread = [F.coalesce(F.col(c) * F.log(F.col(c) / ((F.col("toxic") + F.col("other")) * F.lit(n / (toxic + other)))), F.lit(0.0))
              for c, n in (("toxic", toxic), ("other", other))]
    judged = counts.select("level", "term", odds.alias("odds"), F.sqrt(2 * F.greatest(sum(spread), F.lit(0.0))).alias("z"), b.alias("b"))
    tables, chances = [], {}
    for level in range(3):
        sure = judged.where((F.col("level") == level) & (F.col("z") >= certainty)).orderBy(F.desc("z"), "term")
        rows = sure.limit(max_terms).collect()
        tables.append(([r.term for r in rows], [r.odds for r in rows]))
        if level == 0:
            chances = {r.odds: r.b / (other + mass) for r in rows}
    model = ToxicityModel(tables, gap)
    model.decay = _decay(chances, gap)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            lengths, found = _passages(batch.column("text"), model)
            best = [max((s for _, _, s in p), default=0.0) for p in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lengths), pa.array(best)], ["toxic", "n", "best"])

    held = texts.where("part = 0").select("text", "toxic")
    seen = held.mapInArrow(features, "toxic int, n long, best double").where("toxic = 0 and n > 0").toPandas()
    if len(seen):
        # As many harmless texts reach their median positive score as chance predicts.
        level = seen.best[seen.best > 0].median() if (seen.best > 0).any() else 0.0
        model.scale = float(max((seen.best >= level).sum() if level else 0.5, 0.5) * np.exp(model.decay * level) / seen.n.sum())

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            x = _evidence(*_passages(batch.column("text"), model), model)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x[:, 0]), pa.array(x[:, 1])], ["toxic", "a", "b"])

    seen = held.mapInArrow(evidence, "toxic int, a double, b double").toPandas()
    if seen.toxic.nunique() == 2:
        model.calibration = tuple(fit_logistic(seen[["a", "b"]].to_numpy(), seen.toxic.to_numpy().astype(float)).tolist())
    return model


def _decay(chances: dict[float, float], gap: float) -> float:
    """The positive root of E[exp(x * score)] = 1 over the words of harmless texts."""
    odds, p = np.array(list(chances)), np.array(list(chances.values()))
    low, high = 1e-3, 20.0
    for _ in range(60):
        x = (low + high) / 2
        mean = (p * np.exp(np.minimum(x * odds, 500))).sum() + max(1 - p.sum(), 0) * math.exp(-x * gap)
        low, high = (x, high) if mean < 1 else (low, x)
    return low


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1; 0.5 and above means toxic) and the ``passages`` of positive evidence.

    A passage names its first and last word (from 0, words separated by ASCII white space) and its
    summed log-odds. Null and empty texts have no passage and get the score of a harmless text. Every input
    row has a row in the result; further columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            lengths, found = _passages(batch.column("text"), model)
            x = np.column_stack([_evidence(lengths, found, model), np.ones(len(found))])
            spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in p] for p in found]
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sigmoid(x @ np.array(model.calibration))), pa.array(spans, kind)],
                ["doc_id", "score", "passages"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double, passages {PASSAGES}")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", max_docs: int = 20_000) -> DataFrame:
    """Texts with their label: all labelled rows, or about ``max_docs`` of them, chosen by a hash of the id."""
    rows = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    share = min(1.0, max_docs / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, label_col)


def filter_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is less than ``below``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, text_col):
            lengths, found = _passages(batch.column(text_col), model)
            x = np.column_stack([_evidence(lengths, found, model), np.ones(len(found))])
            yield batch.filter(pa.array(sigmoid(x @ np.array(model.calibration)) < below))

    return docs.mapInArrow(keep, docs.schema)
