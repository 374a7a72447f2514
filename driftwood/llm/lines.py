"""Removal of boilerplate lines: lines that many different sites carry in texts that are otherwise different.

Sites and texts are estimated by HyperLogLog sketches per line, which merge while they are
aggregated, however common the line. Lines near the threshold are counted exactly.

An article copied to many sites, each with a header or a correction of its own, is no boilerplate. Its copies share
most other lines too, which min-hashes of the lines around a common line tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 10
#: Five standard errors of a sketch with 2**SKETCH_BITS registers, as a share of the estimate.
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Min-hashes of a text without one of its lines. Texts agree in as large a share of them as they share lines.
HASHES = 4
#: Of the texts that carry a line, as many must differ in a min-hash, on average. Copies of an article, edited here
#: and there, stay below; pages of different content stay above.
LEAST_DIFFERENT = 0.6


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _line_hashes(text_col: str) -> Column:
    """Hashes of the different non-blank lines of a text."""
    return F.array_distinct(F.transform(F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != ""), _line_hash))


def line_spread(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """Hashes (``line``) of the non-blank lines that at least ``min_sites`` different sites and different texts carry.

    Lines are compared without surrounding spaces, texts by their non-blank lines. Rows without a site
    count as one site.
    """
    carried = docs.select(F.xxhash64(site_col).alias("site"), _line_hashes(text_col).alias("lines"))
    carried = carried.select("site", F.xxhash64("lines").alias("text"), F.explode("lines").alias("line"))
    sketches = [F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(c) for c in ("site", "text")]
    spread = (carried.groupBy("line").agg(*sketches)
              .select("line", F.least(F.hll_sketch_estimate("site"), F.hll_sketch_estimate("text")).alias("spread"))
              .where(F.col("spread") >= min_sites * (1 - MARGIN) - 1).checkpoint())
    unsure = spread.where(F.col("spread") <= min_sites * (1 + MARGIN) + 1).select("line")
    near = carried.join(unsure, "line")
    exact = [near.select("line", c).distinct().groupBy("line").count().where(F.col("count") >= min_sites).select("line") for c in ("site", "text")]
    sure = spread.where(F.col("spread") > min_sites * (1 + MARGIN) + 1)
    return sure.select("line").unionByName(exact[0].join(exact[1], "line"))


def in_different_texts(lines: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Those of ``lines`` whose texts have little else in common: not the lines of an article and its edited copies."""
    texts = docs.select(_line_hashes(text_col).alias("lines")).where(F.size("lines") > 0)

    # The two smallest hashes of each kind: the second stands for the text without the line that has the first.
    least = [F.slice(F.sort_array(F.transform("lines", lambda line: F.xxhash64(line, F.lit(seed)))), 1, 2).alias(f"m{seed}") for seed in range(HASHES)]
    signed = texts.select("lines", F.xxhash64("lines").alias("text"), *least)
    carried = signed.select("text", *[f"m{i}" for i in range(HASHES)], F.explode("lines").alias("line")).join(lines, "line")
    others = [F.get(f"m{i}", F.when(F.xxhash64("line", F.lit(i)) == F.get(f"m{i}", F.lit(0)), 1).otherwise(0)) for i in range(HASHES)]
    seen = carried.select("line", F.posexplode(F.array("text", *others)).alias("kind", "value")).distinct()
    counts = seen.groupBy("line").agg(F.sum((F.col("kind") > 0).cast("long")).alias("different"), F.sum((F.col("kind") == 0).cast("long")).alias("texts"))
    return counts.where(F.col("different") >= LEAST_DIFFERENT * HASHES * F.col("texts")).select("line")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = 10) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites carry in different texts; rows and columns stay as they are.

    A text of such lines only becomes empty. Copies of an article keep their lines, even if each site adds a
    line of its own; finding those is for document-level deduplication. Null texts stay null, blank lines stay.
    Ids may be null or repeated.
    """
    spread = line_spread(docs, text_col, site_col, min_sites).checkpoint()
    common = in_different_texts(spread, docs, text_col).checkpoint()
    # What goes depends on the text alone; the id only keeps many equal texts from meeting in one task.
    key = [F.xxhash64(id_col, text_col).alias("k1"), F.hash(text_col, id_col).alias("k2")]
    found = docs.select(*key, F.explode(_line_hashes(text_col)).alias("line")).join(common, "line")
    found = found.groupBy("k1", "k2").agg(F.collect_set("line").alias("common"))
    joined = docs.select(*key, F.struct(*docs.columns).alias("row")).join(found.hint("shuffle_hash"), ["k1", "k2"], "left")
    text = F.col("row")[text_col]
    keep = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("common", _line_hash(line)) | (F.trim(line) == ""))
    cleaned = F.when(F.col("common").isNull(), text).otherwise(F.array_join(keep, "\n"))
    return joined.select(*[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
