"""Licence notices in texts: a paragraph classifier over word n-grams, confirmed by known notices.

A multinomial logistic regression tells the licence families apart from each other and from ordinary text.
It learns from the notices below and from lines of the corpus at hand. What it finds must also
share enough word pairs with a known notice of the same family.

Notices are looked for in single lines and, as file headers wrap them, in runs of neighbouring lines.

Everything runs as DataFrame operations. Lines without any word that is telling for a notice
have no feature at all and are ordinary text, so only the others are scored.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How projects and pages state their licence, by family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "This project is licensed under the terms of the MIT license.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.", "SPDX-License-Identifier: Apache-2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GPL version 2 or later.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "Licensed under the GNU GPL v3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "Dedicated to the public domain under CC0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "All rights reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved.", "© 2021 Example Ltd. All Rights Reserved."],
}
#: Sentences that use the same words without stating a licence.
ORDINARY = ["The driver lost his license.", "A license is required to fish here.", "The general public was invited.", "He reserved all rights to the table.",
            "The new version was released under pressure.", "Read the license before you sign.", "The apache tribe lived here.", "She studied at MIT.",
            "Copyright is a difficult subject.", "Permission was granted by the city.", "The terms of the contract are public."]
#: Notices of licences that no family above covers; they teach the classifier what such notices have in common.
UNLISTED = [f"{how} the {name}." for how in ("Licensed under", "Released under", "Distributed under", "This program is made available under the terms of")
            for name in ("Boost Software License, Version 1.0", "Eclipse Public License v1.0", "Artistic License 2.0", "zlib license",
                         "Open Software License", "Academic Free License")]
UNLISTED += ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             "SPDX-License-Identifier: EPL-2.0"]
#: Word runs that tell such a notice, all those of one list together.
UNLISTED_RUNS = [["licensed under the", "license"], ["released under the", "license"], ["distributed under the", "license"],
                 ["made available under", "license"], ["permission to use", "hereby granted"], ["public license"], ["spdx-license-identifier"]]
#: Classes besides the families: a licence that is none of them, and text that states no licence.
UNKNOWN, TEXT = "unknown", "ordinary text"
#: Share of lines that state no licence. Of those with typical word runs, half do.
ORDINARY_SHARE = 0.99
ORDINARY_ODDS = math.log(ORDINARY_SHARE / (1 - ORDINARY_SHARE))
#: A line without letters and digits, such as a blank one or a lone comment mark.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?:\n|$)"
#: Words of notices that say little by themselves; an n-gram counts only if it has another word.
COMMON = """a mit all and any are as at by can except following for form free in is it later may met more not of on only or other
related required source terms text that the this to under use version with without work you new project person file files code
possible general public available author authors conditions 1 2 3 4 1.0 2.0 2.1 3.0 4.0 2020 2021""".split()


def words_of(line: Column) -> Column:
    """Lower-case words with inner dots, signs and digits; other characters separate."""
    return F.filter(F.split(F.lower(line), r"[^a-z0-9.+©-]+|\.(?![a-z0-9])|(?<![a-z0-9])[.-]"), lambda w: w != "")


def ngrams_of(words: Column) -> Column:
    """Distinct n-grams of one to three words that hold a word outside ``COMMON``."""

    def runs(own: Column, n: int) -> Column:  # those cut short by the end of the line repeat shorter ones
        return F.transform(own, lambda _, i: F.array_join(F.slice(own, i + 1, n), " "))

    # The outer array binds the words to a name, so that they are split once and not once per run.
    every = F.transform(F.array(words), lambda own: F.concat(runs(own, 1), runs(own, 2), runs(own, 3)))
    grams = F.array_distinct(F.flatten(every))
    return F.filter(grams, lambda gram: ~F.forall(F.split(gram, " "), lambda w: w.isin(COMMON)))


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from driver values, as a JSON literal."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("r")).select("r.*")


def _known_grams(spark: SparkSession) -> DataFrame:
    """The n-grams of each notice, in one list per family."""
    rows = _rows(spark, [{"family": f, "known": t} for f, texts in NOTICES.items() for t in texts], "family:string,known:string")
    grams = ngrams_of(words_of(F.col("known"))).alias("known")
    return rows.select("family", grams).groupBy("family").agg(F.collect_list("known").alias("known"))


def _share(known: Column, grams: str) -> Column:
    return F.size(F.array_intersect(known, F.col(grams))) / F.size(known)


def _match(known: str | Column = "known") -> Column:
    """The largest share of a known notice's n-grams among a row's own."""
    return F.array_max(F.transform(known, lambda k: _share(k, "grams")))


def _wrapped_match(least: float, known: str | Column = "known") -> Column:
    """The same for a run of lines, from notices that begin in its first line; 0 if this or the next line holds one alone."""
    alone = F.exists(known, lambda k: (_share(k, "first") >= least) | (_share(k, "second") >= least))
    begun = F.transform(known, lambda k: F.when(_share(k, "rest") < _share(k, "grams"), _share(k, "grams")).otherwise(0.0))
    return F.when(alone, 0.0).otherwise(F.array_max(begun))


def _unlisted_runs() -> Column:
    return F.array(*[F.array(*map(F.lit, runs)) for runs in UNLISTED_RUNS])


def _lines(text: Column, pattern: str, reach: int) -> Column:
    """The lines that match ``pattern``, each with up to ``reach`` lines that follow it in its paragraph (``after``)."""

    def after(own: Column, i: Column) -> Column:
        # Far more characters than ``reach`` words of a notice take up with indents and comment marks.
        following = F.transform(F.slice(own, i + 2, reach), lambda line: F.substring(F.trim(line), 1, 50 * reach))
        return F.substring(F.element_at(F.split(F.concat(F.lit("\n"), F.array_join(following, "\n")), PARAGRAPH_END, 2), 1), 2, 50 * reach)

    def entry(own: Column, line: Column, i: Column) -> Column:
        return F.when(line.rlike(pattern), F.struct(i.alias("line"), line.alias("notice"), after(own, i).alias("after")))

    # The outer array binds the lines to a name, so that the text is split once.
    found = F.transform(F.array(F.split(text, "\n")), lambda own: F.transform(own, lambda line, i: entry(own, line, i)))
    return F.filter(F.flatten(found), lambda e: e.isNotNull())


def fit_notices(lines: DataFrame, max_lines: int = 1_000) -> tuple[list[dict], dict[str, float]]:
    """Weights per n-gram and family, and the families' intercepts, learned with about ``max_lines`` of ``lines`` as ordinary text.

    ``lines`` has each ``line`` with its ``paragraph``. In training, notices weigh as much as ordinary lines; then the intercept of ``TEXT`` is raised so that
    probabilities hold where ordinary lines make up ``ORDINARY_SHARE`` of all.
    """
    spark = lines.sparkSession
    known = [{"family": f, "line": t} for f, texts in NOTICES.items() for t in texts] + [
        {"family": f, "line": t} for f, texts in ((UNKNOWN, UNLISTED), (TEXT, ORDINARY)) for t in texts]
    examples = _rows(spark, known, "family:string,line:string")
    notices = F.broadcast(_known_grams(spark).agg(F.flatten(F.collect_list("known")).alias("known")))
    corpus = lines.groupBy("line").agg(F.min("paragraph").alias("paragraph")).orderBy(F.xxhash64("line"), "line").limit(max_lines).repartition(64, "line").select(
        F.lit(TEXT).alias("family"), "line", ngrams_of(words_of(F.col("paragraph"))).alias("grams"))
    # Lines of a paragraph that repeats a known notice are not ordinary: they may be pieces of it.
    corpus = corpus.join(notices, F.lit(True)).where((_match() < 0.5) & (_match(_unlisted_runs()) < 1)).select("family", "line")
    families = [TEXT, UNKNOWN, *NOTICES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    grams = examples.unionByName(corpus).select(number.cast("double").alias("label"), ngrams_of(words_of(F.col("line"))).alias("grams"))
    grams = grams.checkpoint().coalesce(1)
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(
        examples.select(ngrams_of(words_of(F.col("line"))).alias("grams")))
    ordinary = grams.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    weighted = counter.transform(grams).withColumn("weight", F.when(F.col("label") == 0, 0.5 / ordinary).otherwise(0.5 / (1 - ordinary)))
    fitted = LogisticRegression(regParam=1e-4, maxIter=30, family="multinomial", standardization=False, weightCol="weight").fit(weighted)
    table = fitted.coefficientMatrix.toArray()
    weights = [{"gram": g, "weights": [float(x) for x in table[:, i]]} for i, g in enumerate(counter.vocabulary)]
    intercepts = {f: float(b) for f, b in zip(families, fitted.interceptVector.toArray())}
    intercepts[TEXT] += ORDINARY_ODDS
    return weights, intercepts


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_match: float = 0.6,
                  ordinary_docs: int = 2_000) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``line`` (from 0), ``family``, ``probability``, ``match`` and the ``notice``.

    A line counts when some family is likelier than ordinary text and the line holds at least the share
    ``least_match`` of the n-grams of a known notice of that family. So does a run of lines of one paragraph
    that holds a notice none of them holds alone; ``line`` is its first line with a telling word, and
    ``notice`` goes on to the end of the run, which may lie behind that of the notice.

    A notice of a licence that is none of the known families has the family ``UNKNOWN``; its ``match`` is 1. It is told by
    typical word runs, unless a known notice stands within a few lines of it.

    The classifier learns ordinary text from about ``ordinary_docs`` documents, chosen by a hash over the whole table. Null and empty texts have no
    notices. Rows that repeat an id are scanned each on its own; further columns are ignored.
    """
    spark = docs.sparkSession
    telling = sorted({w for texts in NOTICES.values() for t in texts for w in _plain_words(t)} - set(COMMON))
    pattern = r"(?i)(?<![a-z0-9])(?:" + "|".join(w.replace(".", r"\.").replace("+", r"\+") for w in telling) + r")(?![a-z0-9])"
    reach = max(len(_plain_words(t)) for texts in NOTICES.values() for t in texts)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    lines = texts.select("doc_id", F.monotonically_increasing_id().alias("of"), _lines(F.col("text"), pattern, reach).alias("lines"))
    lines = lines.select("doc_id", "of", F.inline("lines"))
    share = min(1.0, ordinary_docs / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64(F.lit("ordinary"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = texts.where(chosen & F.col("text").isNotNull()).select(F.explode(F.split("text", PARAGRAPH_END)).alias("paragraph"))
    sample = sample.select("paragraph", F.explode(F.split("paragraph", "\n")).alias("line"))
    weights, intercepts = fit_notices(sample)
    families = list(intercepts)
    own, later = words_of(F.col("notice")), F.slice(words_of(F.col("after")), 1, 2 * reach)
    end = F.slice(own, F.greatest(F.size(own) - reach + 1, F.lit(1)), reach)  # a notice that goes on begins here
    none = F.array().cast("array<string>")
    single = F.struct(F.lit(False).alias("wrapped"), F.col("notice"), ngrams_of(own).alias("grams"),
                      none.alias("first"), none.alias("second"), none.alias("rest"))
    run = F.struct(F.lit(True).alias("wrapped"), F.concat_ws("\n", "notice", "after").alias("notice"), ngrams_of(F.concat(end, later)).alias("grams"),
                   ngrams_of(own).alias("first"), ngrams_of(words_of(F.substring_index("after", "\n", 1))).alias("second"), ngrams_of(later).alias("rest"))
    units = F.when(F.col("after").rlike(pattern), F.array(single, run)).otherwise(F.array(single))
    rows = lines.select("doc_id", "of", "line", F.inline(units)).where(F.size("grams") > 0)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    table = F.broadcast(_rows(spark, weights, "gram:string,weights:array<double>"))  # n-grams of the notices above
    hits = rows.select("row", F.explode("grams").alias("gram")).join(table, "gram")
    logits = [(F.sum(F.col("weights")[i]) + F.lit(intercepts[f])).alias(f"f{i}") for i, f in enumerate(families)]
    scored = hits.groupBy("row").agg(*logits)
    score = {f: F.col(f"f{i}") for i, f in enumerate(families)}
    text = score.pop(TEXT)
    top = F.greatest(*score.values())
    best = F.element_at(F.array(*map(F.lit, score)), F.array_position(F.array(*score.values()), top).cast("int"))
    others = sum((F.exp(x - top) for x in score.values()), F.lit(0.0))
    scored = scored.select("row", best.alias("family"), (top > text).alias("likely"), (1 / (others + F.exp(text - top))).alias("probability"),
                           (others / (others + F.exp(text - ORDINARY_ODDS - top))).alias("any_notice"))
    found = rows.join(scored.where(F.col("likely") | (F.col("any_notice") >= 0.5)), "row")
    match = F.when(F.col("wrapped"), _wrapped_match(least_match)).otherwise(_match())
    found = found.join(F.broadcast(_known_grams(spark)), "family", "left").withColumn("match", match)
    listed = F.coalesce(F.col("likely") & (F.col("match") >= least_match), F.lit(False))
    runs = F.when(F.col("wrapped"), _wrapped_match(1, _unlisted_runs())).otherwise(_match(_unlisted_runs()))
    found = found.withColumn("listed", listed).withColumn("match", F.when(listed, F.col("match")).otherwise(runs)).where(
        F.col("listed") | ((F.col("match") >= 1) & (F.col("any_notice") >= 0.5)))
    near = Window.partitionBy("of").orderBy("line").rangeBetween(-reach, reach)
    found = found.withColumn("beside", F.max("listed").over(near)).where(F.col("listed") | ~F.col("beside"))
    found = found.withColumn("family", F.when(F.col("listed"), F.col("family")).otherwise(UNKNOWN))
    found = found.withColumn("probability", F.when(F.col("listed"), F.col("probability")).otherwise(F.col("any_notice")))
    # Runs that begin further down in the same notice hold less of it.
    before = Window.partitionBy("of", "family", "wrapped").orderBy("line")
    again = F.col("wrapped") & (F.lag("line").over(before) == F.col("line") - 1) & (F.lag("match").over(before) > F.col("match"))
    return (found.withColumn("again", F.coalesce(again, F.lit(False))).where(~F.col("again"))
            .select("doc_id", "line", "family", "probability", "match", "notice"))


def _plain_words(text: str) -> list[str]:
    return [w.strip(".-") for w in "".join(c if c.isascii() and c.isalnum() or c in ".+-" else " " for c in text.lower()).split() if w.strip(".-")]
