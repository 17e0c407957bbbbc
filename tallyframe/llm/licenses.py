"""Licence notices in text, by a classifier of passages and a comparison with known wordings.

A logistic regression over the words and word pairs of a passage says which
licence family it belongs to, or none. A prediction counts only if the
passage also holds most words of one of that family's known notices, and none
that tells a close relative apart, such as "NonCommercial". Notices
are often wrapped, so a passage is a line or several neighbouring lines.
Everything runs as DataFrame operations inside Spark.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Wordings by which texts commonly declare their licence, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "This software is distributed under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL version 2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "epl": [
        "made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0",
    ],
}

# Words that tell relatives apart: a notice that holds one is of no family whose wordings lack it.
TELLING = ("affero", "agpl", "lesser", "lgpl", "eclipse", "mozilla", "nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike")
NEGATED = r"(?i)\b(not|never|no longer)\W+(been\W+|be\W+)?(licen[sc]ed|(released|distributed|made\W+available)\W+under|under)\b"

# Sentences that speak of licences without granting one.
OTHER_MENTIONS = [
    "The driver lost his license after the accident",
    "Applicants need a licence and proof of permission from the council",
    "All rights reserved. No part may be copied without written permission",
    "Please read the license before you install the software",
    "The court held that copyright protects the work of the author",
    "The warranty covers parts and labour for two years",
    "They renewed the public contract under version 2 of the terms",
    "The restaurant was licensed to serve wine in 2004",
]

# Every notice holds one of these; passages without them are not classified.
MARKS = r"(?i)licen[sc]e|\bGPL\b|permission\W+is\W+hereby|is\W+hereby\W+granted|redistribution\W+and\W+use|public\W+domain|\bCC0\b"
MOST_LINES = 4  # over which a notice may be wrapped
MOST_WORDS = 25  # of a known notice; what lies farther from a line break is not part of a notice across it
MIN_WORDS_FOUND = 0.75
MIN_PROBABILITY = 0.5


def words(text: Column) -> Column:
    """Lower-case words and numbers; marks inside names such as ``by-nc`` split them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}]+|[0-9]+)"), 1)


def train(spark: SparkSession) -> PipelineModel:
    """Fit the classifier on the known notices, whole and with single words left out, and on other mentions."""
    examples = [(family, text, 1.0) for family, texts in NOTICES.items() for text in texts]
    for family, text, _ in list(examples):
        parts = text.split()
        examples += [(family, " ".join(parts[:i] + parts[i + 1 :]), 0.2) for i in range(0, len(parts), 3) if len(parts) > 5]
    examples += [(UNKNOWN, text, 3.0) for text in OTHER_MENTIONS]
    table = spark.createDataFrame(examples, "family string, text string, weight double").coalesce(1)
    steps = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", binary=True, numFeatures=1 << 10),
        HashingTF(inputCol="pairs", outputCol="pair_counts", binary=True, numFeatures=1 << 10),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(regParam=0.003, maxIter=30, weightCol="weight"),
    ]
    return Pipeline(stages=steps).fit(table.withColumn("words", words(F.col("text"))).cache())


def passages(lines: Column, line_words: Column) -> Column:
    """Every line, and every run of up to ``MOST_LINES`` lines without a wordless one, that mentions a licence.

    An array of ``first`` and ``last`` line, ``words`` and ``notice``. Of a run's
    first and last line, ``words`` holds only those nearest to the line breaks.
    """

    def passage(first: Column, count: int) -> Column:
        text = F.array_join(F.slice(lines, first + 1, count), "\n")
        if count == 1:
            near = F.get(line_words, first)
        else:
            opening, closing = F.get(line_words, first), F.get(line_words, first + count - 1)
            opening = F.slice(opening, F.greatest(F.size(opening) - MOST_WORDS, F.lit(0)) + 1, F.lit(MOST_WORDS))
            between = F.flatten(F.slice(line_words, first + 2, count - 2))
            near = F.concat(opening, between, F.slice(closing, 1, MOST_WORDS))
        whole = F.forall(F.slice(line_words, first + 1, count), lambda found: F.size(found) > 0) if count > 1 else F.lit(True)
        inside = (first + count <= F.size(lines)) & text.rlike(MARKS) & whole
        return F.when(inside, F.struct(first.alias("first"), (first + count - 1).alias("last"), near.alias("words"), text.alias("notice")))

    starts = F.sequence(F.lit(0), F.size(lines) - 1)
    return F.array_compact(F.flatten(F.transform(starts, lambda first: F.array(*(passage(first, n) for n in range(1, MOST_LINES + 1))))))


def separate_notices(found: Column) -> Column:
    """The confirmed passages that do not overlap: those that end first, and of these the shortest."""
    start = F.struct(F.lit(-1).alias("end"), F.filter(found, lambda _: F.lit(False)).alias("kept"))

    def step(state: Column, passage: Column) -> Column:
        longer = F.struct(passage["last"].alias("end"), F.concat(state["kept"], F.array(passage)).alias("kept"))
        return F.when(passage["confirmed"] & (passage["first"] > state["end"]), longer).otherwise(state)

    return F.aggregate(found, start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document, and other lines that mention a licence.

    Returns ``id_col``, ``line`` (the first one, from 0), ``family``,
    ``probability`` of that family, ``words_found`` (the share of words of its
    closest known notice) and ``notice``, the text of its line or lines. The
    family is ``unknown`` for a line where the classifier says so, is unsure, or
    no known notice confirms it, and which no wrapped notice takes in. Documents
    without such lines, and null texts, return no row. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    model = train(spark)
    families = model.stages[0].labels
    scorer = PipelineModel(model.stages[1:])
    # Columns out of a generator are computed once, however often later steps use them.
    lines = F.split(text_col, "\n")
    texts = docs.where(F.col(text_col).rlike(MARKS)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.inline(F.array(F.struct(lines.alias("lines"), F.transform(lines, words).alias("line_words")))),
    )
    scored = scorer.transform(texts.select("row", "id", F.inline(passages(F.col("lines"), F.col("line_words")))))
    scored = scored.withColumn("chances", vector_to_array("probability"))
    place = F.col("prediction").cast("int")
    known = F.array(*(
        F.array(*(F.array_distinct(words(F.lit(text))) for text in NOTICES[family])) if family in NOTICES else F.array().cast("array<array<string>>")
        for family in families
    ))
    share = F.array_max(F.transform(F.get(known, place), lambda notice: F.size(F.array_intersect("words", notice)) / F.size(notice)))
    telling = F.array(*map(F.lit, TELLING))
    own = F.array(*(F.array_intersect(words(F.lit(" ".join(NOTICES.get(family, [""])))), telling) for family in families))
    related = F.size(F.array_except(F.array_intersect("words", telling), F.get(own, place))) > 0
    share = F.when(related | F.col("notice").rlike(NEGATED), 0.0).otherwise(share)
    named = scored.select(
        "row",
        "id",
        "last",
        "first",
        F.get(F.lit(families), place).alias("family"),
        F.get("chances", place).alias("probability"),
        F.coalesce(share, F.lit(0.0)).alias("words_found"),
        "notice",
    )
    confirmed = (F.col("probability") >= MIN_PROBABILITY) & (F.col("words_found") >= MIN_WORDS_FOUND)
    named = named.withColumn("confirmed", confirmed).where("confirmed OR first = last")
    # A wrapped notice reaches as far as wider passages from its first line name the same family.
    wider = F.max(F.when(F.col("confirmed"), F.col("last"))).over(Window.partitionBy("row", "first", "family"))
    named = named.withColumn("reach", F.when(F.col("first") < F.col("last"), wider).otherwise(F.col("last")))
    order = F.struct("last", (-F.col("first")).alias("shortest"), "first", "reach", "confirmed", "family", "probability", "words_found", "notice")
    gathered = named.groupBy("row", "id").agg(F.array_sort(F.collect_list(order)).alias("found"))
    kept = gathered.select("id", F.inline(F.array(F.struct("found", separate_notices(F.col("found")).alias("kept")))))
    taken_in = lambda line: F.exists("kept", lambda notice: line["first"].between(notice["first"], notice["reach"]))
    others = F.filter("found", lambda line: ~line["confirmed"] & ~taken_in(line))
    return kept.select("id", F.inline(F.concat("kept", others))).select(
        F.col("id").alias(id_col),
        F.col("first").alias("line"),
        F.when(F.col("confirmed"), F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability",
        "words_found",
        "notice",
    )
