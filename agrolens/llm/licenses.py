"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over hashed runs of one to three words assigns each paragraph to
a licence family or to ordinary text. It learns from common notices, whole and in part, alone and
among other words, against paragraphs of the corpus. A prediction counts when the paragraph also
holds most words of one of that family's notices. A paragraph is a line, or the neighbouring lines
over which a notice is wrapped.
"""

from __future__ import annotations

import itertools
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage

#: Wordings by which each licence family is usually declared.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["licensed under the GNU Lesser General Public License",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "AGPL": ["licensed under the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License",
            "SPDX-License-Identifier: MPL-2.0"],
    "EPL": ["made available under the terms of the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "CC BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0",
                 "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work",
            "Released under CC0 1.0 Universal", "dedicated to the public domain under CC0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
ORDINARY = "none"

FEATURES = 1 << 12
#: Altered copies of each notice, and ordinary paragraphs, that the classifier learns from.
VARIANTS = 24
ORDINARY_PARAGRAPHS = 1500
#: Least probability of a family, and least share of a notice's words in the paragraph.
LEAST_PROBABILITY = 0.5
LEAST_MATCH = 0.75

LINE_END = r"\r\n|[\n\r]"


def computed_once(value: Column) -> Column:
    """The value as the only element of an exploded array. Spark copies the expression behind a
    plain column into each place that uses it, and into filters; behind this it does not."""
    return F.explode(F.array(value))


def words_of(text: Column | str) -> Column:
    """Lower-case words of the letters a to z and digits, in which notices are written."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def telling_words() -> list[str]:
    """Words of which every paragraph that matches a notice holds at least one: of each notice one
    more than a match may lack, the longest."""
    telling = set()
    for text in itertools.chain(*NOTICES.values()):
        own = sorted(set(re.findall("[a-z0-9]+", text.lower())), key=lambda word: (-len(word), word))
        telling.update(own[: int(len(own) * (1 - LEAST_MATCH)) + 1])
    return sorted(telling)


def _with_runs(paragraphs: DataFrame) -> DataFrame:
    """Add ``runs``, every run of one to three ``words``."""
    def joined(runs: str, offset: int) -> Column:
        following = F.slice("words", F.lit(offset), F.size("words"))
        return F.array_compact(F.zip_with(runs, following, lambda run, word: F.concat(run, F.lit(" "), word)))

    return (paragraphs.withColumn("pairs", computed_once(joined("words", 2)))
            .withColumn("runs", F.concat("words", "pairs", joined("pairs", 3))).drop("pairs"))


def paragraphs_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, paragraph, content) of every line that holds text; paragraph numbers count from 0."""
    return (documents.select(F.col(id_column).alias("id"),
                             F.posexplode(F.split(text_column, LINE_END)).alias("paragraph", "content"))
            .where(F.trim("content") != ""))


def notices(spark: SparkSession) -> DataFrame:
    """(family, words) of every known notice."""
    return (spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts],
                                  "family string, notice string").select("family", words_of("notice").alias("words")))


def _examples(ordinary: DataFrame, known: DataFrame) -> DataFrame:
    """(family, words): notices with words left out and ordinary words around, and ordinary text."""
    numbered = known.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    draw = F.xxhash64("words", "variant")
    shares = ordinary.select("words", F.pmod(F.xxhash64("words"), F.lit(VARIANTS)).cast("int").alias("variant"))
    around = shares.groupBy("variant").agg(F.min("words").alias("around"))
    kept = F.filter("words", lambda word: (F.pmod(F.xxhash64(word, "variant"), F.lit(10)) > 0) | (F.col("variant") < 4))
    before = F.slice("around", F.lit(1), F.pmod(draw, F.lit(12)).cast("int"))
    after = F.slice("around", F.lit(13), F.pmod(F.shiftright(draw, 8), F.lit(12)).cast("int"))
    plain = F.col("around").isNull() | (F.col("variant") % 2 == 0)
    mixed = (numbered.join(around, "variant", "left")
             .select("family", F.when(plain, kept).otherwise(F.concat(before, kept, after)).alias("words")))
    return mixed.unionByName(ordinary.select(F.lit(ORDINARY).alias("family"), "words"))


def _match(known: Column, words: Column) -> Column:
    """Largest share of a notice's words that ``words`` holds."""
    return F.array_max(F.transform(known, lambda own: F.size(F.array_intersect(own, words))
                                   / F.size(F.array_distinct(own))))


def wrapped_notices(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, paragraph, content, words) of lines that hold most words of a notice only together: the
    number of the first line, the text of all, and the words around the first line's end."""
    texts = [re.findall("[a-z0-9]+", text.lower()) for text in itertools.chain(*NOTICES.values())]
    known = F.array(*[F.array(*map(F.lit, own)) for own in texts])
    # A notice that begins in one line and ends in another has at most so many words in either part.
    reach = max(map(len, texts)) - 1
    held = F.array_intersect(words_of(text_column), F.array(*map(F.lit, sorted(set().union(*texts)))))
    def matches(own: Column, words: str) -> Column:
        return F.size(F.array_intersect(own, F.col(words))) >= LEAST_MATCH * F.size(F.array_distinct(own))

    # Only the notices that the whole text could hold are looked for in its lines.
    able = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             computed_once(held).alias("held"))
            .select("id", "text", computed_once(F.filter(known, lambda own: matches(own, "held"))).alias("known"))
            .where(F.size("known") > 0))
    lines = F.filter(F.transform(F.split("text", LINE_END), lambda line, number: F.struct(
        number.alias("paragraph"), line.alias("content"), words_of(line).alias("words"))),
        lambda line: F.size(line["words"]) > 0)

    def with_following(line: Column, place: Column) -> Column:
        start = F.struct(F.array().cast("array<string>").alias("words"), line["content"].alias("content"))
        after = F.aggregate(F.slice("lines", place + 2, F.lit(reach)), start, lambda so_far, more: F.when(
            F.size(so_far["words"]) < reach,
            F.struct(F.concat(so_far["words"], more["words"]).alias("words"),
                     F.concat(so_far["content"], F.lit("\n"), more["content"]).alias("content"))).otherwise(so_far))
        before = F.slice(line["words"], F.greatest(F.size(line["words"]) - reach + 1, F.lit(1)), F.lit(reach))
        return F.struct(line["paragraph"].alias("paragraph"), before.alias("before"), after.alias("after"))

    parts = (able.select("id", "known", computed_once(lines).alias("lines"))
             .select("id", "known", F.explode(F.transform("lines", with_following)).alias("part"))
             .select("id", "known", "part.paragraph", "part.after.content", "part.before",
                     F.slice("part.after.words", 1, reach).alias("after"))
             .withColumn("words", computed_once(F.concat("before", "after"))))

    return (parts.where(F.arrays_overlap("words", F.array(*map(F.lit, telling_words()))))
            .where(F.exists("known", lambda own: matches(own, "words") & ~matches(own, "before")
                                 & ~matches(own, "after")))
            .select("id", "paragraph", "content", "words"))


def fit_licenses(paragraphs: DataFrame) -> tuple[LogisticRegressionModel, list[str]]:
    """Train on the known notices against a bounded sample of (id, paragraph, content), and return
    the model with its class names. Sampled paragraphs that hold a notice are left out."""
    spark = paragraphs.sparkSession
    known = notices(spark)
    names = [ORDINARY, *NOTICES]
    total = paragraphs.count()
    sampled = paragraphs.where(F.pmod(F.xxhash64("id", "paragraph"), F.lit(max(total, 1))) < ORDINARY_PARAGRAPHS)
    everything = F.array(*[F.array(*[F.lit(word) for word in row.words]) for row in known.collect()])
    ordinary = cut_lineage(sampled.select(words_of("content").alias("words")))
    ordinary = ordinary.where((F.size("words") > 0) & (_match(everything, F.col("words")) < LEAST_MATCH))
    examples = cut_lineage(_examples(ordinary, known).coalesce(1))
    label = F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="runs", outputCol="features")
    rows = features.transform(_with_runs(examples)).select(label.cast("double").alias("label"), "features")
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25, standardization=False).fit(rows)
    return model, names


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id_column``, paragraph, license, probability, match and content for every paragraph
    of every document that declares a licence. A notice wrapped over lines has the number of the
    line in which it begins, and the text of its lines.

    Null, empty and blank texts have no paragraphs and no rows. Repeated rows are reported each.
    """
    spark = documents.sparkSession
    paragraphs = paragraphs_of(documents, id_column, text_column)
    model, names = fit_licenses(paragraphs)
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="runs", outputCol="features")
    # Classes that training saw no example of have no probability.
    names = names[: model.numClasses]
    # Only what can match a notice needs a class, since a prediction counts with a match alone.
    words = (paragraphs.withColumn("words", computed_once(words_of("content")))
             .where(F.arrays_overlap("words", F.array(*map(F.lit, telling_words()))))
             .unionByName(wrapped_notices(documents, id_column, text_column)))
    scored = model.transform(features.transform(_with_runs(words)))
    class_of = F.struct(F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1).alias("license"),
                        F.array_max(vector_to_array("probability")).alias("probability"))
    found = (scored.select(F.col("id").alias(id_column), "paragraph", "content", "words",
                           computed_once(class_of).alias("class"))
             .select(id_column, "paragraph", "content", "words", "class.*").where(F.col("license") != ORDINARY))
    known = notices(spark).groupBy("family").agg(F.collect_list("words").alias("known"))
    return (found.where(F.col("probability") >= LEAST_PROBABILITY)
            .join(F.broadcast(known), F.col("license") == F.col("family"))
            .withColumn("match", _match(F.col("known"), F.col("words"))).where(F.col("match") >= LEAST_MATCH)
            .select(id_column, "paragraph", "license", "probability", "match", "content"))
