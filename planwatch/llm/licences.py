"""Licence notices in documents, on one line or wrapped over several.

A multinomial logistic regression over hashed words and word pairs names the
licence family of each run of lines, or none.  It learns from short standard
notices with words left out at random, and from ordinary paragraphs of the
corpus.  How sure it must be is calibrated on paragraphs that it has not seen,
and a notice of the predicted family must share its word pairs.
"""

from __future__ import annotations

import itertools
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.tables import let, store

#: Standard notices by licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL": (
        "Released under the Mozilla Public License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public domain": (
        "Released into the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "all rights reserved": ("All rights reserved.", "Copyright by the author. All rights reserved."),
}
NONE = "none"
#: Ordinary sentences with words that notices use, so that there is always something to tell notices from.
ORDINARY = (
    "The driver was asked for a license at the border.",
    "The new version of the file was released under pressure.",
    "A copy of the work is open to the public on Sunday.",
)
#: Words of notices that are common elsewhere too.
_EVERYDAY = set("all and are be by can for in into is it may not of or that the this to use with you conditions creative except following free general international program provided public released source subject under version without work".split())
_LABELS = [NONE, *NOTICES]
#: A notice has a word on each of its lines, so it has no more lines than words.
_MOST_LINES = max(len(text.split()) for texts in NOTICES.values() for text in texts)
#: All words of all notices.
_NOTICE_WORDS = sorted({word for texts in NOTICES.values() for text in texts for word in re.findall(r"[^\W_]+", text.lower())})


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _terms(text: Column) -> Column:
    """The words of a paragraph and its pairs of neighbouring words, in lower case."""
    return let(_words(text), lambda words: F.concat(words, _pairs(words)))


def _pairs(words: Column) -> Column:
    nexts = F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))
    return F.slice(nexts, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=1 << 15, binary=True, inputCol="terms", outputCol="features").transform(rows)


def _notices(spark: SparkSession, copies: int = 40) -> DataFrame:
    """Notices and ordinary sentences with their label, whole once and then with every sixth word left out."""
    texts = [(_LABELS.index(family), text) for family, known in {NONE: ORDINARY, **NOTICES}.items() for text in known]
    rows = F.inline(F.array(*[F.struct(F.lit(float(label)).alias("label"), F.lit(text).alias("text")) for label, text in texts]))
    numbered = spark.range(1).select(rows).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
    kept = F.filter(F.split("text", " "), lambda word, i: (F.col("copy") == 0) | (F.pmod(F.xxhash64(i, "copy", "text"), F.lit(6)) > 0))
    return numbered.select("label", F.array_join(kept, " ").alias("text"))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def _telling_words(min_shared: float) -> list[str]:
    """Words of which every text has one that shares ``min_shared`` of the terms of a standard notice.

    Of each notice the rarest words are taken, the longest first, until the terms without them are too few.
    """
    telling: set[str] = set()
    for text in (text for texts in NOTICES.values() for text in texts):
        found = re.findall(r"[^\W_]+", text.lower())
        terms = {(word,) for word in found} | set(itertools.pairwise(found))
        left = terms
        for word in sorted(set(found), key=lambda w: (w in _EVERYDAY, -len(w), w)):
            if len(left) < min_shared * len(terms):
                break
            telling.add(word)
            left = {term for term in left if word not in term}
    return sorted(telling)


def _runs(docs: DataFrame, min_shared: float) -> DataFrame:
    """Runs of neighbouring lines that can hold a notice, as ``text`` with their first line and length.

    Every line of a run has a word of the notices that the lines before it lack.
    A list of many notices, one a line, therefore gives about one run a line.
    """
    telling = "(?i)(?:" + "|".join(_telling_words(min_shared)) + r")(?![\p{L}\p{N}])"
    lines = F.split("text", "\n")
    told = F.transform(lines, lambda x: x.rlike(telling))
    rows = docs.where(F.col("text").rlike(telling)).select(F.monotonically_increasing_id().alias("row"), "doc_id", lines.alias("lines"), told.alias("told"))

    def near_a_told_line(i: Column) -> Column:
        around = F.slice("told", F.greatest(i + 2 - _MOST_LINES, F.lit(1)), F.lit(2 * _MOST_LINES - 1))
        return F.exists(around, lambda x: x)

    known = F.array(*map(F.lit, _NOTICE_WORDS))
    words = F.transform("lines", lambda line, i: F.when(near_a_told_line(i), F.array_intersect(_words(line), known)))
    rows = rows.withColumn("words", words)

    def length(i: Column) -> Column:
        """How many lines a run from line ``i`` can have."""
        start = F.struct(F.lit(0).alias("n"), F.slice(known, 1, 0).alias("seen"), F.lit(True).alias("open"))

        def read(so_far: Column, found: Column) -> Column:
            n, seen = so_far["n"], so_far["seen"]
            more = F.struct((n + 1).alias("n"), F.array_union(seen, found).alias("seen"), F.lit(True).alias("open"))
            ended = F.struct(n.alias("n"), seen.alias("seen"), F.lit(False).alias("open"))
            return F.when(~so_far["open"], so_far).when(F.size(F.array_except(found, seen)) > 0, more).otherwise(ended)

        return F.aggregate(F.slice("words", i + 1, F.lit(_MOST_LINES)), start, read)["n"]

    def from_line(i: Column) -> Column:
        some = let(length(i), lambda n: F.filter(F.sequence(F.lit(0), n), lambda k: (k > 0) & F.exists(F.slice("told", i + 1, k), lambda x: x)))
        return F.transform(some, lambda k: F.struct(i.alias("first"), k.alias("n_lines"), F.array_join(F.slice("lines", i + 1, k), " ").alias("text")))

    near = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.exists(F.slice("told", i + 1, F.lit(_MOST_LINES)), lambda x: x))
    return rows.select("row", "doc_id", F.inline(F.flatten(F.transform(near, from_line))))


def _apart(found: Column) -> Column:
    """The best of ``found`` runs that have no line in common."""

    def add(kept: Column, run: Column) -> Column:
        def meets(other: Column) -> Column:
            return (other["first"] < run["first"] + run["n_lines"]) & (run["first"] < other["first"] + other["n_lines"])

        return F.when(F.exists(kept, meets), kept).otherwise(F.concat(kept, F.array(run)))

    return F.aggregate(F.sort_array(found), F.slice(found, 1, 0), add)


def learn_licences(docs: DataFrame, ordinary_texts: int = 1000) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability a notice must reach.

    About ``ordinary_texts`` documents, chosen by a hash, give ordinary
    paragraphs: those without a word that notices turn on.  A quarter of these
    is kept aside, and fewer than one in a thousand of it may pass.
    """
    share = min(1.0, ordinary_texts / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))
    other = _paragraphs(sample).where(~F.col("text").rlike(r"(?i)licen[sc]|copyright|reserved|public domain|permission|\bcc by"))
    labelled = _notices(docs.sparkSession).unionByName(other.select(F.lit(0.0).alias("label"), "text"))
    rows = store(labelled.select("label", "text", _terms(F.col("text")).alias("terms")).coalesce(8), "licence-training")
    aside = (F.col("label") == 0) & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    model = LogisticRegression(regParam=1e-4, maxIter=50, family="multinomial").fit(_hashed(rows.where(~aside)))
    unseen = model.transform(_hashed(rows.where(aside)))
    highest = unseen.agg(F.percentile(1 - vector_to_array("probability")[0], 0.999)).first()[0]
    return model, max(0.5, highest or 0.0)


def licence_notices(docs: DataFrame, min_shared: float = 0.6, ordinary_texts: int = 1000) -> DataFrame:
    """One row per licence notice: document, paragraph (its first line, from 0), family, probability and agreement.

    A notice can be wrapped over neighbouring lines.  ``shared`` is the share
    of words and word pairs of the closest standard notice of the family that
    its lines have; below ``min_shared`` a prediction is not confirmed and left
    out.  Of runs with a line in common, the one with the most of these terms
    is the notice; a further line must bring two of them.  Null and empty texts
    have no notice.
    """
    model, least = learn_licences(docs, ordinary_texts)
    rows = _runs(docs, min_shared).withColumn("terms", _terms(F.col("text")))
    chances = vector_to_array("probability")
    scored = model.transform(_hashed(rows)).withColumn("chance", 1 - chances[0]).where(F.col("chance") >= least)
    best = scored.select("row", "doc_id", "first", "n_lines", "terms", "chance", F.slice(chances, 2, len(NOTICES)).alias("families"))
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position("families", F.array_max("families")).cast("int"))
    known = F.array(*[F.struct(F.lit(name).alias("family"), _terms(F.lit(text)).alias("terms")) for name, texts in NOTICES.items() for text in texts])
    same = F.filter(known, lambda notice: notice["family"] == F.col("family"))

    def agreement(notice: Column) -> Column:
        both = F.size(F.array_intersect(notice["terms"], "terms"))
        return F.struct((both / F.size(F.array_distinct(notice["terms"]))).alias("share"), both.alias("terms"))

    confirmed = best.withColumn("family", family).withColumn("shared", F.array_max(F.transform(same, agreement))).where(F.col("shared.share") >= min_shared)
    rank = (1.5 * (F.col("n_lines") - 1) - F.col("shared.terms")).alias("rank")
    run = F.struct(rank, "n_lines", "first", "family", F.col("chance").alias("probability"), F.col("shared.share").alias("shared"))
    notices = confirmed.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(run).alias("found"))
    return notices.select("doc_id", F.inline(_apart(F.col("found")))).select("doc_id", F.col("first").alias("paragraph"), "family", "probability", "shared")
