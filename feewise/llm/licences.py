"""Licence notices in documents, found in runs of neighbouring lines.

A notice may stand on one line or be wrapped over several, so every run of lines that holds
most of a known notice is looked at. A logistic regression on words and word pairs names the
run's licence family or calls it unknown. It is trained on notices of each family, shortened
and altered at random, against ordinary lines of the corpus. How sure it must be is set on
held-out ordinary lines.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table

# Usual notices of each family, as projects and works carry them.
NOTICES = {
    "mit": (
        "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.", "Licensed under the BSD License.", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "mpl-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
# Paragraphs that speak of licences without granting one.
OTHERS = (
    "He lost his driving licence and had to pay a fine.", "The license plate was found near the road.",
    "Visitors need a fishing licence from the public office.", "The software is free to try for thirty days.",
    "Version 2.0 of the program was released in May.", "All rights reserved.", "The general public is welcome.",
    "Students of MIT released a new version of the program.", "The foundation published a work on free trade.",
)
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


@dataclass(frozen=True)
class LicenceRules:
    """Limits of the scan.

    variants: altered copies of each notice to train on. background: documents whose
    lines stand for ordinary text. lines: most of their lines to train on. min_notice: share of a
    notice's words and word pairs that a run of lines must hold. min_probability: least confidence.
    It is raised until at most a share of max_false of all held-out ordinary lines reach it.
    """

    variants: int = 40
    background: int = 300
    lines: int = 3000
    min_notice: float = 0.7
    min_probability: float = 0.5
    max_false: float = 0.01


def with_pairs(words: list[str]) -> list[str]:
    """The words, then their pairs of neighbours."""
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def terms_of(text: str) -> list[str]:
    """Lower-case words of a text, then its pairs of neighbouring words."""
    return with_pairs(WORD.findall(text.lower()))


# Terms of every notice, and the most words that one has.
NOTICE_TERMS = {f: [frozenset(terms_of(n)) for n in notices] for f, notices in NOTICES.items()}
LONGEST = max(len(WORD.findall(n)) for notices in NOTICES.values() for n in notices)
# Every notice holds word pairs; a paragraph without any of them has no notice.
TELLING = frozenset(t for notices in NOTICE_TERMS.values() for n in notices for t in n if " " in t)


def paragraphs_of(text: str) -> Iterator[tuple[int, list[list[str]]]]:
    """Neighbouring lines with words: the first one's number from 0, and the lower-case words of each."""
    first, lines = 0, []
    for number, line in enumerate(text.lower().split("\n")):
        words = WORD.findall(line)
        if words:
            lines.append(words)
            continue
        if lines:
            yield first, lines
        first, lines = number + 1, []
    if lines:
        yield first, lines


@dataclass(frozen=True, order=True)
class Run:
    """Lines ``first`` to ``last`` of a paragraph; the least one lacks least of a notice, in the fewest words."""

    lacking: float
    words: int
    first: int
    last: int
    family: str = UNKNOWN
    probability: float = 0.0


def notice_runs(lines: list[list[str]], least: float) -> Iterator[Run]:
    """Runs of a paragraph's lines that hold the share ``least`` of some notice's terms.

    Words between a run's first and last line are at most twice those of the longest notice.
    """
    whole = set(with_pairs(list(chain.from_iterable(lines))))
    if TELLING.isdisjoint(whole):
        return
    likely = [n for notices in NOTICE_TERMS.values() for n in notices if len(n & whole) >= least * len(n)]
    if not likely:
        return
    wanted = frozenset().union(*likely)
    own = [wanted.intersection(with_pairs(words)) for words in lines]
    # A line after another also closes the pair that the line break parts.
    joined = [own[0], *(o | wanted.intersection([f"{a[-1]} {b[0]}"]) for o, a, b in zip(own[1:], lines, lines[1:], strict=False))]
    for first, held in enumerate(own):
        if not held:
            continue
        size = 0
        for last in range(first, len(lines)):
            more = held if last == first else joined[last] - held
            size += len(lines[last])
            if more:
                held = held | more
                share = max(len(n & held) / len(n) for n in likely)
                if share >= least:
                    yield Run(1 - share, size, first, last)
            if size - len(lines[first]) > 2 * LONGEST:
                break


def apart(runs: Iterable[Run]) -> list[Run]:
    """The best runs that have no line in common."""
    taken: set[int] = set()
    best = []
    for run in sorted(runs):
        lines = range(run.first, run.last + 1)
        if taken.isdisjoint(lines):
            taken.update(lines)
            best.append(run)
    return best


def altered(notice: str, rng: random.Random) -> str:
    """A notice with a few words lost and perhaps others around it."""
    words = [w for w in notice.split() if rng.random() > 0.08]
    if rng.random() < 0.3:
        words = ["Copyright", "(c)", str(rng.randint(1990, 2030)), "the", "authors.", *words]
    return " ".join(words)


@dataclass(frozen=True)
class LicenceModel:
    """Weights of every term for each of :data:`FAMILIES`, and the confidence asked for."""

    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    least: float

    def predict(self, terms: list[str]) -> tuple[str, float]:
        """Most likely family other than unknown, and its probability."""
        known = [self.weights[t] for t in terms if t in self.weights]
        score = self.intercepts + (np.sum(known, axis=0) if known else 0)
        odds = np.exp(score - score.max())
        best = 1 + int(np.argmax(odds[1:]))
        return FAMILIES[best], float(odds[best] / odds.sum())


def notice_share(terms: set[str], family: str) -> float:
    """Largest share of one of the family's notices that the terms hold."""
    return max(len(n & terms) / len(n) for n in NOTICE_TERMS[family])


def ordinary_lines(text: str, least: float) -> Iterator[str]:
    """Lines with words that are no part of a notice."""
    lines = text.split("\n")
    for start, paragraph in paragraphs_of(text):
        notices = {k for run in apart(notice_runs(paragraph, least)) for k in range(run.first, run.last + 1)}
        yield from (lines[start + k] for k in range(len(paragraph)) if k not in notices)


def notices_in(text: str, model: LicenceModel, rules: LicenceRules) -> Iterator[tuple[int, str, float, float]]:
    """Every notice of a text: number of its first line, family, probability and share of the notice."""
    for start, lines in paragraphs_of(text):
        found = []
        for run in notice_runs(lines, rules.min_notice):
            terms = set(with_pairs(list(chain.from_iterable(lines[run.first:run.last + 1]))))
            family, probability = model.predict(sorted(terms))
            share = notice_share(terms, family)
            if probability >= model.least and share >= rules.min_notice:
                found.append(Run(1 - share, run.words, run.first, run.last, family, probability))
        for run in sorted(apart(found), key=lambda r: r.first):
            yield start + run.first, run.family, run.probability, 1 - run.lacking


def train(docs: DataFrame, rules: LicenceRules = LicenceRules(), id_col: str = "doc_id", text_col: str = "text", seed: int = 5) -> LicenceModel:
    """Fit the classifier on altered notices and on lines of ``rules.background`` documents."""
    spark, rng = docs.sparkSession, random.Random(seed)
    chosen = [r[0] for r in docs.select(id_col).distinct().orderBy(F.xxhash64(id_col)).limit(rules.background).collect() if r[0] is not None]
    sample = docs.where(F.col(id_col).isin(chosen)).select(text_col).limit(rules.background).collect()
    ordinary = sorted({p for r in sample for p in ordinary_lines(r[0] or "", rules.min_notice)})
    rng.shuffle(ordinary)
    ordinary = ordinary[:rules.lines]
    held, ordinary = ordinary[::4], [p for i, p in enumerate(ordinary) if i % 4]
    rows = [(float(FAMILIES.index(f)), terms_of(altered(n, rng))) for f, notices in NOTICES.items() for n in notices for _ in range(rules.variants)]
    rows += [(0.0, terms_of(p)) for p in ordinary] + [(0.0, terms_of(altered(p, rng))) for p in OTHERS for _ in range(rules.variants)]
    table = spark.createDataFrame(rows, "label double, terms array<string>").coalesce(1)
    counter = CountVectorizer(inputCol="terms", outputCol="features", minDF=3, binary=True).fit(table)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(counter.transform(table))
    weights = model.coefficientMatrix.toArray()
    fitted = LicenceModel({t: weights[:, i] for i, t in enumerate(counter.vocabulary)}, model.interceptVector.toArray(), 0.0)
    doubts = [fitted.predict(terms_of(p))[1] for p in held]
    reached = float(np.quantile(doubts, 1 - rules.max_false)) if doubts else 0.0
    return LicenceModel(fitted.weights, fitted.intercepts, max(rules.min_probability, reached))


def find_licences(docs: DataFrame, model: LicenceModel, rules: LicenceRules = LicenceRules(), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices: document id, ``paragraph`` (number of the notice's first line from 0),
    ``family``, ``probability`` and ``notice_share``.

    Null and empty texts have none, repeated rows are reported each, extra columns don't matter.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(doc, *notice) for doc, text in zip(rows["id"], rows["text"], strict=True)
                     for notice in notices_in(text or "", model, rules)]
            yield pd.DataFrame(found, columns=["id", "paragraph", "family", "probability", "notice_share"])

    # As text, ids keep all their digits beside null ones.
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, "id string, paragraph int, family string, probability double, notice_share double")
    return found.select(F.col("id").cast(dict(docs.dtypes)[id_col]).alias(id_col), "paragraph", "family", "probability", "notice_share")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_licences(docs, train(docs))
