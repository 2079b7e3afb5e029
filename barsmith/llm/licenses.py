"""Find licence notices in texts and name their family.

Every line, and every run of adjacent lines that a wrapped notice may fill, is
classified by a logistic regression over hashed words and word pairs. It is trained on the notices below and on paragraphs that are none.
A licence is accepted only above a probability that ordinary paragraphs of the
corpus do not reach, and only if the paragraph holds most of the words of a
known notice of that family.

Everything runs in SQL functions and Spark's own learning library.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: How each family's notices are worded.
NOTICES = {
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You may use it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "BSD licensed.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright to this work."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Released under the GPL v2.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL v3.",
        "Released under the GPL.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License.",
        "Released under the LGPL.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "MIT licensed.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
NOTICES = {family: [*texts, f"SPDX-License-Identifier: {family}"] for family, texts in NOTICES.items()}
#: Made-up paragraphs that are no notice, some of them close to one.
OTHERS = [
    "She renewed her driving licence in March and paid the fee.",
    "The bar lost its licence after two warnings from the council.",
    "Our team published version 3 of the report under a new title.",
    "The general told the public that the work would go on.",
    "Apache helicopters were seen over the valley.",
    "He studied at MIT before he moved to Boston.",
    "Mozilla announced a new browser for phones.",
    "The software is released on Monday, free of charge.",
    "All rights to the film were sold to a studio.",
    "Les enfants jouent dans la cour pendant que le soir tombe.",
    "Der Zug nach Hamburg hat heute leider wieder Verspätung.",
    "El mercado abre temprano y cierra al mediodía.",
    "It was a bright cold day and the clocks were striking.",
    "Please contact the author for questions about this article.",
    "The version of the story that we heard is not the true one.",
    "",
]
#: A version number and what it follows in a notice, in the spelling of ``words_of`` joined by blanks.
STATED_VERSION = (
    r"\b(?:version|v|by|nc|sa|nd|attribution|noncommercial|sharealike|international|license|licence|apache|a?gpl|mpl|cc 0)"
    r" ([0-9]{1,2}(?: [0-9](?![0-9]))?)(?![0-9])"
)
#: Words that deny a licence instead of granting it.
DENIED = r"\b(?:not|never|no longer|nor|neither) (?:[a-z]+ ){0,2}?(?:licensed|released|available|covered|published|distributed) (?:[a-z]+ )?(?:under|by)\b"
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
#: Words that notices stand between, to train on notices inside longer paragraphs.
FRAMES = ["{}", "Note. {}", "{} See the file for details.", "Copyright 2021 the authors. {}", "The text of this page: {}", "{} All other rights reserved."]

FEATURES = 1 << 13
#: All ordinary paragraphs of a corpus weigh at most as much as so many examples, so that they do not drown the notices.
ORDINARY_WEIGHT = 5_000
FALSE_NOTICES = 0.001
MIN_OVERLAP = 0.6
#: Most words of a run of lines; the longest notices have fewer.
RUN_WORDS = 80


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+"), F.lit(0))


def _features(paragraphs: DataFrame) -> DataFrame:
    """Add the hashed words and word pairs that occur."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs)
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(pairs.withColumn("grams", F.concat("words", "pairs")).drop("pairs")).drop("grams")


@dataclass
class LicenseModel:
    classifier: LogisticRegressionModel
    threshold: float

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Add the likeliest ``family`` and its ``probability`` to paragraphs with ``words``."""
        scored = self.classifier.transform(_features(paragraphs)).drop("features", "rawPrediction")
        family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
        scored = scored.withColumns({"family": family, "probability": F.array_max(vector_to_array("probability"))})
        return scored.drop("prediction")


def train_license_model(spark: SparkSession, corpus: DataFrame) -> LicenseModel:
    """Train on the notices and on all ordinary paragraphs of ``corpus``, then set the threshold.

    Ordinary paragraphs have a telling word, without which nothing is taken for
    a notice, but few words of any notice. They are examples of the unknown
    class, and all but one in a thousand of them stay below the threshold.
    """
    every_notice = F.array(*(_notice(text) for texts in NOTICES.values() for text in texts))
    lines = corpus.select(F.explode(F.split("text", "\n", -1)).alias("line")).where(has_telling_word("line"))
    # words that notices have, bound to a variable, so that each line is cut into words once
    known = F.array(F.array_intersect(F.array_distinct(F.flatten(every_notice)), "words"))
    is_ordinary = F.exists(known, lambda words: overlap_with(every_notice, words) < MIN_OVERLAP / 2)
    ordinary = lines.select(words_of(F.col("line")).alias("words")).where(is_ordinary)
    ordinary = stored(ordinary, "paragraphs")
    weight = min(1.0, ORDINARY_WEIGHT / max(ordinary.count(), 1))
    rows = [(frame.format(text), float(FAMILIES.index(f))) for f, texts in NOTICES.items() for text in texts for frame in FRAMES]
    rows += [(text, 0.0) for text in OTHERS for _ in FRAMES]
    notices = spark.createDataFrame(rows, "text string, label double").select("label", F.lit(1.0).alias("weight"), words_of(F.col("text")).alias("words"))
    training = notices.union(ordinary.select(F.lit(0.0), F.lit(weight), "words"))
    classifier = LogisticRegression(maxIter=30, regParam=0.0005, family="multinomial", weightCol="weight").fit(_features(training))
    model = LicenseModel(classifier, 0.5)
    false_notice = F.when(F.col("family") != UNKNOWN, F.col("probability")).otherwise(0.0)
    highest = model.predict(ordinary).agg(F.percentile_approx(false_notice, 1 - FALSE_NOTICES, 100_000)).first()[0]
    model.threshold = max(model.threshold, highest or 0.0)
    return model


def _notice(text: str) -> Column:
    return F.array_distinct(words_of(F.lit(text)))


def overlap_with(notices: Column, words: Column | str = "words") -> Column:
    """Largest share of the words of one of the notices that a paragraph has."""
    share = lambda notice: F.size(F.array_intersect(notice, words)) / F.size(notice)
    return F.coalesce(F.array_max(F.transform(notices, share)), F.lit(0.0))


def family_notices() -> Column:
    """Notices of the predicted family."""
    known = ((F.lit(family), F.array(*map(_notice, texts))) for family, texts in NOTICES.items())
    return F.element_at(F.create_map(*(x for pair in known for x in pair)), F.col("family"))


def telling_words() -> list[str]:
    """Words of which every text with ``MIN_OVERLAP`` of a notice's words has one.

    Of each notice these are the longest words, one more than may be missing.
    """
    found = set()
    for text in (text for texts in NOTICES.values() for text in texts):
        words = sorted(set(re.findall("[a-z]+|[0-9]+", text.lower())), key=lambda w: (-len(w), w))
        found.update(words[: len(words) - math.ceil(MIN_OVERLAP * len(words)) + 1])
    return sorted(found)


def has_telling_word(text: str) -> Column:
    return F.lower(text).rlike(f"(?<![a-z])(?:{'|'.join(telling_words())})(?![a-z])")


def _runs_from(lines: Column, start: Column) -> Column:
    """The words of a line, of it and the next, and so on up to a line without words or ``RUN_WORDS`` words."""
    first = F.element_at(lines, start + 1)

    def grow(runs: Column, line: Column) -> Column:
        longer = F.concat(F.element_at(runs["found"], -1), line)
        fits = runs["open"] & (F.size(line) > 0) & (F.size(longer) <= RUN_WORDS)
        found = F.when(fits, F.concat(runs["found"], F.array(longer))).otherwise(runs["found"])
        return F.struct(fits.alias("open"), found.alias("found"))

    begun = F.struct((F.size(first) > 0).alias("open"), F.array(first).alias("found"))
    return F.aggregate(F.slice(lines, start + 2, RUN_WORDS), begun, grow)["found"]


def candidate_runs(docs: DataFrame) -> DataFrame:
    """Lines and runs of lines with a telling word: ``text_id``, ``row``, ``paragraph``, ``n_lines`` and ``words``."""
    telling = F.array(*map(F.lit, telling_words()))
    # most texts have no telling word, and need not be cut into lines
    docs = docs.where(has_telling_word("text"))

    def runs_of(lines: Column) -> Column:
        def at(_: Column, start: Column) -> Column:
            runs = F.transform(
                _runs_from(lines, start), lambda words, i: F.struct(start.alias("paragraph"), (i + 1).alias("n_lines"), words.alias("words"))
            )
            return F.filter(runs, lambda run: F.arrays_overlap(run["words"], telling))

        return F.flatten(F.transform(lines, at))

    # the inner arrays are bound to a variable, so that each text is split once
    lines = F.transform(F.split("text", "\n", -1), words_of)
    runs = F.flatten(F.transform(F.array(lines), runs_of))
    texts = docs.select(F.monotonically_increasing_id().alias("text_id"), F.struct("*").alias("row"), runs.alias("runs"))
    return texts.select("text_id", "row", F.inline("runs"))


def _without_overlaps(found: Column) -> Column:
    """Of notices that share lines, keep single lines first, then the run with most of a known notice's words."""

    def add(kept: Column, new: Column) -> Column:
        end = lambda notice: notice["paragraph"] + notice["n_lines"]
        shares_lines = F.exists(kept, lambda k: (k["paragraph"] < end(new)) & (new["paragraph"] < end(k)))
        return F.when(shares_lines, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(F.array_sort(found), F.slice(found, 1, 0), add)


def named_family() -> Column:
    """The predicted family with the version that the notice itself states.

    The model knows one or two versions of a licence; a notice of another is
    worded alike. Without a stated version the known one holds, except for the
    GPL, which has two.
    """
    family, stated = F.col("family"), F.regexp_extract(F.array_join("words", " "), STATED_VERSION, 1)
    version = F.when(stated.contains(" "), F.translate(stated, " ", ".")).otherwise(F.concat(stated, F.lit(".0")))
    base = F.regexp_replace(family, "-[0-9.]+$", "")
    named = F.when(stated != "", F.concat_ws("-", base, version)).when(base == "GPL", base).otherwise(family)
    return F.when(base == family, family).otherwise(named)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """List the licence notices of every text.

    ``docs`` needs a ``text`` column. Returns for each notice ``row`` (a struct
    of the input columns), ``paragraph`` (number from 0 of its first line),
    ``family`` with the version that the notice states, ``probability`` and
    ``overlap``, the share of a known notice's words it has. Sentences that
    deny a licence are no notices. Null and blank texts have none; a text that
    comes twice is listed twice.
    """
    found = model.predict(candidate_runs(docs)).where(F.col("family") != UNKNOWN).where(F.col("probability") >= model.threshold)
    found = found.withColumn("overlap", overlap_with(family_notices())).where(F.col("overlap") >= MIN_OVERLAP)
    found = found.where(~F.array_join("words", " ").rlike(DENIED)).withColumn("family", named_family())
    order = [(F.col("n_lines") > 1).alias("wrapped"), (-F.col("overlap")).alias("missing"), "n_lines", "paragraph"]
    notice = F.struct(*order, "family", "probability", "overlap")
    texts = found.groupBy("text_id").agg(F.first("row").alias("row"), F.collect_list(notice).alias("found"))
    notices = texts.select("row", F.explode(_without_overlaps(F.col("found"))).alias("notice"))
    return notices.select("row", *(f"notice.{c}" for c in ("paragraph", "family", "probability", "overlap")))
