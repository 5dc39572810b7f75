"""Finding licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over word unigrams and bigrams names the licence
family of each paragraph, or none. Its training texts are made from notice
templates and paragraphs of the corpus itself. A paragraph counts only if it is
also close to a template of the family. Scoring is a built-in expression over the
text column: no join, no shuffle and no Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of, saved

#: Usual wordings of licence notices by family.
TEMPLATES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL-3.0 license.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "This software is available under the BSD license.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc0": (
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL-3.0 license.",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL-3.0 license.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "This project is licensed under the terms of the MIT license.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
}
#: How the licence identifiers of each family begin in an SPDX tag.
IDENTIFIERS = {
    "agpl": "agpl-",
    "apache-2.0": r"apache-2\.0",
    "bsd": "0?bsd",
    "cc-by": "cc-by-[0-9]",
    "cc-by-nc": "cc-by-nc",
    "cc-by-sa": "cc-by-sa",
    "cc0": "cc0-",
    "gpl": "gpl-",
    "isc": r"isc\b",
    "lgpl": "lgpl-",
    "mit": r"mit\b",
    "mpl": "mpl-",
    "unlicense": r"unlicense\b",
}
TAG = "spdx-license-identifier:"
#: Wordings of a notice whatever the licence is, in lower case, and words of which each has one.
LIKE_NOTICE = (
    r"\b(?:licen[sc]ed|released|distributed|available|published|provided) under (?!the licen[sc]e\b)(?:\S+ ){0,8}?\S*licen[sc]e\b"
    r"|\blicen[sc]ed under (?!the licen[sc]e\b)|\bunder the terms of (?:\S+ ){1,8}?licen[sc]e\b|\bsubject to the terms of (?:\S+ ){1,8}?licen[sc]e\b"
    r"|\bpermission (?:is|to) (?:\S+ ){0,20}?granted\b|\bredistribution (?:\S+ ){0,15}?permitted\b|\ball rights reserved\b"
)
NOTICE_WORDS = ("licen", "permission", "redistribution", "rights reserved")
#: The family of notices that are like none of the templates.
UNKNOWN = "unknown"
NONE = "none"
FAMILIES = (NONE, *TEMPLATES)
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
#: Corpus documents and paragraphs that the classifier learns ordinary text from, at most.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_PARAGRAPHS = 4_000
#: Share of a template's n-grams that a notice must have.
SIMILARITY = 0.6
#: Words and characters of the longest template.
LONGEST_WORDS = max(len(text.split()) for texts in TEMPLATES.values() for text in texts)
LONGEST = max(len(text) for texts in TEMPLATES.values() for text in texts)
#: Lines before and after a line that are read with it, as notices are often wrapped; at the most a word a line.
REACHES = (0, 1, 4, LONGEST_WORDS)
#: Characters read of the text before and after a line: a notice with comment marks and indents.
SPAN = 2 * LONGEST
#: Ordinary paragraphs of the sample that may pass for a notice before templates are compared.
FALSE_POSITIVES = 0.001


#: The n-grams of every template, with its family's number in ``FAMILIES``.
TemplateGrams = list[tuple[int, list[str]]]


class LicenseModel(NamedTuple):
    """Weights of each n-gram for each of ``FAMILIES``, and the least probability of a notice."""

    weights: dict[str, list[float]]
    bias: list[float]
    threshold: float
    templates: TemplateGrams


def ngrams(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return _let(words, lambda w: F.array_distinct(F.concat(w, F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(0))), _pair))))


def _pair(a: Column, b: Column) -> Column:
    return F.concat_ws(" ", a, b)


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _notices() -> Column:
    """All templates, each with its family's number in ``FAMILIES``."""
    return F.array(*[F.struct(F.lit(FAMILIES.index(f)).alias("family"), F.lit(t).alias("text")) for f, texts in TEMPLATES.items() for t in texts])


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenseModel:
    """Learn to tell the templates, alone and inside ordinary paragraphs, from ordinary paragraphs.

    The ordinary paragraphs are a sample of ``docs`` by hash; those that are
    close to a template or worded like a notice are left out. One half trains; the other half sets the
    probability that a notice must reach.
    """
    docs = documents_of(docs)
    templates = docs.sparkSession.range(1).select(F.inline(_notices()))
    grams = [(row[0], row[1]) for row in templates.select("family", ngrams(F.col("text"))).collect()]
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    lines = docs.join(ids, "doc_id", "left_semi").select(F.explode(F.split("text", "\n")).alias("text")).filter("trim(text) != ''").distinct()
    lines = lines.filter(F.size(F.filter(_similarities(ngrams(F.col("text")), grams), lambda s: s["similarity"] >= SIMILARITY)) == 0)
    lines = lines.filter(~F.lower("text").rlike(LIKE_NOTICE))
    ordinary = saved(lines.orderBy(F.xxhash64("text"), "text").limit(paragraphs).select("text", (F.xxhash64("text") % 2 == 0).alias("trains")))

    around = ordinary.filter("trains").orderBy(F.xxhash64("text", F.lit(1))).limit(40).select(F.col("text").alias("other"))
    inside = around.withColumn("notice", F.explode(_notices()))
    inside = inside.select("notice.family", F.concat_ws(" ", "notice.text", F.substring("other", 1, 200)).alias("text"))
    examples = templates.union(inside).union(ordinary.filter("trains").select(F.lit(0), "text"))
    vocabulary = sorted({g for _, of_template in grams for g in of_template})

    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="ngrams", outputCol="features").setBinary(True)
    prepared = saved(vectors.transform(examples.select("family", ngrams(F.col("text")).alias("ngrams"))).select("family", "features").coalesce(1))
    regression = LogisticRegression(labelCol="family", family="multinomial", elasticNetParam=1.0, regParam=5e-4, maxIter=60, standardization=False)
    model = regression.fit(prepared)
    matrix = model.coefficientMatrix.toArray()
    used = {g: [float(w) for w in matrix[:, i]] for i, g in enumerate(vocabulary) if abs(matrix[:, i]).max() > 1e-3}
    fitted = LicenseModel(used, [float(b) for b in model.interceptVector], 0.5, grams)
    tried = ordinary.filter("not trains").select(_let(ngrams(F.col("text")), lambda g: best_family(g, fitted))["probability"].alias("p"))
    reached = tried.agg(F.percentile("p", F.lit(1 - FALSE_POSITIVES))).first()[0]
    return fitted._replace(threshold=max(0.5, min(0.95, reached or 0.0)))


def _similarities(grams: Column, templates: TemplateGrams) -> Column:
    """For each template, which family it is of and which share of its n-grams is among ``grams``."""

    def similarity(family: int, of_template: list[str]) -> Column:
        common = F.size(F.array_intersect(F.array(*map(F.lit, of_template)), grams))
        return F.struct(F.lit(family).alias("family"), (common / len(of_template)).alias("similarity"))

    return F.array(*[similarity(family, of_template) for family, of_template in templates])


def best_family(grams: Column, model: LicenseModel) -> Column:
    """The likeliest licence family of a paragraph with these n-grams, and its probability; never ``none``."""
    names = F.array(*[F.lit(g) for g in model.weights])
    table = F.map_from_arrays(names, F.array(*[F.array(*map(F.lit, w)) for w in model.weights.values()]))
    bias = F.array(*map(F.lit, model.bias))
    margins = F.aggregate(F.array_intersect(grams, names), bias, lambda total, g: F.zip_with(total, table[g], lambda a, b: a + b))
    shares = _let(margins, lambda m: F.transform(m, lambda x: F.exp(x - F.array_max(m))))
    whole = _let(shares, lambda s: F.transform(s, lambda x: x / F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))
    ranked = F.transform(whole, lambda p, i: F.struct(p.alias("probability"), i.alias("family")))
    return F.array_max(F.filter(ranked, lambda r: r["family"] > 0))


def evidence(templates: TemplateGrams) -> list[str]:
    """Words of which every paragraph that is close to a template has at least one.

    Such a paragraph lacks less than ``1 - SIMILARITY`` of the template's
    n-grams, so it has one of any larger set of them. The set taken is that of
    the longest words, which ordinary text rarely has.
    """
    words = set()
    for _, grams in templates:
        longest = sorted((max(g.split(), key=len) for g in grams), key=len, reverse=True)
        words.update(longest[: int((1 - SIMILARITY) * len(grams) + 1e-9) + 1])
    return sorted(words)


def own_grams(templates: TemplateGrams) -> list[list[str]]:
    """For each of ``FAMILIES``, the n-grams that only its templates have."""
    of_family = [{g for number, grams in templates if number == family for g in grams} for family in range(len(FAMILIES))]
    return [sorted(own.difference(*(o for o in of_family if o is not own))) for own in of_family]


NOTICE = "struct<paragraph: int, family: string, probability: double, similarity: double, reach: int>"


def _notice(line: Column, family: Column, probability: Column, similarity: Column) -> Column:
    return F.struct(line["paragraph"], family, probability, similarity, line["reach"]).cast(NOTICE)


def _tagged(line: Column) -> Column:
    """The families that an SPDX tag in the line names."""
    named = F.substring_index(line["text"], TAG, -1)
    families = [F.when(named.rlike(rf"(?:^|[\s(]){start}"), F.lit(family)) for family, start in IDENTIFIERS.items()]
    known = F.array_compact(F.array(*families))
    found = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(UNKNOWN)))
    return F.transform(found, lambda family: _notice(line, family, F.lit(1.0), F.lit(1.0)))


def _settled(found: Column) -> Column:
    """One entry for each notice: the one that needs the fewest lines around it, and ``unknown`` only away from known ones.

    ``found`` lists the entries of each line that has any. Only lines in reach are
    compared, so the time grows with the number of notices alone.
    """
    far = max(REACHES)

    def better(a: Column, b: Column) -> Column:
        near = F.abs(a["paragraph"] - b["paragraph"]) <= F.greatest(a["reach"], b["reach"])
        sooner = F.struct(a["reach"], a["paragraph"]) < F.struct(b["reach"], b["paragraph"])
        return near & (((a["family"] == b["family"]) & sooner) | ((b["family"] == UNKNOWN) & (a["family"] != UNKNOWN)))

    def lasting(own: Column, place: Column) -> Column:
        around = F.flatten(F.slice(found, F.greatest(place - far, F.lit(0)) + 1, F.lit(2 * far + 1)))
        return _let(around, lambda others: F.filter(own, lambda b: ~F.exists(others, lambda a: better(a, b))))

    return F.flatten(F.transform(found, lasting))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id, families, notices`` of every row of ``docs``.

    ``notices`` has an entry for each licence notice: the number of its
    paragraph (line) from 0, the family, the classifier's probability and the
    similarity to the closest template of that family. A notice wrapped over
    several lines is found from the lines around each line. SPDX tags count as
    certain. Text worded like a notice that fits no family is ``unknown``, with
    probability and similarity 0. ``families`` names the families found, sorted.
    Both are empty for null, empty and licence-free texts.
    """
    words = sorted({*evidence(model.templates), *NOTICE_WORDS})
    own_of = F.array(*[F.array(*map(F.lit, grams)).cast("array<string>") for grams in own_grams(model.templates)])

    def may_be_notice(text: Column) -> Column:
        found = F.lit(False)
        for word in words:
            found |= text.contains(word)
        return found

    def judged(line: Column) -> Column:
        """The notice that a text is taken for, compared with the templates of its family."""

        def compared(grams: Column) -> Column:
            def confirmed(best: Column) -> Column:
                own = F.filter(_similarities(grams, model.templates), lambda s: s["family"] == best["family"])
                similarity = F.array_max(F.transform(own, lambda s: s["similarity"]))
                named = F.arrays_overlap(F.element_at(own_of, best["family"] + 1), grams)
                known = _notice(line, F.element_at(F.array(*map(F.lit, FAMILIES)), best["family"] + 1), best["probability"], similarity)
                sure = (best["probability"] >= model.threshold) & (similarity >= SIMILARITY) & named
                like = F.regexp_replace(line["text"], r"[^\p{L}\p{N}.-]+", " ").rlike(LIKE_NOTICE)
                return F.when(sure, known).when(like, _notice(line, F.lit(UNKNOWN), F.lit(0.0), F.lit(0.0)))

            return _let(best_family(grams, model), confirmed)

        return F.when(line["text"].contains(TAG), _tagged(line)).otherwise(F.array(_let(ngrams(line["text"]), compared)))

    def around(lines: Column, line: Column) -> Column:
        """The line alone, and with more and more of the lines around it."""

        def joined(part: Column, end: str) -> Column:
            return F.array_join(F.transform(F.filter(part, lambda x: ~x["text"].contains(TAG)), lambda x: x[end]), " ")

        def within(reach: int) -> Column:
            before = F.slice(lines, F.greatest(line["paragraph"] - reach, F.lit(0)) + 1, F.least(line["paragraph"], F.lit(reach)))
            after = F.slice(lines, line["paragraph"] + 2, F.lit(reach))
            own = F.when(F.length(line["text"]) <= 2 * SPAN, line["text"]).otherwise(F.concat_ws(" ", line["head"], line["tail"]))
            text = F.concat_ws(" ", F.right(joined(before, "tail"), F.lit(SPAN)), own, F.substring(joined(after, "head"), 1, SPAN))
            return F.struct(line["paragraph"].alias("paragraph"), (text if reach else line["text"]).alias("text"), F.lit(reach).alias("reach"))

        return F.when(line["text"].contains(TAG), F.array(within(0))).otherwise(F.array(*map(within, REACHES)))

    def notices_in(lines: Column) -> Column:
        likely = F.filter(lines, lambda line: may_be_notice(line["text"]))
        of_line = F.transform(likely, lambda line: F.array_compact(F.flatten(F.transform(around(lines, line), judged))))
        return _let(F.filter(of_line, lambda found: F.size(found) > 0), _settled)

    def numbered_line(text: Column, number: Column) -> Column:
        ends = F.substring(text, 1, SPAN).alias("head"), F.right(text, F.lit(SPAN)).alias("tail")
        return F.struct(number.alias("paragraph"), text.alias("text"), *ends)

    lines = F.transform(F.split(F.lower("text"), "\n"), numbered_line)
    found = F.transform(_let(lines, notices_in), lambda n: F.struct(*[n[c].alias(c) for c in ("paragraph", "family", "probability", "similarity")]))
    none = F.array().cast("array<struct<paragraph: int, family: string, probability: double, similarity: double>>")
    notices = documents_of(docs).select("doc_id", F.when(may_be_notice(F.lower("text")), found).otherwise(none).alias("notices"))
    return notices.select("doc_id", F.array_sort(F.array_distinct(F.col("notices")["family"])).alias("families"), "notices")
