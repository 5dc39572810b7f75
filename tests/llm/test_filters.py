from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from skytrace.llm import decontamination, licenses, personal_data, quality, quality_rules, url_rules
from skytrace.llm.queries import held_out
from skytrace.llm.statistics import COUNTS, text_counts
from skytrace.llm.url_rules import Rule


def plain_overlap(text, items, window=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for key, item in items:
        ws = words(item)
        n = min(window, len(ws))
        for i in range(len(ws) - n + 1) if n else ():
            for at in range(len(own) - n + 1):
                if own[at : at + n] == ws[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(key))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [200, 4_000_000])
def test_benchmark_overlap_matches_plain_search(spark, block_bytes):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice("abcd") for _ in range(rng.choice([1, 9, 10, 14])))) for i in range(2, 14)] + [(20, None), (21, "..."), (2, "a b")]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choice(["A", "b", "c", "d", "é"]) for _ in range(rng.randint(0, 60))) for _ in range(40)] + [None, "", "a " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, table, block_bytes=block_bytes).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(texts)}
    kept = decontamination.drop_contaminated(docs.withColumn("found", F.lit(1)), table, block_bytes=block_bytes)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in got.items() if not hit}


def test_base_personal_data_matches_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(6)
    for _ in range(5_000):
        text = "".join(rng.choice("0123455..--+()@@ab_%é\n ") for _ in range(rng.randint(0, 40)))
        want = set()
        for kind, pattern in patterns.items():
            for match in re.finditer(pattern, text):
                digits = sum(c.isdigit() for c in match[0])
                if kind == "email" or (kind == "ip" and max(map(int, match[0].split("."))) <= 255) or (kind == "phone" and 10 <= digits <= 15):
                    want.add((*match.span(), kind))
        assert {s for s in personal_data.spans(text) if s[2] in patterns} == want


def test_long_secrets_are_found_to_their_end():
    # Made-up secrets of any length; the cue words inside one start no second one.
    for secret in ("a1" * 2500, "x" * 600 + "token=" + "y" * 600):
        text = f"see token={secret}, or https://joe{'e' * 400}:{'p' * 3000}@example.com/"
        assert [text[a:b] for a, b, kind in personal_data.spans(text) if kind == "secret"] == [secret]
        assert [b - a for a, b, kind in personal_data.spans(text) if kind == "login"] == [3404]
        assert secret[-5:] not in personal_data.redact(text)


def test_cards_secrets_and_redaction():
    """All values are made up; the card numbers are the usual test numbers."""
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; password=abcDEF123456 at ftp://joe:pw12@host DE89 3704 0044 0532 0130 00 IBAN DE89 3704 0044 0532 0130 00"
    kinds = [(text[a:b], kind) for a, b, kind in personal_data.spans(text)]
    assert ("4111 1111 1111 1111", "card") in kinds and ("abcDEF123456", "secret") in kinds and ("joe:pw12", "login") in kinds
    assert sum(kind == "iban" for _, kind in kinds) == 1
    assert personal_data.redact("mail a@b.org now") == "mail <email> now"
    assert personal_data.redact(None) is None and personal_data.redact("clean") == "clean"
    assert personal_data.spans("1" * 300_000 + "+1" * 50_000) == []


def test_url_rules(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    cases = {
        "HTTP://EXAMPLE.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.net/x.com/de/": ("a.net", "/x.com/de/", None, "allow"),
        "http://q.com?/de/": ("q.com", "", None, "allow"),
        "http://big-casino.net/" + "a" * 5000: ("big-casino.net", "/" + "a" * 5000, None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages, rules).collect())]
    assert got == list(cases.values())


def test_text_counts():
    counts = dict(zip(COUNTS, text_counts("A b é\nA b é\n\n \nA b é # x!")))
    assert (counts["n_words"], counts["n_dup_lines"], counts["n_symbols"], counts["word_chars"]) == (11, 1, 1, 12)
    assert text_counts(None) == text_counts("") == (0,) * len(COUNTS)
    assert dict(zip(COUNTS, text_counts("a b c d e x a b c d e")))["n_repeat_words"] == 10


def _labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_model_and_rules_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    unseen = labels.filter(held_out()).select("doc_id", "quality")
    scored = quality.score_documents(docs, quality.train(docs, labels, ~held_out())).join(unseen, "doc_id")
    assert scored.filter("(score >= 0.3) = (quality = 1)").count() > 0.98 * scored.count()
    ruled = quality_rules.apply_rules(docs, quality_rules.train_rules(docs, labels, ~held_out())).join(unseen, "doc_id")
    assert ruled.filter("kept = (quality = 1)").count() > 0.98 * ruled.count()


def test_models_without_labels_keep_everything(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_poor(docs, quality.train(docs, labels)).count() == 3
    assert quality_rules.apply_rules(docs, quality_rules.train_rules(docs, labels)).filter("kept").count() == 3


def test_license_notices(spark):
    docs, _ = _labelled(spark)
    model = licenses.train(docs)
    cases = [
        (1, "Intro words here.\nReleased under the MIT License.\nMore text."),
        (2, "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        (3, "The driver lost her license under the bridge."),
        (4, None),
        (5, ""),
    ]
    found = licenses.find_licenses(spark.createDataFrame(cases, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.families for r in found} == {1: ["mit"], 2: ["cc-by"], 3: [], 4: [], 5: []}
    assert [r.notices[0].paragraph for r in found if r.doc_id == 1] == [1]


def test_notices_wrapped_in_any_way(spark):
    """Made-up files: a notice that begins at the end of a long line, one with a few words a line, and very many notices."""
    docs = spark.range(300).selectExpr("id as doc_id", "concat('plain words about item ', id, ' and the weather') as text")
    model = licenses.train(docs)
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    words = bsd.split()
    narrow = "\n".join("# " + " ".join(words[i : i + 2]) for i in range(0, len(words), 2))
    after_long_line = "word " * 45 + " ".join(words[:10]) + "\n" + " ".join(words[10:])
    cases = [(1, narrow), (2, after_long_line), (3, "word " * 20_000 + " ".join(words[:6]) + "\n" + " ".join(words[6:]) + " word" * 20_000)]
    cases.append((4, "\n".join([bsd, "x = 1"] * 10_000)))
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(cases, "doc_id long, text string"), model).collect()}
    assert [found[i].families for i in range(1, 5)] == [["bsd"]] * 4
    assert [len(found[i].notices) for i in range(1, 5)] == [1, 1, 1, 10_000]
    assert [n.paragraph for n in found[4].notices] == list(range(0, 20_000, 2))


def test_more_license_families_and_wrapped_notices(spark):
    docs, _ = _labelled(spark)
    gpl = "This program is free software: you can redistribute it and/or modify\n{}it under the terms of the GNU {}General Public License as published by\n{}the Free Software Foundation."
    cases = {
        "Some words.\nAll rights reserved.\nMore words.": ["all-rights-reserved"],
        gpl.format("", "", ""): ["gpl"],
        "# " + gpl.format("# ", "Lesser ", "# "): ["lgpl"],
        " * " + gpl.format(" * ", "Affero ", " * "): ["agpl"],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:": ["bsd"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal": ["mit"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Licensed under CC0 1.0.": ["cc0"],
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)": ["gpl", "mit"],
        "// SPDX-License-Identifier: Zlib": ["unknown"],
        "Released under the Elastic License 2.0.": ["unknown"],
        "She asked for permission to leave.\nHis fishing license was lost.": [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.families for r in licenses.find_licenses(rows, licenses.train(docs)).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases
