"""Licence statements: phrases against plain matching, rules on statements as people write them."""

from __future__ import annotations

import random
import re

import pytest

from paytrail.llm import licenses
from paytrail.llm.license_rules import RULES

SCHEMA = "doc_id long, text string, score string, found string"


def detect(spark, texts):
    rows = spark.createDataFrame([(i, t, "s", "f") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in licenses.find_licenses(rows).collect()}


def test_phrases_match_plain_search(spark):
    draw = random.Random(9)
    bits = ["CC", "by", "cc BY", "General", "public", "License", "all rights", "reserved", "é", "x1", "All Rights Reserved"]
    texts = ["".join(draw.choice(bits) + draw.choice([" ", "-", ", ", "\n", "", "_", "\x00"]) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " - ", "cc by cc by", "general public license"]
    got = detect(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = {(k, k + len(p.split()), label) for label, _, p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
        assert got[i].n_words == len(words)
        assert {(s.start, s.end, s.label) for s in got[i].phrases} == want and len(got[i].phrases) == len(want)


@pytest.fixture(scope="module")
def statements():
    """Made-up notices and the labels that rules give them."""
    return {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
        "GNU Lesser General Public License v2.1, or the MIT license": ["lgpl-2.1", "mit"],
        "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
        "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa"],
        "released under a licence of our own": ["unknown-license"],
        "released under pressure": [],
        "licensed under terms that nobody knows": ["unknown-license"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "The committee of Apache tribes met at MIT": [],
        "For research purposes only. Copyright (c) 2021 Somebody": ["research-only", "copyright"],
    }


def test_statements(spark, statements):
    got = detect(spark, list(statements))
    for i, (text, labels) in enumerate(statements.items()):
        assert [s.label for s in got[i].found] == labels, text
        assert (got[i].score > 0) == bool(labels or got[i].phrases)


def test_spans_never_overlap_and_long_texts_keep_all(spark):
    text = "Some words. Licensed under the GNU GPL v3 or CC BY-SA 4.0, all rights reserved. " * 3000
    row = detect(spark, [text])[0]
    assert len(row.phrases) == 6000 and len(row.found) == 6000
    assert all(a.end <= b.start for a, b in zip(row.found, row.found[1:]))


def test_rules_are_well_formed():
    assert len(RULES) > 200 and [r.rank for r in RULES] == list(range(len(RULES)))
    for r in RULES:
        re.compile(r.pattern)
        assert r.keyword == r.keyword.lower() and " " not in r.keyword and 0 < r.weight <= 1


def test_empty_table(spark):
    assert detect(spark, []) == {}
