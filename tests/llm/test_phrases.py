"""Phrase counts and scores against a brute-force count over lists of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from paytrail.llm import phrases

SCHEMA = "doc_id long, lang string, text string, score string, n long"


def by_counting(docs, least, keep):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, words[i : i + size]] += 1
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in frequent.items():
        holders = (w for (other, w), b in frequent.items() if other == lang and len(w) > len(words) and b >= a)
        if any(w[i : i + len(words)] == words for w in holders for i in range(len(w) - len(words) + 1)):
            continue
        n = total[lang]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    ranked, seen = set(), Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        seen[lang] += 1
        if seen[lang] <= keep:
            ranked.add((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def made_up_texts():
    draw = random.Random(5)
    words = ["Aa", "b", "c", "D", "é", "ß", "x" * 300, "don't"]
    docs = []
    for i in range(150):
        body = "".join(draw.choices(words, [9, 7, 5, 3, 2, 2, 1, 1])[0] + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0c"])
                       for _ in range(draw.randint(0, 60)))
        docs.append((draw.choice(["en", "de", None, "und"]), body))
    return docs + [("en", None), ("en", ""), ("xx", " .,! \n"), ("en", "aa b c d é " * 30)] + [docs[3]] * 4


def run(spark, docs, **options):
    rows = spark.createDataFrame([(i, lang, text, "s", 1) for i, (lang, text) in enumerate(docs)], SCHEMA)
    return {tuple(r) for r in phrases.collocations(rows, **options).collect()}


def test_matches_counting(spark):
    docs = made_up_texts()
    want = by_counting(docs, 6, 40)
    assert len(want) > 80 and run(spark, docs, least=6, keep=40) == want


def test_split_prefixes_and_batches(spark, monkeypatch):
    """Frequent prefixes shared out by their third word, and subtrees that go on over many batches."""
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 40)
    prepare = phrases.prepare

    def small_batches(session):
        prepare(session).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        return session

    monkeypatch.setattr(phrases, "prepare", small_batches)
    docs = made_up_texts()
    try:
        assert run(spark, docs, least=6, keep=40) == by_counting(docs, 6, 40)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_phrases(spark):
    assert run(spark, []) == set()
    assert run(spark, [("en", None), (None, "one two")]) == set()
