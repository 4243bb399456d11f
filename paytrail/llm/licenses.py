"""Licence and copyright statements in texts, by ordered signature rules.

Texts are reduced to words in lower case. The words that a text shares with the rules'
keywords say which of the hundreds of patterns to try on it; most texts have none. Where
detections meet, one inside a longer one goes, and of two that overlap in part the one whose rule
comes first stays.

All steps are DataFrame expressions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.license_rules import NAMED, RULES, UNKNOWN, Rule
from paytrail.llm.store import prepare

#: Label, keyword and words of phrases that are always reported, wherever they stand.
PHRASES = [("cc-by", "cc", "cc by"), ("gpl", "license", "general public license"), ("reserved", "reserved", "all rights reserved")]
PHRASE_WEIGHT = 0.6
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES = "array<struct<rank:int,label:string,keyword:string,pattern:string,weight:double>>"
_SPANS = "array<struct<start:int,end:int,rank:int,label:string,weight:double>>"


def _words_in(text: Column) -> Column:
    """How many spaces a part of the text has: one before each word."""
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _bounded(rule: Column) -> Column:
    return F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))


def _find(text: Column, rule: Column) -> Column:
    """Where a rule matches, in words from 0: the words in the gaps between matches tell."""
    pattern = _bounded(rule)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + _words_in(part["gap"])
        end = start + _words_in(F.coalesce(part["found"], F.lit("")))
        span = F.struct(start.alias("start"), end.alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["weight"].alias("weight"))
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    return F.aggregate(parts, begin, add)["out"]


def _resolve(spans: Column) -> Column:
    """Without spans that lie inside others or overlap one of an earlier rule."""
    order = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                         .when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(a["rank"] - b["rank"]))

    def add(kept: Column, span: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = F.coalesce(span["start"] >= last["end"], F.lit(True))
        stronger = (span["end"] > last["end"]) & (span["rank"] < last["rank"])
        return (F.when(apart, F.concat(kept, F.array(span)))
                .when(stronger, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(span))).otherwise(kept))

    return F.aggregate(order, F.array().cast(_SPANS), add)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, phrases (spans of ``PHRASES``), found (spans of
    the rules, after overlaps are resolved) and score.

    A span has start and end (words from 0, end exclusive), rank (of its rule), label and weight.
    The score is the greatest weight found, 0 without any. Words are runs of letters and digits, also of
    other scripts. Null texts are empty and have no words.
    """
    prepare(docs.sparkSession)
    phrases = [Rule(-1, *phrase, PHRASE_WEIGHT) for phrase in PHRASES]
    keywords = F.split(F.lit(" ".join(sorted({r.keyword for r in RULES + phrases}))), " ")

    # With a space before the first word and after the last one.
    plain = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" ")), _BETWEEN, " ")
    rows = docs.select("doc_id", plain.alias("plain")).withColumn("words", F.split("plain", " "))
    rows = rows.select("doc_id", "plain", (F.size("words") - 2).cast("long").alias("n_words"), F.array_intersect("words", keywords).alias("keys"))
    text = F.col("plain")

    def detect(rules: list[Rule]) -> Column:
        # One constant: a column for each rule's parts would take seconds to build.
        rules = F.from_json(F.lit(json.dumps([r._asdict() for r in rules])), _RULES)
        tried = F.filter(rules, lambda r: F.array_contains("keys", r["keyword"]) & F.rlike(text, _bounded(r)))
        return F.when(F.size("keys") > 0, F.flatten(F.transform(tried, lambda r: _find(text, r)))).otherwise(F.array().cast(_SPANS))

    found = rows.select("doc_id", "n_words", detect(phrases).alias("phrases"), _resolve(detect(RULES)).alias("found"))
    # "Licensed under the" says nothing more where the licence is known.
    named = F.array_max("found.weight") >= NAMED
    found = found.withColumn("found", F.when(named, F.filter("found", lambda s: s["label"] != UNKNOWN)).otherwise(F.col("found")))
    return found.withColumn("score", F.coalesce(F.array_max(F.concat("phrases.weight", "found.weight")), F.lit(0.0)))
