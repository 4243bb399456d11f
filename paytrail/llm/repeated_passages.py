"""Removal of passages that repeat earlier documents, found by recompression.

A window is 50 consecutive words of one document; its words go when a document
with a smaller doc_id holds the same window. Hashing every window would
shuffle one row per word of the corpus. Recompression needs about one in twenty:

1. Rounds name symbols, which start as words: a run of equal symbols gets one
   name, then each pair of a left and a right symbol (a hash bit of the name
   decides the side) gets one. Names are hashes of what they stand for, so every task gives equal
   text equal names. Inside a window, all symbols but those at its edges depend
   on the window alone; it picks the one with the least hash as its anchor,
   long symbols first. Equal windows pick equal anchors.
2. Neighbouring windows with the same anchor form a stretch. Spark groups
   stretches by anchor; an anchor found in one document only settles all of its windows.
3. Stretches with equal words are covered by the smallest document among them.
   Where an anchor has stretches that differ, as at the edges of a copied passage,
   their windows are hashed one by one and compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored
from paytrail.llm.text import by_chunk, mix, words

WINDOW = 50
ROUNDS = 3
#: Anchors that stand for fewer words are taken only where there is no other.
LONG = 3

_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)
_STRETCH = "array<struct<start:int,windows:int,anchor:long,content:long>>"


def _power(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Ranges:
    """Hashes of any range of words, each from two prefix sums."""

    def __init__(self, h: np.ndarray):
        self.sums = np.zeros(len(h) + 1, np.uint64)
        np.cumsum(h * _power(_STEP, len(h)), out=self.sums[1:])
        self.back = _power(_BACK, len(h) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _least(rank: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Place of the first least rank in each of the ranges lo:hi, none empty."""
    table = [rank.astype(np.uint64) << np.uint64(32) | np.arange(len(rank), dtype=np.uint64)]
    level = np.frexp((hi - lo).astype(np.float64))[1] - 1
    for k in range(int(level.max(initial=0))):
        table.append(np.minimum(table[k][: -(1 << k)], table[k][1 << k :]))
    out = np.empty(len(lo), np.uint64)
    for k in range(len(table)):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[k][lo[at]], table[k][hi[at] - (1 << k)])
    return (out & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(h: np.ndarray, text: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the windows that start at the words ``window``: the anchor's first
    word and its name. h: the words' hashes; text: the text that each is in."""
    place, name = np.empty(len(window), np.int64), np.empty(len(window), np.uint64)
    symbol, first, own = h, np.arange(len(h) + 1), text
    lo, hi, left = window, window + WINDOW, np.arange(len(window))

    def pick(some: np.ndarray, depth: int) -> None:
        if len(some):
            rank = mix(symbol ^ np.uint64(depth)) >> np.uint64(33)
            rank |= (np.diff(first) < LONG).astype(np.uint64) << np.uint64(31)
            at = _least(rank, lo[some], hi[some])
            place[left[some]], name[left[some]] = first[at], mix(symbol[at] + np.uint64(depth))

    for depth in range(2 * ROUNDS):
        if depth % 2:
            right = (mix(symbol + np.uint64(depth * 0x9E37)) & np.uint64(1)).astype(bool)
            joins = np.zeros(len(symbol), bool)  # with the symbol before
            joins[1:] = ~right[:-1] & right[1:] & (own[1:] == own[:-1])
            a, b = lo + right[lo], hi - ~right[hi - 1]
        else:
            joins = np.zeros(len(symbol), bool)
            joins[1:] = (symbol[1:] == symbol[:-1]) & (own[1:] == own[:-1])
            a, b = lo, hi
        group = np.cumsum(~joins) - 1
        if depth % 2:
            a, b = group[np.minimum(a, len(group) - 1)], group[b - 1] + 1
        else:
            a, b = group[a] + 1, group[b - 1]
        done = a >= b
        pick(np.flatnonzero(done), depth)
        starts = np.flatnonzero(~joins)
        size = np.diff(np.append(starts, len(symbol)))
        new = symbol[starts]
        more = size > 1
        other = symbol[starts[more] + 1] if depth % 2 else size[more].astype(np.uint64)
        new[more] = mix(new[more] * np.uint64(_STEP) + mix(other + np.uint64(depth + 1)))
        symbol, first, own = new, np.append(first[starts], first[-1]), own[starts]
        lo, hi, left = a[~done], b[~done], left[~done]
    pick(np.arange(len(left)), 2 * ROUNDS)
    return place, name


def _stretches(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    found = words(texts, fold=False)
    size = np.diff(found.first)
    text = np.repeat(np.arange(len(size)), size)
    window = np.flatnonzero(np.arange(len(text)) + WINDOW <= found.first[text + 1])
    if len(window):
        place, name = anchors(found.hash, text, window)
        new = np.ones(len(window), bool)
        new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (text[window][1:] != text[window][:-1])
        at = np.flatnonzero(new)
        start, count = window[at], np.diff(np.append(at, len(window)))
        content = _Ranges(found.hash)(start, start + count + WINDOW - 1)
    else:
        at = start = count = np.zeros(0, np.int64)
        name = content = np.zeros(0, np.uint64)
    owner = text[start] if len(start) else start
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(size) + 1)), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(start - found.first[owner], pa.int32()), pa.array(count, pa.int32()),
             pa.array(name[at].view(np.int64)), pa.array(content.view(np.int64))], ["start", "windows", "anchor", "content"]))
    digest = [hashlib.sha256(b" ".join((x.as_py() or "").encode().split())).hexdigest() for x in texts]
    return pa.RecordBatch.from_arrays(
        [rows.column(0), rows.column(1), pa.array(size, pa.int64()), pa.array(digest), lists],
        ["doc_id", "text_hash", "n_words", "sha256", "stretches"])


def _single_windows(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """One row per window of the stretches listed beside each text."""
    found = words(texts, fold=False)
    lists = rows.column(rows.schema.get_field_index("open"))
    flat, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    count = flat.field("windows").to_numpy().astype(np.int64)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(flat.field("start").to_numpy() + found.first[owner], count) + offset
    h = _Ranges(found.hash)(start, start + WINDOW)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(flat.field("content").to_numpy(), count)), pa.array(offset, pa.int32()), pa.array(h.view(np.int64)),
         pa.array(np.repeat(rows.column(0).to_numpy()[owner], count))],
        ["content", "offset", "window", "doc_id"])


def _cut(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """Removes the words of all covered windows; starts count from the text's first word."""
    kept_text, removed = [], []
    for text, spans in zip(texts, rows.column(rows.schema.get_field_index("covered"))):
        own = (text.as_py() or "").encode().split()
        edge = np.zeros(len(own) + 1, np.int64)
        flat = spans.values
        np.add.at(edge, flat.field("start").to_numpy(), 1)
        np.add.at(edge, flat.field("end").to_numpy(), -1)
        gone = np.cumsum(edge[:-1]) > 0
        kept_text.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g]).decode())
        removed.append(int(gone.sum()))
    return pa.RecordBatch.from_arrays(
        [rows.column(0), rows.column(1), pa.array(removed, pa.int64()), pa.array(kept_text, pa.string())],
        ["doc_id", "text_hash", "n_removed", "kept_text"])


def find_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, covered) for documents (doc_id, text).

    summary: doc_id, text_hash, n_words and the sha256 of all words joined by
    single spaces, one row per row of ``docs``. covered: doc_id, text_hash, text
    and the word ranges (start, end) that earlier documents cover, one row per
    distinct document that has any.
    """
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    summary = stored(rows.mapInArrow(by_chunk("text", _stretches),
                                     f"doc_id long, text_hash long, n_words long, sha256 string, stretches {_STRETCH}"), "stretches")
    all_ = summary.filter("doc_id is not null").select("doc_id", "text_hash", F.inline("stretches"))
    shared = stored(all_.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor"), "anchors")
    suspect = stored(all_.join(shared, "anchor", "left_semi"), "suspects")

    # The smallest document of each content is its witness.
    content = suspect.groupBy("content").agg(
        F.min("anchor").alias("anchor"), F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("w"))
    content = stored(content.select("content", "anchor", "w.*"), "contents")
    mixed = content.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor")
    open_ = content.join(mixed, "anchor", "left_semi")
    by_doc = open_.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "windows", "content")).alias("open"))
    # The conditions on n and a < b always hold; they let Spark filter texts and windows before it shuffles them.
    owners = stored(suspect.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "owners").filter("n > 0")
    texts = stored(rows.join(owners.drop("n"), ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]), "suspect-texts")
    single = stored(
        texts.join(by_doc, ["doc_id", "text_hash"]).select("doc_id", "open", "text")
        .mapInArrow(by_chunk("text", _single_windows), "content long, offset int, window long, doc_id long"), "windows")
    earliest = stored(single.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b"), "earliest")
    partly = single.join(earliest.filter("a < b"), "window").filter("a < doc_id").select("content", "offset")

    whole = suspect.join(content.select("content", F.col("doc_id").alias("least")), "content")
    spans = whole.filter("least < doc_id").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end"))
    spans = spans.unionByName(
        whole.filter("least = doc_id").join(partly, "content").select(
            "doc_id", "text_hash", (F.col("start") + F.col("offset")).alias("start"), (F.col("start") + F.col("offset") + WINDOW).alias("end")))
    # A set: repeated rows name the same ranges again.
    spans = spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    return summary.select("doc_id", "text_hash", "n_words", "sha256"), texts.join(spans, ["doc_id", "text_hash"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by single spaces) and kept_text, which is null where
    nothing was removed.

    A null text has no words. A null doc_id is neither smaller nor larger than others:
    such documents stay whole and take nothing from others, and so do documents of the same doc_id among each other.
    """
    summary, covered = find_repeats(docs)
    cut = covered.select("doc_id", "text_hash", "covered", "text").mapInArrow(
        by_chunk("text", _cut), "doc_id long, text_hash long, n_removed long, kept_text string")
    return summary.join(cut, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.sha2("kept_text", 256), "sha256").alias("kept_sha256"), "kept_text")
