"""Phrases whose words stand together far more often than chance, by language.

Every place in a text begins a suffix: the words from there on, five at most. A tree of all
suffixes holds the count of every phrase, but doesn't fit into memory, so it is cut
vertically:

1. Spark counts words and pairs of words. A phrase can't be more frequent than a pair in it,
   so only frequent pairs begin or continue a suffix.
2. Pairs are the prefixes that share the suffixes out: each group of prefixes has about
   ``GROUP_SUFFIXES`` suffixes, and a prefix with more than that many is split by its third word.
3. Each group sorts its suffixes, equal ones counted once. In this order the phrases of a subtree
   stand side by side, so one pass reads each phrase's count from the totals of its leaves.

The frequent pairs reach the tasks as a bitmap of fixed size. A pair that shares its bit with a frequent one
only makes suffixes that are dropped when counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored
from paytrail.llm.text import chunks, mix, words

LONGEST = 5
LEAST = 100
KEEP = 2000
#: Suffixes of a group of prefixes, about.
GROUP_SUFFIXES = 1_000_000
#: Bits of the map of frequent pairs: 32 MB.
MAP_BITS = 1 << 28
#: Words that a task counts before it hands on their totals.
BATCH_WORDS = 4_000_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAKS = _ENDS_PIECE.copy()
_BREAKS[[9, 32]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SEED = np.uint64(0xD1342543DE82EF95)


def _pairs(word: np.ndarray) -> np.ndarray:
    """Names of the pairs of each word and the next."""
    return mix(word[:-1] * _SEED + word[1:])


def _counts(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the columns, in their order, and how often each occurs."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.diff(np.append(at, len(order)))


def _by_batch(make: Callable[[list], pa.RecordBatch], named: bool = False):
    """For ``mapInArrow`` over (lang_id, lang, text): hands ``make`` the words of many texts at a time.

    Each item is (word ids, whether a word goes on in the same piece as the next one), and if ``named``
    also what gives a word's text and language, which takes several times the memory. Ids differ between languages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i, j in chunks(batch.column(2)):
                part = batch.slice(i, j - i)
                found = words(part.column(2), breaks=_BREAKS)
                if not len(found.start):
                    continue
                text = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                ids = mix(found.hash + part.column(0).to_numpy().view(np.uint64)[text])
                ends = np.cumsum(_ENDS_PIECE[found.data])
                joined = np.append((text[1:] == text[:-1]) & (ends[found.start[1:]] == ends[found.end[:-1] - 1]), False)
                held.append((ids, joined, found, text, part.column(1)) if named else (ids, joined))
                size += len(ids)
                if size >= BATCH_WORDS:
                    yield make(held)
                    held, size = [], 0
        if held:
            yield make(held)

    return run


def _count_words(held: list) -> pa.RecordBatch:
    """Distinct words with language, text and count."""
    ids = np.concatenate([h[0] for h in held])
    _, first, n = np.unique(ids, return_index=True, return_counts=True)
    starts = np.cumsum([0] + [len(h[0]) for h in held])
    owner = np.searchsorted(starts, first, "right") - 1
    name, lang = [], []
    for k, (_, _, found, text, langs) in enumerate(held):
        at = first[owner == k] - starts[k]
        data = found.data.tobytes().translate(_LOWER)
        name += [data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]
        lang.append(langs.take(pa.array(text[at])))
    place = np.argsort(owner, kind="stable")
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first[place]].view(np.int64)), pa.concat_arrays(lang), pa.array(name, pa.binary()).cast(pa.string()), pa.array(n[place])],
        ["id", "lang", "word", "n"])


def _count_pairs(held: list) -> pa.RecordBatch:
    ids, joined = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    held.clear()
    (pair,), n = _counts(_pairs(ids)[joined[:-1]])
    return pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])


def _suffixes(bits: np.ndarray, many: np.ndarray, groups: int):
    """The distinct suffixes that begin with a frequent pair: group, words (0 after the end) and count."""

    def make(held: list) -> pa.RecordBatch:
        ids, joined = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        held.clear()
        ids[ids == 0] = 1
        pair = np.append(_pairs(ids), np.uint64(0))
        place = pair % np.uint64(MAP_BITS)
        on = joined & ((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        start = np.flatnonzero(on)
        columns, alive = [ids[start]], np.ones(len(start), bool)
        for k in range(1, LONGEST):
            at = np.minimum(start + k - 1, len(ids) - 1)
            alive &= on[at]
            columns.append(np.where(alive, ids[np.minimum(at + 1, len(ids) - 1)], np.uint64(0)))
        columns, n = _counts(*columns)
        prefix = mix(columns[0] * _SEED + columns[1])
        longer = np.isin(prefix, many)
        prefix = np.where(longer, mix(prefix + columns[2]), prefix)
        return pa.RecordBatch.from_arrays(
            [pa.array((prefix % np.uint64(groups)).astype(np.int32)), *(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
            ["grp", *(f"w{k}" for k in range(LONGEST)), "n"])

    return make


def _read_subtrees(least: int, many: np.ndarray):
    """For sorted suffixes: every phrase of two words and more with the total of its leaves.

    A phrase at the edge of a batch may go on in the next one, and a pair that was split in
    other groups; these are handed on whatever their count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            w = [batch.column(k).to_numpy() for k in range(LONGEST)]
            n = batch.column(LONGEST).to_numpy()
            new = np.ones(len(n), bool)
            new[1:] = w[0][1:] != w[0][:-1]
            phrases, total = [], []
            for k in range(1, LONGEST):
                new[1:] |= w[k][1:] != w[k][:-1]
                at = np.flatnonzero(new)
                sums = np.add.reduceat(n, at)
                keep = sums >= least
                keep[[0, -1]] = True
                if k == 1:
                    keep |= np.isin(mix(w[0][at].view(np.uint64) * _SEED + w[1][at].view(np.uint64)), many)
                keep &= w[k][at] != 0
                phrases.append(np.stack([w[i][at[keep]] if i <= k else np.zeros(keep.sum(), np.int64) for i in range(LONGEST)]))
                total.append(sums[keep])
            phrases = np.concatenate(phrases, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(p) for p in phrases), pa.array(np.concatenate(total))], [*(f"w{k}" for k in range(LONGEST)), "n"])

    return run


def _pair_map(frequent: DataFrame) -> np.ndarray:
    """The bitmap of frequent pairs, built from 64 bits a row: as many rows as the map has words, at most."""
    place = F.pmod("pair", F.lit(MAP_BITS))
    rows = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {MAP_BITS}L) % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 64, np.int64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint8)


def count_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(words, phrases) of documents (lang, text).

    words: id, lang, word and n, all words. phrases: words (an array of ids) and n,
    all phrases of two to five words that occur ``least`` times or more within pieces.
    """
    spark = prepare(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.filter("text is not null").select(F.xxhash64(lang).alias("lang_id"), lang.alias("lang"), "text")
    found = texts.mapInArrow(_by_batch(_count_words, named=True), "id long, lang string, word string, n long")
    vocabulary = stored(found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "words")

    # Tasks have already counted equal pairs, so these are shuffled once and then added up.
    pairs = texts.mapInArrow(_by_batch(_count_pairs), "pair long, n long").repartition("pair")
    frequent = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "frequent-pairs")
    # At most one prefix per GROUP_SUFFIXES words of the corpus is as frequent as that.
    many = frequent.filter(F.col("n") > GROUP_SUFFIXES).select("pair").toArrow().column(0).to_numpy().view(np.uint64)
    groups = (frequent.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1
    bits = spark.sparkContext.broadcast(_pair_map(frequent))

    columns = [f"w{k}" for k in range(LONGEST)]
    schema = ", ".join(f"{c} long" for c in columns)
    suffixes = texts.mapInArrow(
        _by_batch(lambda held: _suffixes(bits.value, many, groups)(held)), f"grp int, {schema}, n long")
    subtrees = suffixes.repartition(groups, "grp").sortWithinPartitions(*columns).select(*columns, "n")
    phrases = (
        subtrees.mapInArrow(_read_subtrees(least, many), f"{schema}, n long")
        .groupBy(*columns).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        .select(F.filter(F.array(*columns), lambda w: w != 0).alias("words"), "n")
    )
    return vocabulary, stored(phrases, "phrases")



def collocations(docs: DataFrame, least: int = LEAST, keep: int = KEEP) -> DataFrame:
    """The ``keep`` strongest phrases of each language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n and score.

    Texts are split at . , ; : ! ? and line ends, and then at spaces and tabs; A-Z count as
    a-z. A phrase has two to five words of one piece and occurs a times, ``least`` or more. Cut in
    two, its parts occur l and r times; of n words in the language, its score is 1000 a n / (l r), rounded down, for
    the cut where that is least, or the first of several. A phrase that never occurs outside
    a longer one is left out.

    A null language is ``und``. Null and empty texts have no phrases, and repeated rows count each time.
    """
    vocabulary, phrases = count_phrases(docs, least)
    # The longer phrases that hold a phrase have no more occurrences; one with as many that is one word longer is enough.
    inner = phrases.filter(F.size("words") > 2).select(
        F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))).alias("words"), "n").distinct()
    kept = phrases.join(inner, ["words", "n"], "left_anti")

    frequent = vocabulary.filter(F.col("n") >= least)
    parts = stored(phrases.unionByName(frequent.select(F.array("id").alias("words"), "n")), "parts")
    size = F.size("words")
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right").select("words", "a", "k", "l", "r"))
    # One row a language.
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    named = (
        kept.select("words", F.posexplode("words").alias("at", "id")).join(frequent.select("id", "lang", "word"), "id")
        .groupBy("words").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
        .select("words", "lang", F.concat_ws(" ", F.col("named.word")).alias("phrase")).join(totals, "lang")
    )
    scored = cuts.join(named, "words").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= keep).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
