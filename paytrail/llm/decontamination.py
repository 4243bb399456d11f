"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed is a mask over ten consecutive words that ignores three of them. The
kept words are hashed, so two passages still meet when a few words were
replaced. Benchmark and documents are joined on these hashes. Each meeting
gives an alignment of document and benchmark item, and the aligned words are
compared one by one: a word counts as shared when it is equal and lies in a stretch of
ten aligned words of which at least seven are equal.

A Bloom filter of the benchmark's hashes, whose size is fixed, goes to every
task beforehand, so only documents that meet the benchmark are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored
from paytrail.llm.text import by_chunk, mix, words

#: 1: the word must be equal; 0: it is ignored.
MASKS = ("1101101011", "1011010111", "1110011101")
SPAN = 10
LEAST_EQUAL = 7
#: Documents are reported from this many words of an item, or this share of a short one.
ENOUGH_WORDS = 13
LEAST_SHARE = 0.5
FILTER_BITS = 24
_PROBES = (0, 13, 27, 40)
_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)


def seed_hashes(h: np.ndarray) -> list[np.ndarray]:
    """For each mask the hashes at all places where ten words start."""
    out = []
    for k, mask in enumerate(MASKS):
        n = max(len(h) - SPAN + 1, 0)
        one = np.full(n, k + 1, np.uint64)
        for i, kept in enumerate(mask):
            if kept == "1":
                one *= _MULTIPLIER
                one += h[i : i + n]
        out.append(mix(one))
    return out


def _seeds(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """Each text's word hashes, and its seeds with their places."""
    found = words(texts)
    own = [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
    seeds = [[{"seed": s, "at": i} for one in seed_hashes(h) for i, s in enumerate(one.view(np.int64).tolist())] for h in own]
    return pa.RecordBatch.from_arrays(
        [rows.column(0), pa.array([h.tobytes() for h in own], pa.binary()),
         pa.array(seeds, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))], ["item_id", "words", "seeds"])


def _bits(seed: np.ndarray, shift: int) -> np.ndarray:
    return (seed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def _bloom(seeds: DataFrame) -> np.ndarray:
    """2 MB of bits, whatever the number of seeds."""
    probes = F.explode(F.array(*(F.shiftrightunsigned("seed", s).bitwiseAND((1 << FILTER_BITS) - 1) for s in _PROBES)))
    packed = seeds.select(probes.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 31)))").alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[packed.word.to_numpy(np.int64)] = packed.bits.to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the item's words that the document shares over all alignments."""
    for batch in batches:
        found = {k: [] for k in ("doc_id", "text_hash", "item_id", "n_shared", "n_item_words", "start", "end")}
        for row in range(batch.num_rows):
            doc, item = (np.frombuffer(batch.column(i)[row].as_buffer(), np.uint64) for i in (3, 4))
            shared, lo, hi = np.zeros(len(item), bool), len(doc), 0
            for shift in batch.column(5)[row].as_py():
                a, b = max(0, -shift), min(len(item), len(doc) - shift)
                equal = item[a:b] == doc[a + shift : b + shift]
                sums = np.concatenate([[0], np.cumsum(equal)])
                dense = np.flatnonzero(sums[SPAN:] - sums[:-SPAN] >= LEAST_EQUAL)
                if len(dense):
                    near = np.zeros(len(equal) + 1, np.int64)
                    np.add.at(near, dense, 1)
                    np.add.at(near, dense + SPAN, -1)
                    place = np.flatnonzero(equal & (np.cumsum(near[:-1]) > 0))
                    shared[a + place] = True
                    lo, hi = min(lo, a + shift + int(place[0])), max(hi, a + shift + int(place[-1]) + 1)
            n = int(shared.sum())
            if n and n >= min(LEAST_SHARE * len(item), ENOUGH_WORDS):
                for k, v in zip(found, (*(batch.column(i)[row].as_py() for i in range(3)), n, len(item), lo, hi)):
                    found[k].append(v)
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in found.values()], list(found))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold 13 words or half of an item of ``benchmark``
    (item_id, text): doc_id, text_hash (xxhash64 of the text), item_id, n_shared, n_item_words and the words
    start:end of the document between which the shared words lie.

    Words are compared without regard to ASCII case. Items of fewer than ten
    words can't be told from chance and are never reported; null texts have no
    words. Repeated rows are reported once; a null doc_id is reported as such.
    """
    prepare(docs.sparkSession)
    items = stored(benchmark.select("item_id", "text").dropDuplicates().mapInArrow(
        by_chunk("text", _seeds), "item_id long, words binary, seeds array<struct<seed:long,at:int>>"), "benchmark")
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    seeds = items.select("item", F.inline("seeds"))
    bloom = docs.sparkSession.sparkContext.broadcast(_bloom(seeds))

    def meet(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        known, found = bloom.value, words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(found.first))
        place, seed = [], []
        for one in seed_hashes(found.hash):
            at = np.arange(len(one))
            for shift in _PROBES:
                at = at[known[_bits(one[at], shift)]]
            at = at[text[at] == text[at + SPAN - 1]]
            place.append(at)
            seed.append(one[at])
        place, seed = np.concatenate(place), np.concatenate(seed)
        order = np.argsort(place, kind="stable")
        place, seed = place[order], seed[order].view(np.int64)
        some = np.unique(text[place])
        cut = np.searchsorted(text[place], np.append(some, len(texts)))
        hits = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(seed), pa.array(place - found.first[text[place]], pa.int32())], ["seed", "place"]))
        return pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(some)), rows.column(1).take(pa.array(some)),
             pa.array([found.hash[found.first[i] : found.first[i + 1]].tobytes() for i in some], pa.binary()), hits],
            ["doc_id", "text_hash", "doc_words", "hits"])

    suspects = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        by_chunk("text", meet), "doc_id long, text_hash long, doc_words binary, hits array<struct<seed:long,place:int>>")
        .withColumn("doc", F.xxhash64("doc_id", "text_hash")), "suspects")
    shifts = (
        suspects.select("doc", F.inline("hits")).join(seeds, "seed")
        .groupBy("doc", "item").agg(F.collect_set(F.col("place") - F.col("at")).alias("shifts"))
    )
    pairs = (
        shifts.join(suspects.select("doc", "doc_id", "text_hash", "doc_words").dropDuplicates(["doc"]), "doc")
        .join(items.select("item", "item_id", "words"), "item")
        .select("doc_id", "text_hash", "item_id", "doc_words", "words", "shifts")
    )
    return pairs.mapInArrow(_compare, "doc_id long, text_hash long, item_id long, n_shared long, n_item_words long, start long, end long")
