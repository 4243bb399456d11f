"""Groups of near-duplicate documents by MinHash.

A document's set holds the hashes of its distinct runs of five words (ASCII
letters folded to lower case); a text of fewer words is one run, a text without
words has an empty set and is linked with nothing. Two documents are linked
when their sets' Jaccard similarity is 0.75 or more, and a group is everything
that links connect.

1. One pass over the texts gives each set's size, a 64-bit hash that stands for
   the set, and a signature by one-permutation hashing: the hash range is cut into 256 bins, a
   bin's value is its smallest hash, and an empty bin borrows from the bin that
   comes first in its own random order of bins (optimal densification).
2. Equal sets are one node from here on, so thousands of copies cost one.
3. Bands of five bins put nodes into buckets. A pair of similarity 0.75 misses
   all 51 bands with a probability of about one in a million.
4. In each bucket the members are paired with a centre, a star instead of all
   pairs, and each pair is checked on the full sets.
5. A star can miss a link between two members that are both unlike the centre.
   So where a bucket still holds several groups, the sets of different groups
   are compared exactly, in blocks: no link inside a bucket is lost, and only
   links found become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored, whole_rows
from paytrail.llm.text import by_chunk, mix, windows, words
from paytrail.operators.graph import connected_components

SHINGLE_WORDS = 5
BINS = 256
BAND_ROWS = 5
BANDS = BINS // BAND_ROWS
#: Hashes of the sets that are compared as one block, about.
BLOCK_SHINGLES = 1 << 15

#: Row i holds each bin's place in the order in which empty bin i borrows.
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).astype(np.uint8)
_BIN_START = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
_BAND_SEED = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the ascending hashes of its distinct runs of five words."""
    found = words(texts)
    runs = windows(found.hash, SHINGLE_WORDS)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            one = np.sort(runs[a : b - SHINGLE_WORDS + 1])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])]
        else:
            yield windows(found.hash[a:b], b - a) if b > a else runs[:0]


def set_hash(one: np.ndarray) -> int:
    return int(mix(np.array([mix(one ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def signature(one: np.ndarray) -> np.ndarray:
    """The 256 bins of a non-empty ascending set."""
    at = np.searchsorted(one, _BIN_START)
    value = one[np.minimum(at, len(one) - 1)]
    full = (value >> np.uint64(56) == np.arange(BINS, dtype=np.uint64)) & (at < len(one))
    if not full.all():
        own, empty = np.flatnonzero(full), np.flatnonzero(~full)
        value[empty] = value[own[_ORDER[np.ix_(empty, own)].argmin(axis=1)]]
    return value


def bands(one: np.ndarray) -> np.ndarray:
    rows = signature(one)[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    key = _BAND_SEED.copy()
    for i in range(BAND_ROWS):
        key = mix(key ^ rows[:, i])
    return key.view(np.int64)


def _sketches(with_bands: bool):
    def make(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        sets = list(shingle_sets(texts))
        size = pa.array([len(x) for x in sets], pa.int64())
        node = pa.array([set_hash(x) if len(x) else None for x in sets], pa.int64())
        if with_bands:
            last = pa.array([bands(x) if len(x) else None for x in sets], pa.list_(pa.int64()))
        else:
            last = pa.array([x.tobytes() for x in sets], pa.binary())
        return pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(rows.num_columns - 1)), size, node, last],
                                          [*rows.schema.names[:-1], "n_shingles", "node", "bands" if with_bands else "shingles"])

    return by_chunk("text", make)


def _similar(least: int):
    """Keeps pairs whose sets share at least ``least`` percent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= least * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _block_links(percent: int):
    """Linked pairs of different groups between two blocks of sets, by one
    product of their incidence matrices over the hashes that both hold."""

    def side(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = block.values
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("shingles")]
        size = np.array([len(x) for x in sets])
        return (rows.field("node").to_numpy(), rows.field("grp").to_numpy(), size,
                np.concatenate(sets), np.repeat(np.arange(len(sets)), size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                (a, ga, na, ha, ra), (b, gb, nb, hb, rb) = side(x), side(y)
                both = np.intersect1d(ha, hb)
                shared = np.zeros((len(a), len(b)), np.float32)
                for i in range(0, len(both), 8192):
                    part, m = both[i : i + 8192], []
                    for h, r, n in ((ha, ra, len(a)), (hb, rb, len(b))):
                        at = np.minimum(np.searchsorted(part, h), len(part) - 1)
                        hit = part[at] == h
                        m.append(np.zeros((n, len(part)), np.float32))
                        m[-1][r[hit], at[hit]] = 1
                    shared += m[0] @ m[1].T
                union = na[:, None] + nb[None, :] - shared
                i, j = np.nonzero((100 * shared >= percent * union) & (ga[:, None] != gb[None, :]))
                yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j])], ["a", "b"])

    return run


def _between_groups(buckets: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links between different groups whose nodes share a bucket.

    Buckets that hold several groups and overlap form a family. Its sets are
    packed into blocks of bounded size, large groups in blocks of their own, and
    blocks are compared as wholes; blocks of the same group never are.
    """
    member = buckets.join(groups, F.col("node") == F.col("vertex"), "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("grp"))
    state = member.groupBy("bucket").agg(F.min("grp").alias("g"), F.max("grp").alias("h"), F.min("node").alias("c")).filter("g < h")
    open_ = stored(member.join(state.select("bucket", "c"), "bucket"), "open-buckets")
    family = connected_components(open_.select(F.col("c").alias("a"), F.col("node").alias("b")).distinct())
    nodes = (open_.select("node", "grp").distinct().join(family, F.col("node") == F.col("vertex"))
             .select("node", "grp", F.col("component").alias("family")).join(sets, "node"))
    nodes = stored(nodes.select("family", "grp", "node", "n_shingles", "shingles"), "families")
    size = nodes.groupBy("family", "grp").agg(F.sum("n_shingles").alias("of_grp"))
    small = size.filter(F.col("of_grp") < BLOCK_SHINGLES).groupBy("family").agg(F.sum("of_grp").alias("of_small"))
    large = F.col("of_grp") >= BLOCK_SHINGLES
    plan = size.join(small, "family", "left").select(
        F.col("family").alias("f"), F.col("grp").alias("g"), F.when(large, F.col("grp")).alias("only"),
        F.ceil(F.when(large, F.col("of_grp")).otherwise(F.col("of_small")) / BLOCK_SHINGLES).alias("blocks"))
    keyed = nodes.join(plan, (F.col("family") == F.col("f")) & (F.col("grp") == F.col("g"))).withColumn(
        "block", F.xxhash64("family", "only", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    packed = stored(
        keyed.groupBy("block").agg(F.any_value("family").alias("family"), F.any_value("only").alias("only"),
                                   F.collect_list(F.struct("node", "grp", "shingles")).alias("rows")), "blocks")
    x, y = (packed.select("family", F.col("block").alias(f"block_{i}"), F.col("only").alias(f"only_{i}")) for i in "xy")
    pairs = x.join(y, "family").filter((F.col("block_x") <= F.col("block_y")) & ~F.coalesce(F.col("only_x") == F.col("only_y"), F.lit(False)))
    x, y = (packed.select(F.col("block").alias(f"block_{i}"), F.col("rows").alias(f"rows_{i}")) for i in "xy")
    found = pairs.select("block_x", "block_y").join(x, "block_x").join(y, "block_y").select("rows_x", "rows_y")
    return stored(found.mapInArrow(_block_links(percent), "a long, b long"), "links")


def find_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash (xxhash64 of
    the text), n_shingles, grp (null without words) and component_id (the
    group's smallest doc_id; without words the row's own)."""
    spark = prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketch = stored(
        rows.mapInArrow(_sketches(True), "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"),
        "near-duplicates",
    )
    filled = sketch.filter("node is not null")
    nodes = filled.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("one"), F.max("n_shingles").alias("n"))

    entries = (filled.groupBy("node").agg(F.any_value("bands").alias("bands"))
               .select("node", F.explode("bands").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("bucket")
    buckets = stored(entries.join(shared, "bucket"), "buckets")
    wanted = (nodes.join(buckets.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("one.doc_id").alias("d"), F.col("one.text_hash").alias("h")))
    sets = stored(
        rows.join(wanted.select("d", "h"), F.col("text_hash").eqNullSafe(F.col("h")) & F.col("doc_id").eqNullSafe(F.col("d")), "left_semi")
        .dropDuplicates(["doc_id", "text_hash"]).select("text")
        .mapInArrow(_sketches(False), "n_shingles long, node long, shingles binary"),
        "sets",
    )
    buckets = stored(buckets.join(sets.select("node", "n_shingles"), "node"), "sized-buckets")

    # A star around each bucket's smallest node, which is mostly the same one in all bands.
    first = buckets.groupBy("bucket").agg(F.min("node").alias("c"), F.min_by("n_shingles", "node").alias("cn"))
    star = (
        buckets.join(first, "bucket")
        .filter((F.col("node") > F.col("c")) & (100 * F.least("n_shingles", "cn") >= percent * F.greatest("n_shingles", "cn")))
        .select(F.col("c").alias("a"), F.col("node").alias("b")).distinct()
    )
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    links = stored(
        star.join(right, "b").join(left, "a").select("a", "b", "set_a", "set_b").mapInArrow(_similar(percent), "a long, b long"), "links")
    groups = stored(connected_components(links), "groups")
    rest = _between_groups(buckets.select("bucket", "node"), sets, groups, percent)
    if not rest.isEmpty():
        groups = stored(connected_components(links.unionByName(rest)), "groups")

    named = nodes.join(groups, F.col("node") == F.col("vertex"), "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("grp"))
    least = named.groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    label = stored(named.join(least, "grp").select("node", "grp", "component_id"), "labels")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketch.select("doc_id", "text_hash", "n_shingles", "node").join(label, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", "grp", own.alias("component_id"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id of its group) and kept (doc_id is
    component_id).

    Rows without a word are groups of their own. Rows that share a doc_id are
    told apart by their texts; a null doc_id can be in a group but doesn't name
    one unless all its members are null, and is never marked as kept.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return find_groups(docs, percent).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def keep_one(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest doc_id; rows without a word all stay."""
    key = F.xxhash64("doc_id", "text_hash")
    rows = stored(find_groups(docs, percent).filter("grp is not null").groupBy("grp", "doc_id", key.alias("key")).agg(
        F.count(F.lit(1)).alias("n")), "grouped")
    chosen = stored(rows.groupBy("grp").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "n")).alias("one")), "chosen")
    dropped = stored(rows.join(chosen, "grp").filter("key <> one.key").select(F.col("key").alias("key")), "dropped")
    repeated = stored(chosen.filter("one.n > 1").select(F.col("one.key").alias("key")), "repeated")
    keyed = whole_rows(docs, key=F.xxhash64("doc_id", F.xxhash64("text")))
    if repeated.isEmpty():
        return keyed.join(dropped, "key", "left_anti").select("row.*")
    once = keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(dropped.unionByName(repeated), "key", "left_anti").unionByName(once).select("row.*")
