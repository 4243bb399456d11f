"""Documents packed into training sequences of fixed capacity.

Best fit with conflicts: longest first, each document goes to the sequence with
the least room that still holds it. Sequences are kept in order of their room;
bitmaps say which sources and duplicate clusters each one holds, and the search
goes on to the next larger room until there is no conflict. A sequence takes one document
of a duplicate cluster and four of a source at most.

Documents are dealt to shards by a hash, and every shard is packed alone. With
thousands of documents each, only the last few sequences of a shard stay open.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare

SHARD_ROWS = 8192
PER_SOURCE = 4


def best_fit(sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int, per_source: int = PER_SOURCE) -> list[int]:
    """The sequence of each document; sizes must not exceed the capacity.

    Sources and clusters are numbered from 0; -1 conflicts with nothing.
    """
    out = [0] * len(sizes)
    rooms: list[tuple[int, int]] = []  # (room, sequence), ascending
    full: list[int] = []  # bits of the clusters and the sources that a sequence can't take again
    held: list[list[int]] = []  # bits of the sources it holds once, twice, ...
    shift = max(clusters, default=-1) + 1
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source = sizes[i], 1 << shift + sources[i] if sources[i] >= 0 else 0
        cluster = 1 << clusters[i] if clusters[i] >= 0 else 0
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and full[rooms[at][1]] & (source | cluster):
            at += 1
        if at < len(rooms):
            room, one = rooms.pop(at)
        else:
            room, one = capacity, len(full)
            full.append(0)
            held.append([0] * per_source)
        if room > size:
            insort(rooms, (room - size, one))
        level = next(k for k, bits in enumerate(held[one]) if not bits & source)
        held[one][level] |= source
        full[one] |= cluster | (source if level == per_source - 1 else 0)
        out[i] = one
    return out


def pack_documents(docs: DataFrame, size: Column, cluster: Column, capacity: int, per_source: int = PER_SOURCE) -> DataFrame:
    """One row per piece of a document: doc_id, sequence, place (within the
    sequence, from 0), start and length (of the piece within the document).

    docs: doc_id, source and what ``size`` and ``cluster`` need. A document
    longer than the capacity fills whole sequences, and its rest is packed like
    others. Sizes that are null or below 1 count as 1. Null sources and clusters
    conflict with nothing.
    """
    prepare(docs.sparkSession)
    rows = docs.select(
        "doc_id", F.xxhash64("source").alias("source"), F.col("source").isNull().alias("no_source"),
        cluster.cast("long").alias("cluster"), F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).alias("size"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))

    def run(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "cluster", "size"], kind="stable", na_position="first").reset_index(drop=True)
        whole, rest = np.divmod(shard["size"].to_numpy(), capacity)
        source = np.where(shard.no_source, -1, pd.factorize(shard.source)[0])
        # Only clusters with several members here can conflict.
        again = shard.cluster.duplicated(keep=False) & shard.cluster.notna()
        cluster = pd.factorize(shard.cluster.where(again))[0]
        own = np.flatnonzero(rest)
        packed = np.array(best_fit(rest[own].tolist(), source[own].tolist(), cluster[own].tolist(), capacity, per_source), np.int64)
        alone = np.repeat(np.arange(len(shard)), whole)
        piece = np.arange(len(alone)) - np.repeat(np.cumsum(whole) - whole, whole)
        first = packed.max(initial=-1) + 1
        out = pd.DataFrame({
            "doc_id": shard.doc_id.iloc[np.concatenate([own, alone])].astype("Int64").to_numpy(),
            "sequence": np.concatenate([packed, first + np.arange(len(alone))]) * shards + key[0],
            "start": np.concatenate([whole[own], piece]) * capacity,
            "length": np.concatenate([rest[own], np.full(len(alone), capacity)])})
        out["place"] = out.groupby("sequence").cumcount().astype("int32")
        return out

    shard = F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(shards))
    return rows.groupBy(shard.alias("shard")).applyInPandas(run, "doc_id long, sequence long, start long, length long, place int")
