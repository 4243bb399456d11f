"""Nearest vectors by inner product with an adaptive dimension scan.

Vectors gain one component that makes all of them equally long, so the largest
inner product is the smallest distance. A bounded sample gives the centres of
lists and a random rotation; every vector then goes to the list of its nearest
centre. Lists are cut into blocks of bounded size, and each query visits
the lists with the nearest centres. How many it visits follows from the sample:
as many as hold 97 % of the true neighbours there.

A query's nearest vectors in the sample bound the distance of its nearest vectors
in the whole table, and are candidates themselves, so no query finds too few. After the rotation any few components show a random part of a
distance. The scan reads the components in column blocks and drops a candidate as
soon as the distance so far is more than chance allows for one within the bound.
Survivors are compared by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored

#: Vectors that the centres are fitted on, at most.
SAMPLE = 20_000
#: Vectors a list, about, until the sample allows no more lists.
LIST_ROWS = 500
#: Share of a sample's true neighbours that must lie in the lists a query visits.
TARGET_RECALL = 0.97
TRIALS = 500
BLOCK_ROWS = 2048
COLUMNS = 16
#: Standard deviations of the distance test.
CERTAINTY = 3.0
#: Share of surviving pairs below which they are followed one by one.
FEW = 0.02


class Space:
    """The rotation and the centres of the lists."""

    def __init__(self, sample: np.ndarray, rows: int, longest: float, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.dims = sample.shape[1]
        self.longest = longest
        self.rotation = np.linalg.qr(draw.standard_normal((self.dims + 1, self.dims + 1)))[0].astype(np.float32)
        self.sample = points = self.turn(sample)
        lists = int(np.clip(min(rows / LIST_ROWS, len(points) / 16), 1, 4096))
        self.centres = points[draw.choice(len(points), lists, replace=False)] if len(points) else points
        for _ in range(8 if lists > 1 else 0):
            near = self.lists(points, 1)[:, 0]
            sums = np.stack([np.bincount(near, c, lists) for c in points.T], axis=1)
            full = np.bincount(near, minlength=lists)
            self.centres = np.where(full[:, None] > 0, sums / np.maximum(full, 1)[:, None], self.centres).astype(np.float32)

    def turn(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors of equal length; queries gain a zero instead."""
        rest = np.zeros(len(v)) if query else np.sqrt(np.maximum(self.longest**2 - (v.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([v, rest]).astype(np.float32) @ self.rotation

    def lists(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest centres of each point."""
        far = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        n = min(n, len(self.centres))
        return np.argpartition(far, n - 1, axis=1)[:, :n]

    def bounds(self, points: np.ndarray, keep: int) -> np.ndarray:
        """Squared distances within which each query has ``keep`` others, at least."""
        if len(self.sample) <= keep:
            return np.full(len(points), np.inf)
        # One more than asked for, as the query may be in the sample itself.
        cut = [np.partition(_apart(points[i : i + 256], self.sample), keep, axis=1)[:, keep] for i in range(0, len(points), 256)]
        return np.concatenate(cut or [np.zeros(0)]).astype(float)

    def probes(self, sample: np.ndarray, keep: int) -> int:
        """Lists to visit so that TARGET_RECALL of the sample's neighbours are met."""
        if len(sample) <= keep or len(self.centres) == 1:
            return len(self.centres)
        q, home = sample[:TRIALS], self.lists(self.turn(sample), 1)[:, 0]
        score = q @ sample.T
        score[np.arange(len(q)), np.arange(len(q))] = -np.inf
        near = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
        far = (self.centres**2).sum(axis=1) - 2 * self.turn(q, True) @ self.centres.T
        place = np.argsort(np.argsort(far, axis=1), axis=1)
        return int(np.quantile(np.take_along_axis(place, home[near], axis=1), TARGET_RECALL, method="higher")) + 1


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _most(seen: int, dims: int) -> float:
    """The part of a squared distance that ``seen`` random components hold at most, by the test."""
    return min(1.0, seen / dims + CERTAINTY * (2 * seen * (dims - seen) / (dims + 2)) ** 0.5 / dims)


def scan(q: np.ndarray, x: np.ndarray, keep: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of q, row of x) that can be among the ``keep`` nearest;
    ``bound``: squared distances beyond which no candidate counts."""
    dims, seen, far = q.shape[1], 0, np.float32(0)
    bound = bound * (1 + 1e-5) + 1e-6
    while True:
        to = min(seen + COLUMNS, dims)
        far, seen = far + _apart(q[:, seen:to], x[:, seen:to]), to
        near = far <= (bound * _most(seen, dims))[:, None]
        if seen == dims or np.count_nonzero(near) < FEW * near.size:
            break
    if seen == dims and len(x) > keep and np.count_nonzero(near) > 2 * keep * len(q):
        near &= far <= (np.partition(far, keep, axis=1)[:, keep] * (1 + 1e-5) + 1e-6)[:, None]
    row, col = np.nonzero(near)
    sums = far[row, col]
    while seen < dims:
        to = min(seen + COLUMNS, dims)
        sums = sums + ((q[row, seen:to] - x[col, seen:to]) ** 2).sum(axis=1)
        stay = sums <= bound[row] * _most(to, dims)
        row, col, sums, seen = row[stay], col[stay], sums[stay], to
    return row, col


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding): one finite, non-zero vector per vec_id, all of the usual length."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)")
    usual = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.filter(F.size("embedding") == (usual.n if usual else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(vectors: DataFrame, is_query, keep: int = 20) -> DataFrame:
    """For each vector of (vec_id, embedding) that the condition ``is_query``
    picks, the ``keep`` others with the largest inner product: query_id, rank
    (from 1), vec_id, score. Ties go to the smaller vec_id.

    Null, zero and non-finite vectors take no part, nor do those of an unusual
    length. A repeated vec_id counts once, with the smallest of its vectors.
    """
    spark = prepare(vectors.sparkSession)
    rows = stored(usable(vectors), "vectors")
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "embedding").toArrow()
    sample_ids = sample.column(0).to_numpy()
    sample = _matrix(sample.column(1).combine_chunks()) if total else np.zeros((0, 1))
    longest = rows.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    fitted = Space(sample, total, float(longest or 0) ** 0.5)
    probes = fitted.probes(sample, keep)
    space = spark.sparkContext.broadcast(fitted)
    known = spark.sparkContext.broadcast((sample_ids, sample))

    def to_lists(n: int, query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    points = space.value.turn(_matrix(batch.column(1)), query)
                    near = space.value.lists(points, n)
                    every = np.repeat(np.arange(len(near)), near.shape[1])
                    bound = space.value.bounds(points, keep) if query else np.zeros(len(points))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(every)), batch.column(1).take(pa.array(every)), pa.array(bound[every]), pa.array(near.ravel(), pa.int32())],
                        ["vec_id", "embedding", "bound", "list"])
        return run

    schema = "vec_id long, embedding array<double>, bound double, list int"
    member = stored(rows.mapInArrow(to_lists(1, False), schema), "lists")
    query = stored(rows.filter(is_query).mapInArrow(to_lists(probes, True), schema), "queries")

    def packed(df: DataFrame, name: str) -> DataFrame:
        """Blocks of about BLOCK_ROWS rows of one list."""
        sizes = df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
        return stored(
            df.join(F.broadcast(sizes), "list")  # one row per list, at most 4096
            .groupBy("list", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "embedding", "bound")).alias(name)).select("list", name), name)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                qi, xi = (side.values.field("vec_id").to_numpy() for side in (left, right))
                q, x = (_matrix(side.values.field("embedding")) for side in (left, right))
                turned, bound = space.value.turn(x), left.values.field("bound").to_numpy()
                for i in range(0, len(q), 256):
                    row, col = scan(space.value.turn(q[i : i + 256], True), turned, keep, bound[i : i + 256])
                    row = row + i
                    other = qi[row] != xi[col]
                    row, col = row[other], col[other]
                    score = np.concatenate([np.einsum("ij,ij->i", q[row[k : k + 65536]], x[col[k : k + 65536]]) for k in range(0, len(row), 65536)] or [[]])
                    order = np.lexsort((xi[col], -score, row))
                    row, col, score = row[order], col[order], score[order]
                    best = np.arange(len(row)) - np.searchsorted(row, row) < keep
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(qi[row[best]], pa.int64()), pa.array(xi[col[best]], pa.int64()), pa.array(score[best], pa.float64())],
                        ["query_id", "vec_id", "score"])

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xi, x = known.value
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                qi, q = part.column(0).to_numpy(), _matrix(part.column(1))
                far = _apart(space.value.turn(q, True), space.value.sample)
                near = np.argpartition(far, min(keep, len(x) - 1), axis=1)[:, : keep + 1]
                row, col = np.repeat(np.arange(len(q)), near.shape[1]), near.ravel()
                other = qi[row] != xi[col]
                row, col = row[other], col[other]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qi[row], pa.int64()), pa.array(xi[col], pa.int64()), pa.array(np.einsum("ij,ij->i", q[row], x[col]), pa.float64())],
                    ["query_id", "vec_id", "score"])

    blocks = packed(query, "q").join(packed(member, "x"), "list").select("q", "x")
    found = blocks.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(search, "query_id long, vec_id long, score double")
    found = found.unionByName(rows.filter(is_query).mapInArrow(from_sample, "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")
