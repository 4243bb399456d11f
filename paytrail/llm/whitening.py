"""Whitening of vectors by shifted CholeskyQR.

Components are counted in 64ths and shifted to positive whole numbers, so that
sums are exact. The axes come from all distinct vectors, each once. Forming their
covariance and taking its eigenvectors would square the condition number; instead the
centred rows are made orthogonal step by step:

1. Every task adds up the products of its rows' components; Spark sums these.
2. The Cholesky factor of the sum, with a small shift so that it exists for vectors that
   fill fewer dimensions, is a triangle R; solving with R makes the rows nearly orthogonal.
3. Two more passes do the same with the rows so solved and remove what the shift left.

The factors multiply to one triangle whose singular vectors are the axes. Only matrices of
the vectors' own dimensions reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored

COMPONENTS = 16
PASSES = 3
#: Whole numbers further from zero are taken as this, so that their sums stay exact.
FURTHEST = 1 << 40
#: Share of the largest variance below which a direction counts as having none.
LEAST_VARIANCE = 1e-15


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for the usable rows of (vec_id, embedding): x = floor(64 c) + 1000000 for each component c."""
    c = lambda v: v.cast("double")
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(c(v)) < float("inf"), F.lit(False)))
    limited = lambda v: F.greatest(F.least(F.floor(c(v) * 64), F.lit(FURTHEST)), F.lit(-FURTHEST)) + 1_000_000
    rows = vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", F.transform("embedding", limited).alias("x"))
    usual = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.filter(F.size("x") == (usual.dims if usual else 0))


class Centre:
    """The mean of n vectors as a whole number and a rest, which loses no digits."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        whole = [(2 * s + n) // (2 * n) for s in sums]
        self.whole = np.array(whole, np.int64)
        self.rest = np.array([s - n * w for s, w in zip(sums, whole)], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (n x - sum)^2 over the dimensions; null if it has over 63 bits."""
        away = x - self.whole
        fits = ((self.n * away.astype(float) - self.rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        exact = self.n * np.where(fits[:, None], away, 0) - self.rest
        return pa.array((exact**2).sum(axis=1), pa.int64(), mask=~fits)


def products(rows: DataFrame, dims: int, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of t't over all rows x, where t = turn(x): one matrix a task, added up by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                t = turn(_matrix(batch.column(0)))
                total = total + t.T @ t
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(round(len(cells) ** 0.5) ** 2 if cells else dims * dims)
    for r in cells:
        out[r.cell] = r.value
    return out.reshape(round(out.size**0.5), -1)


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def axes(fit: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray, float]:
    """(unit axes as columns, their variances, sum of all variances), greatest variance first."""
    dims, eps = len(centre.whole), np.finfo(float).eps
    factors: list[np.ndarray] = []
    whole = np.eye(dims)
    for k in range(PASSES):
        known = list(factors)
        gram = products(fit, dims, lambda x: _solved(centre(x), known))
        size = np.trace(gram)
        if not size:
            return np.zeros((dims, 0)), np.zeros(0), 0.0
        # The first shift covers the rounding of sums over all rows, later ones that of a matrix near the identity.
        shift = min(11 * eps * (centre.n + dims + 1) * size, size * 1e-3) if k == 0 else 4 * eps * dims
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dims)).T)
        whole = factors[-1] @ whole
    _, stretch, turned = np.linalg.svd(whole)
    variance = stretch**2 / centre.n
    real = variance > LEAST_VARIANCE * variance[0]
    return turned.T[:, real], variance[real], float(variance.sum())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of (vec_id, embedding) and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (distinct vectors), deviation (sum of (n x - sum)^2
    over the dimensions, null beyond 63 bits), whitened (the centred vector along the component, by its
    standard deviation), explained (the component's share of all variance) and
    identity_error (greatest difference between the whitened vectors' covariance and the identity).

    Null vectors, those with null or non-finite components and those of another length than
    most are left out. Repeated vectors each get their rows but count once. Directions without variance are no components, so
    there may be fewer, and none if all vectors are equal or the table is empty.
    """
    prepare(vectors.sparkSession)
    rows = stored(whole_numbers(vectors), "whole-numbers")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = Centre(sums[0].n, [int(r.s) for r in sums])
    turned, variance, total = axes(fit, centre)
    project = turned[:, :components] / np.sqrt(variance[:components])
    count = project.shape[1]
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(products(fit, count, lambda x: centre(x) @ project) / centre.n - np.eye(count)).max())
    explained = variance[:count] / total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                every, m = pa.array(np.repeat(np.arange(len(x)), count)), len(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(every), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * count, centre.n)), centre.deviation(x).take(every), pa.array((centre(x) @ project).ravel()),
                     pa.array(np.tile(explained, m)), pa.array(np.full(m * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
