"""Seeded pseudo-random draws as Column expressions.

A draw is a hash of the seed, the draw's name and the row's key, so it is the
same under any partitioning and on every recomputation of a lost task, unlike
``rand(seed)``, which depends on the row's position in its partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def row_key(*cols: str | Column) -> Column:
    """A 64-bit key over whole row values, equal for identical rows."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform(seed: int, name: str, key: Column) -> Column:
    """A double uniform in [0, 1) determined by seed, draw name and key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, name: str, key: Column, lo: int, hi: int) -> Column:
    """An integer uniform over lo..hi, both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, name, key) * (hi - lo + 1))).cast("long")


def weighted_choice(
    seed: int, name: str, key: Column, items: Sequence[str | None], weights: Sequence[float]
) -> Column:
    """One of ``items`` with the given weights (normalised to sum to 1)."""
    u = uniform(seed, name, key)
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for item, weight in zip(items[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(item)) if expr is None else expr.when(cond, F.lit(item))
    last = F.lit(items[-1])
    return last if expr is None else expr.otherwise(last)


def standard_normal(seed: int, name: str, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, name + ":u1", key)  # in (0, 1]
    u2 = uniform(seed, name + ":u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hex_digits(seed: int, name: str, key: Column, n: int) -> Column:
    """``n`` lower-case hex digits drawn from the seed, name and key."""
    digest = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(name), key.cast("string")), 256)
    return F.substring(digest, 1, n)
