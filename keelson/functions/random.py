"""Reproducible random draws as Column expressions.

``rand(seed)`` depends on how rows fall into partitions, so a rerun after
an executor loss or a change of partition count would draw differently.
Every draw here is instead a hash of ``(seed, salt, key columns…)``: the
same row gets the same number wherever and whenever it is evaluated, and
the work stays inside whole-stage code generation (``xxhash64`` is a
built-in JVM expression).

``salt`` separates independent uses of one seed (a split draw must not be
correlated with an exploration draw on the same row).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _as_cols(keys) -> list[Column]:
    return [k if isinstance(k, Column) else F.col(k) for k in keys]


def uniform(seed: int, salt: str, *keys) -> Column:
    """A draw strictly inside (0, 1), fixed by seed, salt and the key values."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *_as_cols(keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, salt: str, *keys) -> Column:
    """A standard normal draw by the Box–Muller transform of two uniforms."""
    u1 = uniform(seed, salt + "#n1", *keys)
    u2 = uniform(seed, salt + "#n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_int(seed: int, salt: str, n: Column | int, *keys) -> Column:
    """An integer drawn uniformly from 0 .. n-1."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.least(F.floor(uniform(seed, salt, *keys) * n_col), n_col - 1).cast("int")
