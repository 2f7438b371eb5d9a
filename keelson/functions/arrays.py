"""Array-valued Column functions for scores, probabilities and indicators.

All are built-in higher-order functions evaluated in the JVM, so they need
no Python worker.  They suit the short arrays of this domain (2–16 scores,
14-slot feature vectors); wide matrix products go through
``keelson.operators.networks`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.random import uniform


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def argmax(scores) -> Column:
    """Zero-based index of the largest element; ties go to the first."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def one_hot(index, depth: int, reverse: bool = False) -> Column:
    """``depth`` doubles with 1 at ``index`` and 0 elsewhere (null index: zeros).

    With ``reverse`` the 1 is at ``depth - 1 - index``.
    """
    idx = _col(index)
    if reverse:
        idx = F.lit(depth - 1) - idx
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)),
                       lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))


def softmax(scores, temperature: float = 1.0) -> Column:
    """Probabilities proportional to exp(score / temperature), max-shifted."""
    s = _col(scores)
    t = F.lit(float(temperature))
    top = F.array_max(s)
    exps = F.transform(s, lambda x: F.exp((x - top) / t))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def logsumexp(scores) -> Column:
    """log(sum(exp(x))) computed without overflow."""
    s = _col(scores)
    top = F.array_max(s)
    return top + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))


def sample_index(probs, u: Column) -> Column:
    """Inverse-CDF draw: the first index whose cumulative probability exceeds u.

    Equal probabilities are equally likely.  A u above the (rounded) total
    falls on the last index with positive probability.
    """
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("hit"),
                     F.lit(None).cast("int").alias("last"))

    def add(seen, p):
        total, place = seen["total"] + p, seen["place"]
        return F.struct(total.alias("total"), (place + 1).alias("place"),
                        F.coalesce(seen["hit"], F.when(total > u, place)).alias("hit"),
                        F.when(p > 0, place).otherwise(seen["last"]).alias("last"))
    return F.aggregate(_col(probs), start, add, lambda seen: F.coalesce(seen["hit"], seen["last"]))


def activation(values, kind: str) -> Column:
    """Element-wise sigmoid, relu or tanh."""
    v = _col(values)
    if kind == "sigmoid":
        return F.transform(v, lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))
    if kind == "relu":
        return F.transform(v, lambda x: F.greatest(x, F.lit(0.0)))
    if kind == "tanh":
        return F.transform(v, lambda x: F.tanh(x))
    raise ValueError(f"unknown activation {kind!r}")


def element_sum(values) -> Column:
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: acc + x)


def dropout(values, keep: float, seed: int, *keys) -> Column:
    """Zero each element with probability 1 - keep and scale survivors by 1 / keep.

    Each element's draw is a hash of (seed, keys, element index), so the mask
    is fixed per row and element and does not depend on partitioning.
    """
    v = _col(values)
    if keep >= 1.0:
        return v
    k = F.lit(float(keep))
    return F.transform(v, lambda x, i: F.when(uniform(seed, "dropout", *keys, i) < k, x / k)
                       .otherwise(F.lit(0.0)))


def to_grid(values, rows: int, cols: int) -> Column:
    """A flat row-major array as ``rows`` arrays of ``cols`` elements."""
    v = _col(values)
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)),
                       lambda r: F.slice(v, r * F.lit(cols) + 1, cols))


def from_grid(grid) -> Column:
    """A grid (array of rows) back to a flat row-major array."""
    return F.flatten(_col(grid))
