"""Replay buffers over logged transitions.

The buffer of a run is its n newest transitions.  Finding them with a
window over the whole run would sort a huge run in one task, so runs are
cut into blocks of t: block row counts (a small table) say which blocks
are kept whole and how many rows the boundary block contributes, and only
that block is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.random import uniform
from keelson.operators.ordered import DEFAULT_BLOCK

BUFFER_COLUMNS = ["run_id", "t", "state", "obs", "action", "reward", "next_state",
                  "next_obs", "done"]


def last_n_per_group(df: DataFrame, key: str, order: str, n: int,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """The n rows with the largest ``order`` per ``key`` (all rows of smaller groups)."""
    blk = "_ln_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("long"))
    counts = d.groupBy(key, blk).agg(F.count(F.lit(1)).alias("_ln_n"))
    later = Window.partitionBy(key).orderBy(F.col(blk).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_ln_after", F.coalesce(F.sum("_ln_n").over(later), F.lit(0)))
                    .filter(F.col("_ln_after") < F.lit(n))
                    .select(key, blk, "_ln_after"))
    w = Window.partitionBy(key, blk).orderBy(F.col(order).desc())
    return (d.join(counts, [key, blk])
             .withColumn("_ln_rn", F.row_number().over(w))
             .filter(F.col("_ln_rn") <= F.lit(n) - F.col("_ln_after"))
             .drop(blk, "_ln_after", "_ln_rn"))


def replay_last_n(transitions: DataFrame, n: int = 10_000) -> DataFrame:
    """Each run's n newest transitions."""
    return last_n_per_group(transitions.select(*BUFFER_COLUMNS), "run_id", "t", n)


def replay_sample(buffer: DataFrame, size: int = 32, seed: int = 7) -> DataFrame:
    """Exactly ``size`` distinct rows per run with at least that many, uniformly.

    Rows are ordered by a hashed draw of (seed, run_id, t) and the first
    ``size`` are taken, so every subset is equally likely and the result
    does not depend on partitioning.  Buffers are bounded by their n, so
    the per-run window is bounded too.
    """
    u = uniform(seed, "replay_sample", "run_id", "t")
    w = Window.partitionBy("run_id").orderBy(u, F.col("t"))
    wn = Window.partitionBy("run_id")
    return (buffer.select("run_id", "t")
            .withColumn("_rs_rn", F.row_number().over(w))
            .withColumn("_rs_n", F.count(F.lit(1)).over(wn))
            .filter((F.col("_rs_n") >= size) & (F.col("_rs_rn") <= size))
            .select("run_id", "t"))
