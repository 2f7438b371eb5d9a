"""Reproducible splits, permutations and minibatch assignment.

Draws are hashes of (seed, key), so an assignment depends only on the seed
and the key, never on partitioning.  A global rank (needed for "exactly the
first n rows" and for contiguous batches) would, as a plain
``row_number()`` without a partition, run in a single task; instead rows
are cut into buckets that are monotone in the ordering, ranked within
their bucket, and shifted by the row count of all earlier buckets (a
table with one row per bucket).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.random import uniform
from keelson.operators.sizing import broadcast_if_small

DEFAULT_BUCKETS = 256
# Rows per bucket aimed at when the bucket count is derived from the row count.
ROWS_PER_BUCKET = 50_000


def buckets_for(rows: int) -> int:
    """Bucket count for a global rank over ``rows`` rows; buckets keep their size as rows grow."""
    return rows // ROWS_PER_BUCKET + 1


def global_rank(df: DataFrame, order: list[Column], bucket: Column,
                partition: list[str] | None = None, out: str = "rank") -> DataFrame:
    """Adds a dense 0-based rank by ``order`` within ``partition`` (or globally).

    ``bucket`` must be non-decreasing in ``order``.  Only the per-bucket
    counts travel to the offset window; rows are ranked per bucket.
    """
    part = partition or []
    d = df.withColumn("_gr_bucket", bucket)
    counts = d.groupBy(*part, "_gr_bucket").agg(F.count(F.lit(1)).alias("_gr_n"))
    wo = Window.partitionBy(*part).orderBy("_gr_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_gr_bucket",
                            F.coalesce(F.sum("_gr_n").over(wo), F.lit(0)).alias("_gr_off"))
    w = Window.partitionBy(*part, "_gr_bucket").orderBy(*order)
    return (d.withColumn("_gr_rn", F.row_number().over(w) - 1)
             .join(broadcast_if_small(offsets), [*part, "_gr_bucket"])
             .withColumn(out, (F.col("_gr_off") + F.col("_gr_rn")).cast("long"))
             .drop("_gr_bucket", "_gr_rn", "_gr_off"))


def random_split(df: DataFrame, key: str, weights=(0.7, 0.3), names=("train", "validation"),
                 seed: int = 42) -> DataFrame:
    """Adds ``split``: each row independently lands in a part with probability
    proportional to its weight, decided by u(seed, key)."""
    total = float(sum(weights))
    u = uniform(seed, "random_split", key)
    expr = F.lit(names[-1])
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn("split", expr)


def shuffle_positions(df: DataFrame, key: str, seed: int = 42,
                      buckets: int = DEFAULT_BUCKETS, salt: str = "shuffle",
                      partition: list[str] | None = None) -> DataFrame:
    """Adds ``position``: the row's place in a uniform random permutation
    (order by u(seed, key), ties by key)."""
    keys = [F.col(p) for p in (partition or [])]
    u = uniform(seed, salt, *keys, key)
    d = df.withColumn("_sh_u", u)
    return global_rank(d, [F.col("_sh_u"), F.col(key)],
                       F.floor(F.col("_sh_u") * F.lit(buckets)).cast("int"),
                       partition, out="position").drop("_sh_u")


def shuffle_split(df: DataFrame, key: str, n_train: int = 700, seed: int = 42) -> DataFrame:
    """Exactly the first ``n_train`` rows of a random permutation are 'train'."""
    return (shuffle_positions(df, key, seed, buckets=buckets_for(df.count()))
            .withColumn("split", F.when(F.col("position") < F.lit(n_train), F.lit("train"))
                        .otherwise(F.lit("test"))))


def _order_buckets(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Bucket edges for ``col`` at approximate quantiles (non-decreasing buckets)."""
    if buckets <= 1:
        return [float("-inf"), float("inf")]
    qs = [i / buckets for i in range(1, buckets)]
    # Cuts may be off by a quarter of a bucket, so that buckets stay even however many there are.
    error = min(0.001, 0.25 / buckets)
    cuts = sorted(set(v for v in df.approxQuantile(col, qs, error) if v is not None))
    splits = [float("-inf"), *[float(c) for c in cuts], float("inf")]
    return splits


def rank_by(df: DataFrame, col: str, buckets: int = DEFAULT_BUCKETS, out: str = "rank"
            ) -> DataFrame:
    """Adds a global dense rank of rows by ``col`` (unique, non-null)."""
    splits = _order_buckets(df, col, buckets)
    d = df.withColumn("_rb_val", F.col(col).cast("double"))
    if len(splits) < 3:
        # One bucket (nulls, if any, first); the key stays data-dependent so the
        # offset join remains an equi-join.
        d = d.withColumn("_rb_bucket", F.when(F.col("_rb_val").isNotNull(), F.lit(0.0))
                         .otherwise(F.lit(-1.0)))
    else:
        d = Bucketizer(splits=splits, inputCol="_rb_val", outputCol="_rb_bucket").transform(d)
    return global_rank(d, [F.col(col)], F.col("_rb_bucket"), out=out).drop("_rb_val",
                                                                          "_rb_bucket")


def contiguous_batches(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Adds ``batch``: rows ordered by ``key`` cut into k slices of floor(n/k) rows,
    the last slice taking the remainder (every row when n < k)."""
    n = df.count()
    size = n // k
    ranked = rank_by(df, key, buckets=buckets_for(n))
    if size == 0:
        return ranked.withColumn("batch", F.lit(k - 1)).drop("rank")
    return (ranked.withColumn("batch", F.least(F.floor(F.col("rank") / F.lit(size)),
                                               F.lit(k - 1)).cast("int"))
                  .drop("rank"))


def epoch_batches(df: DataFrame, key: str, size: int = 50, epochs: int = 3,
                  seed: int = 42) -> DataFrame:
    """One row per (epoch, row): a fresh permutation per epoch, cut into
    consecutive batches of ``size`` rows."""
    d = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    d = d.withColumn("epoch", F.col("epoch").cast("int"))
    ranked = shuffle_positions(d, key, seed, salt="epoch_batches", partition=["epoch"],
                               buckets=buckets_for(df.count()))
    return ranked.select("epoch", key,
                         F.floor(F.col("position") / F.lit(size)).cast("int").alias("batch"))
