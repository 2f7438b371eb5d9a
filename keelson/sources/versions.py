"""Keeping the current version of a record.

Raw tables hold exact re-deliveries and later corrections.  The current
version of a key is the row with the largest ordering value.  It is found
with one hash aggregation (``max_by`` over a struct of the other columns),
which combines map-side before the shuffle, so a key with many versions
never lands in one task as a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple.

    Rows that tie on the whole ordering tuple must be copies (the tables
    promise this for their natural keys), so the choice among them does
    not matter.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col("_row")[c].alias(c) for c in others]))
