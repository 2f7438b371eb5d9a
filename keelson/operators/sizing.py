"""Broadcasting only what is proven small.

A broadcast copies a table to every executor, so it is used only after
the table's row count has been checked against a bound.  Above the bound
the caller's join stays a shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast by default (rows here are a few hundred bytes at most).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       bound: DataFrame | None = None, per_row: int = 1) -> DataFrame:
    """``F.broadcast(df)`` when df has at most ``max_rows`` rows, else df itself.

    The count runs once on the (small, typically parameter-sized) table.
    When ``bound`` is given, its row count times ``per_row`` is used as the
    upper bound instead (for example a raw table counted from file
    metadata, in place of a derived table that would have to be computed).
    """
    if bound is not None:
        n = bound.limit(max_rows // per_row + 1).count() * per_row
    else:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
