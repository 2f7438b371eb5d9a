"""Sparse matrix product over coordinate tables (i, j, value).

The product is an equi-join on the inner index followed by a sum per
output cell (partial aggregation combines map-side).  Low row indexes are
far denser than high ones, so a few inner indexes may hold most of both
matrices.  The cells of such a dense index are dealt out on a grid: left
cells to its rows, right cells to its columns, and each square is joined by
itself.  The grid follows from the cell counts, so no square has more than about
``cells`` on a side, however dense the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.sizing import broadcast_if_small


def matrix(entries: DataFrame, matrix_id: int) -> DataFrame:
    """One matrix as (i, j, value); exact repeated rows count once."""
    return (entries.filter(F.col("matrix_id") == F.lit(matrix_id))
            .dropDuplicates(["i", "j"]).select("i", "j", "value"))


def matmul(left: DataFrame, right: DataFrame, cells: int = 10_000) -> DataFrame:
    """(i, j, value) for every cell reached by some k with both entries stored."""
    l = left.select("i", F.col("j").alias("k"), F.col("value").alias("lv"))
    r = right.select(F.col("i").alias("k"), "j", F.col("value").alias("rv"))

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("k").agg(F.ceil(F.count("*") / F.lit(cells)).cast("int").alias(name))

    # One row for each dense index that both sides hold.
    grid = broadcast_if_small(parts(l, "_rows").join(parts(r, "_cols"), "k").filter("_rows > 1 or _cols > 1"))

    def place(index: str, size: str) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(index), F.col(size)), F.lit(0)).cast("int")

    def every(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(F.col(size), F.lit(1)) - 1))

    l = l.join(grid, "k", "left").select("k", "i", "lv", place("i", "_rows").alias("_row"), every("_cols").alias("_col"))
    r = r.join(grid, "k", "left").select("k", "j", "rv", place("j", "_cols").alias("_col"), every("_rows").alias("_row"))
    return (l.join(r, ["k", "_row", "_col"])
             .groupBy("i", "j").agg(F.sum(F.col("lv") * F.col("rv")).alias("value")))
