"""Ordered computations within groups that may be very large.

A window partitioned only by a group key sends the whole group to one
task.  Logs are skewed (one run can hold a tenth or more of all steps), so
the helpers here split each group into blocks of consecutive positions,
run the window per (group, block), and carry what crosses a block edge
through a per-block summary that is far smaller than the data:

* ``prefix_sums``       – running totals (exact block offsets);
* ``linear_recurrence`` – y[p] = x[p] + f·y[p±1] (discounted returns,
  exponential moving averages), computed in chunks short enough that the
  powers of f never underflow, with the carry between chunks passed on by
  the chunk summary.

Positions must be dense 0-based integers within each group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _cols(names) -> list[Column]:
    return [F.col(n) for n in names]


def prefix_sums(df: DataFrame, keys: list[str], pos: str, values: dict[str, str],
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds inclusive running sums: ``values`` maps output name -> input column."""
    blk = "_ps_blk"
    d = df.withColumn(blk, F.floor(F.col(pos) / F.lit(block)).cast("long"))
    w = Window.partitionBy(*keys, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    for out, src in values.items():
        d = d.withColumn(f"_ps_in_{out}", F.sum(F.col(src)).over(w))
    sums = d.groupBy(*keys, blk).agg(
        *[F.sum(F.col(src)).alias(f"_ps_tot_{out}") for out, src in values.items()])
    wb = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, blk, *[
        F.coalesce(F.sum(f"_ps_tot_{out}").over(wb), F.lit(0)).alias(f"_ps_off_{out}")
        for out in values])
    d = d.join(sums, [*keys, blk])
    for out in values:
        d = d.withColumn(out, F.col(f"_ps_in_{out}") + F.col(f"_ps_off_{out}"))
    return d.drop(blk, *[f"_ps_in_{o}" for o in values], *[f"_ps_off_{o}" for o in values])


def _chunk_length(factor: float) -> int:
    """Rows per chunk so that factor**chunk stays near e**-345 (far from underflow)."""
    return max(1, int(345.0 / -math.log(factor)))


def linear_recurrence(df: DataFrame, keys: list[str], pos: str, value: str, factor: float,
                      out: str, reverse: bool = False) -> DataFrame:
    """Adds ``out`` = y with y[p] = value[p] + factor * y[p + 1] (``reverse``)
    or y[p] = value[p] + factor * y[p - 1] (forward), within each key group.

    ``factor`` must lie in [0, 1].  Inside a chunk the closed form
    sum(value * factor**offset) is exact and its powers stay above 1e-150.
    Across chunks the carry is factor**chunk * (next chunk + factor**chunk *
    the one after); later chunks are scaled by less than 1e-300 and cannot
    change a double result.
    """
    if not 0.0 <= factor <= 1.0:
        raise ValueError("factor must lie in [0, 1]")
    if factor == 0.0:
        return df.withColumn(out, F.col(value).cast("double"))
    if factor == 1.0:
        if not reverse:
            return prefix_sums(df, keys, pos, {out: value})
        totals = df.groupBy(*keys).agg(F.sum(value).alias("_lr_total"))
        incl = prefix_sums(df, keys, pos, {"_lr_incl": value}).join(totals, keys)
        return (incl.withColumn(out, F.col("_lr_total") - F.col("_lr_incl") + F.col(value))
                    .drop("_lr_total", "_lr_incl"))

    c = _chunk_length(factor)
    f = F.lit(float(factor))
    fc = factor ** c
    chunk, off = "_lr_chunk", "_lr_off"
    d = (df.withColumn(chunk, F.floor(F.col(pos) / F.lit(c)).cast("long"))
           .withColumn(off, (F.col(pos) - F.col(chunk) * F.lit(c)).cast("double")))
    w = Window.partitionBy(*keys, chunk).orderBy(pos)
    if reverse:
        # Running totals from the chunk's end: a frame that ends at the current row
        # grows by one value per row, one that starts there is summed anew each time.
        back = Window.partitionBy(*keys, chunk).orderBy(F.desc(pos))
        inner = F.sum(F.col(value) * F.pow(f, F.col(off))).over(
            back.rowsBetween(Window.unboundedPreceding, 0)) / F.pow(f, F.col(off))
        head = F.sum(F.col(value) * F.pow(f, F.col(off)))
    else:
        top = F.lit(float(c - 1))
        inner = F.sum(F.col(value) * F.pow(f, top - F.col(off))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)) / F.pow(f, top - F.col(off))
        head = F.sum(F.col(value) * F.pow(f, top - F.col(off)))
    d = d.withColumn("_lr_inner", inner)
    summary = d.groupBy(*keys, chunk).agg(head.alias("_lr_head"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    step = F.lead if reverse else F.lag
    carry = (F.coalesce(step("_lr_head", 1).over(wc), F.lit(0.0))
             + F.lit(fc) * F.coalesce(step("_lr_head", 2).over(wc), F.lit(0.0)))
    summary = summary.select(*keys, chunk, carry.alias("_lr_carry"))
    d = d.join(summary, [*keys, chunk])
    if reverse:
        dist = F.lit(float(c)) - F.col(off)
    else:
        dist = F.col(off) + F.lit(1.0)
    d = d.withColumn(out, F.col("_lr_inner") + F.pow(f, dist) * F.col("_lr_carry"))
    return d.drop(chunk, off, "_lr_inner", "_lr_carry")
