"""Exploration-rate schedules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def inverse_decay(episode, period: int = 50, offset: int = 10) -> Column:
    """Rate set after ``episode``: 1 / (floor(episode / period) + offset)."""
    e = episode if isinstance(episode, Column) else F.col(episode)
    return F.lit(1.0) / (F.floor(e / F.lit(period)) + F.lit(offset)).cast("double")


def linear_anneal(position, start: float = 1.0, end: float = 0.1,
                  steps: int = 200_000, warmup: int = 50_000) -> Column:
    """Rate in force at 0-based step ``position``.

    The rate drops once per step after the warm-up and only after the
    action of that step, so at position n it has dropped
    max(0, n - warmup - 1) times; it never goes below ``end``.
    """
    n = position if isinstance(position, Column) else F.col(position)
    drops = F.greatest(F.lit(0), n - F.lit(warmup) - F.lit(1)).cast("double")
    return F.greatest(F.lit(float(end)),
                      F.lit(float(start)) - drops * F.lit((start - end) / steps))
