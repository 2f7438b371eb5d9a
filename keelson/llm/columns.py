"""Results that stand beside whatever columns a table already has."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ = ("doc_id", "text")


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def adds(*results: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For an operator that reads ids and texts of documents and adds columns to them.

    The other columns go by numbers while it works, so none clashes with its
    own.  A column that is already called like a result is replaced.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *more: object) -> DataFrame:
            kept = {name: name if name in READ else f"other_{place}" for place, name in enumerate(docs.columns) if name.lower() not in results}
            found = operator(docs.select(*[_named(name).alias(aside) for name, aside in kept.items()]), *more)
            return found.select(*[F.col(aside).alias(name) for name, aside in kept.items()], *results)
        return run
    return wrap
