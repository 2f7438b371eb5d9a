"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import work_dir


def stored(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a table once, for all the steps that read it.

    Lost executors then cost their own tasks only.  Parquet takes less room
    than a checkpoint, and later steps read just the columns they need.  "zstd"
    packs tables that hold texts more tightly than "snappy".
    """
    path = f"{work_dir(rows.sparkSession, 'corpus')}/table"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
