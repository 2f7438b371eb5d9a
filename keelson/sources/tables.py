"""Parquet table access and a few write helpers.

Tables are read by name from a data folder (``<data_dir>/<name>.parquet``).
Reads stay lazy so Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet; by default an existing path is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table and return a fresh scan of it (cuts the lineage)."""
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)
