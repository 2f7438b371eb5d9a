"""Matrix jobs over the coordinate-form ``matrix_entries`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.matrices import matmul as sparse_matmul
from keelson.operators.matrices import matrix
from keelson.sources.tables import read_table

# Matrix ids whose last three digits are 001 (n × n/2) and 002 (n/2 × n): the
# largest pair whose inner dimensions agree.
DEFAULT_LEFT = 1
DEFAULT_RIGHT = 2


def matmul(spark: SparkSession, data_dir: str, left: int = DEFAULT_LEFT,
           right: int = DEFAULT_RIGHT) -> DataFrame:
    entries = read_table(spark, data_dir, "matrix_entries")
    return sparse_matmul(matrix(entries, left), matrix(entries, right))
