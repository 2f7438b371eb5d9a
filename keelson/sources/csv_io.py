"""CSV export and import with explicit schemas.

Writing quotes any field holding the delimiter, a quote or a line break
and doubles inner quotes (``escape='"'``), so names such as
``Smith, Mrs. "Polly"`` survive; reading back uses the same options and an
explicit schema, so nothing is inferred and no column can shift.  Leading
and trailing spaces are kept on both sides (the writer would trim them by
default).  An existing output path is an error unless the caller asks
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV folder; by default an existing ``path`` raises and is left untouched."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with an explicit schema; malformed rows raise."""
    return (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
            .schema(schema).csv(path))
