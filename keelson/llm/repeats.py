"""What the two searches for repeated passages share.

Exact copies of a text are folded into one before anything else, so a group of
copies costs as much as a single text.  Texts are named by two 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

TEXT_KEY = ["text_a", "text_b"]
# Documents without an id count as younger than all others.
NO_ID = (1 << 63) - 1


def keyed(docs: DataFrame) -> DataFrame:
    """Id, text (null: empty) and text key of every document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b"))


def repeated(found: DataFrame, occurrence: Column) -> DataFrame:
    """Rows of ``found`` whose gram has at least two different occurrences.

    Adds ``many``, the number of rows with that gram.  The grams are stored
    first: a join of two plain tables can split a gram with very many rows.
    """
    grams = stored(found.groupBy("gram").agg(F.min(occurrence).alias("low"), F.max(occurrence).alias("high"),
                                             F.count("*").alias("many")).filter("low <> high").select("gram", "many"))
    return found.join(grams, "gram")


def with_text(documents: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each text that ``rows`` name, with their columns as the array ``found``.

    ``least_id`` is the smallest id among the documents with that text.
    """
    texts = documents.groupBy(*TEXT_KEY).agg(F.first("text").alias("text"), F.min("id").alias("least_id"))
    found = rows.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct(*columns)).alias("found"))
    return texts.join(found, TEXT_KEY)


def batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) if isinstance(values, np.ndarray) else values
                                       for name, values in columns.items()})


def column(held: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return held.column(name).to_numpy(zero_copy_only=False) if isinstance(held, pa.RecordBatch) else held.column(name).to_numpy()


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: the owners 0 0 2 2 2 and their running numbers 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
