"""Pieces that the text classifiers share: sampled labels, and sums of word vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

find_letters = regex.compile(r"\p{L}+").findall


class WordVectors(dict):
    """Adds up a vector for each word; words repeat, so their vectors are remembered up to a limit.

    Words without a vector (None) share the first row, which stays zero.
    """

    def __init__(self, vector: Callable[[str], np.ndarray | None], width: int, limit: int = 300_000):
        super().__init__()
        self.vector, self.limit = vector, limit
        self.rows, self.used = np.zeros((1024, width), dtype=np.float32), 1

    def __missing__(self, word: str) -> int:
        vector = self.vector(word)
        if vector is None:
            self[word] = 0
            return 0
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        row = self[word] = self.used
        self.rows[row] = vector
        self.used += 1
        return row

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.used = 1
        places = [self[word] for word in words]
        return self.rows[places].sum(axis=0, dtype=np.float64)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, picked by the hash of doc_id, or all if there are fewer."""
    count = rows.count()
    return rows if count <= most else rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(most / count * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, longest: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of about ``most`` labelled documents of at most ``longest`` bytes.

    Documents with several labels count with the largest.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = docs.select("doc_id", "text").filter(F.octet_length("text").between(1, longest))
    return texts.join(F.broadcast(sampled(known, most)), "doc_id")
