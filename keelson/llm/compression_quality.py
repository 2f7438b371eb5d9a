"""Quality of a text by how well it compresses next to good and to bad examples.

Two zstandard dictionaries are built from labelled texts, one from each label.
A text is compressed with both.  The difference of the two sizes, divided by
their sum, says which examples it resembles; its own compressed share, how
repetitive it is.  A logistic curve fitted on other labelled texts turns
both into a probability.

Texts are compressed in blocks, so that a dictionary helps as much at the end
of a long text as at its start.

Defined results: a null or empty text, and every text if there is nothing to
learn from, gets the share of good texts among the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import each
from keelson.llm.word_scores import labelled_texts

# Labelled documents to learn from, and the longest text among them in bytes.
LEARN_DOCUMENTS = 8_000
LEARN_BYTES = 1 << 15
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 4096
LEVEL = 3
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    """``dictionaries`` of bad and of good texts; ``curve`` weighs the measures of a text."""

    dictionaries: tuple[bytes, bytes] | None
    curve: np.ndarray
    share: float
    compressors: list | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "compressors": None}

    def measures(self, text: str) -> np.ndarray:
        if self.compressors is None:
            self.compressors = []
            for held in self.dictionaries:
                examples = zstandard.ZstdCompressionDict(held)
                examples.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=examples, write_content_size=False, write_dict_id=False))
        data = text.encode()
        blocks = [data[start:start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]
        bad, good = (sum([len(compressor.compress(block)) for block in blocks]) for compressor in self.compressors)
        difference, packed = (bad - good) / (bad + good), (bad + good) / (2 * len(data))
        return np.array([1.0, difference, packed, packed * packed, difference * packed, 1 / len(data) ** 0.5])

    def score(self, text: str | None) -> float:
        if not text or self.dictionaries is None:
            return self.share
        return float(1 / (1 + np.exp(-np.clip(self.measures(text) @ self.curve, -500, 500))))


def _dictionary(texts: list[str]) -> bytes:
    blocks = [data[start:start + BLOCK_BYTES] for text in texts for data in (text.encode(),) for start in range(0, len(data), BLOCK_BYTES)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()


def _fitted(measures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by damped Newton steps on scaled measures."""
    scale = np.abs(measures).max(axis=0) + 1e-9
    scaled, curve = measures / scale, np.zeros(measures.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ curve, -30, 30)))
        slope = scaled.T @ (labels - chance) - 0.01 * curve
        step = np.linalg.solve(scaled.T @ (scaled * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(len(curve)), slope)
        curve = curve + step * min(1, 2 / np.abs(step).max())
    return curve / scale


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality`` from a sample of the documents it covers."""
    rows = labelled_texts(docs, labels, "quality", LEARN_DOCUMENTS, LEARN_BYTES).collect()
    share = (sum(row["label"] for row in rows) + 1) / (len(rows) + 2)
    rows = sorted({row["text"]: row for row in rows}.values(), key=lambda row: row["doc_id"])
    examples = [[row["text"] for row in rows[::2] if row["label"] == label] for label in (0, 1)]
    others = rows[1::2]
    if min(map(len, examples)) < 8 or len({row["label"] for row in others}) < 2:
        return QualityModel(None, np.zeros(0), share)
    model = QualityModel(tuple(map(_dictionary, examples)), np.zeros(0), share)
    model.curve = _fitted(np.stack([model.measures(row["text"]) for row in others]), np.array([row["label"] for row in others]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every document with ``score``, the probability that it is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in each(texts)], pa.float64())
    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))
