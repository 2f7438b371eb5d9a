"""Language of a text by word frequencies, with character n-grams for unknown words.

Each word that the model knows adds the logarithm of its frequency in every
language.  Any other word is scored by its character n-grams: by the longest
ones of which the model knows any, else by the next shorter ones.

Learning counts the words of a sample of labelled documents in Spark.  The most
frequent words of each language are the model; its n-grams are counted in these.

Defined results: a text without a letter (null, empty, digits) is ``und`` with
score 0, and so is every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.columns import adds
from keelson.llm.text import each, remembered
from keelson.llm.word_scores import WordVectors, find_letters, sampled

# Labelled documents that are counted, and words kept of each language.
LEARN_DOCUMENTS = 40_000
WORDS_EACH = 20_000
LONGEST_GRAM = 4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def word_vector(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"<{word}>"
        for length in range(LONGEST_GRAM, 0, -1):
            held = [found for start in range(len(marked) - length + 1) if (found := self.grams.get(marked[start:start + length])) is not None]
            if held:
                return np.mean(held, axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = find_letters((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = remembered(self, lambda: WordVectors(self.word_vector, len(self.languages))).total(words)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, language in zip(held.column("text").to_pylist(), held.column("lang").to_pylist()):
            counts[language].update(find_letters(text.lower()))
        for language, words in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(words), "word": list(words), "count": list(words.values())})


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    total = np.sum(list(counts.values()), axis=0) + 0.5 * len(counts)
    return {key: np.log((count + 0.5) / total).astype(np.float32) for key, count in counts.items()}


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the languages named in ``lang``, from the texts of ``labelled``."""
    texts = sampled(labelled.filter("lang is not null and text is not null"), LEARN_DOCUMENTS).select("text", "lang")
    counts = texts.mapInArrow(_count_words, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = counts.withColumn("place", place).filter(F.col("place") <= WORDS_EACH).select("lang", "word", "count").collect()
    languages = sorted({row["lang"] for row in rows})
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for language, word, count in rows:
        here, marked = languages.index(language), f"<{word}>"
        words[word][here] += count
        for length in range(1, LONGEST_GRAM + 1):
            for start in range(len(marked) - length + 1):
                grams[marked[start:start + length]][here] += count
    return LanguageModel(languages, _log_frequencies(words) if words else {}, _log_frequencies(grams) if grams else {})


@adds("lang_pred", "score")
def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every document with lang_pred and score, the share of the best language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in each(texts)]
        return pa.StructArray.from_arrays([pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                                          ["lang_pred", "score"])
    return docs.withColumn("predicted", F.arrow_udf(predict, "struct<lang_pred: string, score: double>")("text")).select("*", "predicted.*")
