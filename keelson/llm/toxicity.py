"""Toxicity of a text by averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, with marks at both ends, and of the
word itself.  Misspelled words share most n-grams with the right ones.  The
vectors of all subwords of a text are averaged and go through one linear layer.
Vectors and layer are trained together in NumPy on a sample of labelled texts.

Subwords are numbered by a hash.  Each one that occurs in enough of the labelled
texts gets a vector; the rest count in the average as zeros.  How far its share
of documents differs between the labels sets the weight it starts from, so that
rare insults are learned as well as common ones.

Defined results: a null or empty text gets the score of a text without any
known subword.  With nothing to learn from, no text is toxic: all score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text import U64, Hashes, each, mix, release_memory, releasing, remembered
from keelson.llm.word_scores import find_letters, labelled_texts

# Labelled documents to learn from, and the longest text among them in bytes.
LEARN_DOCUMENTS = 12_000
LEARN_BYTES = 1 << 16
BUCKETS = 1 << 20
# Documents that a subword must occur in to get a vector.
LEAST_DOCUMENTS = 5
GRAMS = range(3, 7)
# Words whose vectors a worker remembers.
MOST_WORDS = 200_000
# Subwords or words that the training looks at together.
MEMBERS_AT_ONCE = 1 << 19
WIDTH = 8
# Shares of a text are small, so they are scaled up.
SCALE = 10.0
STEPS = 100
REJECTED_FROM = 0.3


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word itself and of its character n-grams, word after word, and the bounds of each word's part."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    symbols = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32)
    hashes, ends = Hashes(mix(symbols.astype(U64) + U64(1))), np.cumsum(sizes)
    owners = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    found, holders = [hashes.between(ends - sizes, ends)], [np.arange(len(words), dtype=np.int32)]
    for length in GRAMS:
        inside = np.flatnonzero(owners[:max(len(owners) - length + 1, 0)] == owners[length - 1:])
        found.append(hashes.windows(length)[inside])
        holders.append(owners[inside])
    holder = np.concatenate(holders)
    numbers = (np.concatenate(found) % U64(BUCKETS)).astype(np.int32)[np.argsort(holder, kind="stable")]
    return numbers, np.append(0, np.cumsum(np.bincount(holder, minlength=len(words))))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _stretches(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of groups that together have about as many members as a step looks at."""
    first = 0
    while first < len(bounds) - 1:
        last = max(int(np.searchsorted(bounds, bounds[first] + MEMBERS_AT_ONCE, "right")) - 1, first + 1)
        yield first, last
        first = last


def _gathered(values: np.ndarray, members: np.ndarray, bounds: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """For each group, the weighted sum of its members' values."""
    sums = [np.empty(0)]
    for first, last in _stretches(bounds):
        here = slice(bounds[first], bounds[last])
        found = values[members[here]] if weights is None else values[members[here]] * weights[here]
        sums.append(_sums(found, bounds[first:last + 1] - bounds[first]))
    return np.concatenate(sums)


def _scattered(values: np.ndarray, members: np.ndarray, bounds: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """For each member, the weighted sum of the values of its groups."""
    sums = np.zeros(size)
    for first, last in _stretches(bounds):
        here = slice(bounds[first], bounds[last])
        found = np.repeat(values[first:last], np.diff(bounds[first:last + 1]))
        sums += np.bincount(members[here], found if weights is None else found * weights[here], size)
    return sums


@releasing
def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each subword occurs."""
    counts = np.zeros((BUCKETS, 2), dtype=np.int64)
    for held in batches:
        for text, label in zip(each(held.column("text")), held.column("label").to_pylist()):
            counts[np.unique(subwords(sorted(set(find_letters(text.lower()))))[0]), label] += 1
    there = np.flatnonzero(counts.any(axis=1))
    yield pa.RecordBatch.from_pydict({"subword": there, "clean": counts[there, 0], "toxic": counts[there, 1]})


class _WordMemory(dict):
    """The summed vectors of words met before, up to a limit."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.rows = model, np.zeros((0, model.vectors.shape[1]), dtype=np.float32)

    def learn(self, words: set[str]) -> None:
        if len(self) > MOST_WORDS:
            self.clear()
            self.rows = self.rows[:0]
        new = [word for word in words if word not in self]
        numbers, bounds = subwords(new)
        self.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.rows = np.concatenate([self.rows, _sums(self.model.vectors[self.model.place[numbers]], bounds).astype(np.float32)])


@dataclass
class ToxicityModel:
    """``place`` has the row of each subword's vector; the first row is zero, for subwords without one."""

    place: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        words = [find_letters((text or "").lower()) for text in texts]
        memory = remembered(self, lambda: _WordMemory(self))
        memory.learn(set(chain.from_iterable(words)))
        bounds = np.append(0, np.cumsum([len(some) for some in words]))
        places = np.fromiter(map(memory.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
        means = _sums(memory.rows[places], bounds) / np.maximum(np.diff(bounds), 1)[:, None]
        outputs = means @ self.layer + self.bias
        return 1 / (1 + np.exp(np.clip(outputs[:, 0] - outputs[:, 1], -500, 500)))


@releasing
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text and their shares of it."""
    for held in batches:
        for start in range(0, len(held), 256):
            some = held.slice(start, 256)
            counts = [Counter(find_letters(text.lower())) for text in some.column("text").to_pylist()]
            shares = [[count / found.total() for count in found.values()] for found in counts]
            yield pa.RecordBatch.from_pydict({"label": some.column("label"), "words": pa.array([list(found) for found in counts], pa.list_(pa.string())),
                                              "shares": pa.array(shares, pa.list_(pa.float32()))})


def _trained(place: np.ndarray, weights: np.ndarray, examples: pa.Table) -> ToxicityModel:
    """Full-batch training with Adam.

    Texts are kept as words and words as subwords, so memory follows the text.
    Both layers are linear and the two outputs mirror each other: one number
    for each subword, its vector times the layer, carries outputs and slopes.
    """
    labels = examples.column("label").to_numpy()
    lists = examples.column("words").combine_chunks()
    texts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
    share = examples.column("shares").combine_chunks().flatten().to_numpy()
    coded = lists.flatten().dictionary_encode()
    word, count = coded.indices.to_numpy(), len(coded.dictionary)
    numbers, lengths = [], []
    for start in range(0, count, 20_000):
        found, bounds = subwords(coded.dictionary.slice(start, 20_000).to_pylist())
        found = place[found]
        lengths.append(_sums(found > 0, bounds).astype(np.int64))
        numbers.append(found[found > 0])
    number, bounds = np.concatenate(numbers), np.append(0, np.cumsum(np.concatenate(lengths)))

    random = np.random.default_rng(7)
    scale = (SCALE * np.abs(weights)[:, None]).astype(np.float32)
    layer = random.normal(0, 0.3, (WIDTH, 2)).astype(np.float32)
    side = layer[:, 1] - layer[:, 0]
    held = [(np.sign(weights)[:, None] * 0.1 * side / (side @ side)).astype(np.float32), layer, np.log(np.bincount(labels, minlength=2) / len(labels) + 1e-3)]
    means, squares = [np.zeros_like(w) for w in held], [np.zeros_like(w) for w in held]
    for step in range(1, STEPS + 1):
        effect = (held[0] * scale) @ (held[1][:, 1] - held[1][:, 0])
        outputs = _gathered(_gathered(effect, number, bounds), word, texts, share) + held[2][1] - held[2][0]
        error = (1 / (1 + np.exp(-np.clip(outputs, -500, 500))) - labels) / len(labels)
        slope = _scattered(_scattered(error, word, texts, count, share), number, bounds, len(weights)).astype(np.float32)[:, None] * scale
        both = np.array([[-1, 1]], dtype=np.float32)
        slopes = [slope @ (both @ held[1].T) + 1e-5 * held[0], held[0].T @ slope @ both + 1e-4 * held[1], error.sum() * both[0]]
        for values, change, mean, square in zip(held, slopes, means, squares):
            mean += 0.1 * (change - mean)
            square += 0.001 * (change**2 - square)
            values -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(place, (held[0] * scale).astype(np.float32), held[1], held[2])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic`` from a sample of the documents it covers."""
    texts = labelled_texts(docs, labels, "toxic", LEARN_DOCUMENTS, LEARN_BYTES).select("text", "label").cache()
    counts = (texts.mapInArrow(_count_documents, "subword long, clean long, toxic long").groupBy("subword")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(f"clean + toxic >= {LEAST_DOCUMENTS}").orderBy("subword").toArrow())
    examples = texts.mapInArrow(_count_words, "label int, words array<string>, shares array<float>").toArrow()
    texts.unpersist()
    place = np.zeros(BUCKETS, dtype=np.int32)
    sizes = np.bincount(examples.column("label").to_numpy(), minlength=2)
    if not len(counts) or not sizes.all():
        return ToxicityModel(place, np.zeros((1, WIDTH)), np.zeros((WIDTH, 2)), np.array([0.0, -500.0]))
    place[counts.column("subword").to_numpy()] = np.arange(1, len(counts) + 1)
    clean, toxic = ((counts.column(name).to_numpy() + 1) / (size + 2) for name, size in zip(("clean", "toxic"), sizes))
    model = _trained(place, np.append(0, np.log(toxic / clean)), examples)
    del examples
    release_memory()
    return model


def toxicity_of(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a column of texts is toxic."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(start, 64).to_pylist()) for start in range(0, len(texts), 64)]
        return pa.array(np.concatenate([np.empty(0), *parts]))
    return F.arrow_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document with ``score``, the probability that it is toxic."""
    return docs.withColumn("score", toxicity_of(docs.sparkSession, "text", model))
