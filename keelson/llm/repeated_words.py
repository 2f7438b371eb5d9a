"""Removal of word passages that an earlier document already holds.

Search by doubling: windows of 12 words that occur in one text only rule out
every passage around them.  What is left is looked at again with windows of 25
words, and the survivors with whole windows of 50.  At the shorter lengths,
each possible passage is judged by one window that its content picks
(``text.anchors``), so only a small share of all windows is shuffled.

Defined results: a null text has no words.  A document without an id counts as
later than all others.  Repeated rows with one id are one document and keep
their passages.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.columns import adds
from keelson.llm.repeats import TEXT_KEY, batch, column, expand, keyed, repeated, with_text
from keelson.llm.storage import stored
from keelson.llm.text import SPACED, Hashes, Piece, Words, anchors, covered, each, find_words, pieces, releasing, word_hashes

WINDOW = 50
LENGTHS = (12, 25)


def _open_windows(found: pa.ListArray, piece: Piece, words: Words) -> np.ndarray:
    """Marks the windows that the previous length left open, as ranges of window starts."""
    ranges = found.slice(piece.first, len(piece))
    counts = np.diff(ranges.offsets.to_numpy())
    owner, _ = expand(counts)
    fields = ranges.flatten()
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, words.bounds[owner] + fields.field("first").to_numpy(), 1)
    np.add.at(change, words.bounds[owner] + fields.field("last").to_numpy() + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _find_grams(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in batches:
            keys = [column(held, name) for name in TEXT_KEY]
            for piece in pieces(held.column("text")):
                words = find_words(piece.data, piece.bounds, SPACED)
                allowed = words.room(WINDOW)
                if "found" in held.schema.names:
                    allowed &= _open_windows(held.column("found"), piece, words)
                grams = Hashes(word_hashes(piece.data, words)).windows(length)
                place, first, last = anchors(grams, allowed, WINDOW - length + 1)
                text = np.searchsorted(words.bounds, place, "right") - 1
                begin = words.bounds[text]
                yield batch(gram=grams[place].view(np.int64), text_a=keys[0][piece.first + text], text_b=keys[1][piece.first + text],
                            first=(first - begin).astype(np.int32), last=(last - begin).astype(np.int32))
    return find


@releasing
def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window still open, named by two hashes of its words."""
    for held in batches:
        keys = [column(held, name) for name in (*TEXT_KEY, "least_id")]
        for piece in pieces(held.column("text")):
            words = find_words(piece.data, piece.bounds, SPACED)
            starts = np.flatnonzero(words.room(WINDOW) & _open_windows(held.column("found"), piece, words))
            names = [Hashes(word_hashes(piece.data, words, lane), lane).between(starts, starts + WINDOW).view(np.int64) for lane in (0, 1)]
            text = np.searchsorted(words.bounds, starts, "right") - 1
            yield batch(window_a=names[0], window_b=names[1], text_a=keys[0][piece.first + text], text_b=keys[1][piece.first + text],
                        least_id=keys[2][piece.first + text], start=(starts - words.bounds[text]).astype(np.int32))


def _join_words(words: list[bytes]) -> tuple[str, str]:
    text = b" ".join(words)
    return hashlib.sha256(text).hexdigest(), text.decode()


@releasing
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in batches:
        removed, kept = [], []
        for text, starts in zip(held.column("text").to_pylist(), held.column("starts")):
            words = text.encode().split()
            gone = covered(starts.values.to_numpy(), WINDOW, len(words))
            removed.append(int(gone.sum()))
            kept.append(_join_words([words[place] for place in np.flatnonzero(~gone)]))
        yield batch(**{name: held.column(name) for name in TEXT_KEY}, n_removed=pa.array(removed, pa.int64()),
                    cut_sha256=pa.array([digest for digest, _ in kept], pa.string()), cut_text=pa.array([text for _, text in kept], pa.string()))


def _all_words(texts: pa.Array) -> pa.Array:
    rows = [(len(words), _join_words(words)[0]) for words in ((text or "").encode().split() for text in each(texts))]
    return pa.StructArray.from_arrays([pa.array([count for count, _ in rows], pa.int64()), pa.array([digest for _, digest in rows], pa.string())],
                                      ["n_words", "sha256"])


@adds("n_words", "n_removed", "kept_sha256", "kept_text")
def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Every document without the 50-word passages of documents with smaller ids.

    Adds n_words, n_removed, kept_sha256 (of the kept words, joined by single
    spaces) and kept_text, which is the text itself where nothing was removed.
    """
    documents = keyed(docs)
    texts = documents
    for length in LENGTHS:
        fields = "gram long, text_a long, text_b long, first int, last int"
        rows = repeated(texts.mapInArrow(_find_grams(length), fields), F.col("text_a"))
        if texts is documents:
            texts = stored(with_text(documents, rows, "first", "last"))
        else:
            found = rows.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("found"))
            texts = texts.drop("found").join(found, TEXT_KEY)
    windows = stored(texts.mapInArrow(_whole_windows, "window_a long, window_b long, text_a long, text_b long, least_id long, start int"))
    origin = stored(windows.groupBy("window_a", "window_b").agg(F.min("least_id").alias("origin"), F.max("least_id").alias("latest")).filter("origin < latest").drop("latest"))
    later = windows.join(origin, ["window_a", "window_b"]).filter("origin < least_id")
    starts = later.groupBy(*TEXT_KEY).agg(F.collect_list("start").alias("starts"))
    cut = (texts.select(*TEXT_KEY, "text").join(starts, TEXT_KEY)
           .mapInArrow(_cut, "text_a long, text_b long, n_removed long, cut_sha256 string, cut_text string"))
    copied = documents.groupBy(*TEXT_KEY).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id").drop("last_id")
    changed = cut.join(copied, TEXT_KEY, "full")
    own = F.coalesce("text", F.lit(""))
    whole = docs.withColumns({"words": F.arrow_udf(_all_words, "n_words long, sha256 string")("text"), "text_a": F.xxhash64(own), "text_b": F.xxhash64(F.lit("second"), own),
                              "age": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))})
    copy = F.coalesce((F.col("age") > F.col("first_id")) & (F.col("words.n_words") >= WINDOW), F.lit(False))
    return (whole.join(changed, TEXT_KEY, "left")
            .withColumns({"n_words": F.col("words.n_words"),
                          "n_removed": F.when(copy, F.col("words.n_words")).otherwise(F.coalesce("n_removed", F.lit(0))),
                          "kept_sha256": F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "words.sha256")),
                          "kept_text": F.when(copy, "").otherwise(F.coalesce("cut_text", "text"))}))
