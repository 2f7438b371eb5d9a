"""Removal of benchmark passages from training texts.

A window is ten consecutive words of a benchmark item; an item of fewer words
is one window.  Each shard of training texts gets an FM-index over its words.
All windows are searched backwards in it at once, and their occurrences are
marked in the texts.  Words that no item contains can't be part of a match, so
the index holds them as separators only.

The benchmark is sent to the executors in blocks of bounded size, one after the
other.  Every distinct text is searched for every block.

Defined results: a null text has no words, and an item without words no window.
Items without an id hit texts, but are not listed.  Repeated items count once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.columns import adds
from keelson.llm.fm_index import FmIndex
from keelson.llm.repeats import TEXT_KEY, expand, keyed
from keelson.llm.storage import stored
from keelson.llm.text import LOWER, PLAIN, find_words, pieces, release_memory, word_hashes

WINDOW = 10
# The windows of a block take about 40 times its size while they are sorted.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 2 << 20
HITS = "struct<n_words: long, hits: array<struct<word: int, start: int, stop: int>>, items: array<long>>"


@dataclass
class Windows:
    """Distinct windows as rows of word numbers, and the items that hold each."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def benchmark_windows(items: pa.Table) -> Windows:
    texts = items.column("text").combine_chunks()
    piece = next(pieces(texts, limit=1 << 62), None)
    if piece is None:
        return Windows(np.empty(0, np.uint64), np.empty((0, WINDOW), np.int64), *[np.empty(0, np.int64)] * 3)
    data = LOWER[piece.data]
    words = find_words(data, piece.bounds, PLAIN)
    vocabulary, codes = np.unique(word_hashes(data, words), return_inverse=True)
    codes = codes.astype(np.int32)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    starts = np.concatenate([np.flatnonzero(words.room(WINDOW)), words.bounds[short]])
    lengths = np.concatenate([np.full(len(starts) - len(short), WINDOW), sizes[short]])
    padded = np.append(codes + 1, np.zeros(WINDOW, dtype=np.int32))
    patterns = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    patterns[np.arange(WINDOW) >= lengths[:, None]] = 0
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    patterns, same = np.unique(patterns, axis=0, return_inverse=True)
    same = same.ravel()
    ids = items.column("item_id").combine_chunks()
    known = ids.is_valid().to_numpy(zero_copy_only=False)[owner]
    pairs = np.unique(np.stack([same[known], ids.fill_null(0).to_numpy()[owner[known]]]), axis=1)
    bounds = np.searchsorted(pairs[0], np.arange(len(patterns) + 1))
    return Windows(vocabulary, patterns, (patterns > 0).sum(axis=1), bounds, pairs[1])


def _shard_symbols(codes: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words that can hold a window, each with a zero behind it, and their places."""
    part = np.zeros(len(codes) + 1, dtype=np.int64)
    part[bounds[:-1]] = 1
    known = codes > 0
    new = known.copy()
    new[1:] &= ~known[:-1] | (part[1:-1] > 0)
    run = np.cumsum(new)[known] - 1
    place = np.flatnonzero(known)
    long_enough = np.bincount(run, minlength=1)[run] >= shortest
    place, run = place[long_enough], run[long_enough]
    if not len(place):
        return place, place
    shift = np.append(0, np.cumsum(run[1:] != run[:-1]))
    symbols = np.zeros(len(place) + int(shift[-1]) + 1, dtype=np.int64)
    places = np.zeros_like(symbols)
    there = np.arange(len(place)) + shift
    symbols[there], places[there] = codes[place], place
    return symbols, places


def _search(windows: Windows) -> Callable[[pa.Array], pa.Array]:
    def lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)

    def shard(piece) -> pa.StructArray:
        data = LOWER[piece.data]
        words = find_words(data, piece.bounds, PLAIN)
        hit, items = np.empty(0, np.int64), np.empty((2, 0), np.int64)
        if len(words.starts) and len(windows.patterns):
            hashes = word_hashes(data, words)
            near = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
            codes = np.where(windows.vocabulary[near] == hashes, near + 1, 0)
            symbols, places = _shard_symbols(codes, words.bounds, int(windows.lengths.min()))
            if len(symbols):
                found, at = FmIndex(symbols).search(windows.patterns, windows.lengths)
                first = places[at]
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + windows.lengths[found], -1)
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                pairs = np.unique(np.stack([np.searchsorted(words.bounds, first, "right") - 1, found]), axis=1)
                owner, turn = expand(np.diff(windows.bounds)[pairs[1]])
                items = np.unique(np.stack([pairs[0][owner], windows.items[windows.bounds[pairs[1][owner]] + turn]]), axis=1)
        text = np.searchsorted(words.bounds, hit, "right") - 1
        fields = [hit - words.bounds[text], words.starts[hit] - piece.bounds[text], words.ends[hit] - piece.bounds[text]]
        hits = pa.StructArray.from_arrays([pa.array(field.astype(np.int32)) for field in fields], ["word", "start", "stop"])
        return pa.StructArray.from_arrays([pa.array(np.diff(words.bounds)), lists(text, len(piece), hits), lists(items[0], len(piece), pa.array(items[1]))],
                                          ["n_words", "hits", "items"])

    def search(texts: pa.Array) -> pa.Array:
        found = pa.concat_arrays([shard(piece) for piece in pieces(texts, SHARD_BYTES)])
        release_memory()
        return found
    return search


def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the stretches of neighbouring marked words."""
    marked = pc.fill_null(pc.greater(pc.list_value_length(hits), 0), False)
    result = []
    for text, marks in zip(texts.filter(marked).to_pylist(), hits.filter(marked).to_pylist()):
        data, kept, end, before = text.encode(), [], 0, -2
        for mark in sorted(marks, key=lambda mark: mark["word"]):
            if mark["word"] > before + 1:
                kept.append(data[end:mark["start"]])
            end, before = mark["stop"], mark["word"]
        result.append(b"".join([*kept, data[end:]]).decode())
    return pc.replace_with_mask(texts, marked, pa.array(result, texts.type))


def _search_blocks(docs: DataFrame, items: DataFrame, blocks: int) -> DataFrame:
    """Every document with n_words, hits and items, from one pass over the texts for each block."""
    texts, passes = stored(keyed(docs).groupBy(*TEXT_KEY).agg(F.first("text").alias("text"))), []
    for block in range(blocks):
        windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows(items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()))
        # Spark runs a function that may vary only once, also where a filter reads its result.
        search = F.arrow_udf(lambda some, windows=windows: _search(windows.value)(some), HITS).asNondeterministic()
        found = texts.select(*TEXT_KEY, search("text").alias("found")).filter(F.lit(block == 0) | (F.size("found.hits") > 0))
        passes.append(stored(found.select(*TEXT_KEY, "found.*")))
        windows.destroy()
    merged = (reduce(DataFrame.union, passes).groupBy(*TEXT_KEY)
              .agg(F.max("n_words").alias("n_words"), *[F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "items")]))
    own = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text_a": F.xxhash64(own), "text_b": F.xxhash64(F.lit("second"), own)}).join(merged, TEXT_KEY)


@adds("n_words", "n_hit", "hit_items", "clean_text")
def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with what benchmark windows hit in it.

    Adds n_words, n_hit (words inside a window), hit_items (ids of the items,
    without order) and clean_text, the text without those words.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES + 1
    if blocks > 1:
        searched = _search_blocks(docs, items, blocks)
    else:
        windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows(items.toArrow()))
        searched = docs.withColumn("found", F.arrow_udf(lambda texts: _search(windows.value)(texts), HITS)("text")).select("*", "found.*")
    hits = F.array_distinct("hits")
    return searched.withColumns({"n_hit": F.size(hits).cast("long"), "hit_items": F.array_distinct("items"), "clean_text": F.arrow_udf(_cut, "string")("text", hits)})
