"""Groups of near-duplicate documents by one-permutation MinHash.

1. One pass hashes the word shingles of each text once, deals them into bins
   and keeps the least hash of each bin.  An empty bin borrows
   from a bin that a fixed random sequence picks, the same for all texts.
2. Neighbouring bins form a band.  Texts that agree on a band share a bucket.
   At a similarity of 0.75 a pair misses all buckets with a chance of about 5
   in a million.
3. In each bucket, every text is paired with the smallest id only.  Pairs are
   confirmed on the full sets of shingles, and confirmed links joined into
   groups.
4. Buckets that still hold several groups leave some texts apart.  Each of
   them is paired with one more member of the largest group in its bucket.
   What is still apart is compared in full with the members of that group and
   with the others that stand beside it, block by block, and only true links
   come out.  So every pair that shares a bucket is compared or already grouped.

Texts with equal sets of shingles are one node of the graph from the start.

Defined results: a text without words (null, empty or blank) has no shingles
and no links.  A row without an id cannot be named in a group: it is kept, with
a null component.  Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.graph import components
from keelson.llm.repeats import batch
from keelson.llm.storage import stored
from keelson.llm.text import LOWER, SPACED, U64, Hashes, find_words, mix, pieces, releasing, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BINS = 128
ROWS = 4
# Text in one side of a block of comparisons.
BLOCK_BYTES = 1 << 20

# Shingle hashes carry the number of their text in the top bits.
_TEXT_BITS = 12
_HASH_BITS = U64(64 - _TEXT_BITS)
_HASH_MASK = (U64(1) << _HASH_BITS) - U64(1)
_EMPTY = U64(2**64 - 1)
_WEIGHTS = mix(np.arange(1, ROWS + 1, dtype=U64)) | U64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of some texts, each marked with its text."""
    data = LOWER[data]
    words = find_words(data, bounds, SPACED)
    hashes = Hashes(word_hashes(data, words))
    starts = np.flatnonzero(words.room(SHINGLE_WORDS))
    text = np.searchsorted(words.bounds, starts, "right") - 1
    short = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < SHINGLE_WORDS))
    found = np.concatenate([hashes.between(starts, starts + SHINGLE_WORDS), hashes.between(words.bounds[short], words.bounds[short + 1])])
    marks = np.concatenate([text, short]).astype(U64) << _HASH_BITS
    found = np.sort(marks | (found & _HASH_MASK))
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    return found[new]


def _signatures(text: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """The least hash in each bin of each text; empty bins borrow from filled ones."""
    least = np.full(count * BINS, _EMPTY)
    np.minimum.at(least, text * BINS + (hashes % U64(BINS)).astype(np.int64), hashes)
    least = least.reshape(count, BINS)
    filled = least != _EMPTY
    open_ = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    attempt = 1
    while len(open_):
        source = (mix(np.arange(BINS, dtype=U64) + U64(attempt * BINS)) % U64(BINS)).astype(np.int64)
        if attempt > 4 * BINS:  # ends the search for sure
            source = (np.arange(BINS) + attempt) % BINS
        part = least[open_]
        take = (part == _EMPTY) & filled[open_][:, source]
        part[take] = least[open_][:, source][take]
        least[open_] = part
        open_ = open_[(part == _EMPTY).any(axis=1)]
        attempt += 1
    return least


@releasing
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = BINS // ROWS
    for held in batches:
        for piece in pieces(held.column("text"), most=1 << _TEXT_BITS):
            count = len(piece)
            shingles = shingle_sets(piece.data, piece.bounds)
            text, hashes = (shingles >> _HASH_BITS).astype(np.int64), shingles & _HASH_MASK
            sizes = np.bincount(text, minlength=count)
            ends, sums = np.cumsum(sizes), []
            for lane in (1, 2):
                total = np.append(U64(0), np.cumsum(mix(hashes * U64(2) + U64(lane))))
                sums.append((total[ends] - total[ends - sizes]).view(np.int64))
            rows = _signatures(text, hashes, count).reshape(count, bands, ROWS)
            names = mix((rows * _WEIGHTS).sum(axis=2, dtype=U64) + np.arange(bands, dtype=U64)).view(np.int64)
            yield batch(node=held.column("node").slice(piece.first, count), n_shingles=sizes, set_a=sums[0], set_b=sums[1],
                        bands=pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * bands), pa.array(names.ravel())))


@releasing
def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets of shingles are similar enough."""
    for held in batches:
        first = 0
        while first < len(held):
            some = held.slice(first, 256)
            first += len(some)
            sets = []
            for name in ("text", "other_text"):
                piece = next(pieces(some.column(name), limit=1 << 62))
                sets.append(shingle_sets(piece.data, piece.bounds))
            both = np.sort(np.concatenate(sets))
            shared = np.bincount((both[1:][both[1:] == both[:-1]] >> _HASH_BITS).astype(np.int64), minlength=len(some))
            union = np.bincount((both >> _HASH_BITS).astype(np.int64), minlength=len(some)) - shared
            similar = pa.array((100 * shared >= SIMILAR_PERCENT * union) & (shared > 0))
            yield some.select(["node", "other"]).filter(similar)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts, "node").join(texts.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
            .select("node", "other", "text", "other_text").mapInArrow(_confirm, "node long, other long"))


def _mixed_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups, with the largest of these as ``main``."""
    members = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    mixed = (members.groupBy("bucket", "group").count().groupBy("bucket")
             .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups")).filter("groups > 1").select("bucket", "main"))
    return members.join(mixed, "bucket")


def _second_stars(members: DataFrame) -> DataFrame:
    """Members outside the largest group with one member of it, another in each bucket."""
    centres = members.filter("group = main").groupBy("bucket").agg(F.min_by("node", F.xxhash64("node", "bucket")).alias("other"))
    return members.filter("group <> main").join(centres, "bucket").select("node", "other").distinct()


def _marked_runs(texts: pa.ChunkedArray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of as many texts as marks can number: the first text, and the text and hash of each shingle with the size of each set."""
    runs = []
    for piece in pieces(texts, limit=1 << 62, most=1 << _TEXT_BITS):
        found = shingle_sets(piece.data, piece.bounds)
        text = (found >> _HASH_BITS).astype(np.int64)
        runs.append((piece.first, text, found & _HASH_MASK, np.bincount(text, minlength=len(piece))))
    return runs


def _similar(one: tuple, other: tuple) -> np.ndarray:
    """Which texts of one run are similar to which of another."""
    sizes = one[3], other[3]
    common = np.intersect1d(one[2], other[2])
    shared = np.zeros((len(sizes[0]), len(sizes[1])), dtype=np.float32)
    for first in range(0, len(common), 4096):
        some, held = common[first:first + 4096], []
        for _, text, hashes, size in (one, other):
            place = np.minimum(np.searchsorted(some, hashes), len(some) - 1)
            there = some[place] == hashes
            marks = np.zeros((len(size), len(some)), dtype=np.float32)
            marks[text[there], place[there]] = 1
            held.append(marks)
        shared += held[0] @ held[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    return (100 * shared >= SIMILAR_PERCENT * union) & (shared > 0)


def _link_blocks(rows: pa.Table) -> pa.Table:
    """Links between the left and the right texts of a block, one for each left text and group."""
    left, right = (rows.filter(pc.equal(rows.column("left"), side)) for side in (True, False))
    groups = [side.column("group").to_numpy() for side in (left, right)]
    rights, found = _marked_runs(right.column("text")), [np.empty((2, 0), dtype=np.int64)]
    for run in _marked_runs(left.column("text")):
        for other in rights:
            pairs = np.stack(np.nonzero(_similar(run, other))) + [[run[0]], [other[0]]]
            pairs = pairs[:, groups[0][pairs[0]] != groups[1][pairs[1]]]
            found.append(pairs[:, np.unique(np.stack([pairs[0], groups[1][pairs[1]]]), axis=1, return_index=True)[1]])
    one, other = np.concatenate(found, axis=1)
    _, once = np.unique(np.stack([one, groups[1][other]]), axis=1, return_index=True)
    return pa.table({"node": left.column("node").take(pa.array(one[once])), "other": right.column("node").take(pa.array(other[once]))})


def _links_between_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the members outside a largest group with its members and with each other."""
    pool = (members.select("main", "node", "group").distinct().join(texts, "node")
            .withColumns({"apart": F.col("group") != F.col("main"), "size": F.octet_length(F.coalesce("text", F.lit(""))) + 100}))
    blocks = pool.groupBy("main").agg(F.expr(f"sum(size) div {BLOCK_BYTES} + 1").alias("rights"),
                                      F.expr(f"sum(if(apart, size, 0)) div {BLOCK_BYTES} + 1").alias("lefts"))
    placed = pool.join(blocks, "main")
    kept = ["main", "node", "group", "text"]
    own = F.xxhash64("node")
    left = placed.filter("apart").select(*kept, F.lit(True).alias("left"), F.pmod(own, "lefts").alias("row"), F.explode(F.expr("sequence(0, rights - 1)")).alias("column"))
    right = placed.select(*kept, F.lit(False).alias("left"), F.explode(F.expr("sequence(0, lefts - 1)")).alias("row"), F.pmod(own, "rights").alias("column"))
    return left.union(right).groupBy("main", "row", "column").applyInArrow(_link_blocks, "node long, other long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents whose sets of five-word shingles have a Jaccard similarity of at
    least 0.75 are linked.  component_id is the smallest id reachable over
    links, and the document with that id is the one to keep.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketches = stored(named.mapInArrow(_sketch, "node long, n_shingles long, set_a long, set_b long, bands array<long>"))
    linkable = sketches.filter("node is not null and n_shingles > 0")
    sets = stored(linkable.groupBy("set_a", "set_b").agg(F.min("node").alias("first"), F.first("bands").alias("bands")))
    copies = linkable.join(sets.drop("bands"), ["set_a", "set_b"]).filter("node <> first").select("node", F.col("first").alias("other"))
    buckets = sets.select(F.col("first").alias("node"), F.explode("bands").alias("bucket"))
    centres = stored(buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).filter("centre < last").drop("last"))
    shared = stored(buckets.join(centres, "bucket"))
    texts = stored(named.join(shared.select("node").distinct(), "node").dropDuplicates(["node", "text"]))
    stars = _confirmed(shared.filter("node <> centre").select("node", F.col("centre").alias("other")).distinct(), texts)
    groups = components(stars.union(copies))

    second = stored(_confirmed(_second_stars(stored(_mixed_buckets(shared, groups))), texts))
    groups = components(groups.withColumnRenamed("component", "other").union(second))
    rest = stored(_links_between_groups(_mixed_buckets(shared, groups), texts))
    if not rest.isEmpty():
        groups = components(groups.withColumnRenamed("component", "other").union(rest))
    return (sketches.select("node", "n_shingles").join(groups, "node", "left")
            .select(F.col("node").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"),
                    F.col("component").isNull().alias("kept")))
