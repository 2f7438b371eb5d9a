"""Groups of documents whose SimHash fingerprints differ in few bits.

1. A fingerprint has 64 bits, each the majority of the same bit in the hashes
   of all word shingles of a text.  Equal fingerprints are one node from here on.
2. Fingerprints that differ in at most 3 bits share at least 5 of their 8 bytes,
   and so one of the four pairs of neighbouring bytes.  An inverted index lists
   fingerprints by the value and position of such a pair.
3. Inside a list, shared bytes are counted for every two fingerprints.  Those
   with at least 5 are compared bit by bit.  Only a tree of links leaves a list,
   not all pairs.
4. A crowded list is split by further bits: of four parts of the bits that are
   still open, three differences leave one untouched.  Lists thus end up short,
   and no link is lost.

Defined results: a text without words (null, empty or blank) has the fingerprint
zero, which is linked like any other.  A row without an id has a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.graph import components
from keelson.llm.repeats import batch
from keelson.llm.storage import stored
from keelson.llm.text import SPACED, each, releasing

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS
# Fingerprints in one list of the index, and in one task's group of lists.
LIST_SIZE = 1 << 15
GROUP_SIZE = 1 << 16
_HELD_SHINGLES = 1 << 14


def _joined(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a text with single spaces between them, and where each word starts and ends."""
    data = np.frombuffer(text, np.uint8)
    held = SPACED[data]
    kept = held.copy()
    kept[1:] |= held[:-1]  # the first white space after each word
    data = np.where(held, data, 32).astype(np.uint8)[kept]
    if len(data) and data[-1] == 32:
        data = data[:-1]
    spaces = np.flatnonzero(data == 32)
    return data.tobytes(), np.append(0, spaces + 1), np.append(spaces, len(data))


def fingerprint(text: str | None) -> int:
    """The majority of each bit over the hashes of all shingles, repeats included."""
    joined, starts, ends = _joined((text or "").encode().lower())  # lower() of bytes changes A-Z only
    if not joined:
        return 0
    length = min(SHINGLE_WORDS, len(starts))
    starts, ends = starts[:len(starts) - length + 1], ends[length - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(starts), _HELD_SHINGLES):
        bounds = zip(starts[first:first + _HELD_SHINGLES].tolist(), ends[first:first + _HELD_SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in bounds], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


@releasing
def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in batches:
        found = np.array([fingerprint(text) for text in each(held.column("text"))], dtype=np.uint64)
        yield batch(node=held.column("node"), print=found.view(np.int64))


def shared_bytes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many of the 8 bytes are the same at the same position."""
    differing = one ^ other
    for shift in (4, 2, 1):
        differing |= differing >> np.uint64(shift)
    return 8 - np.bitwise_count(differing & np.uint64(0x0101010101010101)).astype(np.int64)


def _tree(one: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as the given ones, one for each member but the first."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[one], least[other])
        new = least.copy()
        for ends in (one, other, least[one], least[other]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == least).all():
            members = np.flatnonzero(least < np.arange(size))
            return members, least[members]
        least = new


def _link_lists(rows: pa.Table) -> pa.Table:
    """Links between the fingerprints in each of some lists of the index."""
    rows = rows.sort_by([("bits", "ascending"), ("value", "ascending")])
    nodes, prints = rows.column("node").to_numpy(), rows.column("print").to_numpy().view(np.uint64)
    bits, values = rows.column("bits").to_numpy(), rows.column("value").to_numpy()
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (bits[1:] != bits[:-1]) | (values[1:] != values[:-1])
    ends = np.append(np.flatnonzero(new)[1:], len(rows))[np.cumsum(new) - 1]

    links, waiting = (np.empty(0, np.int64), np.empty(0, np.int64)), []
    here, step = np.arange(len(rows)), 1
    while len(here := here[here + step < ends[here]]):  # each fingerprint with the one ``step`` places further on
        there = here + step
        near = shared_bytes(prints[here], prints[there]) >= LEAST_BYTES
        one, other = here[near], there[near]
        near = np.bitwise_count(prints[one] ^ prints[other]) <= MOST_BITS
        waiting.append((one[near], other[near]))
        step += 1
        if sum(len(pair[0]) for pair in waiting) > 16 * len(rows):
            links, waiting = _tree(*map(np.concatenate, zip(links, *waiting)), len(rows)), []
    one, other = _tree(*map(np.concatenate, zip(links, *waiting)), len(rows))
    return pa.table({"node": nodes[one], "other": nodes[other]})


def _parts(bits: int) -> list[int]:
    """Four masks that each add a quarter of the bits that ``bits`` leaves open."""
    open_ = [place for place in range(64) if not bits >> place & 1]
    return [bits | sum(1 << place for place in part.tolist()) for part in np.array_split(open_, MOST_BITS + 1)]


def _finer(bits: pa.Array) -> pa.Array:
    masks = bits.dictionary_encode()
    parts = np.array([_parts(mask % (1 << 64)) for mask in masks.dictionary.to_pylist()], dtype=np.uint64).reshape(-1, MOST_BITS + 1)
    found = parts[masks.indices.to_numpy()].view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype=np.int32) * (MOST_BITS + 1), found.ravel())


def _listed(entries: DataFrame) -> DataFrame:
    """The index entries of the next finer lists."""
    return (entries.select("node", "print", F.explode(F.arrow_udf(_finer, "array<long>")("bits")).alias("bits"))
            .withColumn("value", F.col("print").bitwiseAND(F.col("bits"))))


def _links(prints: DataFrame) -> DataFrame:
    """A tree of links for every list of the index; ``prints`` has distinct fingerprints."""
    entries = _listed(prints.withColumn("bits", F.lit(0).cast("long")))
    found = None
    while True:
        entries = stored(entries)
        crowded = stored(entries.groupBy("bits", "value").count().filter(F.col("count") > LIST_SIZE).select("bits", "value"))
        short = entries.join(crowded, ["bits", "value"], "left_anti")
        groups = entries.count() // GROUP_SIZE + 1
        links = (short.withColumn("group", F.pmod(F.xxhash64("bits", "value"), F.lit(groups))).groupBy("group")
                 .applyInArrow(_link_lists, "node long, other long"))
        found = links if found is None else found.union(links)
        if crowded.isEmpty():
            return found
        entries = _listed(entries.join(crowded, ["bits", "value"]))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    Documents whose fingerprints differ in at most 3 bits are linked.
    component_id is the smallest id reachable over links.
    """
    marked = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text").mapInArrow(_fingerprints, "node long, print long"))
    prints = stored(marked.filter("node is not null").groupBy("print").agg(F.min("node").alias("node")))
    groups = stored(prints.join(components(_links(prints)), "node", "left").select("print", F.coalesce("component", "node").alias("component")))
    found = marked.join(groups, "print", "left")
    return found.select(F.col("node").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("node").isNotNull(), F.col("component")).alias("component_id"))
