"""NumPy helpers that look at a whole Arrow batch of texts at once.

Texts are read as one byte array with the byte bounds of each text, in pieces
of a few megabytes, so a task's memory does not depend on the batch size.  A
null text counts as empty everywhere.

Hashes are polynomials modulo 2**64 over random values per symbol.  From one
running sum the hash of any stretch follows by a subtraction, so hashing every
window of a text costs the same for any window length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
U64 = np.uint64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes of words that white space separates: all but space, tab, line feed,
# vertical tab, form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Bytes of words made of digits, lower-case letters and characters beyond ASCII.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x30:0x3A] = PLAIN[0x61:0x7B] = PLAIN[0x80:] = True

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASES[0]))


def _power(lane: int, inverse: bool, length: int) -> np.ndarray:
    table = _powers.get((lane, inverse))
    if table is None or len(table) < length:
        base = pow(_BASES[lane], -1, 1 << 64) if inverse else _BASES[lane]
        steps = np.full(max(length, PIECE_BYTES + 1), base, dtype=U64)
        steps[0] = 1
        table = _powers[lane, inverse] = np.cumprod(steps)
    return table[:length]


class Hashes:
    """Hashes of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, lane: int = 0):
        self.sums = np.zeros(len(values) + 1, dtype=U64)
        np.cumsum(values * _power(lane, False, len(values)), out=self.sums[1:])
        self.shifts = _power(lane, True, len(values) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values, by its start."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.shifts[:count])


def release_memory() -> None:
    """Give freed memory back to the system, which a process otherwise keeps for itself."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same work on batches; at the end of each task its worker, which lives on, gives memory back."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()
    return run


_remembered: tuple[object, object] = (None, None)


def remembered(owner: object, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept until another owner asks.

    Python workers live on after a task.  Each holds the word memory of the
    last model or vocabulary only, so memory does not pile up over many jobs.
    """
    global _remembered
    if _remembered[0] is not owner:
        _remembered = (None, None)
        release_memory()
        _remembered = (owner, make())
    return _remembered[1]


def each(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a batch one after another, only a few of them as Python strings at a time."""
    for start in range(0, len(texts), 256):
        yield from texts.slice(start, 256).to_pylist()


@dataclass
class Piece:
    """Some texts of a batch: their bytes, and where each one begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def pieces(texts: pa.Array, limit: int = PIECE_BYTES, most: int = 1 << 20) -> Iterator[Piece]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes, ``most`` texts in each."""
    remembered(None, lambda: None)  # array work needs the room that a word memory of an earlier job takes
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + most, len(texts))
        yield Piece(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words of a piece: byte spans, and the number of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def room(self, length: int) -> np.ndarray:
        """Whether ``length`` words of one text begin at each word."""
        here = np.arange(len(self.starts))
        return here + length <= np.repeat(self.bounds[1:], np.diff(self.bounds))


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """The longest runs of bytes that ``inside`` marks, none across two texts."""
    held = inside[data]
    begins, ends = held.copy(), held.copy()
    begins[1:] &= ~held[:-1]
    ends[:-1] &= ~held[1:]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    tails = bounds[1:][bounds[1:] > 0] - 1
    begins[heads], ends[tails] = held[heads], held[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def word_hashes(data: np.ndarray, words: Words, lane: int = 0) -> np.ndarray:
    return Hashes(BYTE_VALUES[data], lane).between(words.starts, words.ends)


# Positions take the low bits of the values that anchors() compares.
_PLACE_BITS = 28


def anchors(grams: np.ndarray, allowed: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One gram for every window, chosen by the window's content alone.

    A window that starts at x spans the grams x to x + reach - 1 and takes the
    leftmost smallest one, so equal windows take equal grams at equal offsets,
    wherever they stand.  Neighbouring windows mostly share their gram.
    Returns the gram positions, and the first and the last window of each.
    """
    count = len(grams) - reach + 1
    if count <= 0:
        none = np.empty(0, np.int64)
        return none, none, none
    if len(grams) >= 1 << _PLACE_BITS:
        raise ValueError(f"a text of {len(grams)} units is longer than this operator takes")
    low = U64(_PLACE_BITS)
    least = (grams >> low << low) | np.arange(len(grams), dtype=U64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[reach - width:reach - width + count])
    windows = np.flatnonzero(allowed[:count])
    if not len(windows):
        return windows, windows, windows
    chosen = (least[windows] & U64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(windows)) - 1
    return chosen[heads], windows[heads], windows[tails]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks the units that windows of ``length`` at ``starts`` cover."""
    change = np.zeros(size + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:size]) > 0
