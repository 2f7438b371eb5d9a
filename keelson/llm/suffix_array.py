"""Suffix arrays by two-stage sorting, and common prefixes of neighbours.

A suffix is either smaller or larger than the suffix one symbol further on.
Only the smaller kind is sorted directly.  The rest follows by one scan over
the buckets of equal first symbols: whoever stands before a placed suffix is
placed next in the bucket of its own first symbol.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64


def _smaller_than_next(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one never is."""
    count = len(symbols)
    rises = np.zeros(count, dtype=bool)
    rises[:-1] = symbols[:-1] < symbols[1:]
    differs = np.ones(count, dtype=bool)
    differs[:-1] = symbols[:-1] != symbols[1:]
    place = np.where(differs, np.arange(count), count)
    return rises[np.minimum.accumulate(place[::-1])[::-1]]


def _packed(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bits: int, each: int) -> np.ndarray:
    """``each`` codes from every start in one integer, zeros beyond its length."""
    keys = np.zeros(len(starts), dtype=U64)
    for step in range(each):
        there = np.minimum(starts + step, len(codes) - 1)
        keys = (keys << U64(bits)) | np.where(step < lengths, codes[there], U64(0))
    return keys


def _refined(ranks: np.ndarray, members: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order whole groups of equal rank by a further key; returns their members in order."""
    count = int(ranks.max()) + 1 if len(ranks) else 1
    room = 64 - max(len(members).bit_length(), 1)
    if len(members) and int(keys.max()).bit_length() + count.bit_length() <= room:
        packed = (ranks[members].astype(U64) << U64(int(keys.max()).bit_length())) | keys.astype(U64)
        shift = U64(64 - room)
        order = (np.sort((packed << shift) | np.arange(len(members), dtype=U64)) & ((U64(1) << shift) - U64(1))).astype(np.int64)
    else:
        order = np.lexsort((keys, ranks[members]))
    members, keys = members[order], keys[order]
    old = ranks[members]
    group = np.ones(len(members), dtype=bool)
    group[1:] = old[1:] != old[:-1]
    new = group.copy()
    new[1:] |= keys[1:] != keys[:-1]
    here = np.arange(len(members))
    ranks[members] = old + (np.maximum.accumulate(np.where(new, here, 0)) - np.maximum.accumulate(np.where(group, here, 0)))
    return members


def _tied(ranks: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Of members in order, those that share their rank."""
    same = ranks[members[1:]] == ranks[members[:-1]]
    shared = np.zeros(len(members), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    return members[shared]


def _sorted_directly(symbols: np.ndarray, smaller: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes marked ``smaller``, in order of at least ``depth`` symbols.

    They are compared piece by piece, each piece reaching to the next marked
    suffix.  Ranks of pieces then combine over twice as many pieces each round.
    """
    starts = np.flatnonzero(smaller)
    if not len(starts):
        return starts
    codes = np.append(symbols.astype(U64) * U64(2) + smaller + U64(2), U64(0))
    bits = int(codes.max()).bit_length()
    each = 64 // bits
    lengths = np.append(starts[1:], len(symbols)) + 1 - starts
    keys = _packed(codes, starts, lengths, bits, each)
    order = np.argsort(keys)
    ranks = np.empty(len(starts), dtype=np.int64)
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(starts)), 0))
    members, read = _tied(ranks, order), each
    while len(members := members[lengths[members] > read]):
        members = _tied(ranks, _refined(ranks, members, _packed(codes, starts[members] + read, lengths[members] - read, bits, each)))
        read += each
    order = np.argsort(ranks, kind="stable")
    members, step = _tied(ranks, order), 1
    while len(members) and step < depth:
        ahead = members + step
        keys = np.where(ahead < len(starts), ranks[np.minimum(ahead, len(starts) - 1)] + 1, 0)
        members = _tied(ranks, _refined(ranks, members, keys))
        step *= 2
    return starts[np.argsort(ranks, kind="stable")]


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of non-negative symbols in ascending order.

    The end of the sequence is smaller than any symbol.  With ``depth``, only
    the first ``depth`` symbols decide, and suffixes equal so far stand next to
    each other in any order.
    """
    count = len(symbols)
    if not count:
        return np.empty(0, dtype=np.int64)
    smaller = _smaller_than_next(symbols)
    direct = _sorted_directly(symbols, smaller, depth or count)
    present, sizes = np.unique(symbols, return_counts=True)
    bucket = np.searchsorted(present, symbols).astype(np.uint16 if len(present) < 1 << 16 else np.int64)
    heads = np.append(0, np.cumsum(sizes))
    fill = heads[:-1].copy()
    result = np.full(count, -1, dtype=np.int64)
    own = np.append(0, np.cumsum(np.bincount(bucket[direct], minlength=len(present))))
    result[fill[bucket[-1]]] = count - 1
    fill[bucket[-1]] += 1
    for here in range(len(present)):
        begin, front = heads[here], heads[here]
        while front < fill[here]:  # a run of one symbol places its own suffixes
            before = result[front:fill[here]] - 1
            front = fill[here]
            before = before[before >= 0]
            before = before[(bucket[before] == here) & ~smaller[before]]
            result[front:front + len(before)] = before
            fill[here] += len(before)
        sorted_here = direct[own[here]:own[here + 1]]
        result[heads[here + 1] - len(sorted_here):heads[here + 1]] = sorted_here
        before = result[begin:heads[here + 1]] - 1
        before = before[before >= 0]
        before = before[(bucket[before] > here) & ~smaller[before]]
        if len(before):
            order = np.argsort(bucket[before], kind="stable")
            before = before[order]
            target, first, many = np.unique(bucket[before], return_index=True, return_counts=True)
            result[np.repeat(fill[target] - first, many) + np.arange(len(before))] = before
            fill[target] += many
    return result


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix of bytes, the bytes it shares with the one before it, up to ``limit``."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.zeros(len(suffixes), dtype=np.int64)
    open_, read = np.arange(1, len(suffixes)), 0
    ends = len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    while len(open_) and read < limit:
        left = np.minimum(suffixes[open_] + read, len(data))
        right = np.minimum(suffixes[open_ - 1] + read, len(data))
        differ = words[left] != words[right]
        some = differ.any(axis=1)
        shared[open_] += np.where(some, differ.argmax(axis=1), 8)
        open_ = open_[~some]
        read += 8
    shared[1:] = np.minimum(shared[1:], np.minimum(ends, limit))
    return shared
