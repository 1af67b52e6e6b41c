"""Suffix arrays over a few megabytes of bytes."""

from __future__ import annotations

import numpy as np


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data)]
    return out


def _groups(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index of the first of each one's equals."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes' first `depth` bytes or more (Larsson-Sadakane refinement).

    Each round doubles the length by which suffixes are told apart, by the ranks of the suffixes that start where the
    compared part ends. Only groups that are still tied are sorted again.
    """
    n = len(data)
    keys = words8(data)
    order = np.argsort(keys)
    ranks = np.empty(n + 1, np.int64)
    ranks[n] = -1
    ranks[order] = _groups(keys[order])
    known = 8
    tied = np.arange(n)
    while known < depth and len(tied):
        size = np.bincount(ranks[tied], minlength=n)
        tied = tied[size[ranks[tied]] > 1]
        pair = ranks[tied] * (n + 1) + ranks[np.minimum(tied + known, n)] + 1
        by = np.argsort(pair)
        tied, pair = tied[by], pair[by]
        # A tied group fills the places from its rank on, so a place is the rank and the distance from the group's first.
        old = ranks[tied]
        ranks[tied] = old + _groups(pair) - _groups(old)
        known *= 2
    return np.argsort(ranks[:n], kind="stable")


#: Common prefixes are measured anew at least every STRIDE positions and up to twice that length.
STRIDE = 256


def common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix in order, the length it shares with the one before; from STRIDE on it may be given as less.

    As in Kasai's method, a suffix whose neighbour moves along with it shares one byte less than the suffix before it
    in the text, so only the others are compared byte by byte.
    """
    n = len(data)
    neighbour = np.full(n, -1)
    neighbour[suffixes[1:]] = suffixes[:-1]
    moves = np.zeros(n, bool)
    moves[1:] = (neighbour[1:] == neighbour[:-1] + 1) & (neighbour[:-1] >= 0) & (data[:-1] == data[neighbour[:-1]])
    moves[::STRIDE] = False
    at = np.flatnonzero(~moves & (neighbour >= 0))
    shared = np.zeros(n, np.int64)
    packed = np.concatenate([words8(data), np.zeros(2 * STRIDE + 8, np.uint64)])
    active = at
    for k in range(0, 2 * STRIDE, 8):
        a, b = packed[active + k], packed[neighbour[active] + k]
        same = a == b
        differ = (a ^ b)[~same]
        if len(differ):
            equal = np.zeros(len(differ), np.int64)
            for j in range(1, 8):
                equal += (differ >> np.uint64(64 - 8 * j)) == 0
            shared[active[~same]] = k + equal
        active = active[same]
        if not len(active):
            break
    shared[active] = 2 * STRIDE
    shared[at] = np.minimum(shared[at], n - np.maximum(at, neighbour[at]))  # what follows the end is no text
    last = np.maximum.accumulate(np.where(~moves, np.arange(n), 0))
    shared = np.maximum(shared[last] - (np.arange(n) - last), 0)
    return shared[suffixes]
