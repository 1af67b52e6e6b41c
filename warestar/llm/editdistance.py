"""Edit distances of many pairs of short byte strings at once."""

from __future__ import annotations

import numpy as np

TOP = np.uint64(63)


def within(left: list[bytes], right: list[bytes], most: int) -> np.ndarray:
    """Whether each two strings are at most `most` edits apart (up to 31).

    One column of the distance table is kept as two bit vectors: where a cell is one more, or one less, than the cell
    above. Only the band of cells around the diagonal that `most` edits can reach is looked at; its lowest cell is the
    top bit. All pairs advance together by one byte.
    """
    longer = [a if len(a) >= len(b) else b for a, b in zip(left, right, strict=True)]
    shorter = [b if len(a) >= len(b) else a for a, b in zip(left, right, strict=True)]
    out = np.zeros(len(left), bool)
    m, n = np.array([len(x) for x in longer]), np.array([len(x) for x in shorter])
    order = np.argsort(m, kind="stable")
    order = order[(m - n)[order] <= most]
    start = 0
    while start < len(order):  # strings of like lengths together, a few megabytes at a time
        end = start + 1
        while end < len(order) and end - start < 4096 and m[order[end]] <= 2 * m[order[start]] + 16 and (end - start) * m[order[end]] < 1 << 22:
            end += 1
        own = order[start:end]
        out[own] = _distances([longer[i] for i in own], [shorter[i] for i in own], most) <= most
        start = end
    return out


def _distances(longer: list[bytes], shorter: list[bytes], most: int) -> np.ndarray:
    """Distances of pairs whose lengths differ by at most `most`; those beyond it may be given too high."""
    m, n = np.array([len(x) for x in longer]), np.array([len(x) for x in shorter])
    a = np.full((int(m.max()) + 2 * most + 1, len(m)), 256, np.int16)  # `most` places of nothing on both sides
    b = np.full((int(m.max()), len(m)), 257, np.int16)
    for k, (x, y) in enumerate(zip(longer, shorter, strict=True)):
        a[most:most + len(x), k] = np.frombuffer(x, np.uint8)
        b[:len(y), k] = np.frombuffer(y, np.uint8)
    one = np.uint64(1)
    more = np.full(len(m), ((1 << (most + 1)) - 1) << (63 - most), np.uint64)
    less = np.zeros(len(m), np.uint64)
    distance = np.full(len(m), most)
    last = np.full(len(m), 62, np.uint64)  # where the last row of the table lies once the band has reached it
    for i in range(int(n.max(initial=0))):
        same = np.zeros(len(m), np.uint64)
        for k in range(2 * most + 1):
            same |= (a[i + k] == b[i]).astype(np.uint64) << np.uint64(63 - 2 * most + k)
        diagonal = (((same & more) + more) ^ more) | same | less
        right_more, right_less = less | ~(diagonal | more), diagonal & more
        above = i < m - most
        active = i < n
        step = np.where(above, 1 - (diagonal >> TOP).astype(np.int64), ((right_more >> last) & one).astype(np.int64) - ((right_less >> last) & one).astype(np.int64))
        distance += np.where(active, step, 0)
        last -= (~above & active).astype(np.uint64)
        more, less = right_less | ~((diagonal >> one) | right_more), (diagonal >> one) & right_more
    return distance
