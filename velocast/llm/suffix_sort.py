"""Sort the suffixes of a text by induced sorting, with the queues on disk.

The order of a few suffixes (those where the text starts to rise) is found first, by recursion on a
shorter text of their names. It then induces the order of all others: suffixes are taken from a
priority queue in sorted order, and each one puts the suffix before it into the queue. The queue's
key is the first character, so it is a row of buckets, each filled at one end and read from the other, in a
mapped file; memory holds a block of it at a time.
"""

from __future__ import annotations

import tempfile

import numpy as np


def on_disk(n: int, fill: int, dtype=np.int32) -> np.ndarray:
    """An array in a temporary file, which goes when the array does."""
    with tempfile.TemporaryFile() as file:
        array = np.memmap(file, dtype, "w+", shape=(max(n, 1),))[:n]
    array[:] = fill
    return array


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last (the sentinel) counts as smaller."""
    step = np.sign(np.diff(text)).astype(np.int8)
    at = np.arange(len(step), dtype=np.int32)
    at[step == 0] = len(step)
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, np.int8(1))[following] > 0, True)


def _induce(queue: np.ndarray, key: np.ndarray, wanted: np.ndarray, heads: np.ndarray, block: int = 1 << 16) -> None:
    """Read ``queue`` in order; put each suffix's predecessor, if ``wanted``, at the head of its key's bucket.

    A block ends before the first place that it fills itself, as that must be read with what it gets.
    """
    i, n, size = 0, len(queue), 1024
    while i < n:
        part = np.asarray(queue[i:i + size])
        use = np.flatnonzero(part > 0)
        before = part[use] - 1
        chosen = wanted[before]
        use, before = use[chosen], before[chosen]
        done = len(part)
        if len(use):
            c = key[before]
            order = np.argsort(c, kind="stable")
            sorted_ = c[order]
            first = np.flatnonzero(np.concatenate(([True], sorted_[1:] != sorted_[:-1])))
            slots = np.empty(len(c), np.int64)
            slots[order] = heads[sorted_] + np.arange(len(c)) - np.repeat(first, np.diff(np.append(first, len(c))))
            # Places before the cut are final: nothing read before them fills them.
            least = np.minimum.accumulate(slots) - i
            late = np.flatnonzero(np.append(use[1:], len(part)) > least)
            if len(late):
                done = int(least[late[0]])
                keep = use < done
                before, slots, c = before[keep], slots[keep], c[keep]
            queue[slots] = before
            np.maximum.at(heads, c, slots + 1)
        i += done
        size = min(block, size * 2) if done == len(part) else max(64, min(block, 2 * done))


def _fill(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The order of all suffixes that sorted ``seeds`` induce; ``ends`` has each character's last place + 1."""
    n = len(text)
    queue = on_disk(n, -1)
    c = text[seeds]
    order = np.argsort(c, kind="stable")
    last = np.searchsorted(c[order], c[order], "right")
    queue[ends[c[order]] - last + np.arange(len(c))] = seeds[order]
    _induce(queue, text, ~rising, np.concatenate(([0], ends[:-1])))
    placed = np.asarray(queue)
    used = placed > 0
    used &= rising[placed]
    used[0] = False
    queue[used] = -1
    _induce(queue[::-1], (len(ends) - 1) - text, rising, (n - ends)[::-1].copy())
    return queue


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of ``text`` in sorted order.

    ``text`` has whole numbers from 0, of which 0 stands at its end only.
    """
    n = len(text)
    if n < 3:
        return np.argsort(text, kind="stable").astype(np.int32)
    ends = np.cumsum(np.bincount(text))
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    # Sort the stretches between seeds, and name each by its place among the different ones.
    rough = np.asarray(_fill(text, rising, seeds, ends))
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    ordered = rough[is_seed[rough]]
    until = np.append(seeds[1:], n - 1)
    length = np.zeros(n, np.int32)
    length[seeds] = until - seeds + 1
    size = length[ordered]
    same = size[1:] == size[:-1]
    for k in range(int(size.max(initial=0))):
        open_ = np.flatnonzero(same & (size[1:] > k))
        if not len(open_):
            break
        same[open_[text[ordered[open_] + k] != text[ordered[open_ + 1] + k]]] = False
    names = np.zeros(n, np.int32)
    names[ordered] = np.cumsum(np.concatenate(([0], ~same)))
    if same.any():
        ordered = seeds[sort_suffixes(names[seeds])]
    return np.asarray(_fill(text, rising, np.asarray(ordered), ends))
