"""Suffix arrays of byte strings, sorted in two stages.

A suffix is *small* if it sorts before the suffix that starts one byte later.  Only
small suffixes are sorted by comparison.  All others follow from one scan over the
256 buckets of equal first bytes: a suffix's place in its bucket is that of its
successor among all suffixes.
"""

from __future__ import annotations

import numpy as np


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; equal bytes decide later."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1:] = -1
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes in ascending order of at least ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    if not len(text):
        return np.zeros(0, np.int64)
    small, waiting, order = _is_small(text), [[] for _ in range(256)], []

    def place(ranked: np.ndarray) -> None:
        """Add the suffixes before ``ranked`` ones to their buckets, unless small."""
        before = ranked[ranked > 0] - 1
        before = before[~small[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        bytes_in, starts = np.unique(text[before], return_index=True)
        for byte, part in zip(bytes_in, np.split(before, starts[1:])):
            waiting[byte].append(part)

    place(np.array([len(text)]))
    sortable = np.flatnonzero(small)
    first = text[sortable]
    sortable, edges = sortable[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=256))
    for byte in range(256):
        while waiting[byte]:
            ranked, waiting[byte] = np.concatenate(waiting[byte]), []
            order.append(ranked)
            place(ranked)
        own = sortable[edges[byte - 1] if byte else 0:edges[byte]].tolist()
        own.sort(key=lambda i: data[i:i + depth])
        order.append(np.array(own, np.int64))
        place(order[-1])
    return np.concatenate(order)


def reach(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, in whole
    steps of 8 bytes up to ``depth``, which is a multiple of 8.  Zeros follow the end."""
    text = np.frombuffer(data + bytes(depth + 8), np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    words = np.zeros(len(eight), np.uint64)
    for k in range(8):
        words |= eight[:, k].astype(np.uint64) << np.uint64(8 * k)
    common, alive = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for done in range(0, depth, 8):
        a, b = order[alive - 1] + done, order[alive] + done
        alive = alive[words[a] == words[b]]
        common[alive] = done + 8
        if not len(alive):
            break
    return common
