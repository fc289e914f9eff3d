"""Which suffixes of a text share a long prefix, found on its Burrows-Wheeler transform.

``long_matches`` grows strings backwards, breadth first: from the suffixes that
start with w it steps to those that start with cw, for every character c before
them.  Level by level this finds every place in the suffix order where the
common prefix has just that length, in increasing order, and it stops at the
wanted length: neighbours not separated by then share at least so much.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a byte array in ascending order, and the place of each; ties are re-sorted by doubling."""
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + size]
    order = np.argsort(key, kind="stable")
    # A suffix's rank is the place where its group of equals begins.
    new = np.ones(size, bool)
    new[1:] = key[order][1:] != key[order][:-1]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    depth = 8
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_places):
        suffix = order[open_places]
        after = suffix + depth
        beyond = np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        keys = (rank[suffix] << 32) | beyond
        by = np.argsort(keys, kind="stable")
        suffix, keys = suffix[by], keys[by]
        order[open_places] = suffix
        begins = np.ones(len(keys), bool)
        begins[1:] = keys[1:] != keys[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(begins, open_places, 0))
        open_places = open_places[~(begins & np.append(begins[1:], True))]
        depth *= 2
    return order, rank


def long_matches(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): the suffixes in order, and a number shared by those with ``length`` equal first bytes.

    Common prefixes that run past the end of the text count as ended there.
    """
    order, rank = suffix_order(text)
    # The empty suffix comes first; before the whole text stands an end mark of its own.
    size = len(text) + 1
    order, rank = np.append(len(text), order), np.append(rank + 1, 0)
    before = np.append(text, 256)[order - 1].astype(np.int16)
    step = rank[order - 1]  # where the suffix one character longer stands
    by = np.argsort(before, kind="stable")
    equal = before[by][1:] == before[by][:-1]
    previous, following = np.full(size, -1), np.full(size, size)
    previous[by[1:][equal]] = by[:-1][equal]
    following[by[:-1][equal]] = by[1:][equal]
    apart = np.zeros(size + 1, bool)
    apart[[0, size]] = True
    lows, highs = np.array([0]), np.array([size - 1])
    for _ in range(length):
        if not len(lows):
            break
        sizes = highs - lows + 1
        ends = np.cumsum(sizes)
        place = np.arange(sizes.sum()) + np.repeat(lows - ends + sizes, sizes)
        first = previous[place] < np.repeat(lows, sizes)
        last = following[place] > np.repeat(highs, sizes)
        lows, highs = np.sort(step[place[first]]), np.sort(step[place[last]])
        new = ~apart[highs + 1]
        lows, highs = lows[new], highs[new]
        apart[highs + 1] = True
    return order[1:], np.cumsum(apart[:-1])[1:]
