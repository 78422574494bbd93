"""Suffix arrays of many short texts at once, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, ranks) of all suffixes of all texts.

    Texts lie end to end in ``data`` (uint8), each range ending at its offset;
    one separator per text, smaller than any byte and different from the
    others, is added behind each. Positions in the result count separators.

    Ranks are refined as by Larsson and Sadakane (2007): suffixes ordered by
    their first h symbols are ordered by 3h with the ranks h and 2h further on,
    and groups of one suffix are left alone.
    """
    texts = len(offsets) - 1
    n = len(data) + texts
    symbols = np.empty(n, dtype=np.int64)
    separators = offsets[1:] + np.arange(texts)
    inside = np.ones(n, dtype=bool)
    inside[separators] = False
    symbols[inside] = data.astype(np.int64) + texts
    symbols[separators] = np.arange(texts)
    bits = int(texts + 256).bit_length()
    depth = 62 // bits
    padded = np.concatenate([symbols, np.zeros(depth, dtype=np.int64)])
    keys = np.zeros(n, dtype=np.int64)
    for i in range(depth):
        keys = (keys << bits) | padded[i:i + n]
    order = np.argsort(keys)
    ranks = np.empty(n, dtype=np.int64)
    # A group's rank is the place of its last suffix, so ranks stay right when it splits.
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(heads, n))
    ranks[order] = np.repeat(heads + sizes - 1, sizes)
    shift = max(int(n).bit_length(), 1)
    threefold = 3 * shift <= 63
    while (sizes > 1).any():
        many = sizes > 1
        spots = np.repeat(heads[many] - (np.cumsum(sizes[many]) - sizes[many]), sizes[many]) + np.arange(int(sizes[many].sum()))
        group = order[spots]
        keys = (ranks[group] << shift) | ranks[np.minimum(group + depth, n - 1)]
        if threefold:
            keys = (keys << shift) | ranks[np.minimum(group + 2 * depth, n - 1)]
        sub = np.argsort(keys)
        order[spots] = group = group[sub]
        keys = keys[sub]
        opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(opens, len(keys)))
        heads = spots[opens]
        ranks[group] = np.repeat(heads + sizes - 1, sizes)
        depth *= 3 if threefold else 2
    return order, ranks


def common_prefixes(data: np.ndarray, offsets: np.ndarray, order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Length of the prefix each suffix shares with the one before it in ``order``.

    Kasai et al. (2001) walk through a text and lose at most one symbol of the
    common prefix per step. All texts are walked side by side.
    """
    texts = len(offsets) - 1
    n = len(order)
    starts = offsets[:-1] + np.arange(texts)
    ends = offsets[1:] + np.arange(texts)  # the separators
    symbols = np.empty(n + 1, dtype=np.int32)
    inside = np.ones(n + 1, dtype=bool)
    inside[ends] = False
    inside[n] = False
    symbols[inside] = data
    symbols[ends] = -1 - np.arange(texts)
    symbols[n] = -1 - texts
    out = np.zeros(n, dtype=np.int32)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    live = starts < ends
    at, end = starts[live], ends[live]
    shared = np.zeros(len(at), dtype=np.int64)
    other = before[at]
    while len(at):
        same = symbols[at + shared] == symbols[np.minimum(other + shared, n)]
        shared[same] += 1
        done = np.flatnonzero(~same)
        out[ranks[at[done]]] = shared[done]
        at[done] += 1
        shared[done] = np.maximum(shared[done] - 1, 0)
        other[done] = before[at[done]]
        if (at[done] == end[done]).any():
            keep = at < end
            at, end, shared, other = at[keep], end[keep], shared[keep], other[keep]
    return out


def repeated_starts(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Mask over ``data``: the ``width`` bytes from here on also start elsewhere."""
    order, ranks = suffix_array(data, offsets)
    shared = common_prefixes(data, offsets, order, ranks)
    longest = np.maximum(shared, np.append(shared[1:], 0))
    places = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return longest[ranks[places]] >= width
