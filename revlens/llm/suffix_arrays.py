"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes, in numpy.

Induction handles the suffixes of one first byte at a time, a whole wave of them at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small non-negative integers) in order.

    Suffixes are ordered by their first ``depth`` symbols at least; later ones may tie.
    """
    text = np.append(text.astype(np.int64) + 1, 0)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    by_substring = order[is_leftmost[order]]
    return _induce(text, smaller, _sort_leftmost(text, leftmost, by_substring, depth))[1:]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; equal symbols take after their right neighbour."""
    changes = np.append(text[:-1] != text[1:], True)
    at = np.where(changes, np.arange(len(text)), len(text))
    at = np.minimum.accumulate(at[::-1])[::-1]
    less = np.append(text[:-1] < text[1:], True)
    return less[at]


def _sort_leftmost(text: np.ndarray, leftmost: np.ndarray, by_substring: np.ndarray, depth: int) -> np.ndarray:
    """Order the leftmost-smaller suffixes, given the order of the substrings between them.

    Equal substrings share a name. Names of neighbours are paired and named anew, each
    time for substrings twice as long, until all differ or ``depth`` symbols are covered.
    """
    place = np.zeros(len(text), np.int64)
    place[leftmost] = np.arange(len(leftmost))
    ends = np.append(leftmost[1:], len(text) - 1)
    order = place[by_substring]
    names = _names(order, _equal_neighbours(text, leftmost, ends, order))
    covered = 1
    while len(names) and names.max() + 1 < len(names) and covered <= depth:
        following = np.append(names[covered:] + 1, np.zeros(min(covered, len(names)), np.int64))
        pairs = names * (len(names) + 1) + following
        order = np.argsort(pairs, kind="stable")
        names = _names(order, pairs[order[1:]] == pairs[order[:-1]])
        covered *= 2
    return leftmost[order]


def _names(order: np.ndarray, same_as_before: np.ndarray) -> np.ndarray:
    names = np.zeros(len(order), np.int64)
    if len(order):
        names[order] = np.append(0, np.cumsum(~same_as_before))
    return names


def _equal_neighbours(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring equals the one before it in ``order``, compared symbol by symbol."""
    a, b = starts[order[:-1]], starts[order[1:]]
    lengths = ends[order[1:]] - b
    equal = ends[order[:-1]] - a == lengths
    at, step = np.flatnonzero(equal), 0
    while len(at):
        differs = text[a[at] + step] != text[b[at] + step]
        equal[at[differs]] = False
        at = at[~differs & (lengths[at] > step)]
        step += 1
    return equal


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones."""
    sizes = np.bincount(text)
    first = np.append(0, np.cumsum(sizes))
    larger_sizes = np.bincount(text[~smaller], minlength=len(sizes))
    order = np.full(len(text), -1, np.int64)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_first = np.append(0, np.cumsum(np.bincount(text[leftmost], minlength=len(sizes))))

    head = first[:-1].copy()
    for symbol in np.flatnonzero(sizes):
        done = first[symbol]
        while done < head[symbol]:
            wave, done = order[done : head[symbol]], head[symbol]
            _place(text, order, head, wave[wave > 0] - 1, smaller, False)
        wave = seeds[seed_first[symbol] : seed_first[symbol + 1]]
        _place(text, order, head, wave[wave > 0] - 1, smaller, False)

    tail = first[1:].copy()
    tail[0] = 0
    order[0] = len(text) - 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = first[symbol + 1]
        while symbol and done > tail[symbol]:
            wave, done = order[tail[symbol] : done][::-1], tail[symbol]
            _place(text, order, tail, wave[wave > 0] - 1, smaller, True)
        wave = order[first[symbol] : first[symbol] + max(larger_sizes[symbol], symbol == 0)][::-1]
        _place(text, order, tail, wave[wave > 0] - 1, smaller, True)
    return order


def _place(text: np.ndarray, order: np.ndarray, edge: np.ndarray, before: np.ndarray, smaller: np.ndarray, down: bool) -> None:
    """Append suffixes, in the order given, to the growing edge of their first symbols' ranges."""
    before = before[smaller[before] == down]
    if not len(before):
        return
    symbols = text[before].astype(np.int16)
    by_symbol = np.argsort(symbols, kind="stable")
    symbols = symbols[by_symbol]
    counts = np.bincount(symbols, minlength=len(edge))
    nth = np.arange(len(symbols)) - (np.cumsum(counts) - counts)[symbols]
    if down:
        order[edge[symbols] - 1 - nth] = before[by_symbol]
        edge -= counts
    else:
        order[edge[symbols] + nth] = before[by_symbol]
        edge += counts


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, how much its suffix shares with the one before it in ``order``, up to ``most``.

    All positions are compared at once, as many symbols at a time as fit into a 64-bit word.
    Where two words differ, their lowest different bit tells how many symbols are still equal.
    """
    size = len(text)
    shared = np.zeros(size, np.int64)
    if size < 2:
        return shared
    bits = max(int(text.max()).bit_length(), 1)
    per_word = 63 // bits
    padded = np.append(text.astype(np.int64), np.zeros(most + per_word, np.int64))
    words = padded[: size + most].copy()
    for i in range(1, per_word):
        words |= padded[i : i + size + most] << (i * bits)
    before = np.full(size, size, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before < size)
    other = before[at]
    for step in range(0, most, per_word):
        differ = words[at + step] ^ words[other + step]
        ended = differ != 0
        lowest = np.frexp((differ[ended] & -differ[ended]).astype(np.float64))[1] - 1
        shared[at[ended]] = step + lowest // bits
        at, other = at[~ended], other[~ended]
    shared[at] = most
    return np.minimum(np.minimum(shared, most), size - np.maximum(np.arange(size), before))
