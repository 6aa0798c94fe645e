"""Fast similarity sketches of shingle sets, for finding near copies by banding."""

from __future__ import annotations

import numpy as np

from revlens.llm.byte_words import LOWER, NOT_BLANK, Block, mix, prefix_sums, span_hash, words

_SHINGLE_FACTOR = 0xA24BAED4963EE407
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``width``-word shingles and where each document's begin.

    A document with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    data = LOWER[block.data]
    found = words(data, block.offsets, NOT_BLANK)
    hashed = span_hash(prefix_sums(data), found.starts, found.ends)
    counts = np.diff(found.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(found.first[:-1] - first[:-1], sizes) + np.arange(first[-1])
    left = np.repeat(found.first[1:], sizes) - at
    shingles = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashed, np.zeros(width, np.uint64)])
    for i in range(width):
        shingles = shingles * np.uint64(_SHINGLE_FACTOR) + np.where(left > i, padded[at + i], np.uint64(i + 1))
    shingles = mix(shingles)
    for a, b in zip(first[:-1], first[1:], strict=True):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[first[:-1][first[:-1] < len(shingles)]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return shingles[fresh], kept[first]


def sketch(sets: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per document; two rows agree in each with the sets' similarity.

    In a round, every element falls into one hashed bin and bins keep their smallest
    value; values of later rounds are larger, so only bins that were still empty change.
    Documents leave as soon as all their bins are filled. After ``size`` rounds, round
    ``size + i`` puts all elements into bin ``i``, so every bin of a non-empty set fills.
    """
    counts = np.diff(first)
    out = np.full((len(counts), size), _EMPTY, np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    elements = sets
    for turn in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < size:
            bins = ((hashed >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
            hashed = mix(hashed)
        else:
            bins = turn - size
        values = (hashed >> np.uint64(12)) | (np.uint64(turn) << np.uint64(52))
        np.minimum.at(flat, owner * size + bins, values)
        open_rows = (out == _EMPTY).any(axis=1)
        stay = open_rows[owner]
        if not stay.all():
            elements, owner = elements[stay], owner[stay]
    return out


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` coordinates; equal keys mean equal bands at the same place."""
    n, size = sketches.shape
    bands = sketches[:, : size // rows * rows].reshape(n, size // rows, rows)
    keys = np.broadcast_to(np.arange(size // rows, dtype=np.uint64) + np.uint64(1), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(_SHINGLE_FACTOR) + bands[:, :, i])
    return keys
