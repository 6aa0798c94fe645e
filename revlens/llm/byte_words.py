"""Words and rolling hashes of whole Arrow text batches, computed on their UTF-8 bytes.

A batch is walked in blocks of whole documents, so memory follows the block size or
the longest single document, whichever is larger. Hashes are polynomials modulo 2^64
taken from prefix sums, so any span of bytes is hashed in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.arange(256)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Bytes of words that end at blanks: all but space, tab, line feed, vertical tab, form feed, return.
NOT_BLANK = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Bytes of words made of digits, a-z and all characters beyond ASCII.
ALPHANUMERIC = ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80)


@dataclass
class Block:
    """Consecutive documents: ``offsets[i]:offsets[i + 1]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole documents; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, starts, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if len(texts) == 0:
        return
    offsets = np.frombuffer(starts, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(texts))
        yield Block(row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for ``n`` positions at least."""
    size = BLOCK_BYTES + 1
    while size < n:
        size *= 2
    return _powers(size)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    up, _ = powers(len(data) + 1)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts:ends``, equal for equal bytes."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Byte spans of the words of a block; ``first[i]:first[i + 1]`` are the words of document ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find maximal runs of ``word_bytes`` that stay within one document."""
    inside = word_bytes[data]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[bounds] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[bounds[bounds > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))
