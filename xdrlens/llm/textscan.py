"""Vectorised scanning of text columns inside Spark tasks.

A batch of texts is viewed as one UTF-8 byte array with an offset per text, so
word splitting, hashing and sliding windows are numpy passes over bytes and
not loops over words. Texts are always taken whole: a text longer than the
chunk size forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
# Rows of a chunk are numbered with 12 bits in combined sort keys.
CHUNK_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser (splitmix64, Steele et al. 2014)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# One random 64-bit value per byte value, so that the polynomial hashes below do
# not depend on the arithmetic structure of character codes.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_lower = np.arange(256)
_lower[65:91] += 32
BYTE_CODES_LOWER = BYTE_CODES[_lower]

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i codes."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of every span [start, end), independent of its position."""
    inverse = _power_table(_BASE_INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive codes."""
    if len(codes) < width:
        return np.zeros(0, dtype=np.uint64)
    prefix = prefix_hashes(codes)
    return mix((prefix[width:] - prefix[:-width]) * _power_table(_BASE_INVERSE, len(prefix) - width))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every window of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Chunk:
    """Consecutive rows of a batch: their bytes and the byte range of each text."""

    first: int  # position of the first row within the batch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = CHUNK_ROWS) -> Iterator[Chunk]:
    """Split a text column into chunks of about ``limit`` bytes and at most ``rows`` rows; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a chunk: byte spans, 64-bit hashes and the word range of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # int64, one more than rows

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def words(chunk: Chunk, codes: np.ndarray = BYTE_CODES, gaps: np.ndarray = SEPARATORS) -> Words:
    """Maximal runs of bytes outside ``gaps``; they never cross texts.

    Words with equal ``codes`` of their bytes have equal hashes.
    """
    n = len(chunk.data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(gaps[chunk.data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = chunk.offsets[:-1][chunk.offsets[:-1] < n]
    opens[edges] = inside[1:-1][edges]
    lasts = chunk.offsets[1:][chunk.offsets[1:] > 0] - 1
    closes[lasts] = inside[1:-1][lasts]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    prefix = prefix_hashes(codes[chunk.data])
    return Words(starts, ends, span_hashes(prefix, starts, ends), np.searchsorted(starts, chunk.offsets))


def joined_words(chunk: Chunk, found: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by single spaces."""
    stay = np.flatnonzero(keep)
    # Each word is copied with the byte before it, which becomes the space.
    lengths = found.ends[stay] - found.starts[stay] + 1
    data = chunk.data[np.maximum(ranges(found.starts[stay] - 1, lengths), 0)]
    heads = np.cumsum(lengths) - lengths
    data[heads] = 0x20
    ends = np.append(heads, len(data))[np.searchsorted(stay, found.offsets)]
    raw = data.tobytes()
    return [raw[a + 1:b] for a, b in zip(ends[:-1], ends[1:])]


def owner(offsets: np.ndarray) -> np.ndarray:
    """Row index of every item, given the item range of each row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of [start, start + length) for every pair."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions 0..n-1 that lie in at least one span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, Spark's long type."""
    return x.view(np.int64)
