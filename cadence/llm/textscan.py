"""Vectorised scans of UTF-8 texts as Spark hands them to Python in Arrow batches.

A batch is cut into blocks of whole texts of a few megabytes, so that the
arrays that a scan makes stay small however many rows a batch has; a text
longer than that is a block of its own.  Words are runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.  These
bytes never occur inside a longer UTF-8 character, so bytes and characters
agree on where words start and end.

Hashes of byte ranges are differences of prefix sums modulo 2**64: every byte
gets a pseudo-random value times a power of an odd base, and the difference
is multiplied by the inverse power to forget where the range lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
#: Texts in a block; their number fits the bits that `distinct_hashes` spends on it.
BLOCK_ROWS = 4096
_ROW_BITS = np.uint64(52)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse."""
    def run(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


class Block:
    """Consecutive texts of a batch: their bytes, and where each starts (one entry more than texts)."""

    def __init__(self, first: int, data: np.ndarray, starts: np.ndarray):
        self.first, self.data, self.starts = first, data, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first, LOWER_ASCII[self.data], self.starts)

    def prefix_sums(self) -> np.ndarray:
        powers, _ = _powers(max(22, int(len(self.data)).bit_length()))
        sums = np.empty(len(self.data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=sums[1:])
        return sums

    def hash_ranges(self, sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each range, whatever its place."""
        _, inverse = _powers(max(22, int(len(self.data)).bit_length()))
        return mix((sums[end] - sums[begin]) * inverse[begin])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word begins and ends, and the index of the first word of each text (one entry more)."""
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.starts] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        begin = np.flatnonzero(begins)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.starts)


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), at + BLOCK_ROWS, len(column))
        yield Block(at, data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])
        at = to


def shingle_hashes(block: Block, size: int, short_texts: bool = True) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of ``size`` words, the text of each, and its bytes' range.

    A text with fewer words, but at least one, has one shingle, all its words,
    or none without ``short_texts``.
    """
    begin, end, first = block.words()
    counts = np.diff(first)
    row = np.repeat(np.arange(len(block)), counts)
    word = block.hash_ranges(block.prefix_sums(), begin, end)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    short = np.flatnonzero((counts > 0) & (counts < size) & short_texts)
    whole = np.array(
        [(word[first[i] : first[i + 1]] * weights[: counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i]) for i in short],
        dtype=np.uint64,
    )
    n = max(0, len(word) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs += word[k : k + n] * weights[k]
    kept = np.flatnonzero(row[:n] == row[size - 1 :][:n]) if n else np.zeros(0, dtype=np.int64)
    hashes = np.concatenate([mix(runs[kept]), mix(whole)])
    rows = np.concatenate([row[kept], short])
    spans = np.concatenate([begin[kept], begin[first[short]]]), np.concatenate([end[kept + size - 1], end[first[short + 1] - 1]])
    return hashes, rows, spans


def distinct_hashes(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, cut to 52 bits and sorted, and the index of the first of each text (one entry more)."""
    keys = (rows.astype(np.uint64) << _ROW_BITS) | (hashes >> np.uint64(12))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.uint64) << _ROW_BITS) if n_rows < BLOCK_ROWS else np.append(
        np.searchsorted(keys, np.arange(n_rows, dtype=np.uint64) << _ROW_BITS), len(keys)
    )
    return keys & np.uint64((1 << 52) - 1), first
