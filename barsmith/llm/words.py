"""Words of an Arrow text column as NumPy arrays.

Texts are lower-cased and read as UTF-8 bytes, so that one pass of array
operations handles all texts of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once, which takes up to 70 times its size in memory.
SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Letters and digits; every byte of a character beyond ASCII counts as a letter.
ALNUM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data`` and the text each is in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def words_of(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes for which ``inside`` holds; a null text has none."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint8), none, none, none, len(texts))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hit = np.concatenate(([False], inside[data], [False]))
    first, last = hit[1:] & ~hit[:-1], hit[:-1] & ~hit[1:]
    edges = offsets[1:-1]
    both = edges[hit[edges] & hit[edges + 1]]  # words of adjacent texts that touch
    first[both] = last[both] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, len(texts))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, np.uint64(base))
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are sorted by start.

    A polynomial hash from running sums, taken block by block so that the
    memory on top of the text stays bounded.
    """
    out = np.empty(len(start), np.uint64)
    cuts = np.unique(np.searchsorted(start, np.arange(0, len(data) + BLOCK_BYTES, BLOCK_BYTES)))
    for a, b in zip(cuts, cuts[1:]):
        low, high = int(start[a]), int(end[a:b].max())
        power, inverse = _power_tables(max(high - low + 1, BLOCK_BYTES))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        at = start[a:b] - low
        out[a:b] = (sums[end[a:b] - low] - sums[at]) * inverse[at]
    return mixed(out + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(words.data, words.start, words.end)
