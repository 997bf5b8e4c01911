"""64-bit hashes of the words of many texts at once, computed on Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows with about SLICE_BYTES of text.

    Nulls are empty. A row is never cut, so a longer text makes a run of its own.
    """
    array = texts.fill_null("").cast(pa.large_string())
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[array.offset:array.offset + len(array) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(array):
        end = max(row + 1, int(np.searchsorted(offs, offs[row] + SLICE_BYTES, "right")) - 1)
        yield row, raw[offs[row]:offs[end]], offs[row:end + 1] - offs[row]
        row = end


def hash_words(raw: np.ndarray, offs: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a run of rows, in order, and where each row's words begin and end.

    Words are cut at ASCII white space; lower makes A-Z equal to a-z.
    """
    word = np.zeros(len(raw) + 1, dtype=bool)
    word[:-1] = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offs] = True
    # A word begins where the byte before is a space or another row's, and ends likewise.
    starts = np.flatnonzero(word[:-1] & ~(np.roll(word, 1)[:-1] & ~edge[:-1]))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge[1:])) + 1
    if lower:
        raw = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
    size = max(SLICE_BYTES + 1, 1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(size, BASE)[:len(raw)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(size, pow(BASE, -1, 1 << 64))[starts]
    return mix(hashes), np.searchsorted(starts, offs)


def hash_ngrams(hashes: np.ndarray, offs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's n-grams of words and their row offsets.

    A row with fewer than n words has one n-gram of all of them, an empty row none.
    """
    counts = np.diff(offs)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(sizes)))
    first = np.repeat(offs[:-1] - out[:-1], sizes) + np.arange(out[-1])
    stop = np.repeat(offs[1:], sizes)
    grams = np.zeros(out[-1], dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(n, dtype=np.uint64)))
    for k in range(n):
        term = padded[first + k] * np.uint64((BASE * (2 * k + 1)) % (1 << 64) | 1)
        grams += term if k == 0 else np.where(first + k < stop, term, np.uint64(k))
    return mix(grams), out
