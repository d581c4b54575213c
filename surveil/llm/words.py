"""Hashes of words and word shingles for whole batches of texts at once.

A word is a maximal run of bytes other than the ASCII white space
``[\\x20\\x09-\\x0D]``; letters A-Z count as a-z.  Equal words have equal
64-bit hashes in every process, so rows can be shuffled on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
#: Odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(WINDOW + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(BASE)
_INV = _powers(pow(BASE, -1, 1 << 64))


def text_runs(column: pa.Array, most: int = WINDOW) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of at most ``most`` bytes.

    Gives (first row, bytes, offsets of the run's rows in them).  A longer
    text comes alone, whole.  Null counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def _window_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    broken = np.zeros(len(data) + 1, dtype=bool)
    broken[offsets] = True
    broken[1:] |= ~inside
    broken[0] = True
    starts = np.flatnonzero(inside & broken[:-1])
    after = np.ones(len(data) + 1, dtype=bool)
    after[:-1] = ~inside
    after[offsets] = True
    ends = np.flatnonzero(inside & after[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _POW[: len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _INV[starts]
    return starts, mix(h ^ ((ends - starts).astype(np.uint64) << np.uint64(48)))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a run of texts.

    A long text is read in windows that end at white space, so temporary
    arrays stay small.  A word longer than a window is hashed in pieces,
    counted from its start, whose hashes are combined in order.
    """
    if len(data) <= WINDOW:
        return _window_words(data, offsets)
    starts, hashes, at, held = [], [], 0, None
    while at < len(data):
        end = min(at + WINDOW, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        s, h = _window_words(data[at:end], np.array([0, end - at]))
        if held is not None and len(s) and s[0] == 0:
            h[0] = mix(np.uint64(held) + mix(h[:1]))[0]
            starts[-1], hashes[-1] = starts[-1][:-1], hashes[-1][:-1]
        held = h[-1] if len(h) and not _SPACE[data[end - 1]] else None
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text of a run: (row in the run, hash),
    ordered by row, then hash.

    A text with fewer than ``words`` words has one shingle, its whole
    sequence; one without words has none.
    """
    starts, h = word_hashes(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    rows, shingles = [], []
    for n in range(1, words + 1):
        if n < words:
            at = first[count == n]
        else:
            at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1:]) if len(row) >= n else np.zeros(0, dtype=np.int64)
        g = np.full(len(at), n, dtype=np.uint64)
        for j in range(n):
            g = mix(g + h[at + j])
        rows.append(row[at])
        shingles.append(g)
    row, g = np.concatenate(rows), np.concatenate(shingles)
    order = np.lexsort((g, row))
    row, g = row[order], g[order]
    new = np.ones(len(g), dtype=bool)
    new[1:] = (g[1:] != g[:-1]) | (row[1:] != row[:-1])
    return row[new], g[new]
