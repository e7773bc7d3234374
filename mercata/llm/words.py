"""Hash the words of whole Arrow text columns with array operations, without Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII bytes but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_rng = np.random.default_rng(20240229)
# A random odd 64-bit value per byte, upper-case A-Z sharing the lower-case value.
_BYTE_VALUE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = [np.uint64(int(x) | 1) for x in _rng.integers(2**62, 2**63, 64, dtype=np.uint64)]
_SLICE_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches, column: int | str, size: int = 4 << 20):
    """Cut Arrow batches into runs of rows that hold about ``size`` bytes of text, or one longer text.

    What a task computes for a run then stays small, however many rows a batch has.
    """
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)


def _slices(separator: np.ndarray, rows: np.ndarray, total: int):
    """Cut the bytes into slices that end at a separator or a row's end, so no word is cut."""
    start = 0
    while start < total:
        size = _SLICE_BYTES
        while True:
            end = min(total, start + size)
            if end == total:
                break
            last = np.flatnonzero(separator[start:end])
            row = rows[np.searchsorted(rows, end, "right") - 1]
            cut = max(start + int(last[-1]) + 1 if len(last) else 0, int(row))
            if cut > start:
                end = cut
                break
            size *= 2
        yield start, end
        start = end


def word_hashes(column: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of every text, and the offsets of each row's words.

    Words are runs without ``separators``; A-Z count as a-z. Whole texts are read, in
    slices of about 1 MB, so memory follows the number of words.
    """
    data, rows = text_bytes(column)
    total = len(data)
    separator = separators[data]
    edge = np.zeros(total + 1, bool)
    edge[rows] = True
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _slices(separator, rows, total):
        letter = ~separator[a:b]
        before = np.empty(b - a, bool)
        before[0] = True
        np.logical_or(separator[a:b - 1], edge[a + 1:b], out=before[1:])
        after = np.empty(b - a, bool)
        after[-1] = True
        after[:-1] = before[1:] | separator[a + 1:b]
        start, end = np.flatnonzero(letter & before), np.flatnonzero(letter & after) + 1
        if not len(start):
            continue
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[a:b]] * _power(_BASE, b - a), out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, b - a)[start]))
        begins.append(start + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), rows)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A shorter text gives its whole word sequence as one shingle, and a text without words an
    empty set.
    """
    words, offsets = word_hashes(column)
    flat = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        flat += words[k:k + len(flat)] * _PLACE[k]
    flat = mix(flat)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(flat[a:b - width + 1]))
        elif b > a:
            short = (words[a:b] * np.array(_PLACE[width:width + b - a])).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
