"""Word hashes of whole texts, computed for many texts at once on their UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters;
A-Z count as a-z.  No Python string is made per word, so a gigabyte of text
takes seconds per core.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32
with np.errstate(over="ignore"):
    _LETTER = mix((_FOLD.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))

_up = np.full(SLICE_BYTES, _BASE, np.uint64)
_down = np.full(SLICE_BYTES, pow(_BASE, -1, 1 << 64), np.uint64)
_up[0] = _down[0] = 1
np.cumprod(_up, out=_up)
np.cumprod(_down, out=_down)


def _hash_slice(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of at most ``SLICE_BYTES`` bytes begin, and their hashes; no word crosses a border."""
    word = _IS_WORD[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    starts[borders] = word[borders]
    ends[borders - 1] = word[borders - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _up[: len(data)], out=sums[1:])
    return first, mix((sums[last + 1] - sums[first]) * _down[first])


def _hash_long_word(data: np.ndarray) -> tuple[int, np.uint64]:
    """End and hash of the word that ``data`` begins with, in pieces."""
    total, at = 0, 0
    while at < len(data):
        piece = data[at : at + SLICE_BYTES]
        inside = _IS_WORD[piece]
        size = len(piece) if inside.all() else int(inside.argmin())
        total += int((_LETTER[piece[:size]] * _up[:size]).sum()) * pow(_BASE, at, 1 << 64)
        at += size
        if size < len(piece):
            break
    return at, mix(np.array([total % (1 << 64)], np.uint64))[0]


def locate_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word of consecutive texts.

    ``data`` holds the texts' bytes back to back, ``offsets`` the n+1 borders.
    Longer data is cut after white space or a border, so that beyond the
    result, memory stays bounded by the slice size.
    """
    offsets = np.asarray(offsets, np.int64)
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    found, at = [(np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        low, high = np.searchsorted(borders, [at, end], "right")
        if end < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[at:end]])
            end = max(at + int(gaps[-1]) + 1 if len(gaps) else at, int(borders[high - 1]) if high > low else at)
        if end > at:
            first, hashes = _hash_slice(data[at:end], borders[low : np.searchsorted(borders, end)] - at)
        else:
            size, value = _hash_long_word(data[at : borders[high] if high < len(borders) else len(data)])
            first, hashes, end = np.zeros(1, np.int64), np.array([value]), at + size
        found.append((first + at, hashes))
        at = end
    first, hashes = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    return first, hashes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and where each text's words begin; see :func:`locate_words`."""
    first, hashes = locate_words(data, offsets)
    return hashes, np.searchsorted(first, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The byte after each word that begins at ``first``."""
    stops = np.union1d(np.flatnonzero(~_IS_WORD[data]), np.r_[offsets, len(data)])
    return stops[np.searchsorted(stops, first, "right")]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of consecutive runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``most`` bytes of text.

    Yields first row, end row, the bytes and the rows' borders in them.  A
    null text is empty.  A text longer than ``most`` makes a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word windows; a shorter text is one window, no words give none."""
    n = max(1, len(words) - size + 1) if len(words) else 0
    if not n:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        total = mix(total * np.uint64(_BASE) + words[k : k + n] + np.uint64(k + 1))
    return np.unique(total)
