"""Counts, offsets and sorted keys in few bytes each, readable at any places.

Each ``pack_`` function returns named arrays to be stored together; its
counterpart reads values from them without unpacking the rest.
"""

from __future__ import annotations

import numpy as np

_TIMES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def pack_counts(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """One byte per count; those from 255 on are listed apart."""
    large = np.flatnonzero(counts >= 255)
    return {name: np.minimum(counts, 255).astype(np.uint8), f"{name}_large_at": large, f"{name}_large": counts[large]}


def counts_at(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    """The counts at these places; a place beyond the end gives the last one."""
    n = arrays[name].take(at, mode="clip").astype(np.int64)
    large = n == 255
    if large.any():
        places = np.minimum(at[large], len(arrays[name]) - 1)
        n[large] = arrays[f"{name}_large"][np.searchsorted(arrays[f"{name}_large_at"], places)]
    return n


def pack_offsets(name: str, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The last byte of each ascending offset, and where the rest of it grows by one."""
    steps = np.searchsorted(offsets, np.arange(1, (int(offsets[-1]) >> 8) + 1) << 8)
    return {name: (offsets & 255).astype(np.uint8), f"{name}_steps": steps.astype(np.min_scalar_type(len(offsets)))}


def offsets_at(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    steps = arrays[f"{name}_steps"]
    return arrays[name][at] + (np.searchsorted(steps, at.astype(steps.dtype), "right") << 8)


def scramble(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys of an even number of bits evenly over all numbers of as many bits; different keys stay different."""
    half, all_bits = np.uint64(bits // 2), np.uint64((1 << bits) - 1)
    for times in _TIMES:
        keys = (keys ^ (keys >> half)) * times & all_bits
    return keys ^ (keys >> half)


def pack_keys(name: str, keys: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Sorted scrambled keys, cut into buckets of a few by their first bits, which then need no storing."""
    first = max(len(keys).bit_length() - 2, 1)
    rest = np.uint64(bits - first)
    begins = np.searchsorted(keys >> rest, np.arange((1 << first) + 1, dtype=np.uint64))
    kept = keys & ((np.uint64(1) << rest) - np.uint64(1))
    return {f"{name}_rest": kept.astype(np.uint32 if rest <= 32 else np.uint64)} | pack_offsets(f"{name}_bucket", begins)


def find_keys(arrays: dict[str, np.ndarray], name: str, keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of each scrambled key, and whether it is there at all."""
    stored = arrays[f"{name}_rest"]
    rest = np.uint64(bits - (len(arrays[f"{name}_bucket"]) - 1).bit_length() + 1)
    bucket = (keys >> rest).astype(np.int64)
    wanted = (keys & ((np.uint64(1) << rest) - np.uint64(1))).astype(stored.dtype)
    return find_between(stored, offsets_at(arrays, f"{name}_bucket", bucket), offsets_at(arrays, f"{name}_bucket", bucket + 1), wanted)


def find_between(values: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in its own sorted stretch of ``values``, and whether it is there."""
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):  # all binary searches side by side
        middle = (low + high) >> 1
        less = (low < high) & (values.take(middle, mode="clip") < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return low, (low < end) & (values.take(low, mode="clip") == wanted)
