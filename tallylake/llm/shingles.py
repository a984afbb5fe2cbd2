"""Hashing utilities for word shingles (n-grams)."""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_MIX_SHIFT = np.uint64(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mix in which every output bit depends on all input bits."""
    values = (values ^ (values >> _MIX_SHIFT)) * _MIX_MULTIPLIER
    values = (values ^ (values >> _MIX_SHIFT)) * _MIX_MULTIPLIER
    return values ^ (values >> _MIX_SHIFT)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words, in order. Requires at least ``width`` word hashes."""
    hashes, current_width = word_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(int(GOLDEN_RATIO_64), current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[current_width:]
            current_width += 1
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1])
    return np.concatenate(([0], boundaries + 1)), np.concatenate(
        (boundaries, [len(values) - 1])
    )
