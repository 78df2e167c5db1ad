"""Word and shingle hashes of one text, computed with numpy inside Spark tasks."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 bytes: A-Z lower-cased, split at space and the controls 0x09 to 0x0D."""
    return text.lower().split()


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``k``-word shingles.

    A text with fewer than ``k`` words has its whole word sequence as its one
    shingle; null and blank texts have none.
    """
    words = words_of(text or b"")
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(k, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for j in range(width):
        mixed = (mixed ^ (mixed >> _SHIFT)) * _FACTOR + hashes[j : j + n]
    return np.unique((mixed ^ (mixed >> _SHIFT)) * _FACTOR)


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit id for a set of shingles: equal sets have equal ids."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
