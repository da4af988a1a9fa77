"""Words of a text, as UTF-8 bytes, and 64-bit hashes of words and word shingles.

A word is a run of characters other than ASCII white space.  ``bytes.split``
splits at exactly those characters and ``bytes.lower`` changes only A-Z, so
texts are handled as bytes and never decoded.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MULTIPLIER = 0x9E3779B97F4A7C15
CACHED_WORDS = 400_000


class WordHashes(dict):
    """Hash of each word, remembered for up to ``CACHED_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, A-Z in lower case.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    codes = hashes.of(words)
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(MULTIPLIER) + codes[i:len(words) - size + 1 + i]
    return np.unique(mix(out + np.uint64(size)).view(np.int64))
