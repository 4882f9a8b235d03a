"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words seen so far, of which it keeps a bounded number."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, hashes: WordHashes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in a UTF-8 text.

    Words are what blanks (space, tab to carriage return) separate, with A-Z in lower case.
    A text with fewer words is one shingle; one without any has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    ids = np.array([hashes[w] for w in found], np.uint64)
    n = len(ids) - words + 1
    mixed = ids[:n].copy()
    for i in range(1, words):
        mixed *= _MIX
        mixed ^= mixed >> np.uint64(29)
        mixed += ids[i : i + n]
    return np.unique(mixed)
