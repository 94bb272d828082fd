"""Word shingles as 64-bit hashes, computed for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Odd multipliers, one per word of a shingle, and those of the final mix.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CACHED_WORDS = 200_000


class WordHashes(dict):
    """Word to 64-bit hash, remembering recent words so frequent ones are hashed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_hashes(texts: Sequence[str | None], width: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word shingle of each text, and where each text's begin.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none. The
    second array has one more entry than there are texts.
    """
    words = [(t or "").encode("utf-8").lower().split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    n_shingles = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    bounds = np.concatenate(([0], np.cumsum(n_shingles)))
    total = int(n_words.sum())
    ids = np.fromiter((hashes[w] for ws in words for w in ws), np.uint64, total)
    out = np.empty(int(bounds[-1]), np.uint64)
    if total >= width:
        rolled = ids[: total - width + 1].copy()
        for k in range(1, width):
            rolled = rolled * _STEP + ids[k : total - width + 1 + k]
    first = np.concatenate(([0], np.cumsum(n_words)))[:-1]
    long = n_words >= width
    if long.any():
        inside = np.repeat(first[long] - bounds[:-1][long], n_shingles[long])
        at = np.concatenate([np.arange(b, e) for b, e in zip(bounds[:-1][long], bounds[1:][long])])
        out[at] = mix(rolled[at + inside])
    for i in np.flatnonzero(~long & (n_words > 0)):
        # Seeded with the number of words, so that it never equals a full shingle.
        value = np.array([n_words[i]], np.uint64) * _MIX
        for w in ids[first[i] : first[i] + n_words[i]]:
            value = value * _STEP + w
        out[bounds[i]] = mix(value)[0]
    return out, bounds
