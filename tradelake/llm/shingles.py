"""Sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

from tradelake.llm.text import spaced_words

_U = np.uint64
# Odd 64-bit factors, one per place in a shingle; repeated for longer shingles.
_PLACES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93]


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct hashed shingles of ``width`` lower-cased words, sorted.

    A text of fewer words has its whole sequence as one shingle; one without words, or null, has none.
    """
    words = spaced_words(text)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [], _U)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    n = len(h) - width + 1
    total = np.zeros(n, _U)
    for i in range(width):
        total = _mix(total + h[i : i + n] * _U(_PLACES[i % 5])) if i % 5 == 4 else total + h[i : i + n] * _U(_PLACES[i % 5])
    return np.unique(_mix(total))
