"""64-bit hashes of the words of a text, computed for a whole text at once.

A word is a run of characters other than space and U+0009 to U+000D; A-Z count as a-z. The
separators are ASCII, so the UTF-8 bytes can be split without decoding them.
"""

from __future__ import annotations

import functools

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for texts of up to 2**bits bytes."""
    ups, downs = np.full(1 << bits, _ODD, np.uint64), np.full(1 << bits, _INVERSE, np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def located_words(text: str | None, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, in text order, and the characters at which they start and end.

    ``separator`` marks the ASCII bytes that part words. Equal words have equal hashes.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~separator[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    ups, downs = _powers(max(17, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * ups[:len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * downs[starts])
    if len(raw) == len(text):
        return hashes, starts, ends
    letters = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=letters[1:])
    return hashes, letters[starts], letters[ends]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order."""
    return located_words(text)[0]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1]
    for k in range(1, size):
        runs = mixed(runs * np.uint64(_ODD) + words[k:len(words) - size + 1 + k])
    return np.unique(runs)
