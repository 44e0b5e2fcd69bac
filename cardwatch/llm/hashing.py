"""Hashes of the words and passages of UTF-8 texts, computed for a whole text at once.

A text has one array of prefix sums of its bytes' random values times powers of an odd number, modulo 2^64. The
hash of any span follows from two of them, so words, chains of words and passages cost no Python object each.
Equal spans have equal hashes on every machine; ASCII capitals count as small letters.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut between words, and only a longer word is cut itself.
BLOCK = 1 << 20
ODD = 0x9E3779B97F4A7C15

#: Bytes of words for the two ways to split a text: all but white space, or letters, digits and non-ASCII ones.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, base, np.uint64)], dtype=np.uint64)


POWERS, INVERSES = _powers(ODD), _powers(pow(ODD, -1, 1 << 64))


def spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; spans are in order and may touch but not overlap."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        if ends[first] - base > BLOCK:  # hash the pieces of a very long span, then those hashes
            value = np.uint64(0)
            for at in range(base, int(ends[first]), BLOCK):
                stop = min(at + BLOCK, int(ends[first]))
                value = mix(np.array([value]) + span_hashes(data, np.array([at]), np.array([stop])))[0]
            out[first] = value
        else:
            block = data[base:int(ends[last - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[block] * POWERS[:len(block)], out=sums[1:])
            s, e = starts[first:last] - base, ends[first:last] - base
            out[first:last] = mix((sums[e] - sums[s]) * INVERSES[s] + (e - s).astype(np.uint64))
        first = last
    return out


def word_hashes(text: str | None, word_bytes: np.ndarray) -> np.ndarray:
    """Hash of each word of a text, in order; a null text has none."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return span_hashes(data, *spans(data, word_bytes))


def chains(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(ODD) + words[i:i + len(out)])
    return out


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `length` space-separated words of a text.

    A text of fewer words has its whole sequence as the only one; a text without words has none.
    """
    words = word_hashes(text, SPACED)
    return np.unique(chains(words, min(length, len(words)))) if len(words) else words
