"""Hashes of the words of a text, computed with numpy over its UTF-8 bytes.

A word is a maximal run of bytes other than ASCII white space, which for UTF-8
text is the pattern ``[^\\x20\\x09-\\x0D]+``. Equal words have equal hashes
whatever stands around them, so runs of words can be compared by their hashes.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut at white space near this size.
SEGMENT = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept for the next text."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        _POWERS[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1 << 14) - 1, base, np.uint64)]), dtype=np.uint64)
    return _POWERS[base][:n]


def _segments(data: bytes) -> list[tuple[int, int]]:
    """Ranges of about SEGMENT bytes that cut no word."""
    cuts, start = [], 0
    while len(data) - start > SEGMENT:
        end = start + SEGMENT
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        cuts.append((start, end))
        start = end
    return [*cuts, (start, len(data))]


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start byte, end byte and 64-bit hash of each word, in order."""
    parts = []
    for start, end in _segments(data):
        raw = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
        turns = np.diff(inside)
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
        hashes = mix((sums[last] - sums[first]) * _powers(_INVERSE, len(raw) + 1)[first])
        parts.append((first + start, last + start, hashes))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of `length` consecutive words; none if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, seed, np.uint64)
    for i in range(length):
        total += hashes[i : i + n] * _STEPS[(i + 61 * seed) % 256]
    return mix(total)
