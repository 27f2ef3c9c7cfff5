"""Vectorised hashing of words and word sequences.

A word is a run of bytes that are not separators. Hashes of any span come from one
prefix sum over the text, so a whole document costs a handful of numpy passes, however
many spans are asked for. The values are the same in every process.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**length modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) <= length:
        table = np.full(max(length + 1, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end]; equal spans get equal hashes anywhere."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(MULTIPLIER, len(values))[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(INVERSE, len(values))[starts])


def word_spans(text: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[text]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per white-space separated word, in order."""
    raw = as_bytes(text)
    starts, ends = word_spans(raw)
    return span_hashes(BYTE_VALUES[raw], starts, ends)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; for integers this beats ``np.unique``."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    return values[np.append(True, values[1:] != values[:-1])]
