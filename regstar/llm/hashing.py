"""Rolling hashes and content-defined marks over arrays of 64-bit numbers."""

from __future__ import annotations

import numpy as np

# Odd 64-bit constants: two for independent rolling sums, one for mixing.
FIRST, SECOND, MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


def rolling(values: np.ndarray, width: int, base: np.uint64 = FIRST) -> np.ndarray:
    """A hash of every run of ``width`` values, equal for equal runs."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    # Differences of running sums, scaled back to their start, modulo 2 ** 64.
    up, down = np.full(len(values), base), np.full(len(values), np.uint64(pow(int(base), -1, 1 << 64)))
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(up))])
    total = (sums[width:] - sums[:-width]) * np.cumprod(down)[: len(values) - width + 1]
    total = (total ^ (total >> np.uint64(32))) * MIX
    return total ^ (total >> np.uint64(29))


def between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = FIRST) -> np.ndarray:
    """A hash of the run from each start to its end, equal for equal runs."""
    up, down = np.full(len(values) + 1, base), np.full(len(values) + 1, np.uint64(pow(int(base), -1, 1 << 64)))
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(up)[:-1])])
    return (sums[ends] - sums[starts]) * np.cumprod(down)[starts]


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) of every run of ``width`` values."""
    step = 1
    while step < width:
        jump = min(step, width - step)
        values, step = least(values[:-jump], values[jump:]), step + jump
    return values


def lowest(hashes: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` hashes in a row."""
    return _sliding(hashes, span, np.minimum) if len(hashes) >= span else hashes[:0]


def marks(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions holding the smallest hash of some ``span`` in a row.

    Every run of ``span`` positions holds a mark, and runs of equal hashes hold
    theirs at equal places, wherever they occur.
    """
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64)
    around = np.concatenate([np.zeros(span - 1, np.uint64), lowest(hashes, span), np.zeros(span - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, span, np.maximum) == hashes)
