"""Small numpy helpers for rows that arrive sorted by a key."""

from __future__ import annotations

import numpy as np


def runs(keys: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal neighbours: run i is ``keys[bounds[i]:bounds[i + 1]]``."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())
