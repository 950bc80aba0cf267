"""Suffix arrays over sequences of word symbols."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, unique_below: int) -> np.ndarray:
    """Sort all suffixes by prefix doubling.

    Symbols under ``unique_below`` occur once each, so comparisons end there.
    """
    n = len(symbols)
    rank, width = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if new[order[-1]] == n - 1:
            return order
        rank, width = new, width * 2
