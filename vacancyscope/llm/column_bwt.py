"""Burrows-Wheeler transform and common prefixes of many short texts, built column by column.

Round r inserts one symbol per text: the one r places before the text's end. The
transform of all suffixes shorter than r tells where each new suffix belongs, so texts
are never compared and suffixes never sorted. Each round reads the columns once from
front to back and writes them once, grown by one entry per text.
"""

from __future__ import annotations

import numpy as np


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first..last]``, both ends included, for each pair."""
    edges = np.stack([first, last + 1], axis=1).ravel()
    return np.minimum.reduceat(np.append(values, values[:1]), edges)[::2]


def build(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of the texts lying one after another in ``data``, in sorted order.

    Returns three columns: the position in ``data`` where each suffix begins, the symbol
    before it (0: none, else 1 + its rank among the symbols used), and the length of
    the prefix that it shares with the suffix above it. One empty suffix per text leads.
    """
    count = len(ends)
    symbols, codes = np.unique(data, return_inverse=True)
    codes = (codes + 1).astype(np.uint8 if len(symbols) < 255 else np.uint16)
    lengths = np.diff(np.append(0, ends))
    suffix, before = ends.astype(np.int32), np.zeros(count, codes.dtype)
    common, at = np.zeros(count, np.int16 if lengths.max(initial=0) < 1 << 15 else np.int32), np.arange(count)
    owner = np.repeat(np.arange(count), lengths)
    for r in range(1, int(lengths.max(initial=0)) + 1):
        texts = np.flatnonzero(lengths >= r)
        before[at[texts]] = codes[ends[texts] - r]
        order = np.argsort(before, kind="stable")
        ended = len(before) - np.count_nonzero(before)
        newest = np.zeros(len(before), bool)
        newest[at[texts]] = True
        rank = np.flatnonzero(newest[order])
        here, above, below = order[rank], order[rank - 1], order[np.minimum(rank + 1, len(order) - 1)]
        place = rank - ended + count
        shares_above = (rank > 0) & (before[above] == before[here])
        shares_below = (rank + 1 < len(order)) & (before[below] == before[here])
        up, down = np.flatnonzero(shares_above), np.flatnonzero(shares_below)
        with_above = np.zeros(len(rank), common.dtype)
        with_above[up] = 1 + _range_min(common, above[up] + 1, here[up])
        with_below = 1 + _range_min(common, here[down] + 1, below[down])

        old = np.ones(len(before) + len(texts), bool)
        old[place] = False
        start = suffix[here] - 1
        grown = []
        for column, added in ((suffix, start), (before, 0), (common, with_above)):
            wide = np.empty(len(old), column.dtype)
            wide[old], wide[place] = column, added
            grown.append(wide)
        suffix, before, common = grown
        common[place[down] + 1] = with_below
        at[owner[start]] = place
    return suffix, before, common
