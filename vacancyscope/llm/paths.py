"""Fingerprints of fixed-width windows over token or byte sequences, and their paths.

A window is ``width`` consecutive units (words or bytes) of one text. Every
window names an *anchor*: the ``core`` units inside it whose fingerprint is
smallest, the leftmost on a tie. The choice depends on the window's content
alone, so equal windows name equal anchors wherever they occur. Neighbouring
windows mostly share an anchor; such a run is a *path*, one row instead of many.
"""

from __future__ import annotations

import numpy as np

#: Windows handled at a time; bounds the working arrays whatever the length of a text.
CHUNK = 1 << 17
_POSITION = np.uint64((1 << 20) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def stir(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _SHIFT)) * _STIR
    return x ^ (x >> _SHIFT)


def fingerprints(units: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """64-bit fingerprints of all windows of each width, joined from windows of doubled widths."""
    doubled = {1: stir(units.astype(np.uint64) + _ODD)}
    size = 1
    while size * 2 <= max(widths):
        have = doubled[size]
        doubled[size * 2] = stir(have[:-size] * _ODD + have[size:]) if len(have) > size else have[:0]
        size *= 2
    found = []
    for width in widths:
        parts = [1 << b for b in range(width.bit_length() - 1, -1, -1) if width >> b & 1]
        n = max(0, len(units) - width + 1)
        out, at = doubled[parts[0]][:n], parts[0]
        for part in parts[1:]:
            out = stir(out * _ODD + doubled[part][at:at + n])
            at += part
        found.append(out)
    return found


def _sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = width - size
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def paths(units: np.ndarray, ends: np.ndarray, width: int, core: int) -> dict[str, np.ndarray]:
    """Paths over texts that lie one after another in ``units``; ``ends`` holds each text's end.

    Returns per path the text's index, the start of its first window within the
    text, the number of windows, and the fingerprints of the anchor and of the
    whole path. A path cut at a chunk border comes as two paths.
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    found: list[tuple[np.ndarray, ...]] = []
    for lo in range(0, max(0, len(units) - width + 1), CHUNK):
        windows, cores = fingerprints(units[lo:lo + CHUNK + width - 1], (width, core))
        at = np.arange(len(windows)) + lo
        here, last = np.searchsorted(ends, (lo, at[-1]), side="right")
        lengths = np.diff(np.minimum(ends[here:last + 1], lo + len(at)), prepend=lo)
        text = np.repeat(np.arange(here, last + 1), lengths)
        inside = np.flatnonzero(at + width <= ends[text])
        if not len(inside):
            continue
        order = (stir(cores * _ODD) & ~_POSITION) | np.arange(len(cores), dtype=np.uint64)
        anchor = (_sliding_min(order, width - core + 1) & _POSITION).astype(np.int64)[inside]
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        count = np.diff(np.append(first, len(inside)))
        begin, end = inside[first], inside[first + count - 1]
        path = stir(stir(windows[begin] * _ODD + windows[end]) + count.astype(np.uint64))
        found.append((text[begin], begin + lo - starts[text[begin]], count,
                      cores[anchor[first]].view(np.int64), path.view(np.int64)))
    names = ("text", "start", "windows", "anchor", "path")
    if not found:
        return {n: np.empty(0, np.int64) for n in names}
    return {n: np.concatenate(x) for n, x in zip(names, zip(*found))}
