"""64-bit hashes of the words of many texts at once, on the UTF-8 bytes of an Arrow column.

A word's hash is a polynomial of its bytes, taken from one running sum over the whole
buffer, so the work per byte is a few vector operations.  Words are runs of bytes other
than ASCII white space; ``A``-``Z`` count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)`` of non-zero unsigned values."""
    up, down = _power(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _slices(data: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Parts of one text of about ``SLICE_BYTES``, cut at white space only."""
    while high - low > SLICE_BYTES:
        cut, step = low + SLICE_BYTES, 4096
        while cut < high and not (gap := np.flatnonzero(_SPACE[data[cut:min(cut + step, high)]])).size:
            cut, step = cut + step, step * 2
        if cut >= high:
            break
        yield low, (cut := cut + int(gap[0]))
        low = cut
    yield low, high


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, in order."""
    data, bounds = buffers(texts)
    first, count = 0, len(bounds) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, count)
        if last == first + 1:
            parts = [_hash_part(data[a:b], np.zeros(1, np.int64)) for a, b in _slices(data, bounds[first], bounds[last])]
            yield np.concatenate([p[0] for p in parts])
        else:
            starts = bounds[first:last] - bounds[first]
            hashes, begin = _hash_part(data[bounds[first]:bounds[last]], starts)
            cuts = np.searchsorted(begin, np.append(starts, bounds[last] - bounds[first]))
            for k in range(last - first):
                yield hashes[cuts[k]:cuts[k + 1]]
        first = last


def _hash_part(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[text_starts] = True
    edge[-1] = True
    space = _SPACE[data]
    begin = ~space
    begin[1:] &= space[:-1] | edge[1:-1]
    finish = ~space
    finish[:-1] &= space[1:] | edge[1:-1]
    begin, finish = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    return span_hashes(_LOWER[data], begin, finish), begin


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total))
