"""Splitting many texts into words and hashing all of them with array operations.

Texts are joined into one buffer, so the work is a few passes over its bytes
and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from cinesql.functions.shipping import ship_by_value
from cinesql.llm.sparse_counters import mix

CHUNK_BYTES = 1 << 21
SPAN_BYTES = 1 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Consecutive texts in UTF-8, about CHUNK_BYTES at a time; null is empty."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        held.append(data)
        size += len(data)
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class FlatWords:
    """The words of several texts: where they lie in ``data`` and which belong to each text.

    ``blanks`` has the byte values that separate words; texts are separated by
    ``gap``, which should be one of them. The words of text ``i`` have the
    numbers ``bounds[i]`` to ``bounds[i + 1]``.
    """

    _up = _down = powers(1, 0)

    def __init__(self, texts: list[bytes], blanks: bytes, gap: bytes = b"\n"):
        self.data = np.frombuffer(gap.join(texts) + gap, np.uint8)
        blank = np.zeros(256, bool)
        blank[list(blanks)] = True
        outside = blank[self.data]
        edges = np.flatnonzero(np.diff(outside, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.bounds = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(lengths)]))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        out = np.zeros(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            first = self.starts[at]
            stop = max(int(np.searchsorted(self.ends, first + SPAN_BYTES)), at + 1)
            size = int(self.ends[stop - 1] - first)
            if len(FlatWords._up) <= size:
                n = max(size, 2 * SPAN_BYTES)
                FlatWords._up, FlatWords._down = powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_SYMBOLS[self.data[first: first + size]] * self._up[:size], out=sums[1:])
            a, b = self.starts[at:stop] - first, self.ends[at:stop] - first
            out[at:stop] = (sums[b] - sums[a]) * self._down[a] + (b - a).astype(np.uint64)
            at = stop
        return mix(out)


ship_by_value(__name__)
