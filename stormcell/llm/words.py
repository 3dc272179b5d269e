"""Hashes of all words of many texts at once, in numpy.

Words are separated by ASCII white space. A word's hash is a polynomial over its bytes,
read off running sums, so there is no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64) | 1
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, U)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:size]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; other seeds give independent values."""
    x = (x ^ U(seed * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)) * U(0xBF58476D1CE4E5B9)
    x ^= x >> U(31)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(29)
    return x


class Words:
    """The words of some texts: ``hashes`` of all, and text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if lower:
            data = LOWER[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data]])))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, U)
        np.cumsum((data.astype(U) + U(1)) * powers(BASE, len(data)), out=sums[1:])
        self.hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(starts, begins)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words from every word on, and which of them lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, U)
        for i in range(size):
            left = max(n - i, 0)
            out[:left] = (out[:left] + self.hashes[i:]) * U(BASE)
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        return mix(out), np.arange(n) <= last


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[list[list], list[bytes]]]:
    """Rows in chunks of about ``size`` bytes of text: the values of the leading columns, and the
    texts. The last column is the text, as binary; null counts as empty. A longer text is a chunk of its own."""
    rows: list[tuple] = []
    total = 0
    for batch in batches:
        lead = [c.to_pylist() for c in batch.columns[:-1]]
        for row in zip(*lead, batch.column(len(lead))):
            text = row[-1].as_py() or b""
            if rows and total + len(text) > size:
                yield [list(c) for c in zip(*(r[:-1] for r in rows))], [r[-1] for r in rows]
                rows, total = [], 0
            rows.append((*row[:-1], text))
            total += len(text)
    if rows:
        yield [list(c) for c in zip(*(r[:-1] for r in rows))], [r[-1] for r in rows]
