"""Token ids of many texts by way of their distinct segments.

Text splits into segments that the tokenizer never joins; each distinct one is
encoded once per task and found again by its hash, so common words cost a
lookup and not an encoding.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from hostlens.llm.textbuf import hash_spans

KNOWN_SEGMENTS = 400_000
KNOWN_LENGTH = 256


class Grown:
    """An array that values are appended to."""

    def __init__(self, kind: type) -> None:
        self.data, self.size = np.empty(1 << 12, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate([self.data[: self.size], np.empty(2 * end - self.size, self.data.dtype)])
        self.data[self.size : end] = values
        self.size = end


class SegmentEncoder:
    """Encodes texts given as spans of a byte array.

    ``encode`` takes a list of segments (bytes) and returns, for each, its token
    ids and the number of bytes that each token stands for.  At most
    ``KNOWN_SEGMENTS`` are remembered; then the memory starts afresh."""

    def __init__(self, encode: Callable[[list[bytes]], list[tuple[list[int], list[int]]]]) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.first, self.count = Grown(np.int64), Grown(np.int64)
        self.ids, self.sizes = Grown(np.int32), Grown(np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids in order, the bytes each stands for, and the number of
        tokens of each span."""
        if len(self.rows) > KNOWN_SEGMENTS:
            self.forget()
        hashes, where, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        # A long segment hardly comes again: its row is used for this call only.
        keys = hashes.tolist()
        rows = np.fromiter((self.rows.get(k, -1) for k in keys), np.int64, len(keys))
        if len(new := np.flatnonzero(rows < 0)):
            at = where[new]
            raw = data.tobytes()
            made = self.encode([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            counts = np.fromiter((len(ids) for ids, _ in made), np.int64, len(made))
            rows[new] = np.arange(self.count.size, self.count.size + len(new))
            self.first.extend(self.ids.size + np.cumsum(counts) - counts)
            self.count.extend(counts)
            self.ids.extend(np.fromiter((i for ids, _ in made for i in ids), np.int32, counts.sum()))
            self.sizes.extend(np.fromiter((n for _, sizes in made for n in sizes), np.int32, counts.sum()))
            short = ends[at] - starts[at] <= KNOWN_LENGTH
            self.rows.update(zip(hashes[new[short]].tolist(), rows[new[short]].tolist(), strict=True))
        rows = rows[back]
        counts = self.count.data[rows]
        total = np.cumsum(counts)
        at = np.repeat(self.first.data[rows] - total + counts, counts) + np.arange(total[-1] if len(total) else 0)
        return self.ids.data[at], self.sizes.data[at], counts
