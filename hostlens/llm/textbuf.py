"""Texts of an Arrow batch as plain byte arrays, and hashes of spans of them.

The text operators work on whole batches at once: all texts of a slice are one
``uint8`` array with the documents' offsets, and words, segments or windows are
arrays of positions in it.  Slices are cut at document bounds at about
``SLICE_BYTES``, so a task's memory follows the longest document and not the
batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWER = _powers(_BASE, HASH_BLOCK + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), HASH_BLOCK + 1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes, equal hash.

    Spans are in ascending order and don't overlap.  Each block of them costs
    one running sum, whatever their number."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + HASH_BLOCK, side="right"))
        if j <= i:  # one span longer than a block: fold the hashes of its parts
            cuts = np.arange(base, int(ends[i]), HASH_BLOCK)
            parts = hash_spans(data, cuts, np.append(cuts[1:], ends[i]))
            folded = np.uint64(0)
            for part in parts:
                folded = mix(np.array([folded ^ part], np.uint64))[0]
            out[i] = folded
            i += 1
            continue
        block = data[base : int(ends[j - 1])]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[block] * _POWER[: len(block)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * _INVERSE[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its len + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), at


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``size`` bytes, of one document at least."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that stay in one document."""
    bounds = np.unique(offsets[(offsets > 0) & (offsets < len(inside))])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[bounds], last[bounds - 1] = inside[bounds], inside[bounds - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose rows take ``counts`` values each, in order."""
    at = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values, kind))


def map_texts(
    docs: DataFrame,
    work: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
    fields: list[T.StructField],
    text: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per document: its columns packed as ``row``, and ``fields``.

    ``work`` gets the bytes and offsets of some documents and returns one array
    per field.  ``carry`` names the columns to keep (all unless given).  They
    stay packed, so no column of the input can clash with a new one."""
    names = docs.columns if carry is None else carry
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([packed.schema["row"], *fields])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            data, offsets = byte_view(batch.column(1))
            for lo, hi in slices(offsets):
                part = data[offsets[lo] : offsets[hi]]
                made = work(part, offsets[lo : hi + 1] - offsets[lo])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *made], ["row", *[f.name for f in fields]])

    return packed.mapInArrow(batches, schema)
