"""Removal of passages that an earlier document already has.

A byte goes if it lies in a ``LENGTH``-byte string that also starts in a document
with a smaller id.  Equal strings are found by a distributed merge sort of text
suffixes, cut to that length, in two exchanges.

1. *Which suffixes can have a partner.*  The smallest hash of the ``SEED``-byte
   strings in a window marks the same place in every copy of the window.
   Windows side by side with one mark form a chunk.  Chunks travel as hashes: a
   chunk that an earlier document has whole is decided; a chunk whose mark also
   occurs with other surroundings is open; all others have no partner.
2. *Sorting.*  Each task sorts the suffixes that start at the marks of its open
   chunks and sends them as runs, front-coded: how many bytes each shares with the
   one before, and the rest; what a chunk has before its mark goes along.  A loser
   tree merges the runs.  It knows each suffix's common prefix with the last one
   put out, from the coding or from earlier matches, and never compares these
   bytes again.  The prefix that a suffix shares with its neighbours tells which
   windows around its mark can have a partner at all; these are compared whole.

Copies within a task's texts are decided there and sent once, so a passage that
many documents share costs one entry per task.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.stored import stored
from hostlens.llm.textbuf import byte_view, hash_spans, mix, slices

LENGTH = 50
SEED = 20
BUCKET_BYTES = 16 << 20  # text whose chunks, or open suffixes, one task sorts
SLICE_BYTES = 2 << 20  # text whose chunks a task compares before it sends them
HASHED_BYTES = 1 << 17  # text whose strings a task hashes at a time

CHUNKS = np.dtype([("mark", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("size", "u1"), ("left", "u1")])
SENT_CHUNKS = np.dtype([("mark", "<u4"), *((n, CHUNKS[n]) for n in CHUNKS.names[1:])])
RANGES = np.dtype([("at", "<i4"), ("size", "u1"), ("left", "u1")])
OWNED_RANGES = np.dtype([("doc", "<i8"), *RANGES.descr])
SENT = "bucket int, block int, data binary"
FOUND = "block int, open boolean, data binary"


def chunks(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The chunks of some documents, a few at a time: hashing takes about 50
    bytes of memory for each byte of text, the chunks found take two."""
    found = [chunks_at_once(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ids[a:b]) for a, b in slices(offsets, HASHED_BYTES)]
    return np.concatenate([*found, np.empty(0, CHUNKS)])


def chunks_at_once(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Chunks of documents that are hashed together; ``at`` is the first window's place
    in its document, ``size`` the number of windows and ``left`` what comes before the mark."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, CHUNKS)
    place = np.arange(len(data) - SEED + 1)
    seeds = hash_spans(data, place, place + SEED)
    least = seeds >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
    width, reach = 1, LENGTH - SEED + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    mark = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(ids)), np.diff(offsets))
    inside = doc[:n] == doc[LENGTH - 1 :]
    new = np.append(True, (mark[1:] != mark[:-1]) | (doc[1:n] != doc[: n - 1]))
    first = np.flatnonzero(new & inside)
    edges = np.append(np.flatnonzero(new | ~inside), n)
    size = edges[np.searchsorted(edges, first, side="right")] - first
    out = np.empty(len(first), CHUNKS)
    out["mark"], out["doc"], out["at"], out["size"] = seeds[mark[first]], ids[doc[first]], first - offsets[doc[first]], size
    out["left"] = mark[first] - first
    out["content"] = hash_spans(data, first, first + size + LENGTH - 1)
    return out


def decide(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted chunks; which of them an earlier document has; which marks occur
    with several contents and in several documents."""
    found = found[np.lexsort((found["at"], found["doc"], found["content"], found["mark"]))]
    if not len(found):
        return found, np.zeros(0, bool), np.zeros(0, bool)
    new_mark = np.append(True, found["mark"][1:] != found["mark"][:-1])
    new = new_mark | np.append(True, found["content"][1:] != found["content"][:-1])
    earlier = found["doc"] > found["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]]
    group, start = np.cumsum(new_mark) - 1, np.flatnonzero(new_mark)
    several = np.add.reduceat(new, start) > 1
    several &= np.minimum.reduceat(found["doc"], start) < np.maximum.reduceat(found["doc"], start)
    return found, earlier, several[group]


def dealt(table: np.ndarray, part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each part that has any."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(ends)).tolist():
        yield k, table[order[ends[k] : ends[k + 1]]]


def by_block(found: np.ndarray, blocks: int) -> list[tuple[int, bytes]]:
    """The ranges of some chunks, packed for each block of documents."""
    ranges = np.empty(len(found), OWNED_RANGES)
    for name in OWNED_RANGES.names:
        ranges[name] = found[name]
    block = (mix(ranges["doc"].astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
    return [(k, packed(part)) for k, part in dealt(ranges, block, blocks)]


def block_table(decided: list[tuple[int, bytes]], open_: list[tuple[int, bytes]]) -> pa.Table:
    rows = [(k, False, data) for k, data in decided] + [(k, True, data) for k, data in open_]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.bool_(), pa.binary()))], ["block", "open", "data"])


def by_document(block: pa.Table) -> pa.Table:
    """One row per document of a block, with all its ranges."""
    found = np.concatenate([unpacked(x.as_py(), OWNED_RANGES) for x in block.column("data")])
    found = found[np.argsort(found["doc"], kind="stable")]
    ids, first = np.unique(found["doc"], return_index=True)
    ranges = np.empty(len(found), RANGES)
    for name in RANGES.names:
        ranges[name] = found[name]
    edges = np.append(first, len(found)).tolist()
    return pa.table([pa.array(ids, pa.int64()), pa.array([ranges[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], ["doc_id", "ranges"])


def texts_of(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Bytes, offsets, ids and rows of some documents at a time."""
    for batch in source:
        data, offsets = byte_view(batch.column(1))
        ids = np.asarray(batch.column(0))
        for lo, hi in slices(offsets, SLICE_BYTES):
            yield data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], ids[lo:hi], batch.slice(lo, hi - lo)


def sent(rows: list[tuple[int, int | None, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))], ["bucket", "block", "data"])


def packed(table: np.ndarray) -> bytes:
    """A table's columns one after another, ids and places as differences, so
    that compression finds their many equal bytes."""
    table = table[np.lexsort((table["at"], table["doc"]))]
    parts = [len(table).to_bytes(8, "little")]
    for name in table.dtype.names:
        column = table[name]
        if name in ("doc", "at"):
            column = np.diff(column, prepend=column.dtype.type(0))
        parts.append(np.ascontiguousarray(column).view(np.uint8).reshape(len(table), -1).T.tobytes())
    return b"".join(parts)


def unpacked(data: bytes, columns: np.dtype) -> np.ndarray:
    n, at = int.from_bytes(data[:8], "little"), 8
    table = np.empty(n, columns)
    for name in columns.names:
        kind = columns[name]
        column = np.ascontiguousarray(np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n).T).view(kind).ravel()
        table[name] = np.cumsum(column, dtype=kind) if name in ("doc", "at") else column
        at += n * kind.itemsize
    return table


def merge(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of suffixes with the common prefixes of neighbours.

    Yields the run of each suffix in order, and its common prefix with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * len(runs)
    now = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    known = [0] * size  # common prefix with the last suffix put out
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The smaller suffix's run, then the other's, whose common prefix with
        the smaller is then known."""
        x, y = now[a], now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:  # the longer prefix of the last one comes first
            return (a, b) if known[a] > known[b] else (b, a)
        i, end = known[a], min(len(x), len(y))
        while i < end and x[i] == y[i]:
            i += 1
        if i == len(x) or i < end and x[i] < y[i]:
            known[b] = i
            return a, b
        known[a] = i
        return b, a

    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while now[best] is not None:
        yield best, known[best]
        texts, shared = runs[best]
        at[best] += 1
        if at[best] < len(texts):
            now[best], known[best] = texts[at[best]], shared[at[best]]
        else:
            now[best] = None
        node = best + size >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def front_coded(texts: list[bytes]) -> tuple[bytes, bytes]:
    """How many bytes each text shares with the one before, and the other bytes."""
    shared, rest, last = bytearray(), [], b""
    for text in texts:
        i, end = 0, min(len(text), len(last))
        while i < end and text[i] == last[i]:
            i += 1
        shared.append(i)
        rest.append(text[i:])
        last = text
    return bytes(shared), b"".join(rest)


def decoded(shared: bytes, sizes: bytes, rest: bytes) -> list[bytes]:
    texts, last, at = [], b"", 0
    for same, size in zip(shared, sizes, strict=True):
        last = last[:same] + rest[at : at + size - same]
        at += size - same
        texts.append(last)
    return texts


def compare_windows(suffixes: list[bytes], common: np.ndarray, before: list[bytes], found: np.ndarray) -> np.ndarray:
    """Windows that an earlier document has, of chunks in suffix order.

    ``common`` is each suffix's common prefix with the one before it."""
    reach = np.maximum(common, np.append(common[1:], 0)).astype(np.int64)
    # A window that starts ``k`` bytes before the mark shares ``LENGTH - k`` after it.
    least = np.maximum(LENGTH - reach, 0)
    size = np.clip(found["left"].astype(np.int64) - least + 1, 0, found["size"])
    text = np.frombuffer(b"".join(x for pair in zip(before, suffixes, strict=True) for x in pair), np.uint8)
    start = np.append(0, np.cumsum([len(a) + len(b) for a, b in zip(before, suffixes, strict=True)]))[:-1]
    chunk = np.repeat(np.arange(len(found)), size)
    step = np.arange(len(chunk)) - np.repeat(np.cumsum(size) - size, size)
    windows = np.empty(len(chunk), CHUNKS)
    if len(chunk):
        rows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[start[chunk] + step]
        windows["mark"] = np.unique(rows.copy().view(f"S{LENGTH}").ravel(), return_inverse=True)[1]
    windows["content"], windows["size"], windows["left"] = 0, 1, 0
    windows["doc"], windows["at"] = found["doc"][chunk], found["at"][chunk] + step
    windows, earlier, _ = decide(windows)
    return windows[earlier]


def identified(docs: DataFrame) -> DataFrame:
    """Rows that have an id, to be joined by it."""
    return docs.where(F.col("doc_id").isNotNull())


def find_repeats(docs: DataFrame) -> DataFrame:
    """Ranges of windows that earlier documents have: ``doc_id`` and ``ranges``
    (places and numbers of windows, packed), one row per document that has any.

    A bucket finds ranges of nearly every document, so it returns them packed by
    block of documents; each block is then taken apart into its documents."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = ceil(total / BUCKET_BYTES) or 1

    def send_chunks(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, ids, _ in texts_of(source):
            found, earlier, _ = decide(chunks(data, offsets, ids))
            yield sent([(k % buckets, k, data) for k, data in by_block(found[earlier], buckets)])
            found = found[~earlier]
            bucket = ((found["mark"] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
            found["mark"] >>= np.uint64(32)  # the lower half chose the bucket
            yield sent([(k, None, packed(part)) for k, part in dealt(found.astype(SENT_CHUNKS), bucket, buckets)])

    def join_chunks(group: pa.Table) -> pa.Table:
        decided = group.filter(group.column("block").is_valid())
        decided = list(zip(decided.column("block").to_pylist(), decided.column("data").to_pylist(), strict=True))
        chunks_ = [unpacked(x.as_py(), SENT_CHUNKS).astype(CHUNKS) for x in group.filter(group.column("block").is_null()).column("data")]
        found, earlier, several = decide(np.concatenate([*chunks_, np.empty(0, CHUNKS)]))
        return block_table(decided + by_block(found[earlier], buckets), by_block(found[several & ~earlier], buckets))

    joined = stored(texts.mapInArrow(send_chunks, SENT).groupBy("bucket").applyInArrow(join_chunks, FOUND))
    documents = lambda blocks: blocks.select("block", "data").groupBy("block").applyInArrow(by_document, "doc_id long, ranges binary")
    opened = documents(joined.where("open")).select(F.col("doc_id").alias("open_id"), F.col("ranges").alias("open"))

    def send_suffixes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, ids, rows in texts_of(source):
            raw, runs = data.tobytes(), defaultdict(list)
            for doc, start, places in zip(ids.tolist(), offsets.tolist(), rows.column(2).to_pylist(), strict=False):
                for at, size, left in np.frombuffer(places, RANGES).tolist():
                    mark = start + at + left
                    suffix = raw[mark : start + at + size + LENGTH - 1]
                    runs[zlib.crc32(suffix[:SEED]) % buckets].append((suffix, raw[start + at : mark], doc, at, size))
            for bucket, run in runs.items():
                run.sort()
                texts_, before, docs_, places, sizes = zip(*run, strict=True)
                yield sent([(bucket, None, pickle.dumps((*front_coded(texts_), bytes(map(len, texts_)), b"".join(before), bytes(map(len, before)), np.array(docs_), np.array(places, np.int32), bytes(sizes))))])

    def join_suffixes(group: pa.Table) -> pa.Table:
        runs, before, found = [], [], []
        for value in group.column("data"):
            shared, rest, lengths, left, lefts, docs_, places, sizes = pickle.loads(value.as_py())
            runs.append((decoded(shared, lengths, rest), shared))
            ends = np.cumsum(np.frombuffer(lefts, np.uint8), dtype=np.int64).tolist()
            before.append([left[a:b] for a, b in zip([0, *ends], ends, strict=False)])
            own = np.zeros(len(docs_), CHUNKS)
            own["doc"], own["at"], own["size"], own["left"] = docs_, places, np.frombuffer(sizes, np.uint8), np.frombuffer(lefts, np.uint8)
            found.append(own)
        order, first, next_ = list(merge(runs)), np.append(0, np.cumsum([len(f) for f in found])), [0] * len(runs)
        where = []
        for run, _ in order:
            where.append((run, next_[run]))
            next_[run] += 1
        picked = np.concatenate(found)[[first[run] + i for run, i in where]]
        windows = compare_windows([runs[run][0][i] for run, i in where], np.array([c for _, c in order]), [before[run][i] for run, i in where], picked)
        return block_table(by_block(windows, buckets), [])

    # The same columns and rows as the final join takes, so the texts move once.
    suffixes = identified(docs).join(opened, F.col("doc_id") == F.col("open_id")).select("doc_id", "text", "open").mapInArrow(send_suffixes, SENT)
    sorted_ = suffixes.groupBy("bucket").applyInArrow(join_suffixes, FOUND)
    return documents(joined.where("not open").union(sorted_))


RESULT = "n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string"


def remove_repeats(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each row's columns packed as ``row`` (``carry`` names some), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs) of its ``text`` in UTF-8, what is
    kept as ``kept_text`` and the SHA-256 of the kept bytes.

    A null text is empty.  Only strings of other, smaller ids count, so rows that
    repeat an id don't remove each other, and rows without an id keep their text.
    Where a cut splits a character, ``kept_text`` leaves out its remaining bytes."""
    ranges = find_repeats(docs).select(F.col("doc_id").alias("repeats_id"), F.col("ranges").alias("repeated_ranges"))
    names = docs.columns if carry is None else carry
    rows = identified(docs).join(ranges, F.col("doc_id") == F.col("repeats_id"), "left")
    rows = rows.unionByName(docs.where(F.col("doc_id").isNull()), allowMissingColumns=True)
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("text").cast("string").alias("text"), F.col("repeated_ranges").alias("ranges"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                out = []
                for text, found in zip(part.column(1), part.column(2), strict=True):
                    raw = (text.as_py() or "").encode()
                    places = np.frombuffer(found.as_py() or b"", RANGES)
                    edge = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(edge, places["at"], 1)
                    np.add.at(edge, places["at"] + places["size"].astype(np.int32) + LENGTH - 1, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    spans = int((gone & ~np.append(False, gone[:-1])).sum())
                    out.append((len(raw), int(gone.sum()), spans, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([o[i] for o in out], t) for i, t in enumerate(types))], ["row", *[f.split()[0] for f in RESULT.split(", ")]])

    return rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, {RESULT}")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents of which
    nothing is left go, those that were empty before stay."""
    found = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document as repeated, with a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), ["doc_id"]).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
