"""Token ids in files of word-aligned blocks.

Ids are packed by Simple-8b: the top four bits of each 64-bit word say how many
values it holds and how wide they are, from 60 values of one bit to one of 60.  A
value too wide for that follows an escape word as a word of its own.

A file is Parquet with one row per block of documents:

* ``part``, ``block``: place of the row in the order of documents;
* ``doc_ids``, ``counts``: the documents, and how many ids each has;
* ``words``: the packed ids of the block;
* ``offsets``: for each ``GROUP`` ids, where their first word stands.  No word
  crosses a group, so all groups of a block are packed and read side by side.

Rows are in ascending order of document ids, and so are the documents in them.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostlens.llm.segments import SegmentEncoder
from hostlens.llm.textbuf import byte_view, slices
from hostlens.session import ensure_checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"
END = 2
GROUP = 1024
BLOCK_BYTES = 3 << 19  # of text in a block, about
BATCH = 4096
# How many values a word holds, by selector; each has 60 // n bits.  The last
# selector is the escape.
HELD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 14
SCHEMA = "part int, block int, doc_ids array<long>, counts array<int>, words binary, offsets array<int>"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the packed values, and each group's first word."""
    groups = -(-len(values) // GROUP)
    table = np.zeros((groups, GROUP + 60), np.uint64)
    table[:, :GROUP].flat[: len(values)] = values
    end = np.full(groups, GROUP)
    if groups:
        end[-1] = len(values) - GROUP * (groups - 1)
    flat = table.ravel()
    # For each place, the selector that packs most of the values from there on.
    # (Widths of more than 53 bits may come out one too large, which only costs an escape.)
    best, widest = np.full(len(flat), ESCAPE, np.uint8), {1: np.frexp(flat.astype(np.float64))[1].astype(np.uint8)}
    for selector in range(ESCAPE - 1, -1, -1):
        n = int(HELD[selector])
        k = max(x for x in widest if x <= n)
        most = widest[k]
        while k < n:
            step = min(k, n - k)
            most = np.append(np.maximum(most[:-step], most[step:]), most[-step:])
            k += step
        widest[n] = most
        best[most <= 60 // n] = selector
    at, row, starts = np.zeros(groups, np.int64), np.arange(groups), []
    while len(row):  # one word of every group at a time
        place = row * table.shape[1] + at[row]
        starts.append(place)
        at[row] += HELD[best[place]]
        row = row[at[row] < end[row]]
    starts = np.sort(np.concatenate([*starts, np.empty(0, np.int64)]))
    chosen = best[starts]
    place = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for selector in np.unique(chosen):
        own, n = chosen == selector, int(HELD[selector])
        total = np.full(own.sum(), int(selector) << 60, np.uint64)
        if selector == ESCAPE:
            words[place[own] + 1] = flat[starts[own]]
        else:
            for k in range(n):
                total |= flat[starts[own] + k] << np.uint64(k * (60 // n))
        words[place[own]] = total
    return words, place[np.searchsorted(starts, np.arange(groups) * table.shape[1])].astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that were packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    plain = np.ones(len(words), bool)
    # A word after an escape is a value, whatever its top bits; escapes are rare.
    for at in np.flatnonzero(selector == ESCAPE):
        if plain[at]:
            plain[at + 1] = False
    held = np.where(plain, HELD[np.minimum(selector, ESCAPE)], 0)
    before = np.cumsum(held) - held
    group = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    place = before - before[offsets[group]] + group * (GROUP + 60) if len(words) else before
    out = np.zeros(len(offsets) * (GROUP + 60), np.uint64)
    for kind in np.unique(selector[plain]):
        own, n = np.flatnonzero(plain & (selector == kind)), int(HELD[kind])
        if kind == ESCAPE:
            out[place[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << 60 // n) - 1)
        for k in range(n):
            out[place[own] + k] = words[own] >> np.uint64(k * (60 // n)) & mask
    return out.reshape(-1, GROUP + 60)[:, :GROUP].ravel()[:count]


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer with the usual split pattern always splits:
    before white space that follows none, and after a letter a-z where something
    other than a letter, a digit or a character beyond ASCII follows."""
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        space = (data == 32) | (data >= 9) & (data <= 13) | (data >= 28) & (data <= 31)
        letter = (data | 32 >= 97) & (data | 32 <= 122)
        # Last bytes of white space beyond ASCII, which may be one with what follows.
        wide = np.zeros(len(data), bool)
        wide[1:] = np.isin(data[1:], [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]) & np.isin(data[:-1], [0xC2, 0x9A, 0x80, 0x81])
        digit = (data >= 48) & (data <= 57)
        cut[1:] = space[1:] & ~space[:-1] & ~wide[:-1] | letter[:-1] & ~(letter | digit | (data >= 128))[1:]
    return cut


class ByteLevel:
    """A byte-level tokenizer of the tokenizers library, for single segments."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.whole = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        # The model knows bytes as printable characters: the printable ones of
        # Latin-1 as themselves, the others in order from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}

    def encode(self, segments: list[bytes]) -> list[tuple[list[int], list[int]]]:
        """Ids of each segment; their sizes are left at 0."""
        out = []
        model = self.library.model
        for i in range(0, len(segments), BATCH):
            part = segments[i : i + BATCH]
            # A word with at most one space before it is never split before the model.
            words = [s.removeprefix(b" ").decode().isalpha() for s in part]
            rest = iter(self.library.encode_batch_fast([s.decode() for s, word in zip(part, words, strict=True) if not word], add_special_tokens=False))
            for s, word in zip(part, words, strict=True):
                ids = [t.id for t in model.tokenize(s.decode("latin-1").translate(self.letters))] if word else next(rest).ids
                out.append((ids, [0] * len(ids)))
        return out


@functools.lru_cache(1)
def encoder(path: str) -> tuple[SegmentEncoder, list[bytes]]:
    """One encoder for all tasks of a worker, and the tokens that it finds whole."""
    own = ByteLevel(path)
    return SegmentEncoder(own.encode), own.whole


def encode_texts(path: str, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts with offsets ``at``, and the offsets of their ids."""
    segments, whole = encoder(path)
    cut, raw = np.append(safe_cuts(text), True), text.tobytes()
    for token in whole:
        i = raw.find(token)
        while i >= 0:
            cut[i + 1 : i + len(token)] = False
            i = raw.find(token, i + 1)
    cut[at] = True
    cuts = np.flatnonzero(cut)
    ids, _, counts = segments(text, cuts[:-1], cuts[1:])
    return ids, np.append(0, np.cumsum(counts))[np.searchsorted(cuts, at)]


def write_ids(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Encode every ``text`` of ``docs`` and write the ids, each document's
    followed by ``end``, to new files at ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    can open.  A null or empty text is the end id alone; rows without an id come
    first; repeated ids stand side by side."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in source:
            data, offsets = byte_view(batch.column(1))
            for lo, hi in slices(offsets, BLOCK_BYTES):
                ids, bounds = encode_texts(tokenizer, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                words, starts = pack(np.insert(ids, bounds[1:], end).astype(np.uint64))
                row = [part, block, batch.column(0).slice(lo, hi - lo).to_pylist(), np.diff(bounds) + 1, words.astype("<u8").tobytes(), starts]
                types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["part", "block", "doc_ids", "counts", "words", "offsets"])
                block += 1

    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(batches, SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (number of ids before the document) and ``ids`` of
    every document in the files at ``path``."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).withColumn("part_start", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    order = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", size.alias("n")).withColumn("start", F.sum("n").over(order) - F.col("n")).join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                counts = np.array(row["counts"])
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["offsets"]), int(counts.sum())).astype(np.int32)
                at = np.append(0, np.cumsum(counts))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + at[:-1], pa.int64()), lists], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "counts", "words", "offsets").mapInArrow(batches, "doc_id long, start long, ids array<int>")


def checksums(ids: DataFrame) -> DataFrame:
    """Number and CRC-32 (of 32-bit little-endian words) of each row's ``ids``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = [np.asarray(x.values, "<u4") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(v) for v in values], pa.int64()), pa.array([zlib.crc32(v.tobytes()) for v in values], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return ids.select("doc_id", "start", "ids").mapInArrow(batches, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and return
    each document's place, length and checksum."""
    path = f"{ensure_checkpoint_dir(spark)}/ids-{uuid.uuid4().hex}"
    write_ids(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return checksums(read_ids(spark, path))
