"""Removal of benchmark passages from training text.

The benchmark's word windows form a set of hashes that every task holds; a task
scans the windows of its documents against it and compares the words of each
hit, so equal hashes of different words count for nothing.

Words are runs of digits, a-z (A-Z lower-cased) and characters beyond ASCII.
Each item gives every window of ``width`` consecutive words; a shorter item is
one window; an item without words gives none.  A document word that lies inside
any occurrence of a window is hit.

Only a part of the benchmark of at most ``block_bytes`` is held at once.  A
larger benchmark is taken in several such parts, one pass over the documents
each, stored in between.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.textbuf import hash_spans, list_column, map_texts, mix, runs

WIDTH = 10
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22

# Each byte's lower-case form if it belongs to a word, else 0.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("hit_spans", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and the starts and ends of their words."""
    lower = LOWER[data]
    return lower, *runs(lower > 0, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each window of ``width`` consecutive word hashes."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD1342543DE82EF95) + words[k : k + len(total)]
    return mix(total)


class Windows:
    """The word windows of some benchmark items, to be found by hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int) -> None:
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        hashes = defaultdict(list)
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            lower, starts, ends = words_of(data, np.array([0, len(data)]))
            if not len(starts):
                continue
            n = min(width, len(starts))
            for i in range(len(starts) - n + 1):
                self.items[self.key(lower, starts[i : i + n], ends[i : i + n])].add(item)
            hashes[n].append(window_hashes(hash_spans(lower, starts, ends), n))
        self.filters = {}
        for n, found in hashes.items():
            self.filters[n] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[n][np.concatenate(found) >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def key(lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
        return b" ".join(lower[a:b].tobytes() for a, b in zip(starts, ends, strict=True))

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """The columns of ``FIELDS`` for each document."""
        lower, starts, ends = words_of(data, offsets)
        first = np.searchsorted(starts, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        hit, items = np.zeros(len(starts), bool), defaultdict(set)
        words = hash_spans(lower, starts, ends)
        for n, known in self.filters.items():
            for i in np.flatnonzero(known[window_hashes(words, n) >> np.uint64(64 - FILTER_BITS)]):
                if doc[i] == doc[i + n - 1] and (found := self.items.get(self.key(lower, starts[i : i + n], ends[i : i + n]))):
                    hit[i : i + n] = True
                    items[doc[i]] |= found
        at = np.flatnonzero(hit)
        a, b = runs(hit, first)
        spans = np.stack([starts[a] - offsets[doc[a]], ends[b - 1] - offsets[doc[a]]], 1).ravel()
        return [
            pa.array(np.diff(first), pa.int64()),
            list_column(at - first[doc[at]], np.bincount(doc[at], minlength=len(offsets) - 1), pa.int32()),
            list_column(spans, 2 * np.bincount(doc[a], minlength=len(offsets) - 1), pa.int32()),
            pa.array([sorted(x for x in items.get(d, ()) if x is not None) for d in range(len(offsets) - 1)], pa.list_(pa.string())),
        ]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES, carry: list[str] | None = None) -> DataFrame:
    """Where each document repeats the benchmark.

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per row of
    ``docs``: its columns packed as ``row`` (``carry`` names some; all unless
    given), ``n_words``, ``hit_words`` (positions of the hit words),
    ``hit_spans`` (start and end bytes of runs of hit words, in turn) and
    ``items`` (ids, as text, of the items whose windows occur).

    A null or empty text has no words and no hits.  A null or empty benchmark
    text gives no window; an item without an id hits words but isn't listed.
    Repeated rows of either table change nothing for the others."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(1.5 * size / block_bytes)) if size > block_bytes else 1
    out = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        known = spark.sparkContext.broadcast(Windows([tuple(r) for r in part.toLocalIterator()], width))
        if out is None:
            out = map_texts(docs, lambda d, o, known=known: known.value.scan(d, o), FIELDS, carry=carry if blocks == 1 else None)
            continue
        old = out.checkpoint()
        new = map_texts(old.select("*", F.col("row.text").alias("text")), lambda d, o, known=known: known.value.scan(d, o), FIELDS, carry=old.columns)
        both = lambda c: F.concat(f"row.{c}", c)
        out = new.select("row.row", "n_words", F.array_sort(F.array_distinct(both("hit_words"))).alias("hit_words"), both("hit_spans").alias("hit_spans"), F.array_sort(F.array_distinct(both("items"))).alias("items"))
    return out


def remove_documents(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents that repeat a window of the benchmark."""
    return find_passages(docs, benchmark, width, block_bytes).where(F.size("hit_words") == 0).select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the hit words, and what stands between them, cut from ``text``."""
    found = find_passages(docs, benchmark, width, block_bytes)

    @F.pandas_udf(T.StringType())
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, span in zip(texts, spans, strict=True):
            if text is not None and len(span):
                data, keep = np.frombuffer(text.encode(), np.uint8), np.ones(len(text.encode()), bool)
                for a, b in zip(span[::2], span[1::2], strict=True):
                    keep[a:b] = False
                text = data[keep].tobytes().decode()
            kept.append(text)
        return pd.Series(kept, dtype=object)

    return found.select(*[cut("row.text", "hit_spans").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words repeat the benchmark, and which items."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), carry=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
