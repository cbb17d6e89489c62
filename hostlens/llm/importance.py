"""Resampling of documents towards a target distribution.

A text's features are its runs of one to ``RUN`` words, hashed into ``buckets``.
A bucket gains as much as it is more frequent in the target texts than in the
documents, and a document weighs the sum of its features' gains.  Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement, each with a chance in proportion to its importance.

Words are runs of digits, a-z (A-Z lower-cased) and characters beyond ASCII.
One table lower-cases the bytes of a text and blanks what separates words, so
that splitting it yields the words.  A feature's hash goes on from the hash of
the run without its last word, so no run is ever put together.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.stored import stored

RUN = 3
BUCKETS = 10_000
PART_BYTES = 1 << 20
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_in_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``PART_BYTES``, so that a very long text
    needs no more memory than its own."""
    start = 0
    while start < len(text):
        end = start + PART_BYTES
        while end < len(text) and WORD_BYTES[text[end]] != 32:  # finish the word
            end += 1
        yield text[start:end].translate(WORD_BYTES).split()
        start = end


def features(text: str | None) -> Iterator[tuple[int, list[int]]]:
    """For each part of a text, its number of words and the hashes of all runs of
    words that end in it."""
    before: list[list[int]] = [[] for _ in range(RUN - 1)]  # hash of the last run of each length
    for words in words_in_parts((text or "").encode()):
        found = runs = list(map(crc32, words))
        spaced = [b" " + word for word in words]
        for n in range(RUN - 1):
            shorter = before[n] + runs
            before[n] = shorter[-1:]
            # A run of n + 2 words ends at each word that a run of n + 1 words stands before.
            runs = list(map(crc32, spaced[len(spaced) - len(shorter) + 1 :], shorter))
            found = found + runs
        yield len(words), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> Counter[int]:
    """How many features of all ``text`` fall into each bucket; every task counts its
    own, so at most ``buckets`` rows of each are moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in features(text.as_py()):
                    total.update([x % buckets for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({r.bucket: r.n for r in rows.collect()})


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """For each bucket, a thousand times the logarithm of its frequency in the
    target over that in the documents, one feature added to every count."""
    own, aim = bucket_counts(docs, buckets), bucket_counts(target, buckets)
    size, aim_size = float(own.total() + buckets), float(aim.total() + buckets)
    return [math.floor(1000 * math.log((aim[b] + 1) * size / ((own[b] + 1) * aim_size))) for b in range(buckets)]


def noise(key: str) -> int:
    """A thousand times a Gumbel variable that depends on ``key`` only."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, target: DataFrame, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight with
    noise) of every document of ``docs`` (``doc_id``, ``text``) for a ``target`` (``text``).

    A null or empty text has no features and weighs 0; so does every text if
    neither table has features.  Rows of equal ids get equal noise, and rows
    without an id that of an empty one."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                n_words = n_features = weight = 0
                for n, found in features(text.as_py()):
                    n_words, n_features = n_words + n, n_features + len(found)
                    weight += sum([gain[x % buckets] for x in found])
                rows.append((n_words, n_features, weight, weight + noise(f"{seed}:{key}")))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select("doc_id", key.alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(score, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def draw(weighed: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """``weighed`` with the ``rank`` of each drawn document: of those with at least
    ``min_words`` words, ``percent`` in a hundred with the highest scores, ties to the
    smaller id; null for all others.

    The rows are sorted over all tasks.  Each keeps its place in its part of the
    order, and only the sizes of the parts are put together.  They are stored before,
    as a sort over all tasks first reads its input to find the parts."""
    weighed = stored(weighed)
    able = F.col("n_words") >= min_words
    order = [able.desc(), F.desc("score"), F.asc("doc_id"), F.desc("n_features")]
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = stored(weighed.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("part"), place.alias("place")))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count(F.when(able, 1)).alias("able")).orderBy("part").collect()
    drawn, before, first = percent * sum(r.able for r in sizes) // 100, 0, []
    for r in sizes:
        first.append((r.part, before))
        before += r.n
    starts = placed.sparkSession.createDataFrame(first, "part int, first long")
    rank = F.col("first") + F.col("place") + 1
    return placed.join(F.broadcast(starts), "part").select(*weighed.columns, F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that are drawn for ``target``.  Rows that share an id go
    together; those without one are never drawn."""
    drawn = draw(weigh(docs, target, seed), percent, min_words).where("rank is not null")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight for the benchmark's texts, and its rank if drawn."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw(weigh(docs, target)).select("doc_id", "n_features", "weight", "score", "rank")
