"""Near-duplicate embeddings by lattice hashing.

Each of ``TABLES`` random projections maps a unit vector to eight dimensions,
where the E8 lattice gives cells of nearly round shape; vectors at a small angle
mostly fall into one cell or into neighbouring ones.  A vector is filed under its
nearest lattice point and looked up under the nearest points of both halves of
the lattice (whole and half-odd coordinates) and the next best of each.  Vectors
that meet are compared by exact cosine.

Equal vectors of a label are one class from the start, so copies never form
pairs, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.components import components
from hostlens.llm.stored import stored
from hostlens.llm.textbuf import mix

COSINE = 0.98
TABLES = 8
SCALE = 1.5


def nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest and next nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=1)
    step = np.where(off >= 0, 1.0, -1.0)
    rows = np.arange(len(x))

    def moved(*which: int) -> np.ndarray:
        out = near.copy()
        for k in which:
            out[rows, order[:, k]] += step[rows, order[:, k]]
        return out

    odd = (near.sum(axis=1) % 2 != 0)[:, None]
    return np.where(odd, moved(0), near), np.where(odd, moved(1), moved(0, 1))


def lattice_points(x: np.ndarray) -> list[np.ndarray]:
    """Four points of E8 near each row of ``x``, doubled to whole numbers, the
    nearest first."""
    whole, half = nearest_even(x), nearest_even(x - 0.5)
    points = np.stack([2 * p for p in whole] + [2 * p + 1 for p in half], 1).astype(np.int64)
    distance = ((points / 2 - x[:, None]) ** 2).sum(axis=2)
    return np.take_along_axis(points, np.argsort(distance, axis=1)[:, :, None], 1)


def cells(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells of unit vectors, by vector, table and nearness."""
    random = np.random.default_rng(8)
    out = np.empty((len(vectors), tables, 4), np.uint64)
    for t in range(tables):
        points = lattice_points(vectors @ (scale * random.standard_normal((vectors.shape[1], 8)))).astype(np.uint64)
        total = np.full(points.shape[:2], t, np.uint64)
        for k in range(8):
            total = mix(total * np.uint64(31) + points[:, :, k])
        out[:, t] = total
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _by_length(source: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Batches in parts whose vectors in ``column`` have one length."""
    for batch in source:
        lengths = np.asarray(batch.column(column).value_lengths())
        for n in np.unique(lengths):
            yield batch.filter(pa.array(lengths == n))


def _filed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _by_length(source, 1):
        x = _matrix(part.column(1))
        found = cells(x / np.linalg.norm(x, axis=1, keepdims=True)).view(np.int64).reshape(len(x), -1)
        ids = np.repeat(np.asarray(part.column(0)), found.shape[1])
        own = np.tile(np.arange(4) == 0, len(found) * TABLES)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.ravel()), pa.array(own)], ["id", "cell", "own"])


def _close(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _by_length(source, 2):
        x, y = (_matrix(part.column(c)) for c in (2, 3))
        cosine = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        yield part.select([0, 1]).filter(pa.array(cosine >= COSINE))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors of the same label at a cosine of 0.98 or
    more) and ``component_id`` (the smallest id reachable by such links) of every
    row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    A vector that is null, empty, zero or has a null or non-finite component, or
    has no label or id, links with nothing.  Vectors of different length never
    link.  Repeated rows link with each other."""
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    sound = F.coalesce(~bad & F.exists("embedding", lambda c: c != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    x = x.withColumn("embedding", F.when(sound, F.transform("embedding", lambda c: c + F.lit(0.0))))
    same = stored(x.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    filed = stored(same.select("id", "embedding").mapInArrow(_filed, "id long, cell long, own boolean").join(same.select("id", "label"), "id"))
    own = filed.where("own").select("label", "cell", F.col("id").alias("a"))
    pairs = own.join(filed.select("label", "cell", F.col("id").alias("b")), ["label", "cell"]).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda c: same.select(F.col("id").alias(c), F.col("embedding").alias(f"vector_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(F.size("vector_a") == F.size("vector_b"))
    links = stored(both.select("a", "b", "vector_a", "vector_b").mapInArrow(_close, "a long, b long"))
    ends = links.union(links.select("b", "a")).toDF("id", "other")
    partners = ends.join(same.select(F.col("id").alias("other"), "n"), "other").groupBy("id").agg(F.sum("n").alias("partners"))
    known = same.join(partners, "id", "left").join(components(links), F.col("id") == F.col("node"), "left")
    known = known.select("label", "embedding", (F.col("n") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return x.join(known, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_classes(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, and whether it stays."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("kept", F.expr("vec_id = component_id"))
