"""Near-duplicate documents by order MinHash.

A document is its sequence of five-word shingles, each labelled with how often
it has occurred before.  For each of ``TABLES`` random orders the sketch takes
the ``PICKED`` smallest labelled shingles and keeps them in the order of the
text, so two texts agree in a table if they share these shingles and their
order: likely if few edits lie between them, unlikely if they only share
passages or words.

Documents that agree in a table are candidates.  They are verified by aligning
their words: similarity is the number of words that can be matched in order over
the number in either text.  At similarity ``s`` no match can shift by more than
``1 - s`` of that number, so the alignment looks at that band only.

Texts with the same words are one text from the start, known by a 64-bit hash of
them.  In each group that agrees in a table, every text is first compared with
``LEADERS`` others, the first of the group in as many random orders.  That links
most of what is similar at a cost in proportion to the rows.  Where texts of a
group are in different classes still, all of them are compared: they are dealt
into blocks, every two blocks meet in one task, and only the links that join two
classes leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.components import components
from hostlens.llm.decontamination import window_hashes, words_of
from hostlens.llm.stored import stored
from hostlens.llm.textbuf import hash_spans, list_column, map_texts, mix

SHINGLE = 5
SIMILARITY = 0.8
TABLES = 24
PICKED = 2
LEADERS = 3
SHORT = 30
BLOCK = 400  # texts of a group
BINS = 256
DIGEST = "digest of the text"

SEEDS = mix(np.arange(1, 2 * TABLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

FIELDS = [
    T.StructField("same", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
    T.StructField("words", T.ArrayType(T.IntegerType())),
]


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first occurrence from the second, and so on."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, np.int64)
    again = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
    out = np.empty_like(shingles)
    out[order] = mix(ranked + again.astype(np.uint64))
    return out


def ordered_minima(shingles: np.ndarray, seeds: np.ndarray, picked: int) -> np.ndarray:
    """Per seed, a hash of the ``picked`` smallest shingles in text order."""
    keys = np.empty(len(seeds), np.uint64)
    picked, step = min(picked, len(shingles)), max(1, (1 << 20) // len(shingles))
    for i in range(0, len(seeds), step):
        ranks = mix(shingles ^ seeds[i : i + step, None])
        at = np.argpartition(ranks, picked - 1, axis=1)[:, :picked] if picked < len(shingles) else np.tile(np.arange(picked), (len(ranks), 1))
        at.sort(axis=1)
        total = np.zeros(len(ranks), np.uint64)
        for k in range(picked):
            total = mix(total + shingles[at[:, k]])
        keys[i : i + step] = total
    return keys


def sketch(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """The columns of ``FIELDS``: a hash of all words, their number, one key per table
    and a hash of each word.  Short texts, where an edit changes a large part of the
    shingles, get as many keys again of one shingle each."""
    lower, starts, ends = words_of(data, offsets)
    words, at = hash_spans(lower, starts, ends), np.searchsorted(starts, offsets)
    same, keys = [], []
    for a, b in zip(at[:-1], at[1:], strict=True):
        own = words[a:b]
        if not len(own):
            same.append(np.uint64(0))
            keys.append(own)
            continue
        same.append(mix(own @ np.multiply.accumulate(np.full(len(own), 0xD1342543DE82EF95, np.uint64)) + np.array([len(own)], np.uint64))[0])
        shingles = labelled(window_hashes(own, min(SHINGLE, len(own))))
        keys.append(ordered_minima(shingles, SEEDS[:TABLES], PICKED))
        if len(shingles) <= SHORT:
            keys[-1] = np.append(keys[-1], ordered_minima(shingles, SEEDS[TABLES:], 1))
    size = np.diff(at)
    return [
        pa.array(np.array(same, np.uint64).view(np.int64)),
        pa.array(size, pa.int64()),
        list_column(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64), np.array([len(k) for k in keys], np.int64), pa.int64()),
        list_column(words.astype(np.uint32).view(np.int32), size, pa.int32()),
    ]


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words matched in order over all words of both texts; 0 if below ``least``.

    The longest common sequence is found for a whole row of the alignment at once:
    a number holds one bit for each word of ``b``, zero where the sequence grows."""
    total = len(a) + len(b)
    enough = least * total / (1 + least)  # matches needed to reach least
    if min(len(a), len(b)) < enough - 1e-9:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + start :][::-1] != b[len(b) - short + start :][::-1])
    end = int(differ[0]) if len(differ) else short - start
    a, b = a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist()
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    width = int(total - 2 * enough) + 1
    every, band = (1 << len(b)) - 1, (1 << 2 * width + 1) - 1
    row = every
    for i, word in enumerate(a):
        if found := places.get(word, 0):
            found &= band << i - width if i > width else band >> width - i
            grown = row & found
            row = (row + grown | row - grown) & every
    matched = start + end + len(b) - row.bit_count()
    value = matched / (total - matched)
    return value if value >= least - 1e-9 else 0.0


def verified(pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``words_a``, ``words_b``) of similar texts."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            x, y = (lists(batch.column(c)) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array([similarity(p, q) > 0 for p, q in zip(x, y, strict=True)], pa.bool_()))

    return pairs.select("a", "b", "words_a", "words_b").mapInArrow(batches, "a long, b long")


def lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of a column as arrays."""
    values, at = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(at[:-1], at[1:], strict=True))


def groups(rows: DataFrame) -> DataFrame:
    """Groups of ``rows`` (``id``, ``component``, ``key``) that agree in a table and are split
    between components: their number of texts and their leaders.

    Ids are hashes, so their order after flipping some bits is as good as random."""
    turn = lambda k: F.min(F.col("id").bitwiseXOR(int(SEEDS[k].view(np.int64)))).bitwiseXOR(int(SEEDS[k].view(np.int64)))
    counts = rows.groupBy("key").agg(F.count("*").alias("n"), *[turn(k).alias(f"leader_{k}") for k in range(LEADERS)], F.min("component").alias("low"), F.max("component").alias("high"))
    return counts.where("low < high").select("key", "n", F.array_distinct(F.array(*[f"leader_{k}" for k in range(LEADERS)])).alias("leaders"))


def candidates(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of a text and a leader to verify, with their words."""
    pairs = rows.join(groups(rows.withColumn("component", F.col("id"))), "key").select("id", F.explode("leaders").alias("leader")).where("id <> leader")
    pairs = pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    size = lambda c: texts.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"))
    close = F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b")
    pairs = stored(pairs.join(size("a"), "a").join(size("b"), "b").where(close).select("a", "b"))
    words = lambda c: texts.select(F.col("id").alias(c), F.col("words").alias(f"words_{c}"))
    return pairs.join(words("a"), "a").join(words("b"), "b")


def links_of_block(rows: pa.Table) -> pa.Table:
    """Links that join classes between the ``asked`` and the other texts (``id``,
    ``component``, ``words``).

    Texts can only be similar if enough of their words are the same in any order;
    words counted in ``BINS`` bins bound that from above."""
    ids, component = rows["id"].to_pylist(), rows["component"].to_numpy().copy()
    words = list(lists(rows["words"].combine_chunks()))
    size = np.array([len(w) for w in words])
    bins = np.stack([np.bincount(w & BINS - 1, minlength=BINS) for w in words]).astype(np.int32)
    asked = rows["asked"].to_numpy()
    rest, found = np.flatnonzero(~asked), []
    for i in np.flatnonzero(asked):
        total = size[rest] + size[i]
        most = (total - np.abs(bins[rest] - bins[i]).sum(axis=1)) / 2
        for j in rest[(component[rest] != component[i]) & (most >= SIMILARITY * total / (1 + SIMILARITY) - 1e-9)]:
            if component[i] != component[j] and similarity(words[i], words[j]):
                found.append((ids[i], ids[j]))
                component[component == component[i]] = component[j]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def remaining(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between components in groups of ``rows`` (``id``, ``component``,
    ``key``) that are split and have pairs without a leader.

    The texts outside a group's largest component ask, and all texts are asked.
    Blocks of either meet, so a large class is sent once for each block outside it."""
    rows = rows.join(groups(rows).where("n > size(leaders) + 1").select("key"), "key")
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    main = F.max(F.struct("n", "component"))
    sizes = parts.groupBy("key").agg(main["component"].alias("main"), blocks(F.sum("n") - main["n"]).alias("asking"), blocks(F.sum("n")).alias("all"))
    rows = rows.join(sizes, "key")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda asked, x, y: F.struct(F.lit(asked).alias("asked"), x.alias("x"), y.alias("y"))
    answers = F.transform(upto("asking"), lambda x: place(False, x, block("all")))
    asks = F.when(F.col("component") != F.col("main"), F.transform(upto("all"), lambda y: place(True, block("asking"), y))).otherwise(F.array())
    rows = stored(rows.select("id", "component", "key", F.explode(F.concat(answers, asks)).alias("at")).select("id", "component", "key", "at.*"))
    met = rows.join(texts.select("id", "words"), "id")
    return met.groupBy("key", "x", "y").applyInArrow(links_of_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text), ``class_id`` and ``kept`` of every
    document of ``docs`` (``doc_id``, ``text``).  Documents of one class are near
    duplicates, directly or by way of others; the class is named by its smallest id,
    and of its documents only the first is ``kept``: that with this id, and one of
    them if different texts share it.

    A text without words, as null or empty ones, is like no other.  Rows that repeat
    both id and text count once, those without an id are left out."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).where(F.col("doc_id").isNotNull())
    sketches = map_texts(docs, sketch, FIELDS, carry=["doc_id", "digest"])
    found = stored(sketches.select(F.monotonically_increasing_id().alias("place"), F.col("row").alias("doc"), *[f.name for f in FIELDS]))
    known = found.where("size > 0").groupBy(F.col("same").alias("id")).agg(F.min(F.struct("doc", "place")).alias("first"), F.first("keys").alias("keys"))
    known = stored(known.select("id", "first.*", "keys"))
    # Most keys are of one text.  Only texts that share one go on, and only their words are moved.
    rows = known.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    rows = stored(rows.join(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key"))
    wanted = known.select("id", "place").join(rows.select("id").distinct(), "id")
    texts = stored(found.select("place", "size", "words").join(wanted.hint("merge"), "place").drop("place"))

    placed = lambda frame, links: frame.join(links, frame.id == links.node, "left").drop("node").withColumn("component", F.coalesce("component", "id"))
    links = components(verified(candidates(rows, texts)))
    links = components(links.toDF("a", "b").union(remaining(stored(placed(rows, links)), texts)))
    places = stored(placed(known.select("id", "doc"), links))
    classes = places.join(places.groupBy("component").agg(F.min("doc").alias("first")), "component").select(F.col("id").alias("same"), "first")
    result = found.select("doc", "same").distinct().join(classes, "same", "left").withColumn("first", F.coalesce("first", "doc"))
    return result.select("doc.*", F.col("first.doc_id").alias("class_id"), (F.col("doc") == F.col("first")).alias("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each class of near duplicates.  Texts without
    words stay, once for each id, and so do all rows without an id."""
    first = near_duplicates(docs).where("kept").select("doc_id", F.col("digest").alias(DIGEST))
    kept = docs.withColumn(DIGEST, F.xxhash64("text")).join(first, ["doc_id", DIGEST], "left_semi")
    return kept.dropDuplicates(["doc_id", DIGEST]).select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates, and whether it stays."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "class_id", "kept")
