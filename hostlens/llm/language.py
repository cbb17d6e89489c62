"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of raw text
in that language; the language whose dictionary saves most is the text's.  Texts
are lower-cased, as case tells nothing, and compressed in pieces, so the dictionary counts to the end of a long text and
memory stays bounded.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.textbuf import map_texts

SAMPLE = 1500  # documents per language, about
DICTIONARY_BYTES = 384 << 10
PIECE_BYTES = 4096
LEVEL = 3
MARGIN = 0.01
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def learn(docs: DataFrame, sample: int = SAMPLE, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes per value of ``lang``.

    Each is made of about ``sample`` different texts, and of one at least, chosen by
    a hash of the text.  Each of them gives an equal part, from a place that another
    hash chooses, as texts of one source often begin alike.  Rows without a language
    or text don't count, copies count once."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    key = F.xxhash64("text")
    chance = lambda key: F.pmod(key, F.lit(1 << 20)) / (1 << 20)
    texts = known.select("lang", key.alias("key")).distinct()
    shares = texts.groupBy("lang").agg(
        (F.lit(float(sample)) / F.count("*")).alias("share"), F.min(chance(F.col("key"))).alias("least"),
        F.ceil(F.lit(size) / F.least(F.count("*"), F.lit(sample))).cast("int").alias("width"),
    )
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - F.col("width") + 1, F.lit(1))) + 1
    part = F.substring("text", place.cast("int"), F.col("width"))
    # One short row per language, so the texts needn't move to meet it.
    rows = known.join(F.broadcast(shares), "lang").where((chance(key) < F.col("share")) | (chance(key) == F.col("least"))).select("lang", part.alias("text"))
    found = defaultdict(list)
    for lang, text in sorted(map(tuple, rows.distinct().collect())):
        found[lang].append(text.lower().encode())
    return {lang: b"\n".join(t[: max(64, size // len(texts))] for t in texts)[-size:] for lang, texts in found.items()}


class Compressors:
    """One compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.names = sorted(dictionaries)
        self.made = []
        for name in self.names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.made.append(zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False))

    def sizes(self, text: bytes) -> np.ndarray:
        """Compressed size of ``text`` in each language."""
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self.made])

    def identify(self, text: bytes) -> tuple[str, float]:
        """The best language, and how much smaller it is than the next best."""
        if not self.made or not LETTER.search(text.decode()):
            return UNKNOWN, 0.0
        sizes = self.sizes(text.decode().lower().encode())
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        return self.names[best], float(1 - sizes[best] / rest.min()) if len(rest) else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], carry: list[str] | None = None, margin: float = MARGIN) -> DataFrame:
    """Each row's columns packed as ``row`` (``carry`` names some), the language
    ``lang_pred`` of its ``text``, the ``score`` (by what share it compresses
    better than with the next best language) and whether it is ``sure``, that is
    whether the score reaches ``margin``.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no dictionaries.  Equal sizes go to the first by name."""
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)
    made: list[Compressors] = []

    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        if not made:
            made.append(Compressors(known.value))
        found = [made[0].identify(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    rows = map_texts(docs, work, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], carry=carry)
    return rows.withColumn("sure", F.col("score") >= margin)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document stays unseen in learning, to test on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = identify(docs, learn(docs.where(~held_out("doc_id"))), carry=["doc_id"])
    return rows.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", F.greatest("score", F.lit(0.0)).alias("score"), "sure")
