"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

No text is known to be clean, so the classifier minimises the non-negative
positive-unlabelled risk: unlabelled text counts as clean, less the share that
the class prior says is toxic,

    prior * loss(toxic, +1) + max(0, loss(unlabelled, -1) - prior * loss(toxic, -1)).

Where the second part would fall below zero, the model has begun to learn the
toxic examples by heart, and the step is taken back instead.

A text's features are its distinct words, hashed; the model is one weight each,
so it is of fixed size whatever the text.  It is fitted with numpy on bounded
random samples of both kinds and applied to whole texts of every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.llm.decontamination import words_of
from hostlens.llm.textbuf import hash_spans, list_column, map_texts

FEATURE_BITS = 20
THRESHOLD = 0.7


@dataclass(frozen=True)
class Fit:
    """How a model is fitted.  ``toxic`` and ``unlabelled`` bound the rows of
    the two samples.  A word takes part if its share of the toxic sample lies
    ``apart`` standard errors or more from its share of the unlabelled one, as
    only words that tell the two apart can; others would fit chance."""

    toxic: int = 4000
    unlabelled: int = 10000
    apart: float = 6.0
    steps: int = 600
    rate: float = 0.05
    decay: float = 1e-5


def features(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, hashed word) pairs, in order; with ``weights``, only
    of words that have one."""
    lower, starts, ends = words_of(data, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    word = (hash_spans(lower, starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    if weights is not None:
        known = weights[word] != 0
        doc, word = doc[known], word[known]
    pairs = np.unique(doc << FEATURE_BITS | word)
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def hashed_words(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Each row's ``carry`` columns, packed as ``row``, and its text's distinct hashed ``words``."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        doc, word = features(data, offsets)
        return [list_column(word, np.bincount(doc, minlength=len(offsets) - 1), pa.int32())]

    return map_texts(docs, work, [T.StructField("words", T.ArrayType(T.IntegerType()))], carry=carry)


class Sample:
    """Texts as lists of hashed words, with sums over them by text and by word."""

    def __init__(self, rows: list[np.ndarray]) -> None:
        self.size = len(rows)
        self.text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.word = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)

    def keep(self, index: np.ndarray) -> None:
        """Renumber the words by ``index`` and drop those at -1."""
        word = index[self.word]
        self.text, self.word = self.text[word >= 0], word[word >= 0]

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.text, weights[self.word], minlength=self.size) + bias

    def gradient(self, slopes: np.ndarray, n: int) -> np.ndarray:
        """The mean of ``slopes`` over the texts, by word and, last, for the bias."""
        return np.append(np.bincount(self.word, slopes[self.text], minlength=n), slopes.sum()) / max(1, self.size)


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, fit: Fit = Fit()) -> np.ndarray:
    """One weight per hashed word and, last, the bias.

    Copies of a text count once.  Without toxic texts only the bias is set."""
    full = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    full[-1] = np.log(prior / (1 - prior))
    toxic, unlabelled = (list({r.tobytes(): r for r in rows}.values()) for rows in (toxic, unlabelled))
    if not toxic or not unlabelled:
        return full
    p, u = Sample(toxic), Sample(unlabelled)
    in_p, in_u = (np.bincount(x.word, minlength=1 << FEATURE_BITS) for x in (p, u))
    share = (in_p + in_u + 1) / (p.size + u.size + 2)
    error = np.sqrt(share * (1 - share) * (1 / max(1, p.size) + 1 / max(1, u.size)))
    telling = np.abs(in_p / max(1, p.size) - in_u / max(1, u.size)) >= fit.apart * error
    index = np.where(telling, np.cumsum(telling) - 1, -1)
    p.keep(index)
    u.keep(index)
    n = int(telling.sum())
    weights = np.zeros(n + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, fit.steps + 1):
        fp, fu = p.scores(weights[:-1], weights[-1]), u.scores(weights[:-1], weights[-1])
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean = u.gradient(sigmoid(fu), n) - prior * p.gradient(sigmoid(fp), n)
        slope = prior * p.gradient(sigmoid(fp) - 1, n) + clean if clean_risk >= 0 else -clean
        slope[:-1] += fit.decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= fit.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    full[:-1][telling], full[-1] = weights[:-1], weights[-1]
    return full


def learn(docs: DataFrame, labels: DataFrame, fit: Fit = Fit()) -> np.ndarray:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic``), of which only the 1s serve as examples; the share of 1s among
    labelled rows is the class prior.

    The samples are taken by a hash of the id, so they are the same each time.
    Labels that are null or name no document don't count."""
    known = labels.where(F.col("toxic").isNotNull())
    counts = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    prior = float(np.clip(counts[1] / max(1, counts[0]), 1e-4, 0.9))
    pick = lambda rows, n: rows.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(known.where("toxic = 1"), fit.toxic).withColumn("toxic", F.lit(1)).union(pick(docs, fit.unlabelled).withColumn("toxic", F.lit(0)))
    # The choice is of bounded size, so the texts needn't move to meet it.
    sample = hashed_words(docs.join(F.broadcast(chosen.groupBy("doc_id").agg(F.collect_set("toxic").alias("kinds"))), "doc_id").select("doc_id", "text", "kinds"), ["kinds"])
    found = sample.select("row.kinds", "words").toArrow()
    kinds, words = found.column("kinds").to_pylist(), found.column("words")
    rows = [np.asarray(w.values) for w in words]
    return fit_weights([r for r, k in zip(rows, kinds, strict=True) if 1 in k], [r for r, k in zip(rows, kinds, strict=True) if 0 in k], prior, fit)


def score(docs: DataFrame, weights: np.ndarray, carry: list[str] | None = None) -> DataFrame:
    """Each row's columns packed as ``row`` (``carry`` names some) and its
    ``score`` from 0 to 1, higher if its ``text`` is likelier toxic.

    A null or empty text has no words and gets the score of the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        w = model.value
        doc, word = features(data, offsets, w)
        total = np.bincount(doc, w[word], minlength=len(offsets) - 1) + w[-1]
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))]

    return map_texts(docs, work, [T.StructField("score", T.DoubleType())], carry=carry)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label stays unseen in learning, to test on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, fit: Fit = Fit()) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    learnt = lambda rows: rows.where(~held_out("doc_id"))
    return score(docs, learn(learnt(docs), learnt(labels), fit)).where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the
    labels of a third of them."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    weights = learn(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return score(docs, weights, carry=["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
