"""Repeated passages are those that a byte-by-byte search finds."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest

from hostlens.llm import repeats
from hostlens.llm.repeats import LENGTH, document_repeats, merge, remove_repeats, without_repeats


def brute_force(docs):
    first, out = {}, {}
    for doc, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            s = raw[i : i + LENGTH]
            first[s] = min(doc, first.get(s, doc))
    for doc, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_merge():
    r = random.Random(3)
    runs = []
    for _ in range(7):
        texts = sorted({bytes(r.choices(b"ab", k=4)) + b"x" * r.randrange(3) for _ in range(r.randrange(12))})
        same = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(texts, texts[1:])]
        runs.append((texts, same[: len(texts)]))
    at, out = [0] * len(runs), []
    for run, common in merge(runs):
        text = runs[run][0][at[run]]
        at[run] += 1
        assert common == (len(os.path.commonprefix([out[-1], text])) if out else 0)
        out.append(text)
    assert out == sorted(t for run in runs for t in run[0])


def test_small_table(spark):
    r = random.Random(1)
    text = lambda n: "".join(r.choices("abcdé \n\0", k=n))
    shared = [text(n) for n in (49, 50, 51, 70, 200)]
    docs = [(i, text(r.randrange(80)) + "".join(r.choice(shared) + text(r.randrange(3) * 9) for _ in range(r.randrange(4)))) for i in range(150)]
    docs += [(1000 + i, shared[4][r.randrange(60) : 100 + r.randrange(90)]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "a" * 3000), (2003, "a" * 60), (2004, "b" * 49), (2005, "b" * 49), (2006, shared[4]), (2007, shared[4])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ranges string").repartition(5)
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, x.kept_sha256) for x in remove_repeats(table).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()}
    assert got == brute_force(docs)
    kept = without_repeats(table.union(spark.createDataFrame([(None, shared[4], "x")], table.schema)))
    assert kept.columns == table.columns
    assert {x.doc_id for x in kept.collect()} == {None, *(i for i, v in got.items() if v[1] == 0 or v[1] < v[0])}
    assert without_repeats(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    docs = [tuple(x) for x in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {x.doc_id: tuple(x)[1:] for x in document_repeats(spark, f"{data_root}/{folder}").collect()} == brute_force(docs)


def test_texts_without_any_repeat_stay_whole(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("north", "south")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs).select("row.doc_id", "n_removed", "kept_text").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, 0, t) for i, t in enumerate(texts)]


def test_chunks_are_found_in_little_memory():
    """Made-up texts: the same chunks as if all were hashed together, in a few times the texts' size."""
    r = np.random.default_rng(5)
    data = r.integers(97, 101, 2 << 20).astype(np.uint8)
    offsets = np.append(np.arange(0, len(data), 3000), len(data))
    ids = np.arange(len(offsets) - 1)
    tracemalloc.start()
    found = repeats.chunks(data, offsets, ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(data)
    assert np.array_equal(found, repeats.chunks_at_once(data, offsets, ids))
