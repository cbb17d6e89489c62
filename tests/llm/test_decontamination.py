"""Benchmark passages are found exactly as a word-by-word search finds them."""

import hashlib
import re

import pytest

from hostlens.llm.decontamination import benchmark_hits, find_passages, remove_documents, remove_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= {str(x) for x in ids if x is not None}
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


# Made-up texts for the test.
ITEMS = [(1, "What is the third word of a sentence that has ten words or more, then?"), (2, "Short one"), (2, "Short one"), (3, None), (4, " -- "), (None, "nobody owns me"), (5, "Émile été ÉTÉ")]
DOCS = [
    (1, "x the THIRD word of a sentence... that has ten words or more y", "a"),
    (2, "the third word of a sentence", "a"),
    (3, None, None),
    (4, "", "b"),
    (5, "a short, ONE! nobody owns me short", "b"),
    (6, "Émile", "b"),
    (7, "short", "b"),
    (8, "one short", "b"),
    (9, "big " * 50_000 + "short one", "b"),
    (None, "short one", "b"),
    (10, "Émile été ÉTÉ; émile été été", "b"),
]


@pytest.fixture
def tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_small_tables(tables, block_bytes):
    docs, items = tables
    want = brute_force([d[:2] for d in DOCS], ITEMS)
    rows = find_passages(docs, items, block_bytes=block_bytes).selectExpr("row.doc_id", "row.items clash", "n_words", "hit_words", "items").collect()
    assert {r.doc_id: (r.n_words, len(r.hit_words), len(r["items"])) for r in rows} == {k: v[:3] for k, v in want.items()}


def test_removal(tables):
    docs, items = tables
    kept = remove_documents(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7, 8]
    cut = {r.doc_id: r.text for r in remove_spans(docs, items).collect()}
    assert cut[1] == "x  y" and cut[5] == "a  short" and cut[3] is None and cut[7] == "short"


def test_empty_tables(tables):
    docs, items = tables
    assert find_passages(docs.limit(0), items).count() == 0
    assert remove_documents(docs, items.limit(0)).count() == len(DOCS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    read = lambda t: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*{"documents": ["doc_id", "text"], "benchmark": ["item_id", "text"]}[t]).collect()]
    want = brute_force(read("documents"), read("benchmark"))
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_hits(spark, root).collect()}
    assert got == want and any(v[4] for v in want.values())
