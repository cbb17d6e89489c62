"""Winnowing against marks chosen window by window."""

import random

import pytest
from pyspark.sql import functions as F

from hostlens.llm import fingerprints
from hostlens.llm.fingerprints import GRAM, WINDOW, as_text, hashes, likeness, positions, winnow


@pytest.fixture(scope="module")
def texts():
    some = random.Random(3)
    words = ["to", "be", "or", "not", "Ünï", "本の", "\n", "42"]
    made = [" ".join(some.choices(words, k=n)) for n in (1, 3, 5, 9, 12, 20, 50, 400, 3000)]
    return ["", " ", "a", "a" * 200, "ab" * 3000, *["x" * n for n in (GRAM - 1, GRAM, GRAM + WINDOW - 1, GRAM + WINDOW)], *made]


@pytest.mark.parametrize("part", [1, 100, 4096])
def test_marks(spark, texts, part, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", part)
    texts = texts if part > 1 else texts[:-1]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "id long, text string")
    marks = winnow(F.col("text"))
    found = {r.id: r for r in rows.select("id", hashes(marks).alias("h"), positions(marks).alias("p"), as_text(hashes(marks)).alias("t")).collect()}
    grams = [(i, k, t.encode()[k : k + GRAM]) for i, t in enumerate(texts) if t for k in range(max(1, len(t.encode()) - GRAM + 1))]
    hashed = spark.createDataFrame(grams, "id long, k int, gram binary").select("id", "k", F.shiftright(F.xxhash64("gram"), 32).cast("int").alias("h")).collect()
    known = {(r.id, r.k): r.h for r in hashed}
    assert found[-1].h == found[0].h == [] and found[0].t == ""
    for i, text in enumerate(texts[1:], 1):
        own = [known[i, k] for k in range(max(1, len(text.encode()) - GRAM + 1))]
        want = set()
        for k in range(max(1, len(own) - WINDOW + 1)):
            window = own[k : k + WINDOW]
            want.add(k + max(j for j, h in enumerate(window) if h == min(window)))
        assert found[i].p == sorted(want), text[:50]
        assert found[i].h == [own[k] for k in found[i].p]
        assert found[i].t == "".join(f"{h & 0xFFFFFFFF:08x}" for h in found[i].h)


def test_shared_passages_share_a_mark(spark):
    some = random.Random(4)
    noise = lambda n: "".join(some.choices("abcdefghij ", k=n))
    rows = []
    for _ in range(200):
        passage = noise(GRAM + WINDOW - 1)
        rows.append((noise(some.randrange(90)) + passage + noise(some.randrange(90)), noise(some.randrange(90)) + passage + noise(some.randrange(90)), noise(300)))
    a, b, c = (hashes(winnow(F.col(x))) for x in "abc")
    found = spark.createDataFrame(rows, "a string, b string, c string").select(likeness(a, b).alias("b"), likeness(a, c).alias("c"), likeness(a, a).alias("a")).collect()
    assert all(r.b > 0 and r.c < 0.1 and r.a == 1 for r in found)


def test_no_marks(spark):
    none = hashes(winnow(F.lit("")))
    assert tuple(spark.range(1).select(likeness(none, none), likeness(none, hashes(winnow(F.lit("a"))))).first()) == (1, 0)
