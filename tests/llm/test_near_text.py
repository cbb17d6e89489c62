"""Near duplicates are those that an exact comparison of words finds."""

import random

import numpy as np
import pytest

from hostlens.llm.components import components
from hostlens.llm import near_text
from hostlens.llm.near_text import document_classes, near_duplicates, remove_near_duplicates, similarity

VOCABULARY = [f"w{i}" for i in range(500)]


def text(seed, n=200):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def edited(base, edits, seed):
    words, r = base.split(), random.Random(seed)
    for _ in range(edits):
        words[r.randrange(len(words))] = "edit" + str(r.random())[2:]
    return " ".join(words)


def common(a, b):
    """The length of the longest common sequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def numbered(text):
    return np.array([hash(w) & 0x7FFFFFFF for w in text.split()], np.int32)


def test_classes(spark):
    docs = [(10 + i, text(i)) for i in range(40)]
    docs += [(100 + i, edited(text(i), 2, i)) for i in range(20)]  # near copies
    docs += [(200 + i, edited(text(20 + i), 40, i)) for i in range(10)]  # too many edits
    docs += [(300 + i, text(5).upper() + "!") for i in range(50)]  # copies
    docs += [(400 + i, edited(text(7), 1, 99 + i)) for i in range(60)]  # a large group of near copies
    docs += [(500, None), (501, ""), (502, " ..."), (503, "hello"), (504, "Hello!"), (505, " ".join(VOCABULARY * 300)), (10, text(0)), (None, text(1))]
    docs += [(600, " ".join(VOCABULARY[:12])), (601, " ".join(VOCABULARY[:13])), (700, " ".join(text(30).split()[::-1]))]
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, class_id long")
    want = {i: i for i, _ in docs if i is not None}
    want |= {100 + i: 10 + i for i in range(20)} | {300 + i: 15 for i in range(50)} | {400 + i: 17 for i in range(60)} | {504: 503, 601: 600}
    rows = near_duplicates(table).collect()
    assert len(rows) == len(want) and {r.doc_id: r.class_id for r in rows} == want
    kept = remove_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *sorted(i for i in want if want[i] == i)]
    assert remove_near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [25, 400])
def test_large_group_of_differing_copies(spark, block, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", block)
    docs, some = [], random.Random(6)
    for i in range(300):  # copies that differ in one place are similar only if it is the same place
        words, at = text(i % 2, 195).split(), 13 * some.randrange(15)
        docs.append(" ".join([*words[:at], *[f"new{i}x{k}" for k in range(13)], *words[at + 13 :]]))
    words, want = [numbered(t) for t in docs], list(range(300))
    for a in range(300):
        for b in range(a):
            if want[a] != want[b] and similarity(words[a], words[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert 20 < len(set(want)) < 280
    rows = near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))


def test_similarity_is_the_share_of_words_in_order():
    some = random.Random(8)
    for _ in range(400):
        a = some.choices("abcdefghijklmnop", k=some.randrange(1, 60))
        b = list(a)
        for _ in range(some.randrange(8)):
            at = some.randrange(len(b) + 1)
            b[at : at + some.randrange(3)] = some.choices("abcxyz", k=some.randrange(3))
        if not b:
            continue
        matched = common(a, b)
        value = matched / (len(a) + len(b) - matched)
        got = similarity(numbered(" ".join(a)), numbered(" ".join(b)))
        assert got == pytest.approx(value if value >= 0.8 - 1e-9 else 0)


def test_rows_that_share_an_id(spark):
    rows = [(1, text(1)), (1, text(2)), (2, text(2)), (2, text(3)), (2, text(3)), (3, None), (3, None), (None, text(1)), (None, None)]
    kept = remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [(1, text(1)), (1, text(2)), (2, text(3)), (3, None), (None, text(1)), (None, None)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recall_over_the_whole_table(spark, data_root, folder):
    """At least 0.95 of all pairs of similar texts are in one class."""
    root = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    words = {r.doc_id: numbered(r.w) for r in docs.selectExpr("doc_id", r"array_join(regexp_extract_all(lower(text), '[0-9a-z\\x{80}-\\x{10ffff}]+', 0), ' ') w").collect() if r.w}
    found = {r.doc_id: r.class_id for r in document_classes(spark, root).collect()}
    assert len(found) == docs.count()
    ids = sorted(words, key=lambda i: len(words[i]))
    pairs = caught = 0
    for k, a in enumerate(ids):
        bag = np.bincount(words[a] & 1023, minlength=1024)
        for b in ids[k + 1 :]:
            if len(words[a]) < 0.8 * len(words[b]):
                break
            if np.minimum(bag, np.bincount(words[b] & 1023, minlength=1024)).sum() >= 0.8 * len(words[b]) and similarity(words[a], words[b]):
                pairs, caught = pairs + 1, caught + (found[a] == found[b])
    print(folder, "pairs", pairs, "in one class", caught)
    assert pairs > 50 and caught >= 0.95 * pairs


def test_components(spark):
    r = random.Random(4)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5)] + [(2000, 2001 + i) for i in range(50)]
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({x.node for x in got}) and {x.node: x.component for x in got} == {x: top(x) for x in parent}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
