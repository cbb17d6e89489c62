"""Importance resampling against features counted one by one."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from hostlens.llm import importance
from hostlens.llm.importance import documents_for_benchmark, draw, resample, weigh

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def runs_of(text):
    words = WORD.findall((text or "").translate(UPPER))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent=5, min_words=20):
    """Every document's n_features, weight, score and rank, by the definition."""
    bucket = lambda x: crc32(x.encode()) % 10_000
    own, aim = (Counter(bucket(x) for text in texts for x in runs_of(text)[1]) for texts in ([t for _, t in docs], target))
    size, aim_size = own.total() + 10_000, aim.total() + 10_000
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * size / ((own[b] + 1) * aim_size))) for b in range(10_000)}
    rows, able = {}, []
    for i, text in docs:
        words, runs = runs_of(text)
        weight = sum(gain[bucket(x)] for x in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(runs), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("part_bytes", [1, 7, 1 << 20])
def test_parts_change_nothing(monkeypatch, part_bytes):
    monkeypatch.setattr(importance, "PART_BYTES", part_bytes)
    for text in [None, "", " ", "One", "a b", "Ünï-côde wörds, 7x7 TWO\x00three`four{five~six", "the the the the", "x" * 50 + " y z"]:
        found = [x for _, part in importance.features(text) for x in part]
        assert sorted(found) == sorted(crc32(x.encode()) for x in runs_of(text)[1])
        assert sum(n for n, _ in importance.features(text)) == len(runs_of(text)[0])


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "One word"), (5, "to be or not to be " * 2000), (6, "to be or not to be " * 2000), (7, "ÄÖ äö " * 9)]
    docs += [(i, f"tie number {i % 3} " * 10) for i in range(8, 90)]
    target = ["Tie number 2", None, "to be"]
    frames = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, weight int"), spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[2:] for r in draw(weigh(*frames), 20).collect()}
    want = expected(docs, target, 20)
    assert got == want
    kept = resample(*frames, percent=20)
    assert kept.columns == ["doc_id", "text", "weight"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, row in want.items() if row[3])


def test_empty_tables_and_missing_ids(spark):
    docs, texts = "doc_id long, text string", spark.createDataFrame([("a b",)], "text string")
    assert draw(weigh(spark.createDataFrame([], docs), texts)).collect() == []
    rows = draw(weigh(spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], docs), texts.limit(0)), 100, 1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def test_whole_tables(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in documents_for_benchmark(spark, root).collect()} == expected(docs, target)
