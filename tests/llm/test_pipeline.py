"""The whole pipeline on a small table with odd rows.  All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=120):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(900)], k=n))


def tables(spark, folder, docs):
    toxic = [(1000 + i, f"{words(i, 30)} vile scum {words(i + 500, 30)} vile filth", "en", "web", 1) for i in range(60)]
    clean = [(2000 + i, words(3000 + i, 60), "en", "web", 1) for i in range(300)]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows + (toxic + clean if docs else []), DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 1) for i, *_ in toxic] + [(i, 1, 0) for i, *_ in clean]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", words(77, 15)), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages(spark, scratch):
    passage = words(5, 70)
    docs = [(1, words(1)), (2, words(1) + " more"), (3, None), (4, ""), (5, words(2)), (5, words(2)), (6, f"{words(3)} {passage}"), (7, f"{words(4)} {passage}"),
            (8, f"{words(6)} {words(77, 15)} {words(7)}"), (9, words(8, 60_000)), (10, f"{words(11, 30)} vile scum {words(12, 30)} vile filth")]
    tables(spark, scratch, docs)
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) & set(range(1, 11)) == {1, 3, 4, 5, 6, 7, 9}
    assert sum(i in got for i in range(1000, 1060)) <= 6 and sum(i in got for i in range(2000, 2300)) >= 295
    assert got[1].text == words(1) and got[9].text == words(8, 60_000) and not got[3].text and got[4].text == ""
    assert got[6].text.endswith(passage) and passage[20:-20] not in got[7].text and got[7].text.startswith(words(4)[:-40])
    assert all(r.n_tokens == len(r.ids) for r in got.values())


def test_stages_keep_the_columns(spark, scratch):
    tables(spark, scratch, [(1, words(1)), (2, None)])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name


@pytest.mark.parametrize("position", range(1, 5))
def test_stages_take_an_empty_table(spark, scratch, position):
    tables(spark, scratch, [(1, words(1))])
    empty = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[position][1](spark, empty, scratch).count() == 0
