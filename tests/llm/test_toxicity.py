"""Toxicity scores rank held-out texts rightly, and odd rows have defined results."""

import numpy as np

from hostlens.llm.toxicity import Fit, document_toxicity, fit_weights, learn, remove_toxic, score


def test_held_out_labels(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, root).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    blamed = sum(r.predicted for r in rows if not r.toxic) / sum(not r.toxic for r in rows)
    assert caught >= 0.8 and blamed <= 0.01, (caught, blamed)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


# Made-up texts for the test; "grr" stands for abuse.
def small(spark):
    docs = [(i, f"plain words about thing{i} " + ("grr you " if i % 4 == 0 else "") + "today", "x") for i in range(400)]
    docs += [(1000, None, None), (1001, "", "x"), (1002, "grr " * 30_000, "x"), (None, "grr", "x"), (4, "grr you again", "x")]
    labels = [(i, int(i % 4 == 0)) for i in range(0, 400, 3)] + [(None, 1), (5, None), (9999, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_odd_rows(spark):
    docs, labels = small(spark)
    rows = score(docs, learn(docs, labels, Fit(toxic=40, unlabelled=200))).selectExpr("row.doc_id", "row.text", "score").collect()
    assert len(rows) == docs.count()
    assert all((r.score > 0.7) == ("grr" in (r.text or "")) for r in rows)
    kept = remove_toxic(docs, labels, fit=Fit(toxic=40, unlabelled=200))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [i for i in range(400) if i % 4] + [1000, 1001]


def test_nothing_to_learn_from(spark):
    docs, labels = small(spark)
    assert {round(r.score, 4) for r in score(docs, learn(docs, labels.limit(0))).collect()} == {0.0001}
    assert remove_toxic(docs.limit(0), labels).count() == 0


def test_risk_stays_sound_when_unlabelled_holds_toxic():
    """Weights of a word that only toxic texts have stay positive although most
    texts that have it are unlabelled."""
    toxic = [np.array([1, 10 + i % 5]) for i in range(50)]
    hidden = [np.array([1, 20 + i % 9]) for i in range(100)]
    clean = [np.array([2, 30 + i]) for i in range(900)]
    weights = fit_weights(toxic, hidden + clean, 0.1)
    assert weights[1] + weights[-1] > 0 > weights[2] + weights[-1]
