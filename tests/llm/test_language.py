"""Languages of held-out texts are found, and odd rows have defined results."""

from hostlens.llm.language import document_languages, identify, learn


def test_held_out_languages(spark, data_root):
    root = f"{data_root}/sf0.1"
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, root).join(langs, "doc_id").where("held_out and lang is not null").collect()
    right = sum(r.lang_pred == r.lang for r in rows) / len(rows)
    assert right >= 0.97, right
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up texts for the test.
    docs = [(i, f"the cat and the dog number {i} are there", "en") for i in range(30)] + [(i, f"le chat et le chien {i} sont ici", "fr") for i in range(30, 60)]
    docs += [(100, None, None), (101, "", "en"), (102, " 12 -- ²½ ", "fr"), (103, "le chien et le chat " * 20_000, None), (None, "the dog and the cat", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    rows = {r.doc_id: (r.lang_pred, r.score) for r in identify(table, learn(table)).select("row.doc_id", "lang_pred", "score").collect()}
    assert rows[100] == rows[101] == rows[102] == ("und", 0)
    assert rows[103][0] == "fr" and rows[None][0] == "en" and all(rows[i][0] == ("en" if i < 30 else "fr") for i in range(60))
    assert {r.lang_pred for r in identify(table, learn(table.limit(0))).collect()} == {"und"}
    assert identify(table.limit(0), learn(table)).count() == 0


def test_common_beginnings_do_not_fill_a_dictionary(spark):
    # Made-up texts for the test: every one begins with the same long menu.
    menu = "home news contact " * 200
    docs = spark.range(20).selectExpr(f"concat('{menu}', repeat(concat('story ', id, ' '), 2000)) as text", "'en' as lang")
    found = learn(docs)["en"]
    assert found.count(b"story") > 20_000 and len(found) > 300_000


def test_copies_count_once(spark):
    # Made-up texts for the test.
    docs = spark.range(40_000).selectExpr("if(id < 200, concat('text number ', id), 'a copy') as text", "'en' as lang")
    found = learn(docs.unionByName(spark.createDataFrame([("seul", "fr")], "text string, lang string")))
    assert len(found["en"].split(b"\n")) == 201 and found["fr"] == b"seul"
    assert set(learn(docs, sample=1)) == {"en"}
