"""Pages are laid out as a reader sees them."""

import time

import pytest

from hostlens.llm.page_text import extract_text, page_text, pages_as_text

CASES = {
    "a  b\n c": "a b c",
    "<p>one<p>two<br>three": "one\n\ntwo\nthree",
    "<div>a</div><div>b <b>c</b>d</div>e": "a\nb cd\ne",
    "<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>": "- a\n- b\n  1. c\n  2. d\n- e",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>": "name       n\nlong name  1\nx          22",
    "<table><tbody><tr><td>a</td><td><p>b</p><p>c</p></td></tr></tbody></table>after": "a  b\n\n   c\n\nafter",
    "<head><title>t</title></head><body><script>x<p></script>a<span hidden>b</span><i style='display: none'>c<i>d</i></i>e<!-- f -->": "ae",
    "<pre>a\n  b</pre>c": "a\n  b\n\nc",
    "<h1>T</h1><p></p><p>x &amp; &eacute;&nbsp;y</p>": "T\n\nx & é\xa0y",
    "</p></div><td>cell": "cell",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<head><title>t</title><p>Hello": "Hello",
    "<head>\n<meta charset=utf-8><title>t</title>\nHello <b>you</b>": "Hello you",
    "<head><style>x</style><link href=y></head>a": "a",
    "<p>a<svg/>b<svg><g/><svg/><text>c</text></svg>d</p>e": "abd\n\ne",
    "<ol start=4><li>a<li><li value=9>b<li>c</ol>": "4. a\n9. b\n10. c",
    "<p>a <textarea>b\n c</textarea> d": "a b c d",
    "x <select><option>a<option selected>b<optgroup><option>c</select> y": "x b y",
    "<select><option>a</option><option>b</select>": "a",
    "<select multiple><option>a<option>b</select>": "a\nb",
    "a<div style='visibility:hidden'>b<br><i style='visibility: visible'>c</i><b hidden>d</b></div>": "a\nc",
    "<i style='display:none'>a<b style='visibility:visible'>b</b></i>c": "c",
    "<table><tr><td colspan=2>both of them<td>z<tr><td>a<td>b<td>c</table>": "both of them  z\na  b          c",
    "<table><tr><td colspan=0>a<td colspan=x>b<tr><td>cc<td>d</table>": "a   b\ncc  d",
    "": "",
    "<": "<",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert page_text(html) == CASES[html]


# Each doubling of such a page once took four times as long.
@pytest.mark.parametrize("head, part", [("<ol>", "<li>x"), ("", "<b>x</b>"), ("", "<b>x"), ("<b>" * 20_000, "<p>x"), ("<b>" * 20_000, "</i>x"), ("<table>", "<tr><td colspan=1000>a<td>x")])
def test_long_pages_take_little_time(head, part):
    began = time.process_time()
    assert page_text(head + part * 20_000).count("x") == 20_000
    assert time.process_time() - began < 10


def test_one_long_cell_does_not_pad_all_rows():
    text = page_text("<table><tr><td>" + "y" * 100_000 + "<td>x" + "<tr><td>a<td>x" * 1000 + "</table>")
    assert len(text) < 400_000 and text.count("x") == 1001


def test_rows(spark):
    deep = "<div>" * 3000 + "x"
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, deep, "a"), (None, "<p>y", "a"), (5, "<b>" * 5000 + "word " * 50_000, "a")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(rows).select("row.page_id", "text").collect()}
    assert got == {1: "", 2: "", 3: "x", None: "y", 5: ("word " * 50_000).strip()}
    assert extract_text(rows.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    rows = pages_as_text(spark, f"{data_root}/sf0.01")
    assert rows.count() == spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").count()
    assert rows.where("text rlike '<(p|div|script|li)[ >]' or text = ''").count() == 0
