import random

import pytest
from pyspark.sql import functions as F

from strata.llm import wrappers

ARTICLES = [
    ["Rain over the hills", "It rained & rained; the river rose.", "Nobody was hurt."],
    ["A new bridge", "The bridge opens in May.", "It is 300 m long.", "Trains may follow."],
    ["Markets", "Prices fell by 2 < 3 per cent."],
    ["Chess", "White won in 40 moves.", "Black had a draw in hand."],
]


def page(blocks, number, frame):
    text = [block.replace("&", "&amp;").replace("<", "&lt;") for block in blocks]
    inner = f"<h2>{text[0]}</h2>" + "".join(f"<p>{block}" for block in text[1:])
    return frame.format(article=inner, number=number)


MARKED = """<!doctype html><html><head><title>x</title><style>p {{ }}</style></head><body class="with-sidebar"><header><h1>The Daily</h1></header>
<nav><ul><li><a href="/{number}">Home {number}</a></ul></nav><script>document.write("<p>no</p>")</script>
<main><article>{article}<form><p>Your name<input></form><aside>Buy {number} now</aside></article></main>
<section id="comments"><article class="comment"><p>Reader {number} says no.</p></article></section><div class="cookie-notice">We use {number} cookies</div><footer>&copy; {number}</footer></body></html>"""
PLAIN = """<body><div>The Daily since 1901</div><div><a href="/{number}">Older {number}</a> | <a href="/x">Newer</a></div>
<div>{article}</div><div>All rights reserved.</div><div style="display: none">{number}</div></body>"""


@pytest.mark.parametrize("frame", [MARKED, PLAIN])
def test_articles_come_out_whole_and_alone(spark, frame):
    rows = [(i, f"https://Daily.example/{i}", page(blocks, i, frame)) for i, blocks in enumerate(ARTICLES)]
    # A hundred copies of one article don't make it part of the template.
    rows += [(100 + i, "https://daily.example/copy", page(ARTICLES[0], i, frame)) for i in range(100)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()
    assert {row.page_id: row.text for row in found} == {row[0]: "\n".join(ARTICLES[row[0] if row[0] < 100 else 0]) for row in rows}
    assert all(row.n_chars == len(row.text) for row in found)


def test_references_space_and_broken_markup(spark):
    cases = {
        "<p>a&nbsp;b \n c&#233;<br>d<b>e</b>f</p><p>&lt;b&gt; 1 < 2": "a b cé def\n<b> 1 < 2",
        '<div title="a > b">in<!-- <p>out</p> --></div>after<p cl': "in\nafter",
        "<ul><li>one<li>two</ul><table><tr><td>x<td>y</table>": "one\ntwo\nx\ny",
        "<script>if (a</b) '<p>'": "",
        "<p></p>  ": "",
        "no markup 𝄞": "no markup 𝄞",
        None: "",
        "": "",
    }
    rows = [(i, f"http://host{i}.example/", text) for i, text in enumerate(cases)]
    rows += [(90, None, "<p>x"), (90, None, "<p>x"), (None, "no host", "<p>y")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({name: F.lit(1) for name in ("host", "text", "wrapper", "number")})
    found = sorted(((row.page_id, row.text, row.n_chars) for row in wrappers.extract(docs).collect()), key=str)
    expected = [*((i, text, len(text)) for i, text in enumerate(cases.values())), (90, "x", 1), (90, "x", 1), (None, "y", 1)]
    assert found == sorted(expected, key=str)
    assert wrappers.extract(docs.where("false")).count() == 0


def test_wrapper_fits_all_pages_of_a_host(spark):
    pages = ["<h1>Shop</h1><p>red<ul><li>1<li>2</ul>", "<h1>Shop</h1><p>blue<ul><li>1</ul><div class=new>Sale", "<h1>Shop</h1><p>green<ul><li>1<li>5<li>6</ul>"]
    row = wrappers.infer_wrappers(spark.createDataFrame([("a", page) for page in pages], "host string, html string").coalesce(1)).first()
    assert (row.host, row.pages) == ("a", 3)
    assert row.expression == '<h1>"Shop"</> <p>#</> <ul><li>#</>+</> <div.new>"Sale"</>?'


def test_order_of_alignment_does_not_change_what_is_told_apart():
    pages = [page(blocks, i, PLAIN) for i, blocks in enumerate(ARTICLES)]
    for seed in range(10):
        parts = list(map(wrappers.page_wrapper, random.Random(seed).sample(pages, len(pages))))
        while len(parts) > 1:
            left = parts.pop(random.Random(seed).randrange(len(parts)))
            parts[0].add(left)
        assert [wrappers.main_text(html, parts[0]) for html in pages] == ["\n".join(blocks) for blocks in ARTICLES]


def test_very_long_and_very_deep_pages():
    text = wrappers.main_text("<p>word" * 50_000, wrappers.page_wrapper("<p>word" * 50_000))
    assert text == "\n".join(["word"] * 50_000)
    deep = "<div>" * 3_000 + "<article>end</article>" + "</div>" * 3_000 + "after"
    assert wrappers.main_text(deep, wrappers.page_wrapper(deep)) == "end"
