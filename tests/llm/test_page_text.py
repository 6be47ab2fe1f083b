"""Main texts of invented pages in the layouts that occur in practice."""

import pytest
from pyspark.sql import functions as F

from shingleworks.llm.page_text import main_text, page_text

STORY = ["The ferry left late, as it had all week, and nobody on the pier was surprised.", "A second boat, the older one, was still being painted.", "Ends."]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News, sport, weather</a></li><li><a href="/c">About us</a></li></ul>'
REPLIES = '<div class="comment-list"><article><p>First! What a long, long, long, long, long and winding story, I think.</p></article></div>'
TEXT = "\n".join(["Late ferry", *STORY])


@pytest.mark.parametrize("html", [
    f"<body><header><h2>The Daily</h2></header><nav>{MENU}</nav><article><h1>Late ferry</h1>{PARAGRAPHS}</article><footer>(c) us</footer></body>",
    f"<div class='menu'>{MENU}</div><div id=main><h1>Late ferry</h1>{PARAGRAPHS}{REPLIES}</div><div id=sidebar><p>Buy this, now.</p></div>",
    f"<body class='has-sidebar comments-open'><main><h1>Late ferry</h1><div class='entry'>{PARAGRAPHS}</div>{MENU}</main>{REPLIES}",
    # a form around the whole page, as some servers make them
    f"<form id=page><div>{MENU}</div><div><h1>Late ferry</h1>{PARAGRAPHS}<form><p>Your name, please</p><input></form></div></form>",
    # no end tags, and a script that holds one
    "<article><h1>Late ferry<script>x='</p>'</script>" + "".join(f"<p><b>{p}" for p in STORY) + "<footer>(c) us",
    "<article><h1>Late ferry</h1>" + "".join(f"<div>{p}</div>" for p in STORY) + "<div class='cookie-notice'>We use cookies, as all do.</div></article>",
    f"<table><tr><td>{MENU}</td><td><h1>Late ferry</h1>{PARAGRAPHS}</td></tr></table>",
    f"<article><header><h1>Late\n ferry</h1></header>{PARAGRAPHS}<aside>Ferries, a history</aside><p hidden>unseen</p></article>",
])
def test_layouts(html):
    assert main_text(html) == TEXT


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    ("just words", "just words"),
    ("<p>a &lt;b&gt; &amp;amp; c&nbsp;\t d&#33; caf&eacute;</p>", "a <b> &amp; c d! café"),
    ("<p>one<br>two<b>three</b> <!-- > no --> four</p>", "one twothree four"),
    ("<p title='a > b'>x</p><p title=\"open>y</p>", "x\ny"),
    ("<p>1 < 2 and <3</p>", "1 < 2 and <3"),
    ("<ul><li>One, with some words.<li>Two, with others.</ul>", "One, with some words.\nTwo, with others."),
    ("<article><h1>Only a title</h1></article>", "Only a title"),
    ("<p>x</p><script>never closed <p>y</p>", "x"),
])
def test_markup(html, text):
    assert main_text(html) == text


def test_very_long_and_deep_pages():
    words = "word, " * 200_000
    assert main_text(f"<article><p>{words}</p></article>") == words.strip()
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000 + "</p>" * 50_000) == "deep"


def test_column(spark):
    rows = [(1, f"<article>{PARAGRAPHS}</article>", "x"), (1, f"<article>{PARAGRAPHS}</article>", "x"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = pages.withColumn("main", page_text(F.col("html"))).select("page_id", "text", "main").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "x", "\n".join(STORY))] * 2 + [(2, None, "")]
    assert pages.limit(0).select(page_text(F.col("html"))).count() == 0
