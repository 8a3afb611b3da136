"""Main text of made-up pages, and of real ones against their article element."""

import re
import time
from html import unescape

import pytest

from ledgerflow.llm.pages import blocks, main_text, page_texts, shared_lines

# Made up for the test.
PAGES = {
    "<nav><p>Menu</p></nav><article><h1>A &amp; B</h1><p>one<br>two <b>thr</b>ee<p>next\n line</article><footer>f</footer>": "A & B\n\none two three\n\nnext line",
    "<article><p>x</p><div class='ad box'><div>buy</div>now</div><p class=notice>n<p>y</p><!-- <p>c</p> --></article>": "x\n\ny",
    "<article>a<script>var t='</p>';</script>b<style>p{}</style></article><section id=comments><article>me too</article></section>": "ab",
    "<div class='content no-sidebar'><p>m</p><article>in a wrapper</article></div><div class=related-posts><article>t</article></div>": "in a wrapper",
    "<div class='site has-sidebar'><p>no article</p><div class='sidebar left'>s</div></div>": "no article",
    "<div id=page class=comments-open><h1>t</h1><main><p>main</p></main></div><p>after</p>": "main",
    ("<article><h2 id='related-work'>a</h2><h2 id='cookies'>b</h2><p class='social-history'>c</p><section id='market-share'>d"
     "</section><div class='share-buttons'>x</div><p class='ad'>x</p></article>"): "a\n\nb\n\nc\n\nd",
    "<p>text</p><a href='never closed": "text",
    "<p>own</p><section class=comments><article>me too</article></section>": "own",
    "<body><p>open &lt;b&gt; &#233;": "open <b> é",
    "plain > text": "plain > text", "": "", None: "",
}


def test_markup(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}/", html, 1) for i, html in enumerate(PAGES)],
                                  "page_id long, url string, html string, text int")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == dict(enumerate(PAGES.values()))
    assert main_text(pages.limit(0)).count() == 0


def test_lines_of_near_pages_go(spark):
    page = "<p>Site name</p><p>{}</p><p>All rights</p>"
    rows = [(i, f"http://h/a/{i}?q=1", page.format(f"own {i}")) for i in range(5)]
    rows += [(9, "http://g/", page.format("alone")), (10, None, None), (None, "http://g/", page.format("alone"))]
    got = {(r.page_id, r.url): r.text for r in main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert [got[r[:2]] for r in rows[:5]] == [f"own {i}" for i in range(5)]
    assert got[9, "http://g/"] == "Site name\n\nalone\n\nAll rights" and got[10, None] == ""


def test_nearest_other_address(spark):
    page = "<p>Site name</p><p>{}</p><p>All rights</p>"
    rows = [(i, f"http://h/view.php?id={i}#top", page.format(f"own {i}")) for i in range(40)]
    # Several copies of one address, and one page at two addresses.
    rows += [(100 + i, "http://h/view.php?id=20", page.format("own 20")) for i in range(5)]
    rows += [(200 + i, f"http://h/view.php?id=7&print={i}", page.format("own 7")) for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: html[len("<p>Site name</p><p>"):-len("</p><p>All rights</p>")] for i, _, html in rows}
    slices = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
            assert {r.page_id: r.text for r in main_text(pages.repartition(n)).collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_longest_common_subsequence():
    assert shared_lines(list("abcbdab"), list("bdcaba")) and len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert blocks(None) == ([], [])


def test_real_pages(spark, data_root):
    rows = {r.page_id: r for r in page_texts(spark, f"{data_root}/sf0.01").collect()}
    for page in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", page.html, re.S)[1]
        parts = [" ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert rows[page.page_id].text == "\n\n".join(filter(None, parts))
        assert rows[page.page_id].n_chars == len(rows[page.page_id].text)


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<a '>", "<!x", "<p class=\"ad ", "<"])
def test_long_malformed_pages_take_no_time(piece):
    start = time.process_time()
    blocks(piece * (1_000_000 // len(piece)) + "'")
    assert time.process_time() - start < 2
