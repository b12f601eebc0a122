"""Main texts of web pages. All pages are made up for the tests."""

from __future__ import annotations

import re
from html import unescape

import pytest

from tradeflux.llm import html_text, queries
from tradeflux.llm.html_text import Page


def _text(html: str) -> str:
    return Page(html).main_text(set())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>one\n  two</p><p>th<b>re</b>e<br>four</p>", "one two three four"),
        ("<p><b>never closed<br><p>next<p>last", "never closed next last"),
        ("<title>t</title><style>p{}</style><script>var a='</p>';</script><p>body", "body"),
        ("<nav>menu</nav><header>top</header><aside>side</aside><p>body</p><form>ask</form><footer>end</footer>", "body"),
        ("<div class='ad'>buy</div><div id=cookieNotice>ok?</div><div role='navigation'>go</div><div hidden>no</div><p>body", "body"),
        ("<body class='has-sidebar'><div class='content-with-sidebar'>body</div>", "body"),
        ("<p>before</p><article><h1>Title</h1><p>Body</p></article><p>after</p>", "Title Body"),
        ("<article><header>by A. <h1>Title</h1> today</header><p>Body</p></article>", "Title Body"),
        ("<div class='page-header-menu'><article>Body</article>menu</div>", "Body"),
        ("<form><h1>Title</h1><p>Body</p></form>", "Title Body"),
        ("<article>Body<section class='comments'><article>reply</article></section></article>", "Body"),
        ("<article>Body<article>reply</article></article>", "Body"),
        ("<article><article>Body</article></article>", "Body"),
        ("<main><div><p>Body</p></div></main><p>more", "Body"),
        ("<article></article><main>Body</main>", "Body"),
        ("<p>a<!-- ad <p> -->b<!---->c<!-- open", "abc"),
        ("<p title='a > b'>x</p><p title=\"never closed>y</p>", "x y"),
        ("1 < 2 &lt;b&gt; &#233;&nbsp;&eacute; <", "1 < 2 <b> é é <"),
        ("<span class='share'>tell <span>all</span> now</span>text", "text"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        ("<nav>" * 3 + "menu", ""),
    ],
)
def test_main_text(html, text):
    assert _text(html) == text


def test_malformed_pages_take_time_in_proportion():
    for part in ("<a ", '<a "', "<!--", "<div>", "<b>", "</p>", "<article>", '<a "x>y" ', "<main><div>"):
        Page(part * 30_000).subtrees()


def _pages():
    """Two hosts: on the first, a notice without any mark stands on every page, and one article is published ten times."""
    notice = "<div><p>We have moved to a new office.</p></div>"
    pages = [(i, f"https://u@One.example:80/{i}", f"<div>{notice}<section><p>Story number {i} is told here.</p><p>Yes.</p></section></div>") for i in range(8)]
    copy = "<div><p>One long article that was published under many different addresses.</p></div>"
    pages += [(100 + i, f"http://one.example/copy?{i}", f"{copy}<p>{i}</p>") for i in range(10)]
    pages += [(200, "http://two.example/", notice), (201, None, notice), (202, "http://one.example/none", None), (None, "no address", "")]
    pages += [(300 + i, "http://two.example/a", f"<article>{notice}<p>Yes.</p><p>Text {i} of an article</p></article>") for i in range(6)]
    return [*pages, pages[0]]


def test_subtrees_that_many_pages_of_a_host_share_are_deleted(spark):
    rows = [(*p, "x", 1) for p in _pages()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, templates int").repartition(3)
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert found.count() == len(rows)
    for i in range(8):
        assert texts[i] == f"Story number {i} is told here. Yes."
    for i in range(10):
        assert texts[100 + i] == f"One long article that was published under many different addresses. {i}"
    assert texts[200] == "" and texts[201] == "We have moved to a new office."
    assert texts[202] == texts[None] == ""
    for i in range(6):
        assert texts[300 + i] == f"Yes. Text {i} of an article"


def test_query_keeps_the_whole_article(spark, scratch):
    rows = [(i, "http://a.example/", f"<nav>x</nav><article><h1>T {i}</h1><p>A &amp; b.</p><p>Same.</p></article>") for i in range(20)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in queries.page_texts(spark, scratch).collect()}
    for i, _, html in rows:
        article = re.search("<article>(.*)</article>", html)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert found[i] == (text, len(text))


def test_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
