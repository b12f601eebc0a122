"""The main text of web pages, without what the pages of a site repeat.

Sites build their pages from templates, so notices, link lists and other parts return on
page after page. Every page is read as a tree of elements, and each element gets a hash of
its whole subtree. Spark counts per host on how many pages a subtree occurs; those found
on many pages are deleted, and the text of what is left is the result.

What HTML or a usual class name marks as something else than the article (menus, forms,
adverts, comments) is left out however rare it is. A page that marks its article is read
there only.

An article that is published under many addresses is no template. So a page counts only if
it has something else to say: another block of text, at least half as long as the subtree
and not found on a page counted before. Authors repeat short sentences by chance, so plain
blocks such as paragraphs always stay inside a marked article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.worker_state import keep_nothing
from tradeflux.operators.joins import join_with_small
from tradeflux.session import checkpoint_root

# Elements whose content is not markup; none of it belongs to a text.
_RAW = "script|style|title|textarea|noscript|iframe|xmp|noembed|noframes"
_QUOTED = r"""((?:[^"'>]|"[^"]*"|'[^']*')*+)>"""
_TOKEN = (
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*){_QUOTED}"
    r"|<[!?/][^>]*>|(<[a-z])"
)
_MARKUP = re.compile(_TOKEN, re.IGNORECASE | re.DOTALL)
# For what follows a tag whose quotes are never closed: quotes no longer count.
_LOOSE_MARKUP = re.compile(_TOKEN.replace(_QUOTED, r"([^>]*)(?:>|\Z)"), re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(class|id|role|hidden)(?=[\s=/]|$)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE
)
_NAME_PARTS = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label map mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Plain blocks, which always stay in a marked article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre table thead tbody tfoot tr td th caption figcaption".split())
#: Elements that end where one of these begins.
_ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
    "option": {"option"},
}
NOT_ARTICLE = frozenset("nav header footer aside form template svg math object audio video canvas select button dialog menu".split())
NOT_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Parts of class names and ids that say the same.
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disclaimer footer header masthead menu nav navbar navigation newsletter notice notices pagination popup modal "
    "related respond share sharing sidebar signup social subscribe teaser toolbar widget".split()
)
# "has-sidebar" speaks of the page, not of the element.
_OTHER_MEANING = frozenset("has with without no layout".split())
BREAK = "\x1d"  # stands between blocks; white space to Python


@lru_cache(maxsize=10_000)
def _named_otherwise(names: str, first_part_only: bool) -> bool:
    for name in names.split():
        parts = [p.lower() for p in _NAME_PARTS.split(name)]
        if not NOT_ARTICLE_NAMES.isdisjoint(parts[:1] if first_part_only else parts) and _OTHER_MEANING.isdisjoint(parts):
            return True
    return False


def marked_otherwise(name: str, attributes: str) -> bool:
    """Whether an element says of itself that it is not part of an article."""
    if name in NOT_ARTICLE:
        return True
    if not attributes or name in ("html", "body"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "role" and value.lower() in NOT_ARTICLE_ROLES):
            return True
        if key in ("class", "id") and _named_otherwise(value, name in ("article", "main")):
            return True
    return False


class Element:
    """An element, and the range of the page's pieces of text that it holds."""

    __slots__ = ("name", "first", "end", "parent", "marked", "hidden", "is_main", "in_main", "in_article", "has_title", "digest", "subtree")

    def __init__(self, name: str, first: int, parent: Element | None, marked: bool = False):
        self.name, self.first, self.end, self.parent, self.marked = name, first, first, parent, marked
        self.hidden = marked or (parent is not None and parent.hidden)
        self.in_main = parent is not None and (parent.is_main or parent.in_main)
        self.in_article = parent is not None and (parent.in_article or (parent.is_main and parent.name == "article"))
        self.is_main = name in ("article", "main") and not marked and not self.in_article
        self.has_title = False
        self.digest = xxhash.xxh64(name)
        self.subtree = 0


class Page:
    """A page as elements over pieces of text."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0, None)]
        self._names: Counter[str] = Counter()
        self._read(html)
        while len(self._open) > 1:
            self._close()
        self.gone = self._outside_article()

    def _read(self, html: str) -> None:
        at, tokens = 0, _MARKUP.finditer(html)
        while token := next(tokens, None):
            self._text(html[at : token.start()])
            at = token.end()
            if token[5]:
                at = token.start()
                tokens = _LOOSE_MARKUP.finditer(html, at)
            elif name := token[3]:
                if token[2]:
                    self._end(name.lower())
                else:
                    self._start(name.lower(), token[4])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.pieces.append(text)
            if words := text.split():
                self._open[-1].digest.update(" ".join(words))

    def _start(self, name: str, attributes: str) -> None:
        inline = name in INLINE
        if not inline:
            self.pieces.append(BREAK)
            if self._open[-1].name == "p":
                self._close()
            while name in _ENDS_BEFORE.get(self._open[-1].name, ()):
                self._close()
        if name in VOID:
            return
        marked = marked_otherwise(name, attributes)
        if inline and not marked and not self._names[name]:
            return  # its text belongs to the block around it
        self._names[name] += 1
        element = Element(name, len(self.pieces), self._open[-1], marked)
        if name == "h1":
            for outer in reversed(self._open):
                if outer.has_title:
                    break
                outer.has_title = True
        self._open.append(element)
        self.elements.append(element)

    def _end(self, name: str) -> None:
        if name not in INLINE:
            self.pieces.append(BREAK)
        if self._names[name]:
            while self._open[-1].name != name:
                self._close()
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._names[element.name] -= 1
        element.end = len(self.pieces)
        element.subtree = element.digest.intdigest() - 2**63
        self._open[-1].digest.update(element.digest.digest())

    def _outside_article(self) -> list[tuple[int, int]]:
        """Ranges of pieces outside the article, by what the page itself says."""
        mains = [e for e in self.elements if e.is_main]
        mains = [e for e in mains if not e.hidden] or mains
        around = set()
        for e in mains:
            while e is not None and id(e) not in around:
                around.add(id(e))
                e = e.parent
        gone, titles = [], [(e.first, e.end) for e in self.elements if e.name == "h1" and e.in_main]
        for e in self.elements:
            # Some sites put the whole page into one form.
            if e.marked and id(e) not in around and not (e.name == "form" and e.has_title):
                gone.append((e.first, e.end))
        if titles:  # an article's title stays, though it often stands in a header
            gone = _complement(_complement(gone, len(self.pieces)) + titles, len(self.pieces))
        # An article inside another one is a comment on it, unless the outer one has no text of its own.
        comments = [(e.first, e.end) for e in self.elements if e.name == "article" and e.in_article]
        for kind, inner in (("article", comments), ("article", []), ("main", [])):
            chosen = [(e.first, e.end) for e in mains if e.name == kind]
            outside = gone + inner + _complement(chosen, len(self.pieces))
            if chosen and self.text(outside):
                return outside
        return gone

    def text(self, gone: list[tuple[int, int]]) -> str:
        """The text outside the ranges ``gone``, with one space between blocks and between words."""
        left = (BREAK.join("".join(self.pieces[a:b]) for a, b in _complement(gone, len(self.pieces)))).split()
        return " ".join(left)

    def _deletable(self) -> Iterator[Element]:
        return (e for e in self.elements if not e.is_main and not (e.in_main and e.name in PROSE))

    def subtrees(self) -> dict[int, int | None]:
        """The subtrees that a template may have made, each with a hash of the longest block of the rest of the page.

        That is null if the subtree is more than twice as long: it is then what this page is about.
        """
        n = len(self.pieces)
        left = _complement(self.gone, n)
        before, after, length = [""] * (n + 1), [""] * (n + 1), [0] * (n + 1)
        for first, end in left:
            start = first
            for i in range(first, end):
                length[i + 1] = len(self.pieces[i])
                if self.pieces[i] == BREAK or i == end - 1:
                    before[i + 1] = after[start] = "".join(self.pieces[start : i + 1])
                    start = i + 1
        before, after = list(accumulate(before, _longer)), list(accumulate(reversed(after), _longer))[::-1]
        length, found = list(accumulate(length)), {}
        for e in self._deletable():
            if size := length[e.end] - length[e.first]:
                rest = _longer(before[e.first], after[e.end])
                says_more = size <= 2 * len(rest)
                found[e.subtree] = xxhash.xxh64_intdigest(" ".join(rest.split())) - 2**63 if says_more else None
        return found

    def main_text(self, templates: set[int]) -> str:
        """The text of the article without the subtrees given."""
        cut = [(e.first, e.end) for e in self._deletable() if e.subtree in templates] if templates else []
        return self.text(self.gone + cut)


def _longer(one: str, other: str) -> str:
    return one if len(one) >= len(other) else other


def _complement(ranges: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """What of ``range(length)`` lies in none of ``ranges``, in order."""
    left, at = [], 0
    for first, end in sorted(ranges):
        if first > at:
            left.append((at, first))
        at = max(at, end)
    return [*left, (at, length)] if at < length else left


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url.cast("string"), r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def template_subtrees(pages: DataFrame, min_pages: int, min_percent: int) -> DataFrame:
    """``host, page, templates``: for each page (a hash of its HTML), its subtrees that the host repeats."""

    @arrow_udf("array<struct<subtree: long, rest: long>>")
    def subtrees_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keep_nothing()
        kind = pa.list_(pa.struct([("subtree", pa.int64()), ("rest", pa.int64())]))
        for pages in batches:
            found = (Page(html.as_py() or "").subtrees() for html in pages)
            yield pa.array([[{"subtree": s, "rest": r} for s, r in page.items()] for page in found], kind)

    found = pages.select("host", F.xxhash64("html").alias("page"), subtrees_of("html").alias("found"))
    found = found.checkpoint(eager=True)  # numbers only
    n_pages = found.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    subtrees = found.select("host", "page", F.inline("found"))
    often = (
        subtrees.where("rest IS NOT NULL").select("host", "subtree", "rest").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
        .join(n_pages, "host").where(100 * F.col("n") >= min_percent * F.col("n_pages"))
    )
    # At most a page's own elements.
    return (
        subtrees.join(often.select("host", "subtree"), ["host", "subtree"])
        .groupBy("host", "page").agg(F.collect_set("subtree").alias("templates"))
    )


def extract_text(pages: DataFrame, min_pages: int = 5, min_percent: int = 1) -> DataFrame:
    """``page_id, url, text`` of every page: its main text as one line.

    Character references are decoded, white space within a block becomes one space, and so
    do the bounds between blocks. Deleted as parts of a template are elements whose subtree
    occurs on at least ``min_pages`` pages of the host and on ``min_percent`` percent of them.

    Null and empty pages have an empty text, like those without an article; pages with a null or
    unusual ``url`` form a host of their own. Repeated rows are read each time, and count as one
    page. Unclosed and misplaced tags end where a browser ends them. Other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), _host(F.col("url")).alias("host"))

    @arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        keep_nothing()
        for html, cuts in batches:
            texts = [Page(h.as_py() or "").main_text(set(c.as_py() or ())) for h, c in zip(html, cuts, strict=True)]
            yield pa.array(texts, pa.string())

    templates = template_subtrees(pages, min_pages, min_percent)
    pages = join_with_small(pages.withColumn("page", F.xxhash64("html")), templates, ["host", "page"], "left")
    return pages.select("page_id", "url", main_text("html", "templates").alias("text"))
