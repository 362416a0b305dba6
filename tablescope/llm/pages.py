"""Main text of web pages, using what the pages of one site have in common.

Pages of the same host are merged into a site style tree: its nodes are the container elements,
identified by the tags and names on the way down to them.  Across the host's pages a node shows
a distribution of presentations (which children it holds) and of contents (which text it
holds).  The entropy of both, with every distinct one weighed once and relative to the largest
possible, is the node's importance: a menu that looks and reads the same everywhere scores near
0, a branch that says something new on every page near 1.  Branches of low importance are removed
from each page, as are those whose tag, class, id or role says that they are menus, forms,
comments and the like.  A name does not remove the article: layouts are often named after the
sidebar or the comments they have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.session import cut_lineage

#: Branches below this importance go, if at least ``LEAST_PAGES`` pages of the host have them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 10
#: Up to so many low branches are sent to every task; beyond that they are joined by host.
BROADCAST_BRANCHES = 100_000

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas audio video nav aside footer "
    "form button select textarea dialog menu".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article main section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption "
    "thead tbody tfoot tr td th blockquote pre figure figcaption address details summary hr fieldset "
    "center hgroup search".split()
) | DROPPED
#: Elements that can hold a branch of the style tree.
CONTAINERS = frozenset("body section header div ul ol dl table article main center".split()) | DROPPED
#: Words in a class, id or role that name something beside the article.
ASIDE = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary widget related "
    "share sharing social comment comments respond disqus cookie cookies consent notice notices gdpr "
    "alert popup modal overlay newsletter subscribe signup login search pager pagination footer "
    "contentinfo copyright masthead toolbar skip".split()
)
#: An element that closes an open element of these kinds when it begins.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}

_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
#: Runs of scripts that put no blanks between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+").findall


def _digest(value: str | bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(value, seed & 0xFFFFFFFFFFFFFFFF)


def _length(text: str) -> int:
    """The words of a text with single blanks; a character of an unspaced script counts as one."""
    return text.count(" ") + 1 + (0 if text.isascii() else sum(map(len, _UNSPACED(text))))


def _aside(names: str) -> int:
    """2 if a name says that its element is something beside the article (``comments``), 1 if it
    only mentions such a thing (``with-sidebar``), else 0."""
    found = 0
    for name in names.split():
        words = {w.lower() for w in _NAMES(name)}
        if words & ASIDE:
            found = max(found, 1 if words - ASIDE else 2)
    return found


class _Element:
    """An open or closed element; it holds the blocks from ``start`` to ``end``.

    ``around`` is the nearest article or main element that it lies in, ``article`` the one whose
    own text its text is: none if a container named as an aside comes between.
    """

    __slots__ = (
        "tag", "path", "style", "text", "last", "drop", "low", "main", "aside", "around", "article", "start", "end",
        "own",
    )

    def __init__(self, tag: str, path: int, drop: bool) -> None:
        self.tag, self.path, self.drop = tag, path, drop
        self.low = self.main = False
        self.around: _Element | None = None
        self.article: _Element | None = None
        self.style = self.text = self.aside = self.start = self.end = self.own = 0
        self.last = ""


class Page(HTMLParser):
    """One parsed page: ``branches`` for the style tree and ``blocks`` of text.

    A branch is ``(path, presentation, content)``, all digests.  A block is ``(text, the article
    it belongs to)``; text in elements that are never part of an article makes no block.
    ``marks`` are the elements with text that are an article, named as an aside or a low branch.
    ``story`` is the content of the longest branch without further branches.
    """

    def __init__(self, html: str, low: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.low = low
        self.branches: list[tuple[int, int, int]] = []
        self.blocks: list[tuple[str, _Element | None]] = []
        self.marks: list[_Element] = []
        self.leaves: list[_Element] = []
        self.open = [_Element("", 0, False)]
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.leave(0)
        self.flush()
        ends = [0, *accumulate(_length(text) for text, _ in self.blocks)]
        longest = max(self.leaves, key=lambda leaf: ends[leaf.end] - ends[leaf.start], default=self.open[0])
        self.story = longest.text

    def flush(self) -> None:
        """End the current block: its white space becomes single blanks."""
        if self.words:
            text = " ".join("".join(self.words).split())
            self.words = []
            if text:
                self.blocks.append((text, self.open[-1].article))

    def leave(self, depth: int) -> None:
        """Close the open elements beyond ``depth``."""
        while len(self.open) > max(depth, 1):
            if self.open[-1].tag in BLOCKS:
                self.flush()
            closed = self.open.pop()
            if closed.tag in CONTAINERS:
                self.branches.append((closed.path, closed.style, closed.text))
                closed.end = len(self.blocks)
                if closed.end > closed.start and (not self.leaves or self.leaves[-1].end <= closed.start):
                    self.leaves.append(closed)
                if closed.end > closed.start and (closed.main or closed.aside or closed.low):
                    self.marks.append(closed)
            self.open[-1].text = _digest(closed.text.to_bytes(8), self.open[-1].text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
            return
        if tag in BLOCKS:
            self.close_implied("p", ("p",))
        if tag in CLOSES:
            self.close_implied(tag, CLOSES[tag])
        parent = self.open[-1]
        if tag != parent.last:
            parent.style, parent.last = _digest(tag, parent.style), tag
        if tag in BLOCKS:
            self.flush()
        if tag in VOID:
            return
        element = _Element(tag, parent.path, parent.drop or tag in DROPPED)
        element.around, element.article = parent.main and parent or parent.around, parent.article
        if tag in CONTAINERS:
            given = dict(attrs)
            names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
            words = {w.lower() for w in _NAMES(names)} if names.strip() else set()
            element.path = _digest(f"{tag} {' '.join(sorted(words))}", parent.path)
            element.start = len(self.blocks)
            element.main = tag in ("article", "main") or "main" in (given.get("role") or "")
            if tag != "body" and words & ASIDE:
                element.aside, element.article = _aside(names), None
            if element.main and element.aside < 2:
                element.article = element
            if "hidden" in given or tag == "header" and not (element.main or element.around):
                element.drop = True
            element.low = element.path in self.low and not element.main
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def close_implied(self, tag: str, kinds: tuple[str, ...]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            opened = self.open[depth].tag
            if opened in kinds:
                self.leave(depth)
                return
            if opened in CONTAINERS or opened == "td" and tag != "td":
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.words.append(" ")
            return
        for depth in range(len(self.open) - 1, 0, -1):
            opened = self.open[depth].tag
            if opened == tag:
                self.leave(depth)
                return
            if opened in CONTAINERS and tag not in BLOCKS:
                return  # an end tag inside a container closes nothing around it

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if data.strip():
            top.text = _digest(data, top.text)
        if not top.drop:
            self.words.append(data)


def main_text(html: str | None, low: frozenset[int] = frozenset()) -> str:
    """The page's article: blocks of text in page order, joined by an empty line.

    A container named as an aside goes, unless it holds the article (the article or main element
    with the most text of its own) or most of the text around it.  Beside an article, a container
    that is nothing but an aside by name (long comments) goes at any length.

    If the page marks an article or main element, text outside of it is left out.  Low branches
    go inside of it too, but never the article itself or a branch with most of the text that is
    left.  If removing them would leave nothing, they stay.
    """
    if not html:
        return ""
    page = Page(html, low)
    ends = [0]
    for text, owner in page.blocks:
        ends.append(ends[-1] + _length(text))
        if owner:
            owner.own += ends[-1] - ends[-2]
    article = max((e for e in page.marks if e.own), key=lambda e: e.own, default=None)

    def is_most(part: _Element, whole: _Element | None) -> bool:
        total = ends[whole.end] - ends[whole.start] if whole else ends[-1]
        return 2 * (ends[part.end] - ends[part.start]) > total

    def holds_article(part: _Element) -> bool:
        return article is not None and part.start <= article.start and article.end <= part.end

    def within(parts: list[_Element]) -> set[int]:
        found: set[int] = set()
        reached = 0
        for part in sorted(parts, key=lambda e: e.start):
            found.update(range(max(part.start, reached), part.end))
            reached = max(reached, part.end)
        return found

    def goes(part: _Element) -> bool:
        beside = article is not None and (part.end <= article.start or article.end <= part.start)
        return not holds_article(part) and (part.aside == 2 and beside or not is_most(part, part.around))

    asides = within([e for e in page.marks if e.aside and goes(e)])
    kept = [at for at in range(len(page.blocks)) if at not in asides]
    marked = within([e for e in page.marks if e.main and (not e.aside or is_most(e, None))])
    kept = [at for at in kept if at in marked] or kept
    left = [0] * len(ends)
    for at in kept:
        left[at + 1] = ends[at + 1] - ends[at]
    left = list(accumulate(left))

    def is_bulk(part: _Element) -> bool:
        return 2 * (left[part.end] - left[part.start]) > left[-1]

    repeated = within([e for e in page.marks if e.low and not holds_article(e) and not is_bulk(e)])
    kept = [at for at in kept if at not in repeated] or kept
    return "\n\n".join(page.blocks[at][0] for at in kept)


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without user and port; '' if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def style_tree(pages: DataFrame) -> DataFrame:
    """``(host, path, pages, importance)`` of every branch in the style trees of all hosts.

    Importance is the lower of two measures.  One weighs every distinct presentation or content once,
    so that copies of one article do not make it boilerplate.  The other weighs every story once and
    takes the entropy of the true shares, so that a notice does not become important through a few
    variants.

    Pages without a host belong to no site.  Counts are combined before they are shuffled, so a
    host with a large part of all pages is no burden.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda v: v - (1 << 64) if v >> 63 else v
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: tuple[list, ...] = ([], [], [], [], [])
                for host, html in zip(part.column("host").to_pylist(), part.column("html"), strict=True):
                    page = Page(html.as_py())
                    for branch in page.branches:
                        for column, value in zip(rows, (host, *map(signed, (page.story, *branch))), strict=True):
                            column.append(value)
                kinds = (pa.string(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], ["host", "story", "path", "style", "text"]
                )

    branches = cut_lineage(
        pages.select(host_of(F.col("url")).alias("host"), "html")
        .where((F.col("host") != "") & F.col("html").isNotNull())
        .mapInArrow(run, "host string, story long, path long, style long, text long")
    )
    total, distinct = F.sum("n"), F.count(F.lit(1))
    stories = branches.groupBy("host", "story", "path").agg(F.min(F.struct("style", "text")).alias("one"))
    # The entropy of d equal shares is ln d; of N values at most ln N.
    by_value = _importance(branches, F.log(distinct))
    by_story = _importance(
        stories.select("host", "path", "one.*"), F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    )
    return by_value.unionByName(by_story).groupBy("host", "path").agg(
        F.max("pages").alias("pages"), F.min("importance").alias("importance")
    )


def _importance(branches: DataFrame, entropy: Column) -> DataFrame:
    """``(host, path, pages, importance)``: the entropy of presentation or content, relative to the largest possible.

    ``entropy`` is an aggregate over the values' counts ``n``.  Branches on fewer than
    ``LEAST_PAGES`` pages are important.
    """
    seen = branches.select("host", "path", F.explode(F.array(
        F.struct(F.lit("style").alias("kind"), F.col("style").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.col("text").alias("value")),
    )).alias("v")).groupBy("host", "path", "v.kind", "v.value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    return (
        seen.groupBy("host", "path", "kind")
        .agg(total.alias("pages"), F.when(total >= LEAST_PAGES, entropy / F.log(total)).otherwise(1.0).alias("entropy"))
        .groupBy("host", "path")
        .agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Whole pages are read.  Null and empty pages give '', repeated rows repeated rows.  What a site
    repeats is known from ``LEAST_PAGES`` pages on; smaller sites rely on tags and names.  Other
    columns are not read.
    """
    low = cut_lineage(
        style_tree(pages)
        .where(F.col("importance") < LEAST_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_list("path").alias("low"), F.count(F.lit(1)).alias("branches"))
    )
    few = (low.agg(F.sum("branches")).first()[0] or 0) <= BROADCAST_BRANCHES
    by_host = low.select("host", "low")
    sites = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(
        F.broadcast(by_host) if few else by_host, "host", "left"
    )
    out = T.StructType([*pages.select("page_id", "url").schema, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for host, low, html in zip(*map(part.column, ("host", "low", "html")), strict=True):
                    host = host.as_py()
                    if host not in known:
                        known = {host: frozenset(p % (1 << 64) for p in low.as_py() or ())}
                    texts.append(main_text(html.as_py(), known[host]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], out.names
                )

    return sites.select("page_id", "url", "html", "host", "low").mapInArrow(run, out)
