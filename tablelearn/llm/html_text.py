"""Main text of web pages, found by the ratio of text to tags along the page."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never part of an article.
CHROME = frozenset("""aside button canvas datalist dialog footer head header iframe menu nav noscript object
    option script select style svg template textarea title""".split())
#: Words in class, id or role that hint at a part of a page other than its article.
CHROME_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion disqus footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice notification pagination popup promo promoted promotion related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Of these words, those for what readers write: it reads like an article, so its text can't clear it.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
ARTICLES = frozenset(["article", "main"])
#: Elements of running text: a mark on a heading names its subject, and one on a word inside is no part of the page.
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
RUNNING = HEADINGS | {"p"}
#: Elements that hold blocks of text belonging together, and how many links make one a menu if they are most of its text.
CONTAINERS = frozenset("center div section table td".split())
MENU_LINKS = 3
CLOSES_PARAGRAPH = BLOCKS - {"body", "html", "head", "title"}
#: Elements of a page's head; any other one ends it.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Elements without a closing tag end where one of these starts, unless a list or table between them is still open.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"), "th": ("td", "th"),
        "tr": ("td", "th", "tr")}
HOLDERS = frozenset("dl menu ol select table ul".split())
#: Standard deviation of the smoothing, in lines, and how many deviations it reaches.
SMOOTHING, REACH = 1.0, 3


@dataclass
class Line:
    """A block of text in page order, with the tags seen since the block before it."""
    region: int
    chrome: bool
    mark: int = 0
    tags: int = 0
    links: int = 0
    linked: int = 0
    parts: list[str] = field(default_factory=list)
    text: str = ""


@dataclass
class Mark:
    """A form, or an element marked by a word, and what it holds; `outer` is the marked element around it."""
    outer: int
    by_word: bool
    comments: bool = False
    articles: Counter = field(default_factory=Counter)
    title: bool = False
    chars: int = 0
    prose: int = 0


class Open(NamedTuple):
    """An open element; `breaks` tells whether it starts and ends a line."""
    tag: str
    region: int
    in_article: bool
    chrome: bool
    mark: int
    breaks: bool


class PageLines(HTMLParser):
    """Turns parser events into lines. A region is an article or, outside of one, the nearest container around a line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.stack = [Open("", 0, False, False, 0, False)]
        self.open: Counter[str] = Counter()
        self.outer_regions = [0]
        self.cells: set[int] = set()
        self.in_link = False
        self.articles: set[int] = set()
        self.marks = [Mark(0, False)]
        self.line = Line(0, False)

    def _break(self) -> None:
        self.line.text = " ".join("".join(self.line.parts).split())
        if self.line.text:
            self.lines.append(self.line)
            self.line = Line(0, False)
        _, self.line.region, _, self.line.chrome, self.line.mark, _ = self.stack[-1]
        self.line.parts = []

    def handle_starttag(self, tag, attrs):
        self.line.tags += 1
        if tag in VOID:
            if tag == "br":
                self.line.parts.append(" ")
            elif tag == "hr":
                self._break()
            return
        if self.open["head"] and tag not in IN_HEAD:
            self._close("head")
        for ended in ENDS.get(tag, ()):
            self._close(ended, until=HOLDERS)
        if tag in CLOSES_PARAGRAPH:
            self._close("p", until=BLOCKS - {"p"})
        around, region, inside, chrome, mark, _ = self.stack[-1]
        breaks = tag in BLOCKS
        if not chrome and tag not in ("html", "body"):
            chrome = tag in CHROME and not (inside and tag == "header")
            by_word = attrs and tag not in HEADINGS and (breaks or self._starts_line(around)) and hinted(attrs, inside)
            if not chrome and (by_word or tag == "form"):
                self.marks.append(Mark(mark, tag != "form", bool(by_word and by_word & COMMENT_WORDS)))
                mark = len(self.marks) - 1
                breaks = True
        if not chrome and tag in ARTICLES:
            self.marks[mark].articles[tag] += 1
        if not chrome and tag == "h1":
            self.marks[mark].title = True
        if not inside and (tag in CONTAINERS or tag in ARTICLES):
            self.outer_regions.append(region)
            region = len(self.outer_regions) - 1
            inside = tag in ARTICLES
            if inside:
                self.articles.add(region)
            elif tag == "td":
                self.cells.add(region)
        self.open[tag] += 1
        self.stack.append(Open(tag, region, inside, chrome, mark, breaks or chrome))
        if breaks or chrome:
            self._break()
        if tag == "a":
            self.in_link = True
            self.line.links += 1

    def _starts_line(self, around: str) -> bool:
        return around in BLOCKS and around not in RUNNING and all(not x or x.isspace() for x in self.line.parts)

    def handle_endtag(self, tag):
        self.line.tags += 1
        if tag == "a":
            self.in_link = False
        if tag not in VOID:
            self._close(tag)

    def _close(self, tag: str, until: frozenset = frozenset()) -> None:
        """Close the nearest open `tag` and what is open inside it; without one, or behind `until`, do nothing."""
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for closed in self.stack[i:]:
                    self.open[closed.tag] -= 1
                ends = any(x.breaks for x in self.stack[i:])
                if ends:
                    self._break()
                del self.stack[i:]
                if ends:
                    self._break()
                return
            if self.stack[i].tag in until:
                return

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.line.parts.append(data)
            if self.in_link:
                self.line.linked += len(data.strip())

    def close(self):
        super().close()
        self._break()


def hinted(attrs, in_article: bool) -> set[str]:
    """Words in class, id and role for something other than an article; an article's header is part of it."""
    found = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())) & CHROME_WORDS
            found |= words - {"header"} if in_article else words
    return found


def drop_marked(page: PageLines) -> None:
    """Turns lines of marked elements into chrome, unless an element holds the article, its title or most of the prose.

    An element marked by a word also stays if most of its own text is prose. Readers' comments are prose too: they only stay
    if they hold the article or its title, or if there is no other prose. Prose are the lines with many characters for each
    tag.
    """
    lines = [x for x in page.lines if not x.chrome]
    if len(page.marks) == 1 or not lines:
        return
    prose = high_cluster(np.log1p([len(x.text) / max(1, x.tags) for x in lines]))
    for line, is_prose in zip(lines, prose):
        page.marks[line.mark].chars += len(line.text)
        page.marks[line.mark].prose += len(line.text) * bool(is_prose)
    for mark in page.marks[1:]:
        mark.comments |= page.marks[mark.outer].comments
    unmarked = sum(m.prose for m in page.marks if m.comments or not m.outer and not m.by_word)
    for mark in page.marks[:0:-1]:
        outer = page.marks[mark.outer]
        outer.chars += mark.chars
        outer.prose += mark.prose
        outer.articles += mark.articles
        outer.title |= mark.title
    whole = page.marks[0]
    kind = "article" if whole.articles["article"] else "main"
    dropped = [False]
    for mark in page.marks[1:]:
        stays = 0 < whole.articles[kind] == mark.articles[kind] or mark.by_word and mark.title
        if mark.comments:
            stays = stays or mark.prose >= unmarked
        else:
            stays = stays or 2 * mark.prose > whole.prose or mark.by_word and 2 * mark.prose > mark.chars
        dropped.append(dropped[mark.outer] or not stays)
    for line in lines:
        line.chrome = dropped[line.mark]


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean of the ratios around each line; weights beyond either end of the page are left out."""
    steps = np.arange(-int(REACH * SMOOTHING), int(REACH * SMOOTHING) + 1)
    weights = np.exp(-0.5 * (steps / SMOOTHING) ** 2)
    middle = slice(len(steps) // 2, len(steps) // 2 + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Marks the upper of two clusters: the threshold moves to the middle of both means until it stays."""
    threshold = values.mean()
    while True:
        high = values >= threshold
        if high.all():
            return high
        moved = (values[high].mean() + values[~high].mean()) / 2
        if abs(moved - threshold) <= 1e-9 * max(1.0, abs(threshold)):
            return high
        threshold = moved


def with_inner_regions(page: PageLines, chosen: set[int]) -> set[int]:
    """Adds the tables of chosen cells, and all regions inside of chosen ones but menus, whose text is mostly links."""
    chosen = set(chosen)
    for region in sorted(page.cells & chosen, reverse=True):
        chosen.add(page.outer_regions[region])
    links, linked, chars = (np.zeros(len(page.outer_regions), dtype=int) for _ in range(3))
    for line in page.lines:
        if not line.chrome:
            links[line.region] += line.links
            linked[line.region] += line.linked
            chars[line.region] += len(line.text)
    for region in range(1, len(page.outer_regions)):
        is_menu = links[region] >= MENU_LINKS and 2 * linked[region] > chars[region]
        if page.outer_regions[region] in chosen and not is_menu:
            chosen.add(region)
    return chosen


def main_text(html: str | None) -> str:
    """Text of the article of one page: its blocks in page order, with an empty line between; empty if it has none."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    drop_marked(page)
    lines = page.lines
    if not any(not x.chrome for x in lines):
        return ""
    ratios = np.array([0.0 if x.chrome else len(x.text) / max(1, x.tags) for x in lines])
    around = smoothed(ratios)
    dense = high_cluster(around) & (ratios >= around.mean())
    weight: dict[int, float] = {}
    for line, is_dense in zip(lines, dense):
        if not line.chrome:
            weight[line.region] = weight.get(line.region, 0) + len(line.text) * (1.0 if is_dense else 1e-6)
    articles = {r for r in weight if r in page.articles}
    if articles:
        dense_articles = {r for r in articles if weight[r] >= 1}
        chosen = dense_articles or {max(articles, key=lambda r: (weight[r], -r))}
    else:
        chosen = {r for r, w in weight.items() if w >= 1} or {max(weight, key=lambda r: (weight[r], -r))}
        chosen = with_inner_regions(page, chosen)
    return "\n\n".join(x.text for x in lines if not x.chrome and x.region in chosen)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replaces `html_col` by the main text of each page; all other columns stay.

    A null or empty page gives an empty text, as does a page without any text outside menus, scripts and the like. If
    `text_col` exists, it is replaced. Pages are independent: repeated rows give repeated results.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_col}`").alias(text_col))

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return source.withColumn(text_col, extracted(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
