"""The article of a web page, found by the distribution of text over its lines.

Markup is stripped and each block of a page becomes a line.  Menus, adverts,
forms and the like are recognised by their element or its names and taken out.
Summed over a few neighbouring lines, text lengths then surge where the article
begins and dive where it ends; everything between both points is kept, short
paragraphs included.  Links count for nothing, so unnamed menus do not surge.

`<article>` and `<main>` only sharpen both points.  Text outside them is left out
if they hold the bulk of the page; if they hold mere teasers, those are left out.
Null and empty pages, and pages without an article, give ''.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.workers import share_package

#: Lines summed around each line, and the share of the highest sum at which an article begins or ends.
WINDOW, SURGE = 5, 0.15
#: Marked articles are teasers if the rest of the page holds this many times their text.
TEASERS = 2
#: Characters of a line that shows an aside holding most of the page to be its story.
PARAGRAPH = 80
#: Comments, and elements whose content is no markup.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|iframe|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)",
                 re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|<[/a-zA-Z][^<>]*\Z""")
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements that are lines, and those that also leave an empty line around them.
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr legend summary caption figcaption address option".split())
BOXES = set("article aside blockquote body center details dialog dir div dl fieldset figure footer form header hgroup html main "
            "menu nav ol search section table tbody tfoot thead ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind ends, unless a list or table lies between them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "menu", "dir", "dl", "table"}
#: Elements that show no text of the page.
UNSEEN = set("audio button canvas select svg template video".split())
ASIDES = set("nav footer aside form menu dialog".split())
#: Asides even where they hold most of a page.
NEVER_STORY = set("nav footer menu dialog comment comments disqus replies".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a compound name, such as "site-footer"; "no-sidebar" names no sidebar.
PLACES = set("area articles bar block bottom box buttons container global inner item items left links list main outer page post "
             "posts primary right secondary section site slot stories thread top unit wrap wrapper".split())


class Line(NamedTuple):
    text: str
    #: Characters outside links.
    weight: int
    #: Number of the marked article around it; 0 outside.
    mark: int


class Element(NamedTuple):
    name: str
    first_line: int
    aside: str
    #: Marked articles begun before it.
    marks: int
    #: What held before this element: article mark, whether text is unseen, and "link" or "heading".
    before: tuple[int, bool, str]


def _aside(name: str, attributes: str, mark: int) -> str:
    """The name that makes an element an aside, '' if none does."""
    if name in ASIDES or name == "header" and not mark:
        return name
    if name in ("html", "body", "article", "main") or not attributes:
        return ""
    for value in NAMED.findall(attributes):
        for whole in value.strip("\"'").split():
            words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", whole)}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACES:
                return min(words & ASIDE_NAMES, key=lambda w: (w not in NEVER_STORY, w))
    return ""


class _Page:
    """Lines of a page and the ranges of lines that are asides."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.asides: list[tuple[int, int, str]] = []
        self.stack: list[Element] = []
        self.state = (0, False, "")
        self.parts: list[str] = []
        self.weight = self.marks = at = 0
        self.mark_starts: list[int] = []
        page = RAW.sub(" ", page)
        for tag in TAG.finditer(page):
            self.add(page[at:tag.start()])
            at = tag.end()
            if tag[2]:
                (self.close if tag[1] else self.open)(tag[2].lower(), tag[3])
        self.add(page[at:])
        self.end_line()
        self.leave(0)

    def add(self, text: str) -> None:
        _, unseen, kind = self.state
        if text and not unseen:
            self.parts.append(text)
            self.weight += 0 if kind == "link" else len(text.strip())

    def end_line(self, name: str = "") -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.lines.append(Line(text, self.weight, self.state[0]))
        if name in BOXES and self.lines and self.lines[-1].text:
            self.lines.append(Line("", 0, self.state[0]))
        self.parts, self.weight = [], 0

    def open(self, name: str, attributes: str) -> None:
        mark, unseen, kind = self.state
        if name == "br":
            self.add(" ")
        block = not unseen and (name in LINES or name in BOXES)
        if block:
            self.end_line(name)
            self.leave_nearest({"p"}, LINES | BOXES)
            if name in SIBLINGS:
                self.leave_nearest(SIBLINGS[name], LISTS)
            mark, unseen, kind = self.state
        if name in VOID or attributes.endswith("/") and (unseen or name in UNSEEN):
            return
        aside = "" if unseen else _aside(name, attributes, mark)
        self.stack.append(Element(name, len(self.lines), aside if block else "", self.marks, self.state))
        if name == "article" and not any(e.name == "article" for e in self.stack[:-1]) or name == "main" and not mark:
            self.marks += 1
            mark = self.marks
            self.mark_starts.append(len(self.lines))
        # An aside within a line is left out at once.
        unseen = unseen or name in UNSEEN or bool(aside) and not block
        kind = "heading" if name in HEADINGS else "link" if name == "a" and kind != "heading" else kind
        self.state = (mark, unseen, kind)

    def close(self, name: str, _: str) -> None:
        block, unseen = name in LINES or name in BOXES, self.state[1]
        if block and not unseen:
            self.end_line(name)
        # Only boxes end what was left open in them; other end tags reach no further than their line.
        self.leave_nearest({name}, set() if name in BOXES else LISTS if name in SIBLINGS else LINES | BOXES)
        if block and unseen and not self.state[1]:
            self.end_line(name)

    def leave_nearest(self, names: set[str], limits: set[str]) -> None:
        """End the innermost open element of these names and all within it, unless one of `limits` lies between."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].name in names:
                return self.leave(i, self.stack[i].name)
            if self.stack[i].name in limits:
                return None
        return None

    def leave(self, size: int, closed: str = "") -> None:
        while len(self.stack) > size:
            element = self.stack.pop()
            self.state = element.before
            if element.aside:
                end = len(self.lines)
                if len(self.stack) > size or not closed:
                    # It was never closed: an article that begins within it is not part of it.
                    end = self.mark_starts[element.marks] if element.marks < self.marks else end
                self.asides.append((element.first_line, end, element.aside))


def page_lines(page: str) -> list[Line]:
    """The page's blocks as lines; asides leave empty lines behind."""
    parsed = _Page(page)
    lines = parsed.lines
    dropped = np.zeros(len(lines), bool)
    for first, end, _ in parsed.asides:
        dropped[first:end] = True
    if not any(line.mark and line.text for line, d in zip(lines, dropped, strict=True) if not d):
        # No marked article is left: an aside that holds most of the text is the story, wrongly named.
        weights = np.array([line.weight for line in lines] or [0])
        never = np.zeros(len(lines), bool)
        for first, end, name in parsed.asides:
            never[first:end] |= name in NEVER_STORY
        weights[:len(lines)][never] = 0
        dropped = never
        for first, end, name in parsed.asides:
            inner = weights[first:end]
            if not (2 * inner.sum() > weights.sum() and inner.max() >= PARAGRAPH):
                dropped[first:end] = True
    return [Line("", 0, line.mark) if d else line for line, d in zip(lines, dropped, strict=True)]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by empty lines; '' if there is none."""
    lines = page_lines(page or "")
    weights = np.array([line.weight for line in lines])
    if not weights.any():
        weights = np.array([len(line.text) for line in lines])
    marks = np.array([line.mark for line in lines])
    marked = np.array([bool(line.mark and line.text) for line in lines], bool)
    if marked.any():
        kept = (marks > 0) == (weights[marks == 0].sum() <= TEASERS * weights[marks > 0].sum())
    else:
        kept = np.ones(len(lines), bool)
    weights = weights * kept
    if not weights.any():
        return "\n\n".join(line.text for line, k in zip(lines, kept, strict=True) if k and line.text)
    sums = np.convolve(weights, np.ones(WINDOW))[WINDOW // 2:][:len(lines)]
    dense = np.flatnonzero((sums > SURGE * sums.max()) & (weights > 0))
    surge, dive = dense[0], dense[-1]
    # Short paragraphs beside both points belong to the article, up to the next empty line or menu.
    while surge > 0 and weights[surge - 1]:
        surge -= 1
    while dive + 1 < len(lines) and weights[dive + 1]:
        dive += 1
    # A marked article counts from its first to its last line.
    if marks[surge] and marks[dive]:
        surge, dive = np.flatnonzero(marks == marks[surge])[0], np.flatnonzero(marks == marks[dive])[-1]
    return "\n\n".join(line.text for line, k in zip(lines[surge:dive + 1], kept[surge:dive + 1], strict=True) if k and line.text)


def main_text_column(page: str) -> Column:
    """`main_text` of a column of whole pages; null pages give ''."""
    share_package()

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, T.StringType())(page)
