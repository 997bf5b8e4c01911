"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root. Paths of an article carry long,
punctuated text on few tags; paths of menus and lists carry little on many. Text length and
punctuation are summed per path, smoothed along the page and fused. The smallest part of the page
that holds every block above a threshold is the article, and it is returned in full.

Names of classes and tags only support that choice. A part named like an advert or a sidebar is left
out unless it holds most of the page's weight, and an <article> is believed unless the text around it
weighs more.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from omnimetrics.llm.common import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|
        <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)""", re.S | re.X)
#: The end of a tag, or an attribute's value: its opening quote, or all of it if it has none.
TAG_PART = re.compile(r""">|=\s*+(?:(["'])|[^\s>]*)""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)

#: Elements whose content is not markup.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: Elements that never hold an article's text.
OUTSIDE = frozenset(
    "nav aside footer button select menu dialog template noscript head svg canvas object "
    "audio video".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split())
#: Words in class, id or role that name a part of the page beside the article.
BESIDE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notification pagination popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that name the article itself, or a page that merely has one of the parts above.
WITHIN = frozenset("article content entry has main post story with".split())
LANDMARKS = frozenset({"article", "main"})


@dataclass(slots=True)
class Element:
    """An element: the number of its path of tags, whether it never holds article text, and its landmark.

    Elements are numbered as they open; those within it have the numbers after its own, up to last.
    """

    tag: str
    path: int
    outside: bool
    number: int = 0
    last: int = 0
    parent: Element | None = None
    landmark: Element | None = None

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Block:
    """Text between two block boundaries."""

    element: Element
    text: str
    linked: int = 0
    parts: list[str] = field(default_factory=list)


class TagEnds:
    """Finds where tags of a page end, in time linear in the page's length."""

    def __init__(self, html: str) -> None:
        self.html, self.used_up, self.unended = html, set(), False

    def after(self, at: int) -> int:
        """The place of the > that ends the tag whose attributes start at a place, or -1.

        A quote that is never closed is an ordinary character. Once quotes have run on to the end of
        the page, tags end at the next >.
        """
        start = at
        while not self.unended and (m := TAG_PART.search(self.html, at)):
            if m[0] == ">":
                return m.start()
            at, quote = m.end(), m[1]
            if quote and quote not in self.used_up:
                close = self.html.find(quote, at)
                if close < 0:
                    self.used_up.add(quote)
                else:
                    at = close + 1
        self.unended = True
        return self.html.find(">", start)


def _role(tag: str, rest: str, landmark: Element | None) -> str:
    """What an element's tag and attributes tell: "outside", "beside" or "" for the article."""
    if tag in OUTSIDE or tag == "header" and not landmark:
        return "outside"
    beside = "beside" if tag == "form" else ""
    if not rest or tag in ("html", "body") or tag in LANDMARKS and "comment" not in rest.lower():
        return beside
    values = {name.lower(): "".join(v) for name, *v in reversed(ATTRIBUTE.findall(rest))}
    named = {w for k in ("class", "id", "role")
             for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", values.get(k, "")).lower())}
    if ("hidden" in values or values.get("aria-hidden", "").lower() == "true"
            or UNSEEN.search(values.get("style", "")) or named & {"comment", "comments"}):
        return "outside"
    return "beside" if named & BESIDE and not named & WITHIN else beside


def blocks(html: str) -> tuple[list[Block], list[Element]]:
    """The page's blocks of text, and the elements named like something beside the article."""
    root = Element("", 0, False)
    numbers: dict[tuple[int, str], int] = {}
    stack, found, parts, beside = [root], [], [], []
    at = number = linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            found.append(Block(stack[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close_from(opened: int) -> None:
        for element in stack[opened:]:
            element.last = number
        del stack[opened:]

    last, ends = html.rfind(">"), TagEnds(html)
    while at < len(html):
        m = MARKUP.search(html, at) if at <= last else None
        end = ends.after(m.end()) if m and m["tag"] else -1
        if m and m["tag"] and end < 0:
            m = None
        text = html[at:m.start() if m else len(html)]
        if text and not stack[-1].outside:
            parts.append(text := unescape(text))
            linked += len(text) * in_link
        if not m:
            break
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        rest, at = html[at:end], end + 1
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
        elif m["end"]:
            end_block()
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if opened:
                close_from(opened)
        else:
            end_block()
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "dt", "dd", "td", "tr"):
                close_from(-1)  # these end where the next block begins
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            elif tag not in VOID and not rest.endswith("/"):
                above, number = stack[-1], number + 1
                role = _role(tag, rest, above.landmark)
                stack.append(Element(
                    tag, numbers.setdefault((above.path, tag), len(numbers) + 1),
                    above.outside or role == "outside",
                    number, parent=above, landmark=above.landmark))
                if tag in LANDMARKS:
                    stack[-1].landmark = stack[-1]
                if role == "beside":
                    beside.append(stack[-1])
    end_block()
    close_from(0)
    return found, beside


def ratios(found: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Text length and punctuation per tag of each block's path, fused: smoothed along the page, and alone.

    Text of links has no length.
    """
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in found:
        path = b.element.path
        nodes[path] += 1
        length[path] += len(b.text) - b.linked
        marks[path] += sum(map(b.text.count, ".,;:!?"))
    paths = [b.element.path for b in found]
    per_node = [np.array([sums[p] / nodes[p] for p in paths]) for sums in (length, marks)]
    kernel = np.array([0.25, 0.5, 1, 0.5, 0.25])
    smooth = [np.convolve(x, kernel / kernel.sum(), "full")[2:-2] for x in per_node]
    return smooth[0] * (1 + smooth[1]), per_node[0] * (1 + per_node[1])


def _without_parts(found: list[Block], beside: list[Element]) -> list[Block]:
    """The blocks outside all parts named like something beside the article.

    A part that holds most of the page's weight, and a landmark if the page has any, surrounds the
    article, whatever its name.
    """
    if not beside or not found:
        return found
    numbers = np.array([b.element.number for b in found])
    order = np.argsort(numbers, kind="stable")
    before = lambda x: np.append(0, np.cumsum(np.asarray(x)[order]))
    weight = before(ratios(found)[1])
    landmarks = before([b.element.landmark is not None for b in found])
    depth = np.zeros(len(found) + 1, dtype=int)
    for e in beside:
        first, end = np.searchsorted(numbers[order], (e.number, e.last + 1))
        around = (end - first > 1 and 2 * (weight[end] - weight[first]) > weight[-1]
                  and (landmarks[end] > landmarks[first] or not landmarks[-1]))
        if not around:
            depth[first] += 1
            depth[end] -= 1
    kept = np.sort(order[np.cumsum(depth[:-1]) == 0])
    return [found[i] for i in kept]


def _article(chosen: list[Element]) -> Element:
    """The smallest part of the page that holds all chosen elements and what stands beside them.

    That is a landmark or a parent of theirs at least, and all of <main> for a part of it.
    """
    home = chosen[0].landmark or chosen[0].parent or chosen[0]
    ends = min(chosen, key=lambda e: e.number), max(chosen, key=lambda e: e.number)
    while home.parent and not all(map(home.holds, ends)):
        home = home.parent
    above = home
    while above := above.parent:
        if above.tag == "main":
            home = above
    return home


def main_text(html: str) -> str:
    """The article's text: blocks joined by an empty line, empty if the page has none."""
    candidates = _without_parts(*blocks(html))
    if not candidates:
        return ""
    fused, alone = ratios(candidates)
    within = np.array([b.element.landmark is not None for b in candidates])
    if within.any() and not within.all() and 2 * alone[within].sum() >= alone.sum():
        candidates = [b for b in candidates if b.element.landmark]
        fused, alone = ratios(candidates)
    # Smoothing lends weight to a menu beside the article, so a block's own path has to reach the
    # threshold too, if any does.
    least = min(fused.std(), fused.max())
    above = fused >= least
    if (above & (alone >= least)).any():
        above &= alone >= least
    article = _article([candidates[i].element for i in np.flatnonzero(above)])
    return "\n\n".join(b.text for b in candidates if article.holds(b.element))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) of each page.

    White space within a block becomes one space. A null html counts as empty, and a page
    without text gives an empty text. Rows that repeat are each returned; other columns are
    left out.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(x or "") for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": [len(x) for x in text]})

    return pages.selectExpr("CAST(page_id AS bigint) page_id", "url", "html").mapInPandas(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
