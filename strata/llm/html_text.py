"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. Each line weighs as many
characters as it has outside links; lines of menus, footers, forms and other
page furniture weigh nothing. The sum of weights over a sliding window of lines
surges where the text begins and dives where it ends, and what lies between
those points is kept. Text in article and main elements is kept in any case;
beside it, other text has to surge and to be long enough against the articles.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import with_text_columns

# Lines in a window, and the weight that a window has to reach for text outside articles to begin.
WINDOW = 3
SURGE = 80
# How many times the weight of other text that of an article counts.
ARTICLE_WEIGHT = 2

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
REST_OF_TAG = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
# Tags with a quote that never ends, after which quotes no longer count on a page. Each is searched to the end of the page.
OPEN_QUOTES = 16
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

# Elements whose content is code, data or controls, read up to their end tag.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "select",
       "button", "object", "canvas", "audio", "video", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo",
          "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle",
          "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog",
                   "alert", "menu", "menubar"}
# Class names and ids that mark page furniture. Only whole names count: "has-sidebar" tells of the page, not the element.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner",
                   "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                   "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation",
                   "newsletter", "notice", "pagination", "popup", "promo", "related", "respond",
                   "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                   "widget",
                   "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "adsbygoogle", "comment-list",
                   "comments-area", "cookie-banner", "cookie-consent", "cookie-notice", "footer-widgets",
                   "main-menu", "main-nav", "main-navigation", "nav-links", "nav-menu", "newsletter-signup",
                   "post-navigation", "related-articles", "related-posts", "share-buttons", "sidebar-widget",
                   "site-footer", "site-navigation", "social-links", "social-share", "widget-area"}
# An end tag that may be left out: the element ends where one of these begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
CONTAINERS = {"div", "section", "article", "main", "ul", "ol", "table", "td", "body", "blockquote",
              "nav", "footer", "aside", "header", "form"}
# Elements that decide whether the start of another one ends them.
LANDMARKS = CONTAINERS | CLOSED_BY.keys() | {"p"}
# Elements often left open, or put around the whole page.
LOOSE = ("nav", "header", "form", "head")
# Python refuses to read longer numbers; no character has one.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{4000,};?")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes.strip() or tag in {"html", "body", "main"}:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), next(filter(None, values), "").lower()
        if name in {"class", "id"} and not FURNITURE_NAMES.isdisjoint(value.split()):
            return True
        if name == "role" and value in FURNITURE_ROLES or name == "hidden":
            return True
        if name == "aria-hidden" and value == "true":
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def _tag_end(html: str, at: int, quotes: bool) -> tuple[str, int, bool]:
    """Attributes of the tag whose name ends at ``at``, where the tag ends, and whether its quotes do."""
    rest = REST_OF_TAG.match(html, at) if quotes else None
    if rest:
        return rest[1], rest.end(), True
    end = html.index(">", at)
    return html[at:end], end + 1, False


class _Nesting:
    """Numbered elements of one kind, with the one around each; 0 is none."""

    def __init__(self) -> None:
        self.parent = [0]
        self.open = 0   # the innermost one that is open

    def enter(self) -> int:
        self.parent.append(self.open)
        self.open = len(self.parent) - 1
        return self.open

    def leave(self) -> None:
        self.open = self.parent[self.open]


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """(text, characters outside links, number of the article or 0) of each block outside page furniture.

    Page furniture leaves an empty line, so that text on its two sides stays apart.
    What holds a main element, or the article with the most text, is no furniture,
    whatever its names say; nor is, on a page without articles, a form that holds
    more text than the page has outside it. Articles inside another one have that
    one's number. Time grows with the length of the page, also on broken markup.
    """
    lines: list[tuple[str, int, int, int]] = []   # with the innermost article and furniture
    words: list[str] = []
    plain = 0  # characters outside links
    stack: list[tuple[str, bool]] = []
    landmarks: list[int] = []           # places of LANDMARKS in the stack
    opened: Counter[str] = Counter()    # open elements by name
    loose = 0                           # open furniture that is LOOSE
    hidden = 0                          # open furniture
    furniture, articles = _Nesting(), _Nesting()
    forms: list[int] = []               # furniture that is a form
    around = [0]                        # innermost furniture around each article
    kept = {0}                          # what looks like furniture but holds the text
    links = open_quotes = 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape(ENDLESS_REFERENCE.sub("\ufffd", "".join(words))).split())
        if text:
            lines.append((text, plain, articles.open, furniture.open))
        words.clear()
        plain = 0

    def pop_to(depth: int) -> None:
        nonlocal links, loose, hidden
        while len(stack) > depth:
            tag, bad = stack.pop()
            opened[tag] -= 1
            if bad:
                end_line()
                furniture.leave()
                hidden -= 1
                loose -= tag in LOOSE
            if tag in {"article", "main"}:
                articles.leave()
            links -= tag == "a"
        while landmarks and landmarks[-1] >= depth:
            landmarks.pop()

    def keep(number: int) -> None:
        while number not in kept:
            kept.add(number)
            number = furniture.parent[number]

    at, last = 0, html.rfind(">")   # no tag ends after the last ">"
    while at < len(html):
        match = TAG.search(html, at)
        while match and match.start() > last and match[0] != "<!--":
            match = TAG.search(html, match.end())
        text = html[at:match.start() if match else len(html)]
        if text:
            words.append(text)
            if not links:
                plain += len(text.strip())
        if not match:
            break
        if match[0] == "<!--":
            end = html.find("-->", match.start() + 2)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not match[2]:
            at = html.index(">", match.end()) + 1
            continue
        tag, closing = match[2].lower(), match[1]
        attributes, at, ended = _tag_end(html, match.end(), open_quotes < OPEN_QUOTES)
        open_quotes += not ended
        if tag in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at, last + 1)
                at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            words.append(" ")
        if closing:
            if opened[tag]:
                pop_to(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            for i in reversed(landmarks):
                above = stack[i][0]
                if above == "p" or tag in CLOSED_BY.get(above, ()):
                    pop_to(i)
                    break
                if above in CONTAINERS:
                    break
        if tag in {"article", "main"} and hidden and hidden == loose and not articles.open:
            # a menu, header or form that was never closed, or a form around the whole page
            pop_to(0)
        bad = _is_furniture(tag, attributes, articles.open > 0)
        if bad:
            end_line()
            number = furniture.enter()
            hidden += 1
            loose += tag in LOOSE
            if tag == "form":
                forms.append(number)
            lines.append(("", 0, articles.open, number))
        if tag in LANDMARKS:
            landmarks.append(len(stack))
        stack.append((tag, bad))
        opened[tag] += 1
        if tag in {"article", "main"}:
            articles.enter()
            around.append(furniture.open)
            if tag == "main":
                keep(furniture.open)
        links += tag == "a"
    end_line()

    sizes = [0] * len(around)           # text of each article outside furniture within it
    by_furniture = [0] * len(furniture.parent)
    for _, size, article, within in lines:
        by_furniture[within] += size
        if article and within == around[article]:
            sizes[article] += size
    outermost = [0] * len(around)
    for article in range(len(around) - 1, 0, -1):
        above = articles.parent[article]
        if above and around[above] == around[article]:
            sizes[above] += sizes[article]
    for article in range(1, len(around)):
        outermost[article] = outermost[articles.parent[article]] or article
    sizes[0] = 0
    keep(around[sizes.index(max(sizes))])
    if len(around) == 1 and forms:
        largest = max(forms, key=by_furniture.__getitem__)
        if by_furniture[largest] >= max(SURGE, by_furniture[0]):
            keep(largest)

    gaps = [0] * len(furniture.parent)  # the outermost true furniture around each
    for number in range(1, len(gaps)):
        gaps[number] = gaps[furniture.parent[number]] or (0 if number in kept else number)
    found: list[tuple[str, int, int]] = []
    gap = 0
    for text, size, article, within in lines:
        if gaps[within] and gaps[within] != gap:
            gap = gaps[within]
            found.append(("", 0, outermost[article]))
        elif text and not gaps[within]:
            found.append((text, size, outermost[article]))
    return found


def _stretch(weights: np.ndarray, surge: int) -> slice:
    """The lines from the first surge of the window sums to where the last has died down."""
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1:]
    surges = np.flatnonzero(sums >= surge)
    if not len(surges):
        return slice(0, 0)
    # text begins with the first line that has weight in a surging window, also when windows
    # before it were rising towards the surge
    begin, end = int(surges[0]), int(surges[-1]) + WINDOW
    while begin > 0 and weights[begin - 1] > 0:
        begin -= 1
    while begin < len(weights) and weights[begin] == 0:
        begin += 1
    while end < len(weights) and weights[end] > 0:
        end += 1
    return slice(begin, end)


def main_text(html: str) -> str:
    """The main text of a page: its blocks joined by newlines, or an empty string."""
    lines = page_lines(html)
    weights = np.array([size for _, size, _ in lines], np.int64)
    if not weights.any():
        return ""
    article = np.array([number for _, _, number in lines], np.int64)
    inside, outside = np.flatnonzero(article), np.flatnonzero(article == 0)
    longest = int(np.bincount(article[inside], weights[inside]).max(initial=0))
    # text outside links tells which articles count; those are kept whole, with their linked titles
    numbers = article[inside[weights[inside] > 0]]
    kept = inside[(article[inside] >= numbers[0]) & (article[inside] <= numbers[-1])] if longest else inside[:0]
    if weights[outside].any():
        # a page without articles may have less text than a surge takes
        peak = int(np.convolve(weights[outside], np.ones(WINDOW, np.int64)).max())
        other = outside[_stretch(weights[outside], SURGE if longest else min(SURGE, peak))]
        if weights[other].sum() * ARTICLE_WEIGHT >= longest:
            kept = np.union1d(kept, other)
    return "\n".join(lines[i][0] for i in kept.tolist() if lines[i][0])


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``pages`` with ``text``, the page's article, and its length ``n_chars``.

    Every page is read whole and gives one row; a page that is null, empty or
    has no article gives an empty text. Other columns of ``pages`` are left out,
    so none can clash.
    """
    def compute(texts: list[str]) -> dict:
        found = [main_text(t) for t in texts]
        return {"text": pa.array(found, pa.string()),
                "n_chars": pa.array([len(t) for t in found], pa.int64())}

    return with_text_columns(pages, keep or ["page_id", "url"], html, "text string, n_chars long", compute)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
