"""Main text of web pages, from flat text blocks and a decision tree.

A page becomes a flat list of text blocks.  Each is described by its number of words and share of linked
words, by those of the blocks before and after it, and by how far its surroundings name themselves as
page furniture or as content.  A small decision tree, grown here from the labelled blocks below, tells
main text from the rest.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of raw text that is never shown as text; without an end tag they run to the end of the page.
RAW = ("script", "style", "noscript", "title", "textarea", "iframe")
#: Other elements whose text is not the page's own; without an end tag they count as empty.
HIDDEN = {"template", "select", "button", "svg", "object"}
#: Elements that frame other blocks.
FRAMES = {"article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table",
          "menu", "dialog", "figure", "fieldset", "details", "body"}
#: Elements that begin or end a block without framing others.
BREAKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "hr", "br",
          "caption", "figcaption", "address", "legend", "summary", "html", "head", "option", "center"}
FURNITURE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog"}
#: Words of class, id and role attributes that mark furniture, and content.
FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion", "nav",
                   "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "widget",
                   "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login",
                   "search", "comment", "comments", "reply", "replies", "respond", "disqus", "related", "recommended", "share", "sharing",
                   "social", "copyright", "pagination", "pager", "toolbar", "contentinfo", "complementary"}
CONTENT_WORDS = {"article", "content", "main", "post", "entry", "story", "body", "text"}
#: Words of names that say what a frame or page holds or allows (has-sidebar, comments-open, search-page), and that
#: do so beside a content word.
HOLDING_WORDS, WRAPPING_WORDS = {"has", "with", "no", "without", "page", "open", "closed", "enabled", "disabled"}, {"wrap", "wrapper", "container", "layout"}
#: Furniture that is itself made of articles: an article in it is no main text.
LISTING_WORDS = {"comment", "comments", "reply", "replies", "respond", "disqus", "related", "recommended", "ad", "ads", "advert", "adverts",
                 "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion"}
#: How surely a block is furniture by its surroundings: perhaps (in a form, which may span the page), by name, for good.
PERHAPS, NAMED, LISTED = 1, 2, 3

#: Possessive parts leave one way to match, and a tag or comment without an end runs to the end of the page, so
#: that the time to read a page grows with its length alone.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<drop>" + "|".join(RAW) + r")\b[^>]*+(?:>.*?(?:</(?P=drop)\s*>|\Z)|\Z)"
                    r"""|<option\b[^>]*+>[^<]*|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?>"[^"]*+"|'[^']*+'|[^>])*+)(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Labelled blocks: main text or not; words and share of linked words; the same of the block before and of the
#: block after; how surely furniture, and whether content, by the names around it.
LABELLED_BLOCKS = """
main words linked before linked after linked furniture content
1 8 0.0 2 1.0 70 0.0 0 0
1 7 0.0 2 1.0 110 0.0 0 0
1 5 0.0 85 0.0 64 0.0 0 0
1 2 0.0 60 0.0 55 0.0 0 0
1 9 0.0 40 0.1 70 0.0 0 0
1 6 0.0 0 0.0 35 0.0 0 0
1 7 0.0 8 0.0 7 0.0 0 0
1 6 0.0 9 0.0 8 0.0 0 0
1 9 0.0 6 0.0 6 0.0 0 0
1 22 0.0 3 0.0 33 0.0 0 0
1 30 0.0 1 1.0 25 0.0 0 0
1 45 0.2 30 0.0 12 0.0 0 0
1 90 0.0 8 0.0 3 0.0 0 0
1 120 0.0 6 0.0 95 0.0 0 0
1 60 0.1 75 0.0 40 0.0 0 0
1 28 0.0 90 0.0 4 1.0 0 0
1 200 0.0 0 0.0 0 0.0 0 0
0 1 1.0 0 0.0 1 1.0 0 0
0 1 1.0 1 1.0 1 1.0 0 0
0 2 1.0 1 1.0 9 0.0 0 0
0 2 1.0 2 1.0 90 0.0 0 0
0 4 1.0 60 0.0 3 1.0 0 0
0 14 0.9 5 1.0 12 0.9 0 0
0 30 0.8 20 0.9 3 1.0 0 0
0 40 0.9 80 0.0 90 0.0 0 0
0 6 0.0 4 1.0 3 0.0 0 0
0 5 0.0 3 1.0 2 1.0 0 0
0 8 0.0 70 0.0 0 0.0 0 0
0 6 0.0 50 0.0 0 0.0 0 0
0 3 0.0 2 1.0 5 0.0 0 0
0 1 0.0 1 0.0 2 0.0 0 0
1 8 0.0 2 1.0 70 0.0 0 1
1 1 0.0 1 1.0 3 0.0 0 1
1 2 0.0 0 0.0 40 0.0 0 1
1 1 0.0 3 0.0 2 0.0 0 1
1 3 0.0 60 0.0 0 0.0 0 1
1 5 0.0 4 0.0 1 1.0 0 1
1 12 0.0 30 0.0 8 0.0 0 1
1 25 0.3 30 0.0 28 0.1 0 1
1 60 0.1 75 0.0 40 0.0 0 1
1 150 0.0 9 0.0 120 0.0 0 1
1 9 1.0 0 0.0 80 0.0 0 1
1 7 1.0 2 0.0 45 0.0 0 1
0 1 1.0 0 0.0 1 1.0 0 1
0 1 1.0 1 1.0 1 1.0 0 1
0 2 1.0 1 1.0 2 1.0 0 1
0 3 1.0 2 1.0 9 0.0 0 1
0 2 1.0 2 1.0 90 0.0 0 1
0 8 1.0 7 1.0 9 1.0 0 1
0 2 1.0 60 0.0 3 1.0 0 1
0 7 1.0 50 0.0 8 1.0 0 1
1 80 0.0 60 0.0 90 0.0 1 0
1 45 0.0 70 0.0 50 0.0 1 0
1 8 0.0 2 1.0 70 0.0 1 0
0 2 0.0 0 0.0 1 0.0 1 0
0 3 0.0 2 0.0 4 0.0 1 0
0 6 0.0 4 1.0 3 0.0 1 0
0 1 1.0 1 1.0 1 1.0 1 0
1 40 0.0 50 0.0 60 0.0 1 1
1 6 0.0 0 0.0 30 0.0 1 1
0 2 1.0 1 1.0 2 1.0 1 1
0 12 0.0 1 1.0 9 0.0 2 0
0 1 1.0 1 1.0 1 1.0 2 0
0 9 0.0 12 0.0 70 0.0 2 0
0 25 0.1 2 1.0 8 0.0 2 0
0 4 0.0 70 0.0 0 0.0 2 0
0 30 0.0 90 0.0 3 0.0 2 0
0 45 0.0 3 0.5 40 0.0 2 0
0 60 0.0 3 0.0 1 1.0 2 0
0 130 0.0 3 0.5 1 1.0 2 0
1 120 0.0 90 0.0 110 0.0 2 0
1 90 0.0 140 0.0 80 0.0 2 0
1 160 0.1 85 0.0 100 0.0 2 0
0 12 0.0 40 0.0 3 0.0 3 0
0 70 0.0 60 0.0 80 0.0 3 0
0 120 0.0 90 0.0 110 0.0 3 0
0 160 0.0 120 0.0 95 0.0 3 0
0 12 0.0 1 1.0 9 0.0 2 1
0 1 1.0 1 1.0 1 1.0 2 1
0 9 0.0 12 0.0 70 0.0 2 1
0 25 0.1 2 1.0 8 0.0 2 1
0 4 0.0 70 0.0 0 0.0 2 1
0 30 0.0 90 0.0 3 0.0 2 1
0 45 0.0 3 0.5 40 0.0 2 1
0 60 0.0 3 0.0 1 1.0 2 1
0 130 0.0 3 0.5 1 1.0 2 1
1 120 0.0 90 0.0 110 0.0 2 1
1 90 0.0 140 0.0 80 0.0 2 1
1 160 0.1 85 0.0 100 0.0 2 1
0 12 0.0 40 0.0 3 0.0 3 1
0 70 0.0 60 0.0 80 0.0 3 1
0 120 0.0 90 0.0 110 0.0 3 1
0 160 0.0 120 0.0 95 0.0 3 1
"""


def grow_tree(x: np.ndarray, y: np.ndarray, least: int = 1):
    """A decision tree as nested ``(feature, threshold, low, high)``; a leaf is the share of true rows."""
    share = float(y.mean())
    best, choice = len(y) * share * (1 - share) - 1e-9, None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < threshold
            if min(low.sum(), (~low).sum()) >= least:
                impurity = sum(p.sum() * (1 - p.mean()) for p in (y[low], y[~low]))
                if impurity < best:
                    best, choice = impurity, (feature, float(threshold), low)
    if choice is None:
        return share
    feature, threshold, low = choice
    return feature, threshold, grow_tree(x[low], y[low], least), grow_tree(x[~low], y[~low], least)


def decide(tree, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] < threshold else high
    return tree >= 0.5


def default_tree():
    """The tree grown from the labelled blocks."""
    rows = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], float)
    return grow_tree(rows[:, 1:], rows[:, 0])


def hidden_spans(tokens: list[re.Match]) -> dict[int, int]:
    """Where each hidden element that has an end tag ends, by the place where it begins."""
    spans, begun = {}, {tag: [] for tag in HIDDEN}
    for token in tokens:
        tag = (token["tag"] or "").lower()
        if tag in HIDDEN:
            if not token["end"]:
                if not (tag == "svg" and token["more"].endswith("/")):
                    begun[tag].append(token.start())
            elif begun[tag]:
                spans[begun[tag].pop()] = token.end()
    return spans


def furniture_by_name(tag: str, more: str, furniture: int, content: bool) -> tuple[int, bool]:
    """How surely an element inside such surroundings is furniture, and whether it is content."""
    own = tag in ("article", "main")
    if own and furniture < LISTED:
        furniture = 0
    for name in " ".join("".join(found) for found in _NAMES.findall(more)).lower().split():
        words = set(_WORD.findall(name))
        holds = words & HOLDING_WORDS or words & WRAPPING_WORDS and words & CONTENT_WORDS
        if words & FURNITURE_WORDS and not (own or holds or "header" in words and content):
            furniture = max(furniture, LISTED if words & LISTING_WORDS else NAMED)
        content |= bool(words & CONTENT_WORDS)
    if tag in FURNITURE_ELEMENTS:
        furniture = LISTED
    elif tag == "header" and not content:
        furniture = max(furniture, NAMED)
    elif tag == "form":
        furniture = max(furniture, PERHAPS)
    return furniture, content or own


def text_blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """``(text, words, linked words, furniture, content)`` of each block with text, in page order."""
    blocks, parts = [], []  # parts: (text, linked)
    frames = [("", 0, False)]  # (element, furniture, content), the innermost last
    linked, at = False, 0

    def finish() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            blocks.append((text, text.count(" ") + 1, sum(len(t.split()) for t, link in parts if link), *frames[-1][1:]))
        parts.clear()

    tokens = list(_TOKEN.finditer(page))
    hidden = hidden_spans(tokens)
    for token in tokens:
        if token.start() < at:
            continue
        if token.start() > at:
            parts.append((html.unescape(page[at:token.start()]), linked))
        at = hidden.get(token.start(), token.end())
        tag = (token["tag"] or "").lower()
        if tag == "a":
            linked = not token["end"]
        elif tag in FRAMES:
            finish()
            linked = False
            if token["end"]:
                for depth in range(len(frames) - 1, 0, -1):
                    if frames[depth][0] == tag:
                        del frames[depth:]
                        break
            elif not token["more"].endswith("/"):
                _, furniture, content = frames[-1]
                if tag != "body":
                    furniture, content = furniture_by_name(tag, token["more"], furniture, content)
                frames.append((tag, furniture, content))
        elif tag in BREAKS:
            finish()
    if at < len(page):
        parts.append((html.unescape(page[at:]), linked))
    finish()
    return blocks


def main_text(page: str | None, tree) -> str:
    blocks = text_blocks(page or "")
    facts = [(0, 0.0)] + [(words, min(1.0, links / words)) for _, words, links, _, _ in blocks] + [(0, 0.0)]
    return " ".join(
        text for i, (text, _, _, furniture, content) in enumerate(blocks)
        if decide(tree, [*facts[i + 1], *facts[i], *facts[i + 2], furniture, content]))


def extract_main_text(page: Column | str) -> Column:
    """The main text of whole HTML pages: without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by
    one space.  Null and empty pages, and pages without main text, give an empty text.
    """
    tree = default_tree()

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py(), tree) for value in column], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(page)
