"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text between block-level tags. Each block is
described by its word count, its link density, the same of the blocks before
and after it, and by what it stands in. A decision tree, fitted on the short
labelled table below, says which blocks belong to the article.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|svg|iframe|object|select|textarea|button"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<hidden>{_HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^"'>]++|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Tags that end a block of text; others, such as b or br, stay inside it.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
CONTAINERS = frozenset(
    "article aside body dd details dialog div dl dt fieldset footer form header li main menu nav ol section table td th ul".split()
)
# Elements that a tag ends where their own end tag is left out, unless one of the last ones was opened since.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th"), ("table",)),
}
# Elements inside a block that can be an advert or the like on their own.
INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
ARTICLE_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
# Words in a class, id or role that mark things beside the article.
SIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say which part of a page a name is for, or that it is a box: "site-nav", "comment-list".
PLACE_WORDS = frozenset(
    "area article bar block body bottom box button buttons container entry group header icons inner item items links list "
    "main outer overlay post posts primary secondary section site slot text title top unit wrap wrapper".split()
)
# Words that make a name tell of the page's layout or state: "has-sidebar", "comments-open".
STATE_WORDS = frozenset(
    "active body closed disabled enabled free has hide is layout no not off on open page show template theme with without".split()
)
# Their own names often tell of the page's layout or state.
PAGE_TAGS = frozenset("html body main article".split())
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_LINK = re.compile(r"(?:^|\s)href\s*=", re.IGNORECASE)
_NAMES = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A piece of text between block-level tags."""

    text: str
    linked: float  # share of the words that stand in links
    in_article: bool
    beside: bool  # in a menu, sidebar, form, footer, comment or the like


#: Words, link density, both of the block before, both of the block after,
#: in an article, beside the article; then whether the block is main text.
LABELLED_BLOCKS = [
    # paragraphs, headings and short lines of an article
    (60, 0.0, 45, 0.0, 70, 0.0, 1, 0, True),
    (35, 0.1, 8, 0.0, 50, 0.0, 1, 0, True),
    (8, 0.0, 12, 0.0, 80, 0.0, 1, 0, True),
    (10, 0.0, 1, 1.0, 30, 0.0, 1, 0, True),
    (1, 0.0, 60, 0.0, 40, 0.0, 1, 0, True),
    (2, 0.0, 90, 0.0, 12, 0.1, 1, 0, True),
    (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, True),
    (300, 0.0, 7, 0.0, 15, 0.0, 1, 0, True),
    (3, 1.0, 50, 0.0, 60, 0.0, 1, 0, True),
    (12, 0.5, 40, 0.0, 30, 0.1, 1, 0, True),
    (3, 0.0, 2, 1.0, 40, 0.0, 1, 0, True),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, True),
    # right after a menu and before a short block or none
    (220, 0.0, 3, 1.0, 5, 0.0, 1, 0, True),
    (90, 0.0, 2, 1.0, 0, 0.0, 1, 0, True),
    (7, 0.0, 2, 1.0, 3, 0.0, 1, 0, True),
    (4, 0.0, 1, 1.0, 0, 0.0, 1, 0, True),
    (5, 0.0, 2, 1.0, 2, 1.0, 1, 0, True),
    # the same in pages that don't mark their article
    (60, 0.0, 45, 0.0, 70, 0.0, 0, 0, True),
    (40, 0.1, 7, 0.0, 3, 1.0, 0, 0, True),
    (25, 0.0, 50, 0.0, 2, 1.0, 0, 0, True),
    (9, 0.0, 2, 1.0, 55, 0.0, 0, 0, True),
    (6, 0.0, 40, 0.0, 65, 0.0, 0, 0, True),
    (180, 0.0, 0, 0.0, 0, 0.0, 0, 0, True),
    (220, 0.0, 3, 1.0, 5, 0.0, 0, 0, True),
    (90, 0.0, 2, 1.0, 0, 0.0, 0, 0, True),
    (30, 0.0, 2, 1.0, 0, 0.0, 0, 0, True),
    (25, 0.0, 4, 1.0, 3, 1.0, 0, 0, True),
    (7, 0.0, 2, 1.0, 3, 0.0, 0, 0, True),
    (4, 0.0, 3, 1.0, 5, 0.0, 0, 0, True),
    (6, 0.0, 2, 1.0, 2, 0.0, 0, 0, True),
    (5, 0.0, 3, 1.0, 1, 0.0, 0, 0, True),
    (3, 0.0, 2, 1.0, 2, 0.0, 0, 0, True),
    (4, 0.0, 2, 1.0, 1, 0.0, 0, 0, True),
    (4, 0.0, 2, 1.0, 40, 0.0, 0, 0, True),
    (3, 0.0, 60, 0.0, 50, 0.0, 0, 0, True),
    (2, 0.0, 40, 0.0, 3, 0.0, 0, 0, True),
    (4, 0.0, 35, 0.0, 0, 0.0, 0, 0, True),
    (5, 0.0, 30, 0.1, 2, 1.0, 0, 0, True),
    # menus and link lists
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, False),
    (2, 1.0, 0, 0.0, 1, 1.0, 0, 1, False),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, False),
    (2, 1.0, 0, 0.0, 1, 1.0, 0, 0, False),
    (1, 1.0, 50, 0.0, 1, 1.0, 0, 0, False),
    (5, 1.0, 6, 1.0, 4, 1.0, 0, 0, False),
    (3, 0.7, 4, 1.0, 30, 0.0, 0, 0, False),
    (6, 1.0, 80, 0.0, 3, 1.0, 0, 1, False),
    # adverts, notices, footers and forms
    (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, False),
    (25, 0.0, 1, 1.0, 40, 0.0, 0, 1, False),
    (15, 0.1, 60, 0.0, 0, 0.0, 0, 1, False),
    (30, 0.2, 5, 1.0, 20, 0.0, 0, 1, False),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, False),
    (5, 0.0, 2, 1.0, 0, 0.0, 0, 0, False),
    # reader comments and boxes inside the article's element
    (45, 0.0, 50, 0.0, 60, 0.0, 1, 1, False),
    (6, 0.0, 30, 0.0, 40, 0.0, 1, 1, False),
    (3, 1.0, 70, 0.0, 4, 1.0, 1, 1, False),
    (120, 0.0, 3, 0.0, 15, 0.0, 1, 1, False),
]


def fit_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8):
    """Decision tree by Gini impurity: a label, or ``(feature, limit, up to it, above it)``."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (len(labels) * share * (1 - share) - 1e-9, None, None)
    for f in range(features.shape[1]):
        values = np.unique(features[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, f] <= limit
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, f, limit)
    _, f, limit = best
    if f is None:
        return bool(share >= 0.5)
    low = features[:, f] <= limit
    return f, float(limit), fit_tree(features[low], labels[low], depth - 1), fit_tree(features[~low], labels[~low], depth - 1)


@cache
def block_tree():
    """The tree fitted on LABELLED_BLOCKS."""
    table = np.array(LABELLED_BLOCKS, float)
    return fit_tree(table[:, :-1], table[:, -1])


def _is_side_name(name: str) -> bool:
    """Whether a class, id or role such as "site-nav", "related-articles" or "userComments" is for something beside the article."""
    words = [w.lower() for w in _NAMES.findall(name)]
    if not SIDE_WORDS.intersection(words) or STATE_WORDS.intersection(words):
        return False
    # "long-form" is a kind of article.
    return SIDE_WORDS.issuperset(words[:1]) or (words[-1] in SIDE_WORDS and words[-1] != "form") or SIDE_WORDS.union(PLACE_WORDS).issuperset(words)


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    if name in SIDE_TAGS:
        return True
    # An article within an article is a comment or the like, if its names say so.
    if name in PAGE_TAGS and not (name == "article" and in_article):
        return False
    return any(_is_side_name(n) for value in _CLASS.findall(attributes) for n in value.strip("\"'").split())


class _Open:
    """The containers that are open, with whether they are in an article and beside it.

    Where each name is open is kept beside the stack, so that deep pages take
    no longer for each tag than flat ones.
    """

    def __init__(self):
        self.stack = [("", False, False)]
        self.places: dict[str, list[int]] = {}

    def last(self, names: tuple[str, ...]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=0)

    def push(self, name: str, in_article: bool, beside: bool) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, in_article, beside))

    def close(self, at: int) -> None:
        while at and len(self.stack) > at:
            self.places[self.stack.pop()[0]].pop()


def text_blocks(html: str) -> list[Block]:
    """The page's text in blocks, with references decoded and white space made single.

    Text in links counts as linked until the link ends, or the block that it
    began in. Adverts and the like inside a block are left out.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    open_ = _Open()
    words = linked = 0
    side_block = False
    link_blocks: int | None = None  # blocks opened inside the open link
    link_text = False  # the link has text outside of these
    muted, nested = "", 0  # element inside a block that is left out, and how many of its name are open in it

    def end_block() -> None:
        nonlocal words, linked
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            _, article, beside = open_.stack[-1]
            blocks.append(Block(text, linked / max(1, words), article, beside or side_block))
        pieces.clear()
        words = linked = 0

    for m in _TOKEN.finditer(html):
        if text := m["text"]:
            if muted:
                continue
            pieces.append(text)
            n = len(text.split())
            words += n
            if link_blocks is not None:
                linked += n
                link_text |= link_blocks == 0 and n > 0
        elif name := (m["name"] or "").lower():
            closes = bool(m["close"])
            if name == "br":
                pieces.append(" ")
            elif name in BLOCK_TAGS:
                end_block()
                muted = ""
                if link_blocks is not None:
                    inside = link_blocks > 0 if closes else not link_text or link_blocks > 0
                    link_blocks = link_blocks + (-1 if closes else 1) if inside else None
                side_block = name not in CONTAINERS and not closes and _is_side(name, m["attributes"], False)
                if name in CONTAINERS and closes:
                    open_.close(open_.last((name,)))
                elif not closes:
                    if name in ENDS:
                        left_open, around = ENDS[name]
                        if (at := open_.last(left_open)) > open_.last(around):
                            open_.close(at)
                    if name in CONTAINERS and not m["attributes"].endswith("/"):
                        _, article, beside = open_.stack[-1]
                        # A page's own header is beside the article, an article's is part of it.
                        side = _is_side(name, m["attributes"], bool(open_.places.get("article"))) or (name == "header" and not article)
                        open_.push(name, article or name in ARTICLE_TAGS, beside or side)
            else:
                if name == "a":
                    link_blocks = 0 if not closes and _LINK.search(m["attributes"]) else None
                    link_text = False
                if muted == name:
                    nested += -1 if closes else 1
                    muted = muted if nested else ""
                elif not muted and not closes and name in INLINE_TAGS and _is_side(name, m["attributes"], False):
                    muted, nested = name, 1
        elif m["hidden"]:
            pieces.append(" ")
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """Text of the article: its blocks in page order, joined by an empty line."""
    blocks = text_blocks(html or "")
    sizes = [(0, 0.0), *((len(b.text.split()), b.linked) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        node = block_tree()
        features = (*sizes[i + 1], *sizes[i], *sizes[i + 2], block.in_article, block.beside)
        while not isinstance(node, bool):
            f, limit, low, high = node
            node = low if features[f] <= limit else high
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def main_text_column(html: Column) -> Column:
    """Main text of an HTML column; null and pages without an article give the empty text."""

    @F.arrow_udf("string")
    def article(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    # Not repeated where columns are derived from the text.
    return article.asNondeterministic()(html)


def page_articles(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, the main ``text`` and its length ``n_chars``."""
    found = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
