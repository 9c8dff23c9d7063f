"""Main text of web pages.

A page is read as a flat list of text blocks.  Each block has a few measures:
its words, the share of them inside links, the same two for the blocks before
and after it, and what its nearest marked container says about it.  A decision
tree trained on ``LABELLED`` keeps or drops the block."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import bound_batches

#: Elements whose text is never shown, or belongs to a form control.
HIDDEN = ("head", "title", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "button", "canvas", "audio", "video", "option", "datalist")
#: Elements that run with the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form dialog menu fieldset".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
MAIN = frozenset(("article", "main"))
#: Words in an element's class or id.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist cookie cookies consent copyright "
    "disclaimer disqus dropdown footer form gdpr login masthead menu menus modal nav navbar navigation newsletter notice notices notification overlay "
    "pagination pager popup promo promotion promoted recommended related replies reply respond search share sharing sidebar sidebars signup site-header "
    "skip social sponsor sponsored subscribe subscription tags teaser toc toolbar topbar widget widgets".split()
)
#: Surroundings that hold articles of their own.
FIRM = frozenset("aside nav footer comment comments commentlist disqus replies respond related recommended".split())
MAIN_WORDS = frozenset("article articlebody body-text content entry main main-content post post-body post-content story text".split())

#: Neutral parts of names such as ``ad-slot``.
PLAIN_WORDS = frozenset("area bar block bottom box container group inner item items left link links list outer panel right section slot top unit wrap wrapper".split())
#: An opening tag ends these elements if they are still open.  Every block ends a paragraph.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

# A quote counts only after an equals sign; elsewhere the next > ends the tag.
_ATTRS = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>]){_ATTRS}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>{_ATTRS})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

#: Blocks judged by hand: words, link share, words and link share of the block
#: before and of the one after, container (1 article, 0 unmarked, -0.5 unmarked but
#: beside an article, -1 marked as navigation, advert, comment or the like),
#: heading; and whether it is main text.
LABELLED = (
    # paragraphs and headings of an article, long and short
    ((80, 0.0, 60, 0.0, 70, 0.0, 1, 0), 1), ((4, 0.0, 90, 0.0, 50, 0.0, 1, 0), 1), ((1, 0.0, 5, 0.0, 0, 0.0, 1, 0), 1),
    ((9, 0.0, 3, 1.0, 60, 0.0, 1, 1), 1), ((30, 0.5, 40, 0.1, 20, 0.0, 1, 0), 1), ((3, 1.0, 40, 0.0, 50, 0.0, 1, 0), 1),
    ((2, 0.0, 0, 0.0, 0, 0.0, 1, 0), 1), ((12, 1.0, 80, 0.0, 0, 0.0, 1, 0), 1),
    ((5, 0.0, 40, 0.0, 3, 1.0, 1, 0), 1), ((3, 1.0, 3, 1.0, 4, 1.0, 1, 0), 1), ((2, 0.0, 2, 1.0, 9, 1.0, 1, 1), 1),
    ((7, 0.0, 0, 0.0, 2, 1.0, 1, 0), 1), ((20, 0.3, 2, 1.0, 2, 1.0, 1, 0), 1), ((1, 0.0, 3, 1.0, 1, 1.0, 1, 0), 1),
    # marked surroundings, whatever their length
    ((2, 1.0, 2, 1.0, 2, 1.0, -1, 0), 0), ((12, 0.0, 2, 1.0, 9, 0.0, -1, 0), 0), ((90, 0.0, 80, 0.0, 60, 0.0, -1, 0), 0),
    ((6, 0.2, 70, 0.0, 0, 0.0, -1, 0), 0), ((40, 0.0, 5, 0.0, 50, 0.0, -1, 0), 0), ((5, 0.0, 30, 0.0, 40, 0.0, -1, 1), 0),
    # unmarked blocks: prose and its short neighbours stay, lists of links go
    ((60, 0.0, 50, 0.0, 70, 0.0, 0, 0), 1), ((25, 0.1, 3, 1.0, 40, 0.0, 0, 0), 1), ((45, 0.0, 2, 1.0, 3, 1.0, 0, 0), 1),
    ((18, 0.0, 0, 0.0, 0, 0.0, 0, 0), 1), ((5, 0.0, 60, 0.0, 55, 0.0, 0, 0), 1), ((7, 0.0, 2, 1.0, 60, 0.0, 0, 1), 1),
    ((8, 0.0, 0, 0.0, 50, 0.0, 0, 1), 1), ((6, 0.0, 45, 0.0, 4, 0.0, 0, 0), 1), ((12, 0.0, 0, 0.0, 0, 0.0, 0, 0), 1),
    ((1, 1.0, 2, 1.0, 9, 0.0, 0, 0), 0), ((2, 1.0, 20, 0.0, 30, 0.0, 0, 0), 0), ((3, 1.0, 0, 0.0, 0, 0.0, 0, 0), 0),
    ((2, 1.0, 2, 1.0, 2, 1.0, 0, 0), 0), ((1, 1.0, 0, 0.0, 1, 1.0, 0, 0), 0), ((10, 0.9, 40, 0.0, 3, 1.0, 0, 0), 0),
    ((30, 0.8, 12, 0.9, 20, 0.8, 0, 0), 0), ((4, 0.6, 50, 0.0, 2, 1.0, 0, 0), 0), ((3, 0.0, 2, 1.0, 2, 1.0, 0, 0), 0),
    ((4, 0.0, 3, 1.0, 4, 0.9, 0, 0), 0), ((6, 0.0, 2, 1.0, 1, 1.0, 0, 0), 0),
    # unmarked blocks beside an article: only long prose belongs to it
    ((8, 0.0, 1, 1.0, 9, 0.0, -0.5, 0), 0), ((16, 0.0, 50, 0.0, 2, 1.0, -0.5, 0), 0), ((30, 0.1, 70, 0.0, 0, 0.0, -0.5, 0), 0),
    ((2, 1.0, 2, 1.0, 3, 1.0, -0.5, 0), 0), ((70, 0.9, 2, 1.0, 40, 0.0, -0.5, 0), 0), ((5, 0.0, 0, 0.0, 30, 0.0, -0.5, 1), 0),
    ((60, 0.0, 50, 0.0, 70, 0.0, -0.5, 0), 1), ((120, 0.1, 8, 0.0, 3, 1.0, -0.5, 0), 1),
)


def _container(name: str, attrs: str, above: int) -> int | None:
    """1 for an article, -1 for what surrounds one (-2 if it may hold other
    articles), None if the element doesn't say.  Inside an article (``above`` is 1)
    a compound name such as ``share-price`` says nothing unless all its parts do."""
    marks = {m[1].lower(): html.unescape((m[2] or "").strip("\"'")).lower() for m in _ATTRIBUTE.finditer(attrs)} if attrs else {}
    words = set(f"{marks.get('class', '')} {marks.get('id', '')}".split())
    parts = [(w, re.split(r"[-_]+", w)) for w in words]
    words |= {part for _, all_parts in parts for part in all_parts if above != 1 or set(all_parts) <= ASIDE_WORDS | FIRM | PLAIN_WORDS}
    if FIRM & (words | {name}) and name not in ("html", "body", "main"):
        return -2
    if name in ASIDE or marks.get("role") in ASIDE_ROLES or "hidden" in marks or marks.get("aria-hidden") == "true":
        return -1
    if words & ASIDE_WORDS and name not in ("html", "body", "main"):
        return -1
    return 1 if name in MAIN or marks.get("role") in ("main", "article") or words & MAIN_WORDS else None


def text_blocks(page: str | None) -> list[tuple[str, int, int, float, int]]:
    """(text, words, words in links, container, heading) of each non-empty block."""
    page, blocks, stack, still_open = page or "", [], [], Counter()
    parts: list[tuple[str, bool]] = []
    links = heading = 0

    def close_block():
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(t).split()) for t, inside in parts if inside)
            n = len(text.split())
            blocks.append((text, n, min(n, linked), max(-1, stack[-1][1]) if stack else 0, heading))
        parts.clear()

    def close() -> str:
        name = stack.pop()[0]
        still_open[name] -= 1
        return name

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append((page[at : m.start()], links > 0))
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            if m[0].startswith("<![CDATA["):
                parts.append((html.escape(m[0][9:].removesuffix("]]>")), links > 0))
            continue
        closing = bool(m["close"])
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            parts.append((" ", False))
        if name in INLINE or name in VOID and name != "hr":
            continue
        close_block()
        if name in ("h1", "h2", "h3", "h4", "h5", "h6"):
            heading = int(not closing)
        if closing:
            while still_open[name] and close() != name:
                pass
            links = 0
        elif name != "hr":
            while stack and (stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(name, ())):
                close()
            above = stack[-1][1] if stack else 0
            own = _container(name, m["attrs"], above)
            if name == "header":
                own = own if above == 1 or own is not None else -1
            # Inside surroundings only an article element starts main text again, and in some not even that.
            kept = above if own is None or above == -2 or (above == -1 and own == 1 and name not in MAIN) else own
            stack.append((name, kept))
            still_open[name] += 1
    parts.append((page[at:], links > 0))
    close_block()
    if any(b[3] == 1 for b in blocks):
        blocks = [(*b[:3], b[3] or -0.5, b[4]) for b in blocks]
    return blocks


def measures(blocks: Sequence[tuple[str, int, int, float, int]]) -> np.ndarray:
    if not blocks:
        return np.zeros((0, 8))
    words, linked, container, heading = np.array([b[1:] for b in blocks], dtype=float).T
    own = np.stack([words, linked / words], axis=1)
    none = np.zeros((1, 2))
    return np.column_stack([own, np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none]), container, heading])


def fit_tree(x: np.ndarray, y: np.ndarray):
    """(measure, limit, tree up to the limit, tree above it), or a label."""
    if len(set(y)) == 1:
        return int(y[0])
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, k] <= limit
            impurity = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, k, limit, low)
    if best is None:
        return int(y.mean() >= 0.5)
    _, k, limit, low = best
    return k, float(limit), fit_tree(x[low], y[low]), fit_tree(x[~low], y[~low])


def classify(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, int):
        return np.full(len(x), bool(tree))
    k, limit, low, high = tree
    return np.where(x[:, k] <= limit, classify(low, x), classify(high, x))


@lru_cache
def default_tree():
    return fit_tree(np.array([x for x, _ in LABELLED], dtype=float), np.array([y for _, y in LABELLED]))


def main_text(page: str | None, tree=None) -> str:
    blocks = text_blocks(page)
    kept = classify(default_tree() if tree is None else tree, measures(blocks))
    return " ".join(b[0] for b, keep in zip(blocks, kept) if keep)


def add_main_text(pages: DataFrame, labelled: Sequence[tuple[Sequence[float], int]] = LABELLED, source: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``result``: kept blocks in page
    order, joined by one space.  Empty for a page that is NULL or has none.  Repeated
    pages each get their own text; other columns stay, and one named as ``result``
    is replaced."""
    bound_batches(pages.sparkSession)
    tree = fit_tree(np.array([x for x, _ in labelled], dtype=float), np.array([y for _, y in labelled]))

    @F.pandas_udf("string")
    def run(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, tree) for s in sources], dtype=object)

    return pages.withColumn(result, run(F.col(source)))
