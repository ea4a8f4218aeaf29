"""The main text of web pages: flat blocks of text, kept or dropped by a small decision tree.

A page is cut into blocks at its block-level tags.  The tree sees the number of words and the
share of linked text of a block and of its neighbours, and what kind of region the block is in.
It is fitted to the few labelled pages below.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.trees import Tree, fill, grow, value
from eventmart.session import entry_point, ship_package
from eventmart.sources.tables import read_table

#: A tag's attributes. As in browsers, a quote counts only where a value begins, and a tag left open takes the rest of the page.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
#: Comments and declarations, elements whose content is no text, tags, and text.  As in browsers, a drawing ends at the
#: next tag that can't be in one, and the other elements at the end of the page if they are never closed.
PARTS = re.compile(rf"""<!--.*?(?:-->|$)|<[!?][^>]*+(?:>|$)|<(script|style|noscript|template|textarea|select|title|iframe|object)\b.*?(?:</\1\s*>|$)
    |<svg\b{ATTRIBUTES}(?<=/)>
    |<svg\b(?:<foreignobject\b.*?(?:</foreignobject\s*>|$)|.)*?(?:</svg\s*>|$|(?=</?(?:article|aside|blockquote|body|div|dl|footer|h[1-6]|header|
        hr|img|li|main|menu|nav|ol|p|pre|section|table|ul)\b))
    |<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|$)|([^<]+|<)""", re.I | re.S | re.X)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = {"html", "body"}
MAIN, ASIDE = {"article", "main"}, {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
#: Names of classes and ids that tell what a region holds.
NAMED_MAIN = re.compile(r"\b(article|content|entry|main|post|story|text|body)\b", re.I)
NAMED_ASIDE = re.compile(r"(ads?|advert\w*|banner|breadcrumbs?|byline|comments?|consent|cookies?|disclaimer|discuss\w*|footer|header|login|masthead|menu|meta|"
                         r"modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
                         r"signup|social|sponsor\w*|subscribe|tags|toolbar|widget)", re.I)
#: What the other parts of such a name may be.  Others, as in has-sidebar or category-social, tell of a layout or a topic.
NAMED_PART = re.compile(r"(area|articles?|bar|block|body|bottom|box|buttons?|container|entry|form|global|group|icons?|inner|items?|links?|list|main|"
                        r"page|panel|posts?|primary|row|secondary|section|site|story|text|title|top|wrap|wrapper|\d*)", re.I)


@dataclass
class Block:
    """``region``: 1 in an article, -1 in a menu, notice or the like, 0 elsewhere."""

    region: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False
    text: str = ""


def region_of(tag: str, attributes: str, outer: int) -> int:
    """The region that a tag opens in the region ``outer``; 0 if it opens none of its own."""
    if tag in WHOLE:
        return 0
    names = " ".join(a or b or c for a, b, c in re.findall(
        r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", attributes, re.I)).replace("_", "-").split()
    aside, main = tag in ASIDE, tag in MAIN
    for name in names:
        parts = name.split("-")
        if any(map(NAMED_ASIDE.fullmatch, parts)):
            aside |= all(NAMED_ASIDE.fullmatch(part) or NAMED_PART.fullmatch(part) for part in parts)
        else:
            main |= bool(NAMED_MAIN.search(name))
    if aside and (tag not in MAIN or outer < 0):  # a comment can be an article among comments
        return -1
    return int(main)


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page, with references decoded and white space as single spaces."""
    found, block, opened, links = [], Block(0), [], 0
    still_open: Counter = Counter()
    for match in PARTS.finditer(page or ""):
        raw, closing, tag, attributes, text = match.groups()
        if text:
            block.pieces.append(text)
            block.linked += len(text) if links else 0
            continue
        tag = (tag or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                links = int(not closing)
            elif tag == "br":
                block.pieces.append("\n")
            continue
        if closing:
            while still_open[tag]:
                ended, _ = opened.pop()
                still_open[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            if tag == "p" and opened and opened[-1][0] == "p":  # a paragraph ends where the next begins
                opened.pop()
                still_open["p"] -= 1
            outer = opened[-1][1] if opened else 0
            opened.append((tag, region_of(tag, attributes, outer) or outer))
            still_open[tag] += 1
        found.append(block)
        block = Block(opened[-1][1] if opened else 0, heading=not closing and bool(re.fullmatch("h[1-6]", tag)))
        links = 0
    for block in found + [block]:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [block for block in found + [block] if block.text]


def features(page: list[Block]) -> list[list[float]]:
    """Per block: region, heading, and words and share of links of it, the one before and the one after."""
    own = [[len(block.text.split()), min(1.0, block.linked / len(block.text))] for block in page]
    around = [[0, 0.0], *own, [0, 0.0]]
    return [[block.region, float(block.heading), *around[i + 1], *around[i], *around[i + 2]] for i, block in enumerate(page)]


#: Made-up pages; a block that starts with + belongs to the main text.
LABELLED = [
    '<nav><ul><li><a href="/">{w1}</a></li><li><a href="/n">{w2}</a></li></ul></nav><div class="ad">{w9}</div>'
    '<article><h1>+{w6}</h1><p>+{w40}</p><p>+{w1}</p><p>+{w12}</p><p>+{w3}</p></article><footer>{w7}</footer>',
    '<header><h1>{w3}</h1></header><main><h2>+{w4}</h2><p>+{w25}</p><ul><li>+{w4}</li><li>+{w6}</li></ul><p>+{w2}</p>'
    '<section class="comments"><h3>{w2}</h3><p>{w22}</p><p>{w5}</p></section></main><aside><p>{w15}</p><a href="/x">{w3}</a></aside>',
    '<div id="menu"><a href="/a">{w1}</a> <a href="/b">{w1}</a></div><div><h1>+{w5}</h1><p>+{w50}</p><p>+{w30}</p><p>+{w18}</p></div>'
    '<div><a href="/1">{w4}</a></div><div><a href="/2">{w6}</a></div><div>{w3}</div>',
    '<div class="cookie-notice"><p>{w20}</p><button>{w1}</button></div><div class="post"><p>+{w8}</p><blockquote>+{w14}</blockquote>'
    '<p>+{w33} <a href="/s">{w2}</a></p></div><form><p>{w12}</p></form><div id="sidebar"><p>{w18}</p></div>',
    '<table><tr><td><a href="/h">{w2}</a></td><td><a href="/i">{w1}</a></td></tr></table><p>+{w45}</p><p>+{w28}</p><p>{w2}</p>',
    '<article><div class="share"><a href="/t">{w1}</a></div><h1>+{w2}</h1><p>+{w2}</p><p>+{w60}</p><div class="advert">{w16}</div>'
    '<p>+{w4}</p><div class="related"><a href="/r">{w7}</a></div></article><footer><p>{w30}</p></footer>',
    '<body class="right-sidebar"><div class="site-header"><p>{w9}</p></div><div class="has-sidebar"><h1>+{w5}</h1><p>+{w42}</p><p>+{w24}</p></div>'
    '<div class="footer-widget"><p>{w26}</p></div></body>',
    '<body><div class="story"><p>+{w30}</p><p>+{w14}</p></div></body>',
    '<article><h1>+{w5}</h1><p>+{w22}</p><p>+{w3}</p></article>',
    '<nav><a href="/">{w1}</a></nav><h1>+{w4}</h1><p>+{w35}</p><p>+{w16}</p><p>+{w9}</p>',
    '<body class="social"><article class="post category-social tags"><h1>+{w4}</h1><p>+{w36}</p><p>+{w9}</p></article>'
    '<section class="comments"><article class="comment"><p>{w24}</p></article></section></body>',
]


@lru_cache(maxsize=1)
def classifier(copies: int = 30, depth: int = 5) -> Tree:
    """A tree fitted to ``copies`` of each labelled page, with other words each time."""
    rng, x, y = random.Random(1), [], []
    for template in LABELLED * copies:
        page = blocks(fill(template, rng))
        y += [float(block.text.startswith("+")) for block in page]
        for block in page:
            block.text = block.text.removeprefix("+")
        x += features(page)
    return grow(np.array(x), np.array(y), np.ones(len(y)), depth, 5)


def main_text(page: str | None) -> str:
    """The blocks of the main text in page order, with an empty line between them; '' if there are none."""
    found, tree = blocks(page), classifier()
    return "\n\n".join(block.text for block, row in zip(found, features(found)) if value(tree, row) >= 0.5)


def extract(page: Column) -> Column:
    """``main_text`` of each page; '' for null."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return texts(F.coalesce(page, F.lit("")))


@entry_point
def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
