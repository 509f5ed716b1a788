"""Main text of web pages, by a decision tree over flat text blocks.

A page is cut into text blocks at its block-level tags. Each block is
described by its word count and link density and those of its neighbours. As
short notices and short paragraphs look the same by these, the kind of tag
and what the page calls the block are further features. A small decision
tree, trained on the labelled pages below, tells article text from all else.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import per_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|iframe|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", re.IGNORECASE)
WORDS_IN_NAME = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr img".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th caption figcaption summary".split())
CONTAINERS = set("article aside body div dl fieldset figure footer form header main menu nav ol section table ul".split())
FRAME_TAGS = {"nav", "footer", "aside", "form", "menu"}
ARTICLE_TAGS = {"article", "main"}
# Words in class, id or role attributes that mark page furniture.
FRAME_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "copyright disclaimer footer form header login menu modal nav navbar navigation newsletter notice "
                  "pager pagination popup promo related share sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())


# A name with one of these tells about the state of the page, not what the block is: 'with-sidebar', 'header-fixed'.
STATE_WORDS = set("no not with without has have is hide hidden hides fixed sticky open closed enabled disabled".split())


def named_furniture(attributes: str) -> bool:
    """Whether a class, id or role says that the element is page furniture."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = {word.lower() for word in WORDS_IN_NAME.findall(name)}
            if words & FRAME_WORDS and not words & STATE_WORDS:
                return True
    return False


def text_blocks(html: str) -> list[tuple[str, float, bool, bool]]:
    """(text, link density, in a paragraph or the like, in page furniture) of every block, in page order."""
    blocks, parts, linked, in_link, at = [], [], 0, False, 0
    stack = [("", False, False, False)]  # open containers: name, in furniture, below a page header, in an article
    places: dict = {}  # where in the stack each name is open
    own = (False, False)  # of the tag that opened the block: paragraph, furniture

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, frame, header, article = stack[-1]
            blocks.append((text, min(1.0, linked / len(text)), own[0], own[1] or frame or header and not article))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close_block()
            own = (False, False)
            if name not in CONTAINERS:
                own = (name in PARAGRAPHS, named_furniture(tag[4])) if not closing else own
            elif closing and places.get(name):
                while len(stack) > places[name][-1]:
                    if (shut := stack.pop()[0]) == name and len(stack) == places[name][-1]:
                        places[name].pop()
                        break
                    places[shut].pop()
            elif not closing and not tag[4].endswith("/"):
                places.setdefault(name, []).append(len(stack))
                _, frame, header, article = stack[-1]
                stack.append((name, frame or name in FRAME_TAGS or named_furniture(tag[4]), header or name == "header",
                              article or name in ARTICLE_TAGS))
    parts.append(html[at:])
    close_block()
    return blocks


def block_features(blocks: list) -> np.ndarray:
    """Per block: words and link density of it, the one before and the one after; paragraph; furniture."""
    own = np.array([[len(b[0].split()), b[1]] for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = [own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]
    return np.hstack([*around, np.array([[b[2], b[3]] for b in blocks], dtype=float).reshape(-1, 2)])


# Made-up pages to learn from. Blocks of the article start with "+" in the text.
LABELLED_PAGES = [
    """<header><a href=/>Town News</a></header><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>Sport</a></li></ul></nav>
    <article><h1>+ Bridge opens</h1><p>+ The new bridge over the river opened on Monday after two years of work.</p>
    <p>+ Done.</p><div class="ad">Buy two and get one free in our shop this week only</div>
    <p>+ Traffic is expected to flow again by noon, said the mayor in a short speech.</p>
    <section class="comments"><p>Great news for all of us who live on the other side of town!</p></section></article>
    <aside><p>Most read this week in our paper and on the web site</p></aside><footer>All rights reserved by the paper</footer>""",
    """<div id="menu"><a href=/x>Recipes</a> <a href=/y>Shop</a></div><div class="cookie-notice">We use cookies to make
    this site work as well as it can for you</div><div><h2>+ Soup for four</h2><p>+ Chop the onions, fry them slowly in
    butter and add the stock when they are soft and golden, then wait for half an hour.</p><ul><li>+ Two large onions, a
    litre of stock, butter and a little salt to taste as you like it</li></ul></div>
    <p><a href=/1>Ten more soups to try</a></p><p><a href=/2>Bread</a></p><form><p>Leave your address to get our letter
    every week by mail</p></form>""",
    """<main><h1>+ Notes</h1><p>+ Yes.</p><p>+ <a href=/s>A source that we cite in full</a></p><p>+ It rained for the whole
    day and nobody went out, so the match was moved to the next weekend.</p></main><div>Contact</div>
    <div>Imprint</div><div class="sidebar"><p>The editor writes here every day about the things that matter</p></div>""",
    """<div><a href=/>Start</a></div><div><a href=/n>News</a> | <a href=/o>Old</a></div><p>+ A plain page has no
    marks at all, yet its long paragraphs are easily told from the short lines of links around them.</p><p>+ A second
    paragraph follows the first one and is about as long as that, with hardly a link in it.</p><div>Top</div>""",
    """<div><a href=/1>All the towns of the north and what to see there in one day</a> <a href=/2>Walks for children</a></div>
    <h1>+ Short news</h1><p>+ Rain today.</p><p>+ The shop is shut.</p><p>+ Bus 4 runs late.</p><div>Page 3</div>""",
    """<div class="site header-fixed"><div class="content with-sidebar"><h1>+ Clay pots</h1><p>+ They keep water cool even when it is
    hot outside.</p><ul><li><a href=/p>How pots are made in the village</a></li><li><a href=/q>Where to buy them</a></li>
    <li><a href=/r>A short history of clay</a></li></ul><p class="advert">Order your pots from us before the end of May</p>
    <p>+ Old ones last.</p><table><tr><td>+ Height</td><td>+ 30 cm</td></tr></table></div><div id=sideBar>New on this site this
    week: pots, pans and plates</div></div>""",
    """<ul><li><a href=/a>Maps</a></li><li><a href=/b>Trains</a></li></ul><p>+ Take the first train, <a href=/t>which leaves
    at six</a>, and change at the border.</p><p>+ <a href=/u>The full table</a></p><p>+ Have a good trip.</p>
    <p><a href=/c>Hotels near the line</a></p><p><a href=/d>Cars for a day</a></p><div class="comments"><p>We took it last
    summer and it was on time</p><p>Thanks!</p></div>""",
    """<div><a href=/>Home page</a></div><div>+ Some old pages have no paragraphs. Their text stands right in a box,<br>line after
    line, and it is as long as an article of any other page.</div><div>+ There may be a second box with text in it, which
    goes on where the first one stopped.</div><div>Best seen at night</div><div>Since 1999</div>""",
    """<h2>+ Diary</h2><p>+ Up at six, then a long walk along the river to the old mill, where we had bread and cheese and
    waited for the others to come back from the town.</p><p>+ Rain.</p><p>+ More rain, so we stayed in and read the whole day
    long, and nobody said a word until the sun came out again late in the evening.</p><p>+ Home.</p><footer>Written by
    hand</footer>""",
]


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """Binary decision tree by Gini impurity: a share of ones, or (feature, limit, below, above)."""
    if depth == 0 or len(set(y)) < 2:
        return float(y.mean())
    best = (len(y) * 2 * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(2 * len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, limit)
    if best[1] is None:
        return float(y.mean())
    low = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree():
    """The tree learned from LABELLED_PAGES."""
    wanted = [block[0].startswith("+") for page in LABELLED_PAGES for block in text_blocks(page)]
    plain = [block_features(text_blocks(page.replace("+ ", ""))) for page in LABELLED_PAGES]
    return grow_tree(np.vstack(plain), np.array(wanted, dtype=float))


def is_main(tree, x: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row for article text."""
    if isinstance(tree, float):
        return np.full(len(x), tree >= 0.5)
    feature, limit, below, above = tree
    return np.where(x[:, feature] <= limit, is_main(below, x), is_main(above, x))


def main_text(html: str, tree) -> str:
    """Article text of one page: its blocks in order, joined by one space."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return " ".join(b[0] for b, kept in zip(blocks, is_main(tree, block_features(blocks))) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text (the article, '' when there is none) and n_chars (its code points) to pages with html.

    Scripts, styles, comments and forms are skipped, character references
    decoded, and white space inside a block becomes one space. A null or
    empty page gives ''. Columns named text or n_chars are replaced; all
    others are kept, whatever their names.
    """
    tree = trained_tree()
    extract = per_text(lambda: lambda pages: pa.array([main_text(page, tree) for page in pages], pa.string()), "string")
    return pages.withColumn("text", extract(F.col("html"))).withColumn("n_chars", F.length("text").cast("bigint"))
