"""The main text of web pages: flat text blocks, told from boilerplate by a small decision tree.

A page is cut at its block tags. Each block is described by its number of words, the share of them
inside links, the same of its two neighbours, and whether the markup around it says article or
something else (menus, adverts, forms, comments and the like). A decision tree trained on labelled
blocks then says which ones are the article.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import trees

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "place")

#: Labelled pages, made up for training: a line is a page and has its blocks in order, each as place, words, words in
#: links and whether it is main text. Place is 1 inside an article, -1 inside a part that is marked as something else.
#: Articles hold lists of links to other pages, and single links between paragraphs that belong to the text. Pages
#: without marks end in a short line such as a copyright notice.
LABELLED_PAGES = """
-1 1 1 0; -1 2 2 0; -1 1 1 0; -1 9 0 0; 1 8 0 1; 1 64 2 1; 1 3 0 1; 1 1 0 1; 1 85 0 1; -1 12 1 0
-1 2 2 0; -1 1 1 0; -1 30 0 0; 1 5 0 1; 1 1 0 1; -1 25 2 0; 1 40 6 1; 1 6 6 1; 1 22 2 1; 1 90 1 1; -1 55 0 0; -1 8 3 0
-1 1 1 0; -1 70 0 0; 1 12 0 1; 1 2 0 1; -1 6 0 0; -1 44 1 0; -1 120 0 0; -1 5 0 0
-1 3 3 0; 1 9 0 1; 1 2 0 1; 1 4 0 1; 1 1 0 1; 1 3 3 1; 1 300 9 1; -1 4 4 0; -1 80 70 0
1 7 0 1; 1 20 0 1; 1 11 11 1; 1 14 0 1; -1 15 0 0; -1 33 0 0; -1 2 2 0
-1 2 2 0; 1 6 0 1; 1 48 0 1; 1 4 4 0; 1 3 3 0; 1 5 5 0; 1 61 3 1; 1 9 8 1; 1 35 0 1; -1 1 1 0
1 10 0 1; 1 1 1 0; 1 2 2 0; 1 1 1 0; 1 1 1 0; 1 72 0 1; 1 3 0 1; 1 18 2 1; 1 7 7 0; 1 9 9 0; 1 8 8 0
-1 1 1 0; 1 5 0 1; 1 2 2 0; 1 2 2 0; 1 2 0 1; 1 26 0 1; 1 14 13 1; 1 52 0 1; 1 12 12 0; 1 10 10 0; -1 3 3 0
-1 2 2 0; 1 6 0 1; 1 20 9 1; 1 3 0 1; 1 8 4 1; 1 2 0 1; 1 15 8 1; 1 4 0 1
1 5 0 1; 1 44 0 1; 1 12 6 1; 1 9 4 1; 1 1 0 1
1 4 0 1; 1 10 5 1; 1 3 0 1; 1 2 0 1
-1 4 4 0; 1 90 0 1; -1 5 5 0; 1 50 0 1; -1 9 9 0; 1 120 0 1; -1 12 12 0; 1 14 0 1; -1 3 3 0; 1 28 0 1; -1 7 7 0
0 35 0 1; -1 6 6 0; 0 100 0 1; -1 8 8 0; 0 26 0 1; -1 2 2 0; 0 17 0 1; -1 13 13 0; 0 85 0 1; -1 20 20 0; 0 44 0 1
-1 10 10 0; 1 80 0 1; -1 1 1 0; 1 31 0 1; -1 4 4 0; 1 11 0 1; -1 30 30 0; 1 64 0 1; -1 5 4 0; 1 19 0 1; -1 8 6 0
1 3 0 1; 1 16 0 1; 1 5 0 1
1 6 0 1; 1 30 0 1; 1 8 8 1; 1 4 0 1; 1 41 0 1; 1 3 3 1; 1 7 0 1
1 4 0 1; 1 12 0 1; 1 2 2 1; 1 6 0 1; 1 22 0 1; 1 13 13 1; 1 5 0 1; 1 9 9 1; 1 2 0 1
1 9 0 1; 1 70 0 1; 1 2 0 1
1 2 0 1; 1 5 0 1; 1 1 0 1
1 8 0 1; 1 4 2 1; 1 33 0 1; 1 4 0 1
0 2 2 0; 0 3 3 0; 0 1 1 0; 0 9 0 1; 0 55 1 1; 0 80 4 1; 0 4 0 1; 0 62 0 1; 0 3 3 0; 0 5 4 0; 0 6 2 0
0 1 1 0; 0 2 2 0; 0 2 2 0; 0 7 0 1; 0 33 0 1; 0 21 2 1; 0 48 0 1; 0 2 2 0; 0 8 8 0; 0 7 7 0; 0 4 3 0
0 4 4 0; 0 3 3 0; 0 6 0 1; 0 28 0 1; 0 17 0 1; 0 2 0 1; 0 95 3 1; 0 12 0 1; 0 12 11 0; 0 9 9 0; 0 3 1 0
0 1 1 0; 0 1 1 0; -1 40 0 0; 0 10 0 1; 0 72 0 1; 0 36 5 1; 0 5 0 1; 0 41 0 1; -1 18 0 0; 0 2 2 0; 0 3 2 0
0 2 2 0; 0 1 1 0; 0 8 0 1; 0 45 0 1; 0 8 7 1; 0 38 1 1; 0 4 0 0
0 1 1 0; 0 1 1 0; 0 5 0 1; 0 30 0 1; 0 11 10 1; 0 66 2 1; 0 6 6 1; 0 27 0 1; 0 2 2 0; 0 1 1 0; 0 5 0 0
0 6 0 1; 0 51 0 1; 0 7 6 1; 0 24 0 1; 0 19 0 1; 0 3 0 0
0 3 3 0; 0 2 2 0; 0 7 0 1; 0 13 12 1; 0 88 0 1; 0 40 0 1; 0 5 0 0
0 2 2 0; 0 2 2 0; 0 6 0 1; 0 29 0 1; 0 9 9 1; 0 34 0 1; 0 5 5 1; 0 18 0 1; 0 3 3 0; 0 2 2 0
0 1 1 0; 0 3 3 0; 0 7 0 1; 0 16 0 1; 0 4 4 1; 0 47 0 1; 0 12 12 1; 0 21 0 1; 0 7 7 1; 0 15 0 1; 0 5 0 0
0 12 0 1; 0 31 0 1; 0 24 0 1
0 3 0 1
0 25 0 1
"""

_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|iframe|textarea)(?![\w:-])[^>]*>.*?(?:</\1\s*>|\Z)",
                      re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""")
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

#: Tags that end a block of text where they begin or end.
BLOCK_TAGS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody tfoot thead tr ul""".split())
#: Icons and controls go up to their end tag. Where that is missing, they end at the next block tag, and a self-closed icon at once.
_CONTROLS = re.compile(r"""<svg(?![\w:-])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|<(svg|select|button)(?![\w:-])(?:[^>"']|"[^"]*"|'[^']*')*+>
    (?:[^<]*+(?:<(?!/?\1(?![\w:-]))[^<]*+)*+</\1\s*>|[^<]*+(?:<(?!/?(?:\1|%s)(?![\w:-]))[^<]*+)*+)"""
                       % "|".join(sorted(BLOCK_TAGS - {"option", "hr"})), re.I | re.X)
#: Those whose end tags are often left out; what they say about their place holds for one block only.
SHORT_TAGS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 tr option hr".split())
OTHER_TAGS = frozenset("aside dialog footer form head nav".split())
#: Names in class, id or role that mark a part of the page as something other than its article.
OTHER_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies copyright discussion disqus footer form login masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe subscription teaser toolbar widget""".split())


#: Words that may stand beside those in a compound name, as in site-footer. Others change its meaning, as in has-sidebar.
PART_NAMES = frozenset("""area bar block body bottom box button buttons container global group inner item items link links list main
    posts primary secondary section site slot text top unit wrap wrapper""".split())
#: Marks around a part that no article inside it can undo.
FIRM = 1 << 20


class Place(NamedTuple):
    """Where a block stands: ``kind`` is 1 in an article, -1 in something else, otherwise 0; ``marks`` counts the
    elements around it that only their class or id marks as something else."""

    kind: int = 0
    marks: int = 0


def _names_other(value: str) -> bool:
    """Whether one of the names in a class, id or role stands for something other than an article."""
    for name in value.lower().split():
        parts = {w for w in re.split(r"[^a-z]+", name) if w}
        if parts & OTHER_NAMES and parts <= OTHER_NAMES | PART_NAMES:
            return True
    return False


def _place(tag: str, attributes: str, around: Place) -> Place:
    """The place of an element's content, by what it says of itself and the place ``around`` it."""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    if (tag in OTHER_TAGS or tag == "header" and around.kind != 1 or "hidden" in given or _names_other(given.get("role", ""))
            or given.get("aria-hidden", "").strip().lower() == "true" or _NO_DISPLAY.search(given.get("style", ""))):
        return Place(-1, FIRM)
    names = f"{given.get('class', '')} {given.get('id', '')}"
    if _names_other(names) or around.kind != 1 and "header" in re.split(r"[^a-z]+", names.lower()):
        return Place(-1, around.marks + 1)
    return Place(1, around.marks) if tag in ("article", "main") and around.marks < FIRM else around


def _settle(found: list[tuple[str, int, int, Place]]) -> list[tuple[str, int, int, int]]:
    """Blocks with their kind of place, once it is known which articles are the page's own.

    A class can mark a wrapper of the whole page, or a list of comments that are articles themselves. So the
    articles with the fewest marks around them count, and marked ones only if they outweigh the unmarked text.
    """
    fewest = min((place.marks for *_, place in found if place.kind == 1), default=0)
    if fewest and (sum(n for _, n, _, place in found if place == (1, fewest)) < sum(n for _, n, _, place in found if not place.kind)):
        fewest = 0
    return [(text, n, linked, -1 if place.kind == 1 and place.marks > fewest else place.kind) for text, n, linked, place in found]


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text, words, words in links and place of each block with text, in page order."""
    page = _CONTROLS.sub(" ", _DROPPED.sub(" ", page))
    found, text, linked = [], [], 0
    open_tags: list[tuple[str, Place]] = []
    in_link, once, last = False, None, 0

    def end_block() -> None:
        nonlocal text, linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                place = once if once is not None else open_tags[-1][1] if open_tags else Place()
                found.append((joined, joined.count(" ") + 1, linked, place))
            text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            if in_link:
                linked += len(piece.split())

    for m in _TAG.finditer(page):
        add(page[last : m.start()])
        last, tag = m.end(), (m[2] or "").lower()
        if tag == "a":
            in_link = not m[1] and "href" in m[3].lower()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            once = None
            around = open_tags[-1][1] if open_tags else Place()
            if tag in SHORT_TAGS:
                once = None if m[1] else _place(tag, m[3], around)
            elif not m[1]:
                open_tags.append((tag, _place(tag, m[3], around)))
            elif any(t == tag for t, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
    add(page[last:])
    end_block()
    return _settle(found)


def _features(page_blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """``FEATURES`` of a page's blocks, given as words, words in links and place."""
    x = np.array(page_blocks, float).reshape(-1, 3)
    own = np.stack([x[:, 0], np.minimum(1, x[:, 1] / np.maximum(1, x[:, 0]))], axis=1)
    edge = np.zeros((1, 2))
    return np.concatenate([own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge]), x[:, 2:]], axis=1)


def train_block_tree(spark: SparkSession, labelled: str = LABELLED_PAGES) -> list[trees.Tree]:
    """The tree that tells main text from the rest, fitted to ``labelled`` pages."""
    rows = []
    for line in labelled.strip().splitlines():
        page = [tuple(map(int, b.split())) for b in line.split(";")]
        x = _features([(words, linked, place) for place, words, linked, _ in page])
        rows += [(*map(float, f), float(b[3])) for f, b in zip(x, page)]
    return trees.train(spark.createDataFrame(rows, [*FEATURES, "main"]), FEATURES, "main")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its length; a null page counts as an empty one.

    Character references are decoded, white space inside a block becomes one space, and blocks
    stand on lines of their own. Pages without main text get an empty string. Columns of these
    names are replaced; all others pass through.
    """
    tree = train_block_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(page: pd.Series) -> pd.Series:
        found = [blocks(p or "") for p in page]
        x = [_features([b[1:] for b in own]) for own in found if own]
        x = np.concatenate(x or [np.empty((0, len(FEATURES)))])
        keep = iter((trees.score(tree, x) > 0.5) & (x[:, -1] >= 0))  # parts marked as something else never count
        return pd.Series(["\n".join([b[0] for b in own if next(keep)]) for own in found], dtype=object)

    return pages.withColumn("text", main_text(F.col(f"`{html_col}`"))).withColumn("n_chars", F.length("text").cast("bigint"))
