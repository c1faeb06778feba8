"""Main text of web pages.

A page is cut into blocks at block-level tags; menus, footers, forms, comments
and the like are left out, unless they are only so named and hold the whole text.  A first pass labels the others by length, link
density and the share of stop words, and standing in an article counts in a
block's favour.  Where no list of stop words fits the page's language, length
and link density decide.  A second pass judges runs of short and doubtful
blocks as one text, and lets those still open inherit the label of the nearest
decided blocks around them.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LINK_DENSITY, MAX_LINK_DENSITY_INSIDE = 0.2, 0.8  # outside and inside an article
SHORT, LONG = 70, 200  # characters
SOME_STOP_WORDS, MANY_STOP_WORDS = 0.30, 0.32

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or our she that the their
there they this to was we were which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die dies ein eine einem einen einer er es für hat ich
im in ist man mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn werden wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con cuando de del donde el ella en es esta este fue ha hay la las lo los más me mi muy no nos o para pero por
porque que se ser si sin sobre son su sus también un una y ya yo
""".split())

RAW = "script|style|noscript|template|textarea|select|title|svg|iframe|object"
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
                  r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img br".split())
OUTSIDE = frozenset("nav footer aside form menu button dialog".split())
INSIDE = frozenset("article main".split())
GROUPS = frozenset("div section ul ol table header p dl details".split())
_NOTICE = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|notice|
    side-?bar|nav\w*|menu|breadcrumbs?|footer|comments?\w*|disqus\w*|respond|related\w*|recommend\w*|share|sharing|social|newsletter|subscribe|
    subscription|signup|login|popup|modal|widget|pagination|pager|complementary|contentinfo|search)(?![a-z])""", re.VERBOSE | re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/?>|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    place: str  # "in" an article, "out" of the main text, or "" where the page doesn't say
    heading: bool
    notices: tuple[int, ...] = ()  # elements around it whose names speak of menus, comments and the like


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order, white space collapsed."""
    out: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    inside, left_out, depth, anchor, heading = 0, "", 0, False, False
    groups: list[tuple[str, int]] = []  # open elements, with a number if they are named like a notice
    named = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(links)).split()))
            out.append(Block(text, linked, "out" if left_out else "in" if inside else "", heading, tuple(n for _, n in groups if n)))
        parts.clear()
        links.clear()

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if anchor:
                links.append(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                anchor = not tag[2]
            elif name == "br":
                parts.append(" ")
            continue
        close()
        heading = not tag[2] and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        if left_out:
            if name == left_out:
                depth += -1 if tag[2] else 0 if name == "p" else 1
                left_out = left_out if depth > 0 else ""
            elif name in INSIDE and not tag[2] and left_out != "div" or name == "body":
                left_out = ""  # the tag that should end it is missing
            if left_out:
                continue
            if tag[2]:
                continue
        if name in INSIDE:
            inside = max(0, inside + (-1 if tag[2] else 1))
        if not tag[2] and (name in OUTSIDE or name == "header" and not inside or name in GROUPS and tag[4] != ">" and _HIDDEN.search(tag[4])):
            left_out, depth, anchor = name, 1, False
        elif name in GROUPS or name in INSIDE:
            if groups and groups[-1][0] == "p":  # any block ends a paragraph
                groups.pop()
            if not tag[2]:
                notice = name in GROUPS and tag[4] != ">" and _NOTICE.search(tag[4]) is not None
                named += notice
                groups.append((name, named if notice else 0))
            elif any(name == g for g, _ in groups):
                while groups.pop()[0] != name:
                    pass
    parts.append(page[at:])
    close()
    return out


def _without_notices(blocks: list[Block]) -> list[Block]:
    """Leave out what stands in elements named like menus, comments, adverts or other notices.

    Such a name may also belong to a wrapper of the whole text, as in
    ``has-sidebar``: an element outside of which the page holds no article and
    hardly any text counts as a wrapper, and only what it contains is judged.
    """
    prose = [len(b.text) if b.linked <= MAX_LINK_DENSITY * len(b.text) and len(b.text) >= SHORT else 0 for b in blocks]
    sizes: dict[int, int] = {}
    for block, size in zip(blocks, prose, strict=True):
        for notice in block.notices:
            sizes[notice] = sizes.get(notice, 0) + size
    wrappers: set[int] = set()
    for notice in sorted(sizes):  # outer elements first
        outside = [(b, size) for b, size in zip(blocks, prose, strict=True) if notice not in b.notices and wrappers.issuperset(b.notices)]
        if sizes[notice] > (rest := sum(size for _, size in outside)) and rest < LONG and all(b.place != "in" for b, _ in outside):
            wrappers.add(notice)
    return [b for b in blocks if wrappers.issuperset(b.notices)]


def _stop_words(text: str) -> tuple[int, int]:
    """How many of the text's words are stop words, and how many words it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _first_pass(block: Block, share: float) -> str:
    size, inside = len(block.text), block.place == "in"
    if inside and block.linked > MAX_LINK_DENSITY_INSIDE * size:
        return "bad" if size < SHORT and not block.heading else "near"
    if not inside and (block.linked > MAX_LINK_DENSITY * size or "©" in block.text[:size if size < SHORT else 1]):
        return "bad"  # a line of rights, not a paragraph that mentions them
    if size < SHORT:
        return "near" if inside else "short"
    # Standing in an article lifts a block by one step.
    return ("bad", "near", "good", "good")[(share >= SOME_STOP_WORDS) + (share >= MANY_STOP_WORDS and size > LONG) + inside]


def _second_pass(blocks: list[Block], labels: list[str], counts: list[tuple[int, int]], known: bool) -> list[bool]:
    """Which blocks to keep: runs of open ones count as one text, and what is still open follows its neighbours."""
    labels = list(labels)
    for still_open, group in itertools.groupby(range(len(blocks)), lambda i: labels[i] in ("near", "short")):
        run = list(group)
        size = sum(len(blocks[i].text) for i in run if known or labels[i] == "near")
        stops, words = (sum(counts[i][k] for i in run) for k in (0, 1))
        if still_open and size > LONG and (not known or stops >= MANY_STOP_WORDS * words):
            for i in run:
                labels[i] = "good"
    if "good" not in labels:  # nothing better on this page
        labels = ["good" if label == "near" else label for label in labels]
    before, after = ["bad"] * len(blocks), ["bad"] * len(blocks)
    for found, order in ((before, range(len(blocks))), (after, reversed(range(len(blocks))))):
        last = "bad"
        for i in order:
            found[i] = last
            last = labels[i] if labels[i] in ("good", "bad") else last
    return [label == "good" or label == "near" and "good" in (a, b) or label == "short" and b == "good" and (a == "good" or block.heading)
            for block, label, a, b in zip(blocks, labels, before, after, strict=True)]


def main_text(page: str | None) -> str:
    """The blocks of the main text, joined by line ends; empty if there are none."""
    blocks = _without_notices([b for b in blocks_of(page or "") if b.place != "out"])
    counts = [_stop_words(b.text) for b in blocks]
    prose = [c for b, c in zip(blocks, counts, strict=True) if len(b.text) >= SHORT and b.linked <= MAX_LINK_DENSITY * len(b.text)]
    # If the longer blocks together have too few stop words, the lists lack the page's language.
    known = not prose or sum(n for n, _ in prose) >= SOME_STOP_WORDS * sum(n for _, n in prose)
    labels = [_first_pass(b, n / words if known else 1.0) for b, (n, words) in zip(blocks, counts, strict=True)]
    return "\n".join(b.text for b, keep in zip(blocks, _second_pass(blocks, labels, counts, known), strict=True) if keep)


def extract_main_text(df: DataFrame, page: str = "html", text: str = "text", size: str = "n_chars") -> DataFrame:
    """Replace the column of pages by their main text and its length in code points.

    A null or empty page has an empty text.  Other columns stay; columns that
    already have the new names are replaced.
    """
    own = df.drop(*{text, size} - {page})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [main_text(p.as_py()) for p in batch.column(page)]
                kept = [n for n in batch.schema.names if n != page]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=[*kept, text, size])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema if f.name != page), f"`{text}` string", f"`{size}` long"])
    return own.withColumn(page, F.col(page).cast("string")).mapInArrow(run, schema)
