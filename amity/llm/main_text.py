"""Extracting the main text of web pages with one style tree per host.

Pages of a host share templates.  Merging their element trees shows which
places hold the same content on page after page (menus, notices) and which hold
something new each time.  The importance of a place is the entropy-based
diversity of what it holds and of how much it holds; places of low importance
are removed from every page.  A place is a branch that holds text as a whole: a
heading or paragraph that many pages share stays where the branch around it
differs from page to page.  The tree is built from all text of the pages.  Names and classes that say what an element
is (navigation, footers, adverts, comments) are looked at afterwards, for what
differs from page to page and for hosts with few pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import written

LEAST_IMPORTANCE = 0.2
#: A place is judged once so many different pages of the host have it.
LEAST_PAGES = 3

_QUOTED = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_PIECE = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b{_QUOTED}>.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-zA-Z][\w:-]*)({_QUOTED})>|<[!?]{_QUOTED}>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"[ \t\n\x0b\x0c\r\xa0]+")
_DIGITS = re.compile(r"\d+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are judged with the branch around them.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr tbody thead tfoot caption figcaption blockquote pre address summary legend".split())
#: Opening one of these ends an open element of the second group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SIDE_ELEMENTS = frozenset("nav header footer aside form button dialog menu head".split())
_SIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header login menu nav navbar navigation newsletter notice popup promo promotion related share sidebar social sponsor sponsored subscribe".split())
BLOCKS = "array<struct<place:string,text:string,aside:boolean>>"


def page_blocks(source: str) -> list[tuple[str, str, bool]]:
    """(place, text, aside) of all text blocks of a page.

    A place is the path of element names and classes that leads to the branch
    around the block, or to the block itself if it has a class, id or role.
    ``aside`` tells whether names say that the block is no main text.
    """
    # Open block elements: name, part of the path, numbers of the elements around it that are named as aside, whether it is in the article.
    stack: list[tuple[str, str, tuple[int, ...], bool]] = []
    blocks: list[tuple[str, str, tuple[int, ...], bool]] = []
    parts: list[str] = []
    sides = 0

    def close_block() -> None:
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip(" ")
            parts.clear()
            if text:
                _, path, within, article = stack[-1] if stack else ("", "", (), False)
                blocks.append((path, text, within, article))

    at = 0
    for piece in _PIECE.finditer(source):
        parts.append(source[at:piece.start()])
        at = piece.end()
        name = (piece[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if piece[2]:
            if any(name == open_[0] for open_ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _EMPTY:
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if stack and stack[-1][0] in _ENDS.get(name, ()):
            stack.pop()
        labels = " ".join(a or b or c for a, b, c in _NAMES.findall(piece[4])).lower()
        _, path, within, article = stack[-1] if stack else ("", "", (), False)
        if name in _SIDE_ELEMENTS and not (article and name == "header") or not _SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", labels)):
            sides += 1
            within = (*within, sides)
        branch = path if name in _TEXT and not labels else f"{path}/{name}.{_DIGITS.sub('0', labels)}"
        stack.append((name, branch, within, article or name in ("article", "main") or labels == "main"))
    parts.append(source[at:])
    close_block()
    wrappers = _wrappers(blocks)
    asides = [not wrappers.issuperset(within) for _, _, within, _ in blocks]
    marked = any(article and not aside for (*_, article), aside in zip(blocks, asides))
    return [(place, text, aside or marked and not article) for (place, text, _, article), aside in zip(blocks, asides)]


def _wrappers(blocks: list[tuple[str, str, tuple[int, ...], bool]]) -> set[int]:
    """Elements named as aside that hold most of the page's text or of its article.

    Their names speak of the layout (``has-sidebar``) or of a form around the
    page.  An article counts if it is longer than the text outside that no name
    puts aside; otherwise it is a teaser.
    """
    everything = sum(len(text) for _, text, _, _ in blocks)
    in_article = sum(len(text) for _, text, _, article in blocks if article)
    plain = sum(len(text) for _, text, within, article in blocks if not within and not article)
    held: Counter[int] = Counter()
    held_article: Counter[int] = Counter()
    for _, text, within, article in blocks:
        for side in within:
            held[side] += len(text)
            held_article[side] += len(text) if article else 0
    return {side for side in held if 2 * held[side] > everything or in_article > plain and 2 * held_article[side] > in_article}


def low_importance_places(blocks: DataFrame) -> DataFrame:
    """``host`` and ``low``: the places of a host that hold much the same on most pages, with all that is inside them.

    ``blocks`` has host and blocks.  Pages with equal main text by their names
    count once, so copies of an article do not make it look like a template.
    """
    main = F.transform(F.filter("blocks", lambda b: ~b["aside"]), lambda b: b["text"])
    places = F.transform("blocks", lambda b: F.struct(b["place"].alias("place"), F.xxhash64(b["text"]).alias("content")))
    pages = blocks.select("host", F.xxhash64(main).alias("page"), places.alias("places")).groupBy("host", "page").agg(F.min("places").alias("places"))
    held = pages.select("host", "page", F.inline("places"))
    sizes = held.groupBy("host", "place", "page").agg(F.count(F.lit(1)).alias("blocks"))
    # Counts are reduced before a place's rows meet, however many pages its host has.
    log = lambda n: F.log(F.col(n))
    # How much a place holds: the same number of blocks on every page is a sign of a template.
    amount = (sizes.groupBy("host", "place", "blocks").agg(F.count(F.lit(1)).alias("same"))
              .groupBy("host", "place").agg(F.sum("same").alias("pages"), F.sum(F.col("same") * log("same")).alias("alike")))
    content = (held.distinct().groupBy("host", "place", "content").agg(F.count(F.lit(1)).alias("same"))
               .groupBy("host", "place").agg(F.avg(log("same")).alias("shared")))
    # Evenness from 0 (all the same) to 1 (all different).
    presentation, diversity = 1 - F.col("alike") / F.col("pages") / log("pages"), 1 - F.col("shared") / log("pages")
    importance = 1 - (1 - diversity) * (1 - presentation)
    judged = written(amount.where(F.col("pages") >= LEAST_PAGES).join(content, ["host", "place"])
                     .select("host", "place", (importance < LEAST_IMPORTANCE).alias("low")), "judged-places")
    # A branch with an important one inside is important as a whole.
    steps = F.split("place", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    important = judged.where("not low").select("host", F.explode(around).alias("place")).distinct()
    return judged.where("low").join(important, ["host", "place"], "left_anti").groupBy("host").agg(F.collect_set("place").alias("low"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: blocks in page order, joined by line feeds.

    Null and empty pages give an empty text.  Pages without a host are treated as
    one host.  Every row gives one row, repeated ones included.
    """
    @F.pandas_udf(BLOCKS)
    def blocks(sources: pd.Series) -> pd.Series:
        return sources.map(lambda source: [{"place": p, "text": t, "aside": a} for p, t, a in page_blocks(source or "")])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    parsed = written(pages.select("page_id", "url", host.alias("host"), blocks(F.coalesce("html", F.lit(""))).alias("blocks")), "page-blocks")
    low = written(low_importance_places(parsed), "low-places")
    main = F.filter("blocks", lambda b: ~b["aside"] & ~F.coalesce(F.array_contains("low", b["place"]), F.lit(False)))
    return (parsed.join(low, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(main, lambda b: b["text"]), "\n").alias("text")))
