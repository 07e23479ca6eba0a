"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block element leaves one line of text.  Lines
of an article are long and stand together; menus, notices and the like are
short lines, or stand apart.  So the text lengths are summed over a sliding
window of lines: where the sum surges, the main text begins, and where it dives,
it ends.

What page authors mark as something else doesn't count as text: elements that
are navigation, headers of the page, footers, sidebars, forms, adverts, notices
or comments, by their tag, role, class or id.  Their lines are walls with a
length of zero.  A surge reaches out to the walls around it, so that a headline
or a short last paragraph stays with its article.  Text inside links counts
little, for menus that nobody marked.

Inside an article or main element nothing is left to guess: every line there
that isn't marked as something else is main text, be it a list of links or a
few words between two adverts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package

#: Lines in a window, and the summed length from which text surges.
WINDOW, SURGE = 3, 40
#: Characters of a menu's longest label.
LABEL = 25

# Elements whose content is never text of the page; annotations are a formula's source, which browsers don't show.
_RAW = r"script|style|noscript|template|svg|iframe|object|annotation-xml|annotation|canvas|textarea|title|select|button"
# Elements that hold something else than the main text.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# Class and id names tell such an element if they consist of these words, ...
_COMMENTS = {"comment", "comments", "commentlist", "respond", "reply", "replies", "disqus"}
_ASIDE_WORDS = _COMMENTS | {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation",
    "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "popup",
    "modal", "newsletter", "subscribe", "signup", "login", "share", "sharing", "social", "related", "recommended", "pagination",
    "widget",
}
# ... alone or with these.  A name with any other word, such as "related-work", may be made from a heading.
_PLAIN_WORDS = {
    "area", "bar", "block", "box", "button", "buttons", "container", "form", "inner", "item", "items", "links", "list", "main",
    "outer", "page", "post", "posts", "primary", "secondary", "section", "site", "top", "bottom", "wrap", "wrapper",
}
_HEADING = re.compile(r"h[1-6]")
# Elements that flow inside a line; all others end it.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
    # Formulas and their parts.
    "maction", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded",
    "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd",
    "mtext", "mtr", "munder", "munderover", "none", "semantics",
}
# Elements that hold a part of the page; lines in the same one belong together.
_CONTAINERS = {"html", "body", "div", "section", "article", "main", "td"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Comments, empty drawings, elements without text, declarations, tags, and tags with an unclosed quote.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    rf"|<(?P<raw>{_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_SPACE = re.compile(r"\s+")


def _named_aside(value: str, words: set[str]) -> bool:
    for name in value.lower().split():
        parts = set(filter(None, re.split(r"[-_\d]+", name)))
        if parts & words and parts <= words | _PLAIN_WORDS or name.replace("-", "") in words:
            return True
    return False


def _is_aside(tag: str, rest: str, in_article: bool) -> bool:
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not rest or tag in ("html", "body", "main") or _HEADING.fullmatch(tag):
        return False
    # Articles are only left out as comments; their other names often speak of the page around them.
    words = _COMMENTS if tag == "article" else _ASIDE_WORDS
    for name, *values in _NAMED.findall(rest):
        value = "".join(values)
        if name.lower() == "role" and tag != "article" and value.lower() in _ASIDE_ROLES:
            return True
        if name.lower() in ("class", "id") and _named_aside(value, words):
            return True
    return False


def text_lines(page: str) -> tuple[list[str], np.ndarray, list[int], np.ndarray]:
    """The lines of text that a page's blocks leave, and of each the length outside links, the container, and whether it is in an article.

    A wall is an empty line.

    If most of the text stands in an article or main element, the rest is walls too.
    """
    lines: list[str] = []
    lengths: list[int] = []
    inside: list[bool] = []
    homes: list[int] = []
    parts: list[str] = []
    linked, open_, asides, articles, links = 0, [], 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            lines.append(text)
            lengths.append(max(0, len(text) - 2 * linked))
            inside.append(articles > 0)
            homes.append(next((at for name, _, at in reversed(open_) if name in _CONTAINERS), 0))
        parts.clear()
        linked = 0

    def wall() -> None:
        if not lines or lines[-1]:
            lines.append("")
            lengths.append(0)
            inside.append(False)
            homes.append(-1)

    def add(text: str) -> None:
        nonlocal linked
        if text and not asides:
            parts.append(text)
            linked += len(text) if links else 0

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag not in _INLINE:
            end_line()
        if token["end"]:
            if any(name == tag for name, *_ in open_):
                while open_:
                    name, aside, _ = open_.pop()
                    asides -= aside
                    articles -= name in ("article", "main")
                    links -= name == "a"
                    if aside and not asides:
                        wall()
                    if name == tag:
                        break
        elif tag not in _VOID and not token["rest"].endswith("/"):
            if tag in ("p", "li", "a", "option", "dt", "dd", "tr", "td", "th") and open_ and open_[-1][0] == tag:
                links -= tag == "a"
                asides -= open_.pop()[1]
            aside = _is_aside(tag, token["rest"], articles > 0)
            if aside and not asides:
                end_line()
                wall()
            asides += aside
            articles += tag in ("article", "main")
            links += tag == "a"
            open_.append((tag, aside, at))
    add(page[at:])
    end_line()
    sizes, within = np.array(lengths, dtype=np.int64), np.array(inside, dtype=bool)
    if 2 * sizes[within].sum() > sizes.sum():
        lines = [line if own else "" for line, own in zip(lines, inside)]
        sizes[~within] = 0
    return lines, sizes, homes, within


def menu_lines(lines: list[str], lengths: np.ndarray) -> list[int]:
    """Lines before the text begins that are a list of links with short labels: a menu, even inside an article.

    Later lists are kept, as an article's sources are such lists too.
    """
    text = np.flatnonzero(lengths >= SURGE)
    menu: list[int] = []
    run: list[int] = []
    for i in range(int(text[0]) + 1 if len(text) else 0):
        if lines[i] and not lengths[i] and len(lines[i]) <= LABEL:
            run.append(i)
            continue
        menu += run if len(run) >= WINDOW else []
        run = []
    return menu


def main_text(page: str | None) -> str:
    """The lines of articles and those between surges and dives of the text lengths, joined by line feeds; empty if there are none."""
    if not page:
        return ""
    lines, lengths, homes, taken = text_lines(page)
    if not lines:
        return ""
    # Text dives at walls, and where a whole window of lines has none outside links.
    dives = np.array([not line for line in lines])
    for k in range(len(lines) - WINDOW + 1):
        if not lengths[k : k + WINDOW].any():
            dives[k : k + WINDOW] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[True], dives, [True]]).astype(int)))
    stretches = list(zip(edges[::2], edges[1::2]))
    # A stretch is main text if the sum over some window of it surges; else the page has little text, and its fullest is.
    kept = [s for s in stretches if np.convolve(lengths[slice(*s)], np.ones(WINDOW, dtype=np.int64)).max() >= SURGE]
    if not kept and stretches:
        kept = [max(stretches, key=lambda s: lengths[slice(*s)].sum())]
    # A short paragraph that an advert cuts off from its article still stands in the same element.
    main = {home for s in kept for home in homes[slice(*s)]}
    kept = [s for s in stretches if s in kept or main.issuperset(homes[slice(*s)])]
    for begin, end in kept:
        taken[begin:end] = True
    taken[menu_lines(lines, lengths)] = False
    return "\n".join(line for line, own in zip(lines, taken) if own)


def _texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None)


def extract_text(pages: DataFrame) -> DataFrame:
    """For every row of ``pages`` (``page_id``, ``url``, ``html``): the main text of the page.

    Returns ``page_id, url, text, n_chars``.  Character references are decoded,
    white space inside a block is one space, and blocks are joined by a line
    feed in the order of the page.  A null or empty page has an empty text.
    """
    read = F.pandas_udf(_texts, "string")
    return pages.select("page_id", "url", read("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page; see :func:`extract_text`."""
    share_package(spark)
    return extract_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
