"""Main text of web pages from the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.text import corpus_table

#: Lines whose text lengths are summed.
WINDOW = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stay within a line of text.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements beside the article, by tag and by the words of a name in their class, id or role.
_ASIDE = set("nav footer aside form button dialog menu".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such names may add; a name with any other word, as in "social-history", says nothing.
_LAYOUT_NAMES = set(
    "area bar block body bottom box buttons container content entry form global header icons inner item items left links list main message outer page panel "
    "post posts primary right section secondary site slot small thread top unit user wrap wrapper".split()
)
#: Those of them that end a passage; text goes on behind the others.
_ENDS = set("nav footer header comment comments complementary contentinfo disqus footer menu navbar navigation pagination replies".split())


@dataclass
class Line:
    text: str
    linked: int


def page_lines(page: str) -> list[Line]:
    """A page's text, one line for each block, without what stands beside the article.

    Menus, headers, footers and comments leave blank lines; adverts and the like leave nothing.
    """
    lines: list[Line] = []
    text: list[str] = []
    linked = links = article = 0
    hidden, depth, done = "", 0, 0

    def end_line() -> None:
        nonlocal linked
        if words := " ".join(html.unescape("".join(text)).split()):
            lines.append(Line(words, linked))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not hidden:
            text.append(page[done : token.start()])
            linked += (token.start() - done) * (links > 0)
        done = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if not name:
            continue
        if hidden:
            if name == hidden:
                depth += -1 if closing else 1
                hidden = hidden if depth else ""
            continue
        if name in _INLINE:
            if name == "a":
                links = max(0, links + (-1 if closing else 1))
            elif name == "br":
                text.append(" ")
        else:
            end_line()
            links = 0
        if not closing and name not in _EMPTY and name not in ("html", "body", "main"):
            beside = _beside(name, token[4], article)
            if beside and re.search(rf"</{name}\s*>", page[done:], re.I):
                hidden, depth = name, 1
                if name not in _INLINE and beside & _ENDS:
                    lines += [Line("", 0)] * WINDOW
                continue
        if name == "article":
            article = max(0, article + (-1 if closing else 1))
    if not hidden:
        text.append(page[done:])
    end_line()
    return lines


def _beside(name: str, attributes: str, article: int) -> set[str]:
    """What marks an element as standing beside the article; an article within an article is a reader's comment."""
    if name == "article" and article:
        return {"comment"}
    if name in _ASIDE or name == "header" and not article:
        return {name}
    for found in _NAMES.findall(attributes) if attributes else ():
        for given in "".join(found).lower().split():
            words = {w for w in re.split(r"[^a-z]+", given) if w}
            if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _LAYOUT_NAMES:
                return words & _ASIDE_NAMES
    return set()


def passages(length: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of lines between a surge and a dive of text, given each line's length.

    Lengths are summed over ``WINDOW`` neighbouring lines. A passage begins where the sum surges from
    nothing and ends where it dives to nothing, so fewer blank lines than a window do not end it. It
    is kept if its highest sum is at least a quarter of the page's.
    """
    sums = np.convolve(length, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of a line and those after it
    dense = sums > 0
    surge = np.flatnonzero(dense & ~np.append(False, dense[:-1]))
    dive = np.flatnonzero(dense & ~np.append(dense[1:], False)) + 1
    return [(a, b) for a, b in zip(surge.tolist(), dive.tolist()) if 4 * sums[a:b].max() >= sums.max()]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none.

    The article is the text in the page's ``passages``. Lines that are mostly links count as blank.
    """
    lines = page_lines(page or "")
    length = np.array([len(x.text) * (2 * x.linked <= len(x.text)) for x in lines], np.int64)
    if not length.any():
        return ""
    return "\n".join(lines[i].text for a, b in passages(length) for i in range(a, b) if length[i])


def article_text(page: Column) -> Column:
    """``main_text`` of a column of HTML; null pages are empty."""
    return arrow_udf(lambda pages: pa.array([main_text(p) for p in pages.to_pylist()], pa.string()), "string")(page)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page of ``pages``."""
    pages = corpus_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", article_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
