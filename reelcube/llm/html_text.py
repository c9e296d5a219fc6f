"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped to lines, one for each block of text. The text lengths in a sliding
window of lines rise sharply where the article begins and fall where it ends; the lines
between such a surge and the next dive are the main text.

Markup only gives hints. Elements that by name or class hold no article text are left
out, unless the article or most of the page's text is inside. Short lines before a surge
or after a dive still belong to the text if they stand in the same element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines
SURGE_CHARS = 80
SURGE_SHARE = 0.25  # of the largest window of the page

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))", re.IGNORECASE)
# Elements that hold no article text, by name and by words in their class, id or role.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_WORDS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo|promoted|related|replies|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])",
    re.IGNORECASE,
)
ARTICLE = frozenset(("article", "main"))
COMMENT = re.compile(r"(?<![\w-])comment(?!s)", re.IGNORECASE)
PARAGRAPHS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
COPYRIGHT = re.compile(r"©|\(c\)\s|copyright\s+(?:©|\(c\)|\d{4})", re.IGNORECASE)
# Elements that group blocks; others, such as lists, are a part of the text around them.
GROUPS = frozenset("article aside body center div footer form header html main nav section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IN_HEAD = frozenset("base head link meta".split())
IN_PARAGRAPH = frozenset("audio button canvas input map object optgroup option output picture select source video".split())
# Elements that end where the next of their kind begins, and those that this doesn't reach beyond.
SIBLINGS = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(("tr",), (("tr",), ("table",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
}
CELLS = frozenset("caption table td th".split())
TABLE = CELLS | {"tbody", "tfoot", "thead", "tr"}


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    group: int  # the element that groups it with other lines
    row: int  # for text directly in such an element, the one around that, else -1
    in_article: bool
    heading: bool


class Element(NamedTuple):
    name: str
    group: int
    outer: int  # the group around its group
    aside: int  # innermost element around that may be left out, 0 if none
    in_article: bool


def names_of(attributes: str) -> str:
    """The words of an element's class, id and role."""
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes))


def names_aside(names: str, whole: bool) -> bool:
    """Whether the names tell that an element holds no article text; with ``whole``, one name in all its parts."""
    if not whole:
        return ASIDE_WORDS.search(names) is not None
    return any(all(map(ASIDE_WORDS.fullmatch, re.split("[-_]+", name))) for name in names.split())


def page_lines(html: str) -> list[Line]:
    """The page's blocks of text, without elements beside the article."""
    lines: list[tuple[Line, int]] = []
    parts: list[str] = []
    plain = position = links = groups = 0
    stack = [Element("", 0, -1, 0, False)]
    places: dict[str, list[int]] = {}  # of each name's open elements in the stack
    around = [0]  # for each element that may be left out, the next such element around it
    holds_article = [False]

    def end_block() -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(parts)).split()):
            top = stack[-1]
            if not top.in_article and COPYRIGHT.match(text):
                plain = 0
            row = top.outer if top.name in GROUPS else -1
            lines.append((Line(text, plain, top.group, row, top.in_article, top.name in HEADINGS), top.aside))
        parts.clear()
        plain = 0

    def innermost(names: Iterable[str]) -> int:
        return max((places[name][-1] for name in names if places.get(name)), default=0)

    def pop() -> None:
        places[stack.pop().name].pop()

    def close(names: tuple[str, ...], bounds: frozenset[str] | tuple[str, ...]) -> None:
        """End the innermost open element of these names, unless a bound is inside it, and all in it."""
        last = innermost(names)
        if last and last >= innermost(bounds):
            while len(stack) > last:
                pop()

    for tag in TAG.finditer(html, 0, html.rfind(">") + 1):
        piece = html[position : tag.start()]
        parts.append(piece)
        plain += 0 if links else len(piece.strip())
        position = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            links = max(0, links + (-1 if tag[2] else 1)) if name == "a" else links
            parts.append(" " if name == "br" else "")
            continue
        end_block()
        links = 0
        if tag[2]:
            close((name,), () if name in TABLE else ("ul", "ol", *CELLS) if name == "li" else CELLS)
            continue
        if stack[-1].name == "p" and name not in IN_PARAGRAPH or stack[-1].name == "head" and name not in IN_HEAD:
            pop()
        if name in SIBLINGS:
            close(*SIBLINGS[name])
        if name in VOID:
            continue
        _, group, outer, aside, in_article = stack[-1]
        names = names_of(tag[4]) if tag[4] else ""
        if name in ARTICLE and not COMMENT.search(names):
            in_article = True
            while aside and not holds_article[aside]:
                holds_article[aside] = True
                aside = around[aside]
            aside = stack[-1].aside
        elif name not in ("html", "body") and (
            name in ASIDE
            or name == "header" and not in_article
            or name in ARTICLE
            or names_aside(names, whole=in_article and name in PARAGRAPHS)
        ):
            around.append(aside)
            holds_article.append(False)
            aside = len(around) - 1
        if name in GROUPS and not (stack[-1].in_article and in_article):
            groups += 1
            group, outer = groups, group
        places.setdefault(name, []).append(len(stack))
        stack.append(Element(name, group, outer, aside, in_article))
    parts.append(html[position:])
    plain += 0 if links else len(parts[-1].strip())
    end_block()

    sizes = [0] * len(around)
    for line, aside in lines:
        sizes[aside] += line.plain
    for aside in range(len(around) - 1, 0, -1):
        sizes[around[aside]] += sizes[aside]
    # Without a marked article, the text is where most of the page's characters are.
    most = max(SURGE_CHARS, sizes[0] / 2) if not any(line.in_article for line, _ in lines) else sizes[0] + 1
    left_out = [False]
    for aside in range(1, len(around)):
        left_out.append(left_out[around[aside]] or not holds_article[aside] and sizes[aside] < most)
    return [line for line, aside in lines if not left_out[aside]]


def text_stretches(lengths: np.ndarray) -> list[tuple[int, int]]:
    """First and last lines of the stretches between a surge of the window sums and the next dive."""
    windows = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # from each line on
    high = windows >= max(1, min(SURGE_CHARS, SURGE_SHARE * windows.max()))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], high, [False])).astype(np.int8)))
    stretches = []
    for first, end in edges.reshape(-1, 2).tolist():
        # A window rises before its first long line is reached, and falls after the last.
        rise = np.flatnonzero(lengths[first : first + WINDOW] * WINDOW >= windows[first])[0]
        fall = np.flatnonzero(lengths[end - 1 : end - 1 + WINDOW] * WINDOW >= windows[end - 1])[-1]
        stretches.append((first + int(rise), end - 1 + int(fall)))
    return stretches


def main_text(html: str | None) -> str:
    """Blocks of the article, one a line; empty if the page has none."""
    lines = page_lines(html or "")
    if sum(line.plain for line in lines if line.in_article) >= SURGE_CHARS:
        # Beside a marked article only a title is a part of the text.
        lines = [line for line in lines if line.in_article or line.heading]
    if not lines:
        return ""
    stretches = text_stretches(np.array([line.plain for line in lines]))
    ends = [lines[k] for k in sorted({k for stretch in stretches for k in stretch})]
    groups = {line.group for line in ends}
    # Elements side by side are paragraphs if several of them hold long text.
    counts = Counter(line.row for line in ends)
    rows = {row for row, count in counts.items() if count > 1 and row != -1}

    def beside(line: Line) -> bool:
        return line.group in groups or line.row in rows

    kept = [beside(line) and (line.in_article or 2 * line.plain >= len(line.text)) for line in lines]
    # Short lines between two stretches of one element are a part of its text.
    joined = stretches[:1]
    for first, last in stretches[1:]:
        a, b = lines[joined[-1][1]], lines[first]
        if a.group == b.group or a.row == b.row != -1:
            joined[-1] = (joined[-1][0], last)
        else:
            joined.append((first, last))
    for first, last in joined:
        for k in range(first, last + 1):
            kept[k] = lines[k].plain > 0 or lines[k].group in groups
    for k in range(len(lines) - 2, -1, -1):
        kept[k] = kept[k] or lines[k].heading and kept[k + 1]
    return "\n".join(line.text for line, keep in zip(lines, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page_id, url, text, n_chars)``, one for each row of ``pages``.

    Character references are decoded, white space within a block is one space, and
    blocks are joined by line breaks. Pages that are null, empty or without running
    text have an empty text.
    """

    @F.arrow_udf("string")
    def article(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], pa.string())

    return pages.select("page_id", "url", article("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
