"""Main text of web pages by the distribution of text over blocks of lines.

Markup is stripped so that every block element starts a line, and parts that never belong to
an article (menus, footers, forms, adverts and the like) are left out. Summing the text
lengths over a sliding window of lines gives a curve that surges where the article begins and
dives where it ends; all text between the first surge and the last dive is kept. An article
element that holds most of that text sets its ends exactly.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that keep running text on one line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements around an article, never part of its text.
ASIDE = frozenset("nav header footer aside form button select menu dialog".split())
# Words in a class, id or role that mark such parts in pages built from plain elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu nav navbar "
    "navigation newsletter notice notices popup promo related respond share sharing sidebar "
    "social sponsor sponsored subscribe widget".split())
# Reader comments can be longer than the article, so their length says nothing.
COMMENTS = frozenset("comment comments disqus respond".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# How surely a part lies beside the article: by its element, by its name, or by a form or a
# word within a name ("has-sidebar"), which may as well stand around the whole page.
FIXED, NAMED, LOOSE = 1, 2, 3

# Elements whose start ends an open paragraph.
ENDS_P = frozenset("address article aside blockquote center details dialog dd dir div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
                   "li main menu nav ol p pre search section summary table ul".split())
# Open elements that the start of another one ends, and where the search for them stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}),
        "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))}
TABLE = frozenset("table thead tbody tfoot tr td th caption".split())
CELLS = frozenset("table td th caption".split())


def _aside(name: str, attributes: str) -> int:
    """How surely an element lies beside the article; 0 if nothing says so."""
    if name in ASIDE:
        return LOOSE if name == "form" else FIXED
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return 0
    kind = 0
    for value in _NAMED.findall(attributes):
        for label in value.strip("\"'").split():
            words = ASIDE_NAMES.intersection(w.lower() for w in _WORD.findall(label))
            if label.lower() in words or words & COMMENTS:
                return NAMED
            kind = LOOSE if words else kind
    return kind


def _last_open(stack: list[tuple], names, stops) -> int:
    """Place of the innermost open element of ``names``, or -1 if one of ``stops`` is nearer."""
    for at in range(len(stack) - 1, -1, -1):
        if stack[at][0] in names:
            return at
        if stack[at][0] in stops:
            break
    return -1


def text_lines(page: str) -> tuple[list[tuple[str, int, int, int, int]], list[tuple[int, int]]]:
    """Lines of a page that have text, and the parts that may lie beside the article.

    A line is (text, length, length of its link text, part, article element), a part is
    (part around it, kind). Part 0 is the page; article 0 means outside of such elements,
    and one inside another counts as the outer one. Elements end where HTML ends them, also
    without an end tag.
    """
    lines, parts, texts = [], [(0, 0)], []
    stack: list[tuple[str, int, int]] = []
    opened = Counter()
    size = linked = part = article = articles = at = 0
    link = False

    def close():
        nonlocal size, linked
        if size:
            lines.append(("".join(texts), size, linked, part, article))
        texts.clear()
        size = linked = 0

    def end(place: int):
        nonlocal part, article
        if place >= 0:
            if stack[place][1] != part:
                close()
            _, part, article = stack[place]
            opened.subtract(name for name, _, _ in stack[place:])
            del stack[place:]

    for found in [*_MARKUP.finditer(page), None]:
        piece = page[at:found.start() if found else len(page)]
        if piece:
            texts.append(piece)
            length = len(piece.strip())
            size += length
            linked += length if link else 0
        if found is None:
            break
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        inline = name in INLINE
        if not inline:
            close()
            link = link and name == "br"
        if found[2]:
            link = link and name != "a"
            if not opened[name]:
                continue
            if inline:
                top = len(stack) - 1
                while top >= 0 and stack[top][0] in INLINE and stack[top][0] != name:
                    top -= 1
                end(top if top >= 0 and stack[top][0] == name else -1)
            else:
                end(_last_open(stack, (name,), ("table",) if name in TABLE else
                               ("ul", "ol", *CELLS) if name == "li" else CELLS))
            continue
        if name in ENDS:
            end(_last_open(stack, *ENDS[name]))
        if opened["p"] and name in ENDS_P:
            end(_last_open(stack, ("p",), CELLS))
        link = link or name == "a"
        if name in VOID:
            continue
        stack.append((name, part, article))
        opened[name] += 1
        kind = _aside(name, found[4])
        if kind:
            close()
            parts.append((part, kind))
            part = len(parts) - 1
        elif name in ("article", "main") and not article:
            articles += 1
            article = articles
    close()
    return lines, parts


def shown_parts(lines: list[tuple], parts: list[tuple[int, int]]) -> list[bool]:
    """Which parts belong to the page's text after all, because they stand around it.

    A loosely marked part does if it holds most of the text. A named one does only if next
    to nothing would be left without it.
    """
    shown = [True] + [False] * (len(parts) - 1)
    if len(parts) == 1:
        return shown
    own = [0] * len(parts)
    with_article = set()
    for _, size, linked, part, article in lines:
        own[part] += size - linked
        if article:
            with_article.add(part)
    near, full = own[:], own[:]
    for part in range(len(parts) - 1, 0, -1):
        around, kind = parts[part]
        near[around] += near[part] if kind == LOOSE else 0
        full[around] += full[part] if kind != FIXED else 0
    whole = near[0]
    while True:
        for part, (around, kind) in enumerate(parts):
            if kind == LOOSE and shown[around] and 2 * near[part] > whole:
                shown[part] = True
        seen = [part for part, show in enumerate(shown) if show]
        if sum(own[part] for part in seen) >= SURGE or with_article.intersection(seen):
            return shown
        hidden = [part for part, (around, kind) in enumerate(parts)
                  if kind > FIXED and shown[around] and not shown[part]]
        largest = max(hidden, key=full.__getitem__, default=0)
        if not largest or full[largest] < SURGE or 2 * full[largest] <= full[0]:
            return shown
        shown[largest] = True
        whole += near[largest] if parts[largest][1] == NAMED else 0


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def surge_and_dive(sizes: np.ndarray, menu: np.ndarray) -> tuple[int, int]:
    """First line of the first surge of text and the line after the last dive.

    ``menu`` marks lines of mostly link text; ``WINDOW`` of them in a row are a menu and
    count as empty. On a page with less than a paragraph the highest point is the surge.
    """
    weights = sizes.copy()
    for start, stop in _runs(menu):
        if stop - start >= WINDOW:
            weights[start:stop] = 0
    sums = np.convolve(weights, np.ones(WINDOW, int))[WINDOW - 1:]
    least = min(SURGE, sums.max())
    surges = [run for run in _runs(weights > 0) if sums[run[0]:run[1]].max() >= least]
    return (surges[0][0], surges[-1][1]) if surges else (0, 0)


def main_text(page: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    lines, parts = text_lines(page or "")
    shown = shown_parts(lines, parts)
    lines = [line for line in lines if shown[line[3]]]
    if not lines:
        return ""
    sizes, linked, _, articles = np.array([line[1:] for line in lines]).T
    surge, dive = surge_and_dive(sizes, (2 * linked > sizes) & (articles == 0))
    kept = np.zeros(len(lines), bool)
    kept[surge:dive] = True
    held = np.bincount(articles[kept], sizes[kept], minlength=1)
    if 2 * held[1:].max(initial=0) > held.sum():
        kept = articles > 0
    text = " ".join(line[0] for line, keep in zip(lines, kept) if keep)
    return " ".join(html.unescape(text).split())


def _extract(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["kept"], pa.array(map(main_text, batch["page"].to_pylist()), pa.string())],
            names=["kept", "main_text"])


def page_texts(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """``main_text`` of every page, with the columns named in ``keep``.

    The whole page is read. Character references are decoded and white space, also between
    blocks, becomes one space. Null and empty pages, and pages without an article, have an
    empty text; repeated rows come back as often as they are there.
    """
    rows = pages.select(F.struct(*keep).alias("kept"), F.col(html_column).alias("page"))
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"kept {kept}, main_text string").select(
        "kept.*", "main_text")
