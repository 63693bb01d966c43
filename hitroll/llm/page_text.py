"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block of a page is a line. Menus, footers, forms,
adverts, comments and the like are lines without length. Text lengths are summed over
windows of ``WINDOW`` lines: where the sum rises from zero the text surges, where it falls
back to zero it dives. Lines inside and outside of article and main elements are looked at
apart. The stretches inside are the text, unless much more surges outside, as on a page with
a long story beside a teaser. Of the stretches outside those are kept that have a window of
``ENOUGH`` characters, or else the longest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
ENOUGH = 80
#: Characters outside an article element, at least and as a multiple of those inside, that make them the text.
STORY, LONGER = 400, 4

#: Elements whose content is never text, and elements that hold no part of an article.
RAW = {"script", "style", "template", "noscript", "svg", "annotation", "iframe", "object", "canvas", "textarea", "title"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words in class, id or role that mark such elements.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc",
    "sidebar", "aside", "widget", "related", "recommended", "share", "sharing", "social", "tags",
    "header", "masthead", "footer", "copyright", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal",
    "newsletter", "subscribe", "subscription", "signup", "login", "search", "form",
    "comment", "comments", "commentlist", "disqus", "respond", "replies", "reply",
    "complementary", "contentinfo", "dialog", "hidden",
}
#: Words that say no more than where an aside stands or what it is built of, as in "site-footer".
FRAME_WORDS = {"site", "box", "bar", "list", "item", "items", "links", "buttons", "container", "wrapper", "area", "block", "top", "bottom"}
#: Elements whose id can mark an aside. On others, such as headings and sections, it is a place to link to.
BOXES = {"div", "ul", "ol", "table", "td"} | ASIDE
#: Elements that the words above don't apply to, as they hold the whole page or article.
WHOLE = {"html", "body", "main", "article"}
#: Elements that stand within a line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input",
    "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "msup", "msub", "msubsup", "mfrac", "msqrt", "mroot",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without content, which never end.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
#: The rest of a comment; one may also end right where it starts.
COMMENT_END = re.compile(r"-?>|(?s:.*?)--!?>")
TAG_END = re.compile(r"""(?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+>""")
NAMED = re.compile(r"""(?i)(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")


@lru_cache(maxsize=10_000)
def _marked_aside(attributes: str, box: bool) -> bool:
    """Whether a whole class, role or, on a ``box``, id is made up of words for asides ("cookie-notice", not "no-sidebar")."""
    for m in NAMED.finditer(attributes):
        kind, *values = m.groups()
        if box or kind.lower() != "id":
            for value in next(filter(None, values), "").lower().split():
                words = set(re.split(r"[^a-z]+", value)) - {""}
                if words <= ASIDE_WORDS | FRAME_WORDS and words & ASIDE_WORDS:
                    return True
    return False


def lines_of(html: str) -> list[tuple[str, bool, bool]]:
    """Each block's text with white space settled, whether it can be article text, and whether it is in an article element."""
    held: list[str] = []
    #: Each line's text, innermost aside (or -1), whether it is in an article, and characters outside links.
    lines: list[tuple[str, int, bool, int]] = []
    #: Each aside's outer one (or -1), and whether it is one whatever it holds.
    asides: list[tuple[int, bool]] = []
    #: Asides not yet closed: number, element, and how many elements of that name were open with it.
    inside: list[tuple[int, str, int]] = []
    opened: Counter[str] = Counter()
    latest: defaultdict[str, list[int]] = defaultdict(list)
    articles, at, plain, link, heading = 0, 0, 0, False, False

    def line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(held)).split())
        if text:
            # The headings in an article's own header are part of it.
            around = inside[:-1] if heading and articles and inside and inside[-1][1] == "header" else inside
            lines.append((text, around[-1][0] if around else -1, articles > 0, min(plain, len(text))))
        held.clear()
        plain = 0

    def hold(text: str) -> None:
        nonlocal plain
        held.append(text)
        plain += 0 if link else len(text.strip())

    while tag := TAG.search(html, at):
        hold(html[at : tag.start()])
        comment, closing, name = tag.groups()
        if comment:
            end = COMMENT_END.match(html, tag.end())
            at = end.end() if end else len(html)
            continue
        stop = TAG_END.match(html, tag.end())
        end = stop.end() if stop else html.find(">", tag.end()) + 1
        attributes, at = html[tag.end() : end - 1], end or len(html)
        if not name:
            continue
        name = name.lower()
        if name in RAW and not closing:
            if not attributes.endswith("/"):
                close = re.compile(rf"(?i)</{re.escape(name)}\b[^>]*>").search(html, at)
                at = close.end() if close else len(html)
            continue
        if name == "a":
            link = not closing
        if name == "br":
            held.append(" ")
        if name in WHOLE:
            line()
            if name == "article" or name == "main":
                articles = max(0, articles + (-1 if closing else 1))
            inside.clear()  # what is still open was never closed
            latest.clear()
            continue
        if name in EMPTY:
            if name not in INLINE:
                line()
            continue
        opened[name] += -1 if closing else 1
        ends = closing and latest[name] and opened[name] < inside[latest[name][-1]][2]
        starts = not closing and (name in ASIDE or _marked_aside(attributes, name in BOXES))
        if ends or starts or name not in INLINE:
            line()
        if name in HEADINGS:
            heading = not closing
        if ends:
            first = latest[name][-1]
            for _, other, _ in inside[first:]:
                latest[other].pop()
            del inside[first:]
        elif starts:
            latest[name].append(len(inside))
            asides.append((inside[-1][0] if inside else -1, name in ASIDE and name != "form"))
            inside.append((len(asides) - 1, name, opened[name]))
    hold(html[at:])
    line()

    # An aside that holds most of the page's text is no aside; what its element's name tells is sure.
    sizes = [0] * (len(asides) + 1)
    for _, aside, _, size in lines:
        sizes[aside] += size
    for i in reversed(range(len(asides))):
        outer, sure = asides[i]
        sizes[outer] += 0 if sure else sizes[i]
    dropped = [False] * (len(asides) + 1)
    for i, (outer, sure) in enumerate(asides):
        dropped[i] = dropped[outer] or sure or 2 * sizes[i] <= sizes[-1]
    return [(text, not dropped[aside], within) for text, aside, within, _ in lines]


def stretches(sizes: list[int], window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """(surge, dive, peak, total) of each stretch of text: its lines, its fullest window and its length."""
    out, surge, peak, total = [], None, 0, 0
    for i in range(len(sizes) + 1):
        block = sum(sizes[i : i + window])
        if block and surge is None:
            surge, peak, total = i, 0, 0
        elif not block and surge is not None:
            out.append((surge, i, peak, total))
            surge = None
        peak = max(peak, block)
        total += sizes[i] if i < len(sizes) else 0
    return out


def main_text(html: str | None, window: int = WINDOW, enough: int = ENOUGH) -> str:
    """The page's main text, its blocks parted by an empty line; empty if there is none."""
    lines = lines_of(html or "")
    inside, outside = (stretches([len(text) * (own and within == side) for text, own, within in lines], window) for side in (True, False))
    length = lambda found: sum(total for *_, total in found)
    stories = [s for s in outside if s[2] >= enough]
    in_article = bool(inside) and length(stories) < max(STORY, LONGER * length(inside))
    kept = inside if in_article else stories or sorted(outside, key=lambda s: -s[3])[:1]
    return "\n\n".join(text for a, b, *_ in kept for text, own, within in lines[a:b] if own and within == in_article)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every page's whole ``html`` in column ``into`` instead of ``html``.

    A null or empty page has an empty text. A column that is named like ``into`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, into)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, into])

    return pages.select(*kept, html).mapInArrow(extract, pages.select(*kept).schema.add(into, "string"))
