"""Extracting the main text of web pages from the distribution of text over their lines.

Markup is stripped to one line per block. The text lengths of lines, summed over a sliding
window, surge where the article begins and dive where it ends; what lies between is kept.
Parts whose tags say that they are not the article never become lines; those whose names say so
only count if the text surges nowhere else.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
# Characters in a window from which text surges, and in a line that can open or close it.
SURGE_CHARS, PROSE_CHARS = 90, 30

# Quotes count right after an equals sign only, and whatever a page leaves open ends with the page, so
# no text is read twice. The content of scripts and the like belongs to their tag.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(script|style|noscript|textarea|title|iframe)(?=[\s/>]){_REST}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_REST})(?:>|\Z)|[^<]++|<", re.S | re.I)
_SKIPPED = {"template", "svg", "object", "select", "button"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|masthead|site-header|page-header|share|sharing|social|related|recommended"
    r"|newsletter|subscribe|subscription|signup|login|search|comments?|comment-list|disqus|replies|reply)(?:$|[\s_-])", re.I)
_ASIDE_ROLE = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
           "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_IN_HEAD = {"head", "base", "link", "meta"}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")

# Elements whose end tag may be left out: for each opening tag, those it ends, and the elements it cannot reach out of.
_CELL = {"table", "caption", "td", "th"}
_ENDS = dict.fromkeys(
    ["address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
     "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul"], ({"p"}, _CELL))
_ENDS |= {"li": ({"li", "p"}, _CELL | {"ul", "ol", "menu"})} | dict.fromkeys(["dt", "dd"], ({"dt", "dd", "p"}, _CELL | {"dl"}))
_ENDS |= dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})) | {"tr": ({"tr"}, {"table"})}
_ENDS |= dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot", "tr"}, {"table"}))
_TABLE_PARTS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}


def read_attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by name in lower case; of a repeated name the first one counts."""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(value)))
    return found


def page_tags(page: str):
    """Opening tags outside comments and scripts, each with the text of its attributes."""
    return ((token[3].lower(), token[4]) for token in _TOKEN.finditer(page) if token[3] and not token[2])


def _left_out(tag: str, attributes: str, in_article: bool) -> str:
    """Whether an element is ``never`` part of the article, not by its ``name``, or perhaps not by a ``part``
    of its name; else empty."""
    if tag in _ASIDE or tag == "header" and not in_article:
        return "never"
    if not attributes or tag in ("html", "body", "article", "main"):
        return ""
    has = read_attributes(attributes)
    if ("hidden" in has or has.get("role", "").lower() in _ASIDE_ROLE or has.get("aria-hidden", "").lower() == "true"
            or re.search(r"display\s*:\s*none", has.get("style", ""), re.I)):
        return "never"
    names = f'{has.get("class", "")} {has.get("id", "")}'
    if not _ASIDE_NAME.search(names):
        return ""
    return "name" if any(_ASIDE_NAME.fullmatch(name) for name in names.split()) else "part"


@dataclass
class Line:
    """A block of text: whether it lies inside a marked article, is marked as a paragraph or heading and is
    more than a link; the parts it lies in that are named as something else, outermost first, each with whether
    that is its whole name; and its element and the one around it."""

    text: str
    marked: bool
    prose: bool
    said: bool
    parts: tuple[tuple[bool, int], ...]
    place: tuple[int, ...]


class _Open:
    """The elements open at a point of the page, outermost first."""

    def __init__(self):
        self.tags: list[str] = []
        self.count: Counter[str] = Counter()
        # Blocks within the body by their place among the tags, with a number of their own.
        self.blocks: list[tuple[int, int]] = []
        self.named: list[tuple[int, tuple[bool, int]]] = []
        self.number = 0

    def add(self, tag: str, left_out: str = "") -> None:
        self.number += 1
        if left_out in ("name", "part"):
            self.named.append((len(self.tags), (left_out == "name", self.number)))
        if tag not in _INLINE and tag not in ("html", "body"):
            self.blocks.append((len(self.tags), self.number))
        self.tags.append(tag)
        self.count[tag] += 1

    def end(self, ended: set[str], within: set[str], inline: bool = False) -> bool:
        """End the innermost element of ``ended`` and all inside it, unless one of ``within``,
        or for an ``inline`` one any block, stands between."""
        if not any(self.count[tag] for tag in ended):
            return False
        at = len(self.tags) - 1
        while at >= 0 and self.tags[at] not in ended:
            if self.tags[at] in within or inline and self.tags[at] not in _INLINE:
                return False
            at -= 1
        self.count.subtract(self.tags[at:])
        del self.tags[at:]
        for some in (self.blocks, self.named):
            while some and some[-1][0] >= at:
                some.pop()
        return True

    def opening(self, tag: str) -> None:
        """End what cannot go on after the opening ``tag``."""
        if self.count["head"] and tag not in _IN_HEAD:
            self.end({"head"}, set())
        if tag in _ENDS:
            while self.end(*_ENDS[tag]):
                pass

    def closing(self, tag: str) -> None:
        self.end({tag}, {"table"} - {tag} if tag in _TABLE_PARTS else _CELL, tag in _INLINE)


def text_lines(page: str) -> list[Line]:
    """Blocks of text in page order, without those that are never part of an article."""
    lines: list[Line] = []
    parts: list[str] = []
    open_ = _Open()
    # Place among the open elements of the one that is left out with all inside it.
    aside: int | None = None
    skipped = block = ""
    said = False

    def in_article() -> bool:
        return open_.count["article"] + open_.count["main"] > 0

    def end_line():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, in_article(), block in _PROSE, said, tuple(part for _, part in open_.named),
                              tuple(number for _, number in open_.blocks[-2:])))
        parts.clear()

    for token in _TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if not skipped and aside is None and not token[1] and not token[0].startswith(("<!", "<?")):
                parts.append(token[0])
                said = said or not open_.count["a"] and not token[0].isspace()
            continue
        tag, closing = tag.lower(), bool(token[2])
        if skipped:
            if closing and tag == skipped:
                skipped = ""
            continue
        if tag in _SKIPPED:
            if not closing and not token[4].endswith("/"):
                skipped = tag
            continue
        if tag not in _INLINE:
            end_line()
            said = False
        if closing:
            open_.closing(tag)
        else:
            open_.opening(tag)
        if aside is not None and len(open_.tags) <= aside:
            aside = None
        left_out = ""
        if aside is None:
            left_out = "" if closing or tag in _VOID else _left_out(tag, token[4], in_article())
            if left_out:
                end_line()
            if left_out == "never":
                aside = len(open_.tags)
            elif tag not in _INLINE:
                block = "" if closing else block if tag == "br" else tag
        if not closing and tag not in _VOID:
            open_.add(tag, left_out)
    end_line()
    return lines


def line_sizes(lines: list[Line]) -> list[int]:
    """Text length of each line as the distribution counts it.

    A short line still counts as prose if it is a paragraph or heading, or inside a marked
    article. This holds only on the side of the mark, inside or outside, that has most of the
    page's text: pages also mark teasers and other small items as articles.
    """
    inside = sum(len(line.text) for line in lines if line.marked)
    main = 2 * inside >= sum(len(line.text) for line in lines)
    return [max(len(line.text), PROSE_CHARS) if line.marked == main and (line.marked or line.prose) else len(line.text) for line in lines]


def _surges(sizes: list[int]) -> list[int]:
    """First lines of the windows whose sum is that of an article."""
    return [i for i in range(len(sizes)) if sum(sizes[i:i + WINDOW_LINES]) >= SURGE_CHARS]


def _without_named_parts(lines: list[Line]) -> list[Line]:
    """``lines`` without the parts whose names say that they are not the article.

    Names can mislead: ``has-sidebar`` may name the article itself. While no text surges outside such
    parts, the largest of them is taken for what holds the article, first among those of which only a
    part of the name says otherwise.
    """
    size: Counter[tuple[bool, int]] = Counter()
    for line in lines:
        for part in line.parts:
            size[part] += len(line.text)
    named = set(size)
    kept = [line for line in lines if not line.parts]
    large = [(exact, -chars, number) for (exact, number), chars in size.items() if chars >= SURGE_CHARS]
    for exact, _, number in sorted(large):
        if _surges(line_sizes(kept)):
            break
        part = (exact, number)
        named.discard(part)
        kept = [line for line in lines if named.isdisjoint(line.parts)]
    return kept


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty if the page has no text.

    The article runs from the first line of prose where the window sums surge to the last one
    before they dive for good, and on to the edges of the elements that hold these lines: short
    first and last lines belong to it unless they are mere links. A page whose sums never surge is
    all article.
    """
    lines = _without_named_parts(text_lines(page or ""))
    sizes = line_sizes(lines)
    rich = _surges(sizes)
    if not rich:
        return "\n\n".join(line.text for line in lines)
    prose = [i for i in range(rich[0], min(rich[-1] + WINDOW_LINES, len(sizes))) if sizes[i] >= PROSE_CHARS]
    surge, dive = (prose[0], prose[-1]) if prose else (rich[0], min(rich[-1] + WINDOW_LINES, len(sizes)) - 1)
    first, last = set(lines[surge].place), set(lines[dive].place)
    while surge > 0 and lines[surge - 1].said and not first.isdisjoint(lines[surge - 1].place):
        surge -= 1
    while dive + 1 < len(lines) and lines[dive + 1].said and not last.isdisjoint(lines[dive + 1].place):
        dive += 1
    return "\n\n".join(line.text for line in lines[surge:dive + 1])


def extract_main_text(page: Column) -> Column:
    """Main text of each page; a null page has an empty one."""
    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return extracted(page)
