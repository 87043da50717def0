"""The main text of web pages, found by how text is distributed over their lines.

The markup is stripped and every block of the page becomes a line.  Text in menus, headers,
footers, sidebars, notices, adverts, forms and reader comments counts as no text, and so does
link text for a line's length.  Lengths are summed over a sliding window of lines.  Where the
sum surges from nothing the text begins, where it dives to nothing it ends; all that lies
between is kept.  An ``article`` or ``main`` element that holds
text outside links is kept whole, with its short sections and linked lines.

Defined results: a null or empty page gives the empty text, as does one without any text
outside such parts; a page cut off anywhere keeps what came before the cut.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from habitmart.llm.tables import texts_of, with_arrow_columns

#: A comment, a declaration or a tag; a tag that the page's end cuts off counts as one.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
#: Elements whose content is no markup and no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "select"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line; all others begin and end one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements and ARIA roles that hold no main text.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "button", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu", "menubar"}
#: Words in a class or id that mark such parts, and words that may stand beside them in one name.
#: So "site-footer" is such a part; "has-sidebar", "share-price" and "related-work" are none.
ASIDE_WORDS = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|respond|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|widgets?")
BESIDE = re.compile(r"\d*|area|article|bar|block|bottom|box|buttons?|container|global|google|icons?|inner|left|links?|list|main|page|panel|post|posts|primary|reader|right|secondary|section|site|slot|top|unit|user|wrap|wrapper")
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What an opening tag ends without a closing one, unless one of the second lies between.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr"), ("table",))),
}
#: Elements that keep what is outside them open, whatever ends inside.
CELLS = ("td", "th", "caption", "table", "button")
#: Lines that the sliding window holds.
WINDOW = 3


def _is_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "article", "main") and not inside_article or not attributes:
        return False
    for name, *values in NAMED.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "role":
            if value in ASIDE_ROLES:
                return True
            continue
        for words in (re.split("[-_]+", x) for x in value.split()):
            marks = [ASIDE_WORDS.fullmatch(w) is not None for w in words]
            if any(marks) and all(m or BESIDE.fullmatch(w) for m, w in zip(marks, words)):
                return True
    return bool(HIDDEN.search(attributes))


class _OpenTags:
    """The open elements; finds the last one of a kind without looking through all."""

    def __init__(self):
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def last(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def open(self, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)

    def cut(self, place: int) -> None:
        """End the element at ``place`` and all in it."""
        while len(self.tags) > place:
            self.places[self.tags.pop()].pop()
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()

    def end_before(self, tag: str) -> None:
        """End what the opening ``tag`` ends by itself."""
        if tag in INLINE:
            return
        paragraph = self.last(("p",))
        if paragraph > self.last(CELLS):
            self.cut(paragraph)
        if tag in ENDS:
            ended, between = ENDS[tag]
            # The outermost of these, such as the row around a cell.
            places = [x for x in (self.last((t,)) for t in ended) if x > self.last(between)]
            if places:
                self.cut(min(places))

    def close(self, tag: str) -> None:
        place = self.last((tag,))
        outside = self.blocks[-1] if tag in INLINE and self.blocks else self.last(CELLS) if tag not in (*CELLS, "tr", "tbody", "thead", "tfoot") else -1
        if place > outside:
            self.cut(place)


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """The page's lines in order, each with the length of its text outside links.

    A heading counts in full.  The third value numbers the outermost ``article`` or ``main``
    element around the line, from 1; it is 0 outside.  A part that holds no main text leaves an
    empty line; an element around the page's articles is no such part, whatever its name.
    """
    lines: list[tuple[str, int, int, int]] = []  # the last: the innermost side part around it
    words: list[str] = []
    linked = 0
    stack = _OpenTags()
    link_at = -1  # how many elements were open where the open link began
    muted_at = -1  # the place of an open side part within a line
    sides: list[int] = [-1]  # each side part's outer one; the first stands for none
    open_sides: list[tuple[int, int]] = []  # place and number of the open ones
    wholes: list[tuple[int, int]] = []  # outermost articles and main elements: number, side part around it
    inside_at = -1  # the place of the open one
    at = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            heading = stack.last(HEADINGS) >= 0
            lines.append((text, len(text) if heading else max(0, len(text) - linked), len(wholes) if inside_at >= 0 else 0, open_sides[-1][1] if open_sides else 0))
        words.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and muted_at < 0:
            piece = unescape(piece)
            words.append(piece)
            if link_at >= 0:
                linked += len(piece)

    def settle() -> None:
        """Note what has ended with the elements that were closed."""
        nonlocal link_at, muted_at, inside_at
        depth = len(stack.tags)
        if link_at > depth:
            link_at = -1
        if muted_at >= depth:
            muted_at = -1
        if inside_at >= depth:
            inside_at = -1
        while open_sides and open_sides[-1][0] >= depth:
            end_line()
            open_sides.pop()

    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            end_line()
        if tag == "a":
            link_at = -1
        if closing:
            stack.close(tag)
            settle()
        elif tag not in VOID and not attributes.endswith("/"):
            stack.end_before(tag)
            settle()
            if not _is_aside(tag, attributes, inside_at >= 0):
                pass
            elif tag in INLINE:
                muted_at = muted_at if muted_at >= 0 else len(stack.tags)
            else:
                sides.append(open_sides[-1][1] if open_sides else 0)
                open_sides.append((len(stack.tags), len(sides) - 1))
            if tag in ("article", "main") and inside_at < 0:
                wholes.append((len(wholes) + 1, open_sides[-1][1] if open_sides else 0))
                inside_at = len(stack.tags)
            stack.open(tag)
            if tag == "a":
                link_at = len(stack.tags)
    if not html[at:].startswith("<"):
        add(html[at:])
    end_line()

    around = set()  # side parts that hold the articles, if none stands outside such parts
    if all(side for _, side in wholes):
        for _, side in wholes:
            while side > 0 and side not in around:
                around.add(side)
                side = sides[side]
    dropped = [False]
    for number, outer in enumerate(sides[1:], 1):
        dropped.append(number not in around or dropped[outer])
    return [("", 0, 0) if dropped[side] else (text, length, inside) for text, length, inside, side in lines]


def main_text(html: str) -> str:
    """The page's main text, a line for each block."""
    lines = page_lines(html)
    lengths = [length for _, length, _ in lines]
    wholes = {inside for _, length, inside in lines if inside and length}
    ends = [0]
    for length in lengths:
        ends.append(ends[-1] + length)
    # Text between a surge (a line holds text again) and a dive (the window ahead holds none).
    kept = set()
    flows = False
    for i, length in enumerate(lengths):
        flows = bool(length) or flows and ends[min(i + WINDOW, len(lengths))] > ends[i]
        if flows:
            kept.add(i)
    return "\n".join(x for i, (x, _, inside) in enumerate(lines) if x and (i in kept or inside in wholes))


def extract_main_text(frame: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of the pages in ``html``."""
    column = frame.columns.index(html)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(main_text, texts_of(batch.column(column))), pa.string())]

    return with_arrow_columns(frame, [T.StructField(text, T.StringType())], compute)
