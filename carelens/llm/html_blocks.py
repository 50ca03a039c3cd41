"""Parse HTML, even if malformed, into blocks of visible text with references to their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby "
    "s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Elements with optional end tags that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>|\Z))"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_RE = re.compile(r"(?<=&#)0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the half-open range `[first, end)` of block indices it contains."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    holder: Element | None
    in_link: bool
    first: int
    end: int = 0


class TextBlock(NamedTuple):
    """Text between two block-level tags: the enclosing element, and each decoded text run with its innermost element."""

    element: Element
    runs: list[tuple[str, Element]]


class Page:
    """A parsed page, with `elements` in pre-order and `blocks` in document order. Parsing takes linear time."""

    def __init__(self, html: str) -> None:
        self._top = Element("html", {}, None, None, False, 0)
        self._top.holder = self._top
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self.elements = [self._top]
        self.blocks: list[TextBlock] = []

        offset = 0
        for match in _MARKUP_RE.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, slash, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._add_tag(tag, attributes, closes=bool(slash))
        self._add_text(html[offset:])
        self._end_block()
        while self._top:
            self._pop()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references to avoid Python's int conversion limit; eight digits already exceed Unicode's range.
            text = unescape(
                _OVERLONG_CHARREF_RE.sub(r"0\1", text) if "&#" in text else text
            )
        self._runs.append((text, self._top))

    def _add_tag(self, tag: str, attributes: str, closes: bool) -> None:
        inline = tag in _INLINE_TAGS
        if not inline:
            self._end_block()
        if closes:
            while self._open[tag] and self._pop() != tag:
                pass
        elif tag not in _VOID_TAGS and not (
            tag in ("svg", "a") and attributes.endswith(('"/', "'/", " /"))
        ):
            while not inline and (
                self._top.holder.tag == "p"
                or self._top.holder.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._push(tag, attributes, inline)

    def _push(self, tag: str, attributes: str, inline: bool) -> None:
        values = {
            name.lower(): "".join(value).lower()
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        in_link = self._top.in_link or (tag == "a" and "href" in values)
        self._top = Element(
            tag, values, self._top, self._top.holder, in_link, len(self.blocks)
        )
        if not inline:
            self._top.holder = self._top
        self.elements.append(self._top)
        self._open[tag] += 1

    def _pop(self) -> str:
        closed, self._top = self._top, self._top.parent
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if self._runs:
            if any(text and not text.isspace() for text, _ in self._runs):
                self.blocks.append(TextBlock(self._top.holder, self._runs))
            self._runs = []
