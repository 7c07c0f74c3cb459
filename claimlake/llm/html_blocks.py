"""Parse an HTML page into text blocks, each linked to its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML void elements, inline elements, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
}

_OPEN_MARKUP = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and such character references are invalid anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its classes, id and role."""

    tag: str
    names: str = ""
    parent: "Element | None" = field(default=None, repr=False)


@dataclass(slots=True)
class TextBlock:
    """A run of text directly inside an element, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (parents first) and text blocks in order. Tolerates malformed markup like a browser."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    # An unterminated tag or comment consumes the rest of the page. close() would reparse it from every ``<`` in it.
    if not _OPEN_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._unseen_tag = ""
        self._unseen_open = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        if self._unseen_tag:
            self._unseen_open[tag] += 1
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _VOID_TAGS:
            pass
        elif tag in _IGNORED_TAGS or tag in _INLINE_TAGS and _is_hidden(attributes):
            self._unseen_tag, self._unseen_open = tag, Counter([tag])
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self._open_element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag:
            if self._unseen_open[tag]:
                self._unseen_open[tag] -= 1
                self._unseen_tag = (
                    self._unseen_tag if self._unseen_open[self._unseen_tag] else ""
                )
                return
            if not self._open[tag]:
                return
            self._unseen_tag = ""
        if tag == "a":
            self._in_link = False
        elif self._open[tag] and tag not in ("body", "html"):
            while self._close_element() != tag:
                pass
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._current, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _open_element(self, tag: str, attributes: dict) -> None:
        self.end_block()
        while self._current.tag in ("p", "head") or tag in _IMPLICITLY_CLOSED_BY.get(
            self._current.tag, ()
        ):
            self._close_element()
        names = [attributes.get(name) for name in ("class", "id", "role")] + [
            "hidden"
        ] * _is_hidden(attributes)
        self._current = Element(tag, " ".join(filter(None, names)), self._current)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close_element(self) -> str:
        self.end_block()
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed.tag


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
