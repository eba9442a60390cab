"""Parse raw HTML into a tree of block elements and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that don't interrupt a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag, and those whose content is never rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that make up body text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())
# Tags, and keywords in class, id or role, that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related share sidebar social "
    "subscribe widget".split()
)
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 100

_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes that describe an element's topic or features, such as ``tag-cookies``, rather than its purpose.
_TOPIC_CLASS_RE = re.compile(r"(?<!\S)(?:category|tag|topic|has|no|with|without)-\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)

# Sentinel ``names`` value for hidden elements.
HIDDEN = "hidden"


class Page(NamedTuple):
    """A page's block elements and text blocks, both in document order. Element 0 is the body.

    An element is ``(parent, tag, names)``, where ``names`` holds the words in its class, id and role. A block is
    ``(element, text, linked)``, where ``linked`` is true if most of the text is link text.
    """

    elements: list[tuple[int, str, str]]
    blocks: list[tuple[int, str, bool]]


def _extract_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """Return the words in an element's class, id and role, ignoring anchor ids, which only repeat a heading's text."""
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style") or ""):
        return HIDDEN
    classes, element_id, role = (
        attributes.get(key) or "" for key in ("class", "id", "role")
    )
    is_anchor = tag in HEADING_TAGS or (
        tag == "section"
        and "-" in element_id
        and not classes
        and "comment" not in element_id
    )
    return " ".join(
        _NAME_WORD_RE.findall(
            f"{_TOPIC_CLASS_RE.sub('', classes)} {'' if is_anchor else element_id} {role}"
        )
    ).lower()


class _HiddenElementStack:
    """Tracks the open elements inside a hidden subtree."""

    def __init__(self):
        self.tags: list[str] = []
        self._counts = Counter()

    def open(self, tag: str) -> None:
        if tag not in VOID_TAGS:
            self.tags.append(tag)
            self._counts[tag] += 1

    def close(self, tag: str) -> bool:
        """Close the innermost open ``tag`` element and its descendants. Return whether one was open."""
        n_open = self._counts[tag]
        while n_open and self._counts[tag] == n_open:
            self._counts[self.tags.pop()] -= 1
        return n_open > 0


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([(-1, "body", "")], [])
        self._open = [("body", 0)]
        self._unseen = _HiddenElementStack()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def end_block(self) -> None:
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                self.page.blocks.append(
                    (self._open[-1][1], text, 2 * self._linked > len(text))
                )
            self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = _extract_element_names(tag, dict(attrs)) if attrs else ""
        if self._unseen.tags or tag in INVISIBLE_TAGS:
            self._unseen.open(tag)
        elif tag in INLINE_TAGS:
            if names == HIDDEN or not ADVERT_WORDS.isdisjoint(names.split()):
                self._unseen.open(tag)
            else:
                self._in_link |= tag == "a"
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in ("html", "head", "body"):
            self.end_block()
            if tag not in VOID_TAGS:
                self._start_element(tag, names)

    def _start_element(self, tag: str, names: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        parent = self._open[min(len(self._open), _MAX_DEPTH) - 1][1]
        self._open.append((tag, len(self.page.elements)))
        self.page.elements.append((parent, tag, names))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen.tags and self._unseen.close(tag):
            return
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        depths = range(len(self._open) - 1, max(0, len(self._open) - _MAX_DEPTH), -1)
        depth = next((depth for depth in depths if self._open[depth][0] == tag), None)
        # An unclosed hidden element is implicitly closed with its enclosing element.
        if self._unseen.tags and (depth or tag == "head"):
            self._unseen = _HiddenElementStack()
        if not self._unseen.tags and (depth or tag == "p"):
            self.end_block()
            del self._open[depth or len(self._open) :]

    def handle_data(self, data: str) -> None:
        if not self._unseen.tags:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises an error for unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Page:
    """Leniently parse any text as HTML, decoding character references and collapsing whitespace in each block."""
    parser = _PageParser()
    # Python rejects integer strings with thousands of digits, and such a character reference is out of range anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.page
