"""Parse HTML into lines of text and their enclosing elements, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "noscript picture q rp rt ruby s samp script small source span strike strong style sub sup svg time tt u var "
    "wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Block elements used for text content rather than page layout.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
PAGE_LEVEL_TAGS = {"", "html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
# Keywords in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes a layout or a topic, not the element itself.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|with|no)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element and its inherited state. Spans lines ``first`` (inclusive) to ``end`` (exclusive)."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        first_line: int,
    ):
        self.tag = tag
        self.parent = parent
        self.first = first_line
        self.end = first_line
        self.is_unread = tag in SKIPPED_TAGS
        self.is_furniture = tag in BOILERPLATE_TAGS
        self.is_article = tag == "article"
        if attributes.keys() - {"href"}:
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = _NAME_WORD_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", names)
            )
            self.is_furniture |= (
                tag not in PAGE_LEVEL_TAGS
                and not BOILERPLATE_NAMES.isdisjoint(map(str.lower, words))
            )
            self.is_article |= (
                attributes.get("itemprop") == "articleBody"
                or attributes.get("role") == "article"
            )
            self.is_unread |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            self.is_unread |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            self.is_unread |= self.is_furniture and tag in INLINE_TAGS
        self.is_link = tag == "a" and "href" in attributes
        # The nearest block element, the nearest layout container, and a hash of the tags and classes in the DOM path.
        self.block, self.container, self.path = self, self, 0
        if parent:
            self.is_unread |= parent.is_unread
            self.is_link |= parent.is_link
            self.block = parent.block if tag in INLINE_TAGS else self
            self.container = (
                parent.container if tag in INLINE_TAGS or tag in PROSE_TAGS else self
            )
            self.path = hash(
                (
                    parent.container.path,
                    tag,
                    attributes.get("class"),
                    attributes.get("id"),
                )
            )


@dataclass
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    tags: int
    link_chars: int
    block: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("", {}, None, 0)]
        self._open = self.blocks[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag not in INLINE_TAGS and not self._open.is_unread:
            self._end_line()
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_innermost()
        elif tag == "a" and self._open.tag == "a":
            self._close_innermost()
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open = Element(tag, dict(attributes), self._open, len(self.lines))
            self._open_tags[tag] += 1
            if tag not in INLINE_TAGS:
                self.blocks.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in ("p", "br") and not self._open_tags[tag]:
            self.handle_data(" ")
        open_count = self._open_tags[tag]
        # An unmatched inline end tag does not close the enclosing visible block.
        while open_count and self._open_tags[tag] == open_count:
            if (
                tag in INLINE_TAGS
                and self._open.tag not in INLINE_TAGS
                and not self._open.is_unread
            ):
                break
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open.is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open.is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing. An unterminated tag or comment is discarded as markup rather than emitted as text."""
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        while self._open.parent:
            self._close_innermost()
        self._end_line()
        self._open.end = len(self.lines)

    def _close_innermost(self) -> None:
        element = self._open
        if element.tag not in INLINE_TAGS and not element.is_unread:
            self._end_line()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        self._open = element.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text, self._tags, min(self._link_chars, len(text)), self._open.block
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements, both in document order."""
    parser = _LineParser()
    # Replace oversized character references: no code point needs this many digits, and thousands crash the parser.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.blocks
