"""Parse a web page into lines of text and their enclosing elements using a streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their effect on text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "picture q rp rt ruby s samp script select small source span strike strong style sub sup svg time tt u var "
    "wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("html body main article section div td form center".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# On these tags, "header" in a class or id refers to a section or table header, not the page header.
TITLE_TAGS = HEADING_TAGS | {"thead", "tr", "th"}

# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifier and topic classes, such as "has-comments" or "tag-social", do not mark an element as boilerplate.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag)[-_]\S*"
)

# Python rejects integer strings with thousands of digits, and eight digits already exceed any valid code point.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `number` is its index in document order."""

    number: int
    tag: str
    parent: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    is_hidden: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Line:
    """One block's text, with the count of `tags` since the previous line and the index of its enclosing `element`.

    `link_share` is the fraction of the text inside links or inline elements flagged as boilerplate.
    """

    text: str
    tags: int
    link_share: float
    element: int


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible text lines and its elements. The first element is the document root."""
    parser = _LineParser()
    # Drop unterminated tags and comments, as browsers do. Calling `close` would retry each one in quadratic time.
    parser.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html) + "\n")
    parser.end_line()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    """HTML parser that tolerates unclosed and unmatched tags, with constant cost per event at any nesting depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element(0, "html")]
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._pieces: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = self._is_block(tag)
        if is_block:
            self.end_line()
            if tag not in VOID_TAGS:
                self._end_implied(tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._end("a")
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(
            len(self.elements),
            tag,
            parent.number,
            "",
            tag in BOILERPLATE_TAGS,
            tag == "form",
        )
        element.is_hidden, element.in_link = (
            parent.is_hidden or tag in INVISIBLE_TAGS,
            parent.in_link,
        )
        if attrs:
            _read_attributes(
                element,
                {name: value or "" for name, value in attrs},
                self._open_blocks[-1],
            )
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            element.in_link |= element.is_suspect and not is_block and not in_code
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end(tag)
        elif tag in ("p", "br"):
            self.end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._pieces.append(data)
            if element.in_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._pieces:
            return
        # `bytes.split` only splits on ASCII whitespace, which preserves non-breaking spaces.
        text = b" ".join("".join(self._pieces).encode().split()).decode()
        if text and not text.isspace():
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    min(self._linked / len(text), 1),
                    self._open_blocks[-1].number,
                )
            )
            self._tags = 0
        self._pieces, self._linked = [], 0

    def _is_block(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and not self._open[-1].is_hidden
            and not self._open_tags["math"]
        )

    def _end_implied(self, tag: str) -> None:
        if self._open_blocks[-1].tag == "p":
            self._end("p")
        while self._open_blocks[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open_blocks[-1].tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            if self._open[-1] is self._open_blocks[-1]:
                self.end_line()
                self._open_blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _read_attributes(
    element: Element, attributes: dict[str, str], parent_block: Element
) -> None:
    element.classes = attributes.get("class", "")
    if element.tag == "a" and "href" in attributes:
        is_heading_anchor = parent_block.tag in HEADING_TAGS and attributes[
            "href"
        ].startswith("#")
        element.in_link |= not is_heading_anchor
    if element.tag in ("html", "body", "main"):
        return
    names = MODIFIER_CLASS_PATTERN.sub(
        "", f"{element.classes} {attributes.get('id', '')}"
    )
    keywords = BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, NAME_TOKEN_PATTERN.findall(names))
    )
    element.is_suspect |= bool(
        keywords - {"header"} if element.tag in TITLE_TAGS else keywords
    )
    element.is_furniture |= attributes.get("role", "").lower() in BOILERPLATE_ROLES
    has_hidden_style = "style" in attributes and bool(
        HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    element.is_hidden |= "hidden" in attributes or has_hidden_style
