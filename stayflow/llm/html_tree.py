"""Parse HTML into text blocks and an element tree. Accepts any markup, even malformed, and runs in linear time."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements that are often misnested around blocks. Their end tags must not close those blocks.
_FORMATTING_TAGS = frozenset("a b big code em font i s small strong tt u".split())
# Maps a start tag to the open elements it implicitly closes. Block elements also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references to avoid Python's int conversion limit. Eight digits already exceed the
# Unicode range.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    block: "Element | None" = None
    in_link: bool = False


# A text fragment and its parent element.
TextRun = tuple[str, Element]


@dataclass(slots=True)
class Page:
    """A parsed page: all elements (parents before children) and the text runs of each block."""

    elements: list[Element]
    blocks: list[list[TextRun]]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, dropping comments, scripts and styles and decoding character references."""
    builder = _PageBuilder()
    position = 0
    for token in _MARKUP.finditer(html):
        builder.add_text(html[position : token.start()])
        position = token.end()
        if token["closing"]:
            builder.close(token["tag"].lower())
        elif token["tag"]:
            builder.open(token["tag"].lower(), token["attributes"])
    builder.add_text(html[position:])
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._current = Element("html")
        self._current.block = self._current
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._in_block = False
        self.page = Page([self._current], [])

    def add_text(self, text: str) -> None:
        if text and (self._in_block or not text.isspace()):
            if not self._in_block:
                self.page.blocks.append([])
            self._in_block = True
            self.page.blocks[-1].append(
                (unescape(_LONG_NUMBER.sub(r"&#\1", text)), self._current)
            )

    def open(self, tag: str, attribute_text: str) -> None:
        is_block = tag in BLOCK_TAGS
        self._in_block &= not is_block
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        while is_block and (
            (open_tag := self._current.block.tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(open_tag)
        if tag == "a":
            self.close(tag)

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self._current
        element = Element(
            tag,
            attributes,
            parent,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
        )
        element.block = element if is_block else parent.block
        self.page.elements.append(element)
        self._current = element
        self._open[tag].append(element)
        if attribute_text == "/" or attribute_text.endswith((" /", '"/', "'/")):
            self.close(tag)

    def close(self, tag: str) -> None:
        self._in_block &= tag not in BLOCK_TAGS
        open_elements = self._open[tag]
        if not open_elements or (
            tag in _FORMATTING_TAGS
            and open_elements[-1].block is not self._current.block
        ):
            return
        parent = open_elements[-1].parent
        while self._current is not parent:
            self._in_block &= self._current.tag not in BLOCK_TAGS
            self._current = self._open[self._current.tag].pop().parent
