"""Parse an HTML page into leaf text blocks, each linked to its element in the DOM tree.

Crawled markup is often malformed. Every pattern here succeeds once its prefix matches, and each element is closed
once, so parsing takes linear time in the page length and never raises an error.
"""

import html
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
    <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?![\w-])
      (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-comments or tag-social describe an element's content or topic, not its role.
_MODIFIER = re.compile(
    r"(?<![^\W_])(?:has|no|with|without)[-_][\w-]++|(?<![\w-])(?:tag|category|topic)-[\w-]++"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")

# Void elements have no content, inline elements do not break a line, and implied end tags are triggered by a start tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# An inline element with one of these names gets its own block, so it can be dropped from the middle of a paragraph.
_AD_OR_HIDDEN_NAMES = frozenset(
    "ad ads advert advertisement sponsored promo hidden".split()
)
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class Element(NamedTuple):
    """A DOM element. ``names`` holds its class, id and role tokens. Parents precede children, and index 0 is the root."""

    parent: int
    tag: str
    names: tuple[str, ...]


class Block(NamedTuple):
    """A text block. ``element`` is the index of the deepest element that contains all of its text."""

    element: int
    text: str
    link_chars: int


class Page(NamedTuple):
    elements: list[Element]
    blocks: list[Block]


def parse_page(markup: str) -> Page:
    """Parse HTML, skipping scripts, styles, SVG and comments. Decode character references and collapse whitespace."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > offset:
            parser.text(markup[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(markup[offset:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page([Element(0, "html", ())], [])
        self._stack = [0]
        self._depths_of = {}
        self._block_depths = [0]
        self._runs, self._link_chars = [], 0
        self._holder = self._lowest = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while (
                enclosing := self._tag_at(self._block_depths[-1])
            ) == "p" or enclosing in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._block_depths[-1])
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        names = _extract_names(attributes) if attributes else ()
        if not _AD_OR_HIDDEN_NAMES.isdisjoint(names):
            self.end_block()
        self._depths_of.setdefault(tag, []).append(len(self._stack))
        if tag not in _INLINE_TAGS:
            self._block_depths.append(len(self._stack))
        self.page.elements.append(Element(self._stack[-1], tag, names))
        self._stack.append(len(self.page.elements) - 1)

    def close(self, tag: str) -> None:
        depths = self._depths_of.get(tag)
        if tag not in _INLINE_TAGS:
            self.end_block()
        if depths and (tag not in _INLINE_TAGS or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])

    def text(self, run: str) -> None:
        if "&" in run:
            run = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", run))
        if run and not run.isspace():
            if not self._runs:
                self._lowest = len(self._stack) - 1
            self._holder = self._stack[self._lowest]
            self._link_chars += len(run) if self._depths_of.get("a") else 0
            self._runs.append(run)
        elif self._runs:
            self._runs.append(run)

    def end_block(self) -> None:
        if self._runs:
            self.page.blocks.append(
                Block(
                    self._holder,
                    " ".join("".join(self._runs).split()),
                    self._link_chars,
                )
            )
            self._runs, self._link_chars = [], 0

    def _tag_at(self, depth: int) -> str:
        return self.page.elements[self._stack[depth]].tag

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            _, tag, names = self.page.elements[self._stack.pop()]
            self._depths_of[tag].pop()
            if not _AD_OR_HIDDEN_NAMES.isdisjoint(names):
                self.end_block()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
        self._lowest = min(self._lowest, depth - 1)


def _extract_names(attributes: str) -> tuple[str, ...]:
    names = []
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role"):
            names += map(str.lower, _NAME.findall(_MODIFIER.sub("", value)))
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            names.append("hidden")
    return tuple(names)
