"""Parse a web page's visible blocks and lines into a flat tree that supports any nesting depth."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

LINE_TAG = "#line"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: inline elements, void elements, elements with no readable text, and
# document-level elements.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_ROOT_TAGS = frozenset(["html", "head", "body"])

# Maps a start tag to (tags it implicitly closes, scope tags). Only the innermost scope is affected.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}

# Keywords in a tag, class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    form gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar""".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block element or text line (``LINE_TAG``), with counts for its whole subtree.

    Attributes:
        parent: Index of the parent in the node list. Parents always precede their children.
        style: The element's CSS classes.
        is_furniture: Whether its tag or attributes mark it as boilerplate, such as a menu or ad.
        in_article: Whether it is, or is nested in, an ``article`` or ``main`` element.
        pieces: The text fragments of a line.
    """

    tag: str
    parent: int
    style: str = ""
    is_furniture: bool = False
    in_article: bool = False
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    """An open element, its nearest block (itself or an ancestor), and the parser state inside it."""

    tag: str
    block: int
    in_link: bool
    is_unread: bool
    container_depth: int


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Counts are set only on line nodes."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and character references with thousands of digits.
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    """Builds the node tree, recovering from missing and unmatched end tags much as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self._stack = [_OpenElement("body", 0, False, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._line: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._stack[-1].is_unread
        )
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            if is_block and tag in ("br", "hr"):
                self._line = None
            return
        self._end_implied(tag, is_block)
        parent = self._stack[-1]
        depth = len(self._stack)
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        is_ignored = parent.is_unread or is_hidden or tag in _IGNORED_TAGS
        in_article = self.nodes[parent.block].in_article or tag in ("article", "main")
        is_boilerplate = not self._depth_of("pre", "code") and _is_boilerplate(
            tag, attributes, in_article
        )
        block = parent.block
        if is_block:
            block, self._line = len(self.nodes), None
            css_classes = attributes.get("class") or ""
            self.nodes.append(
                Node(tag, parent.block, css_classes, is_boilerplate, in_article)
            )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        is_ignored = is_ignored or (is_boilerplate and not is_block)
        container_depth = depth if is_block and tag != "p" else parent.container_depth
        self._depths[tag].append(depth)
        self._stack.append(
            _OpenElement(tag, block, in_link, is_ignored, container_depth)
        )

    def handle_endtag(self, tag: str) -> None:
        # A late end tag for an inline element must not close blocks opened after that element.
        scope_depth = self._stack[-1].container_depth if tag in _INLINE_TAGS else 0
        if (depth := self._depth_of(tag)) > scope_depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_unread or (self._line is None and data.isspace()):
            return
        if self._line is None:
            self._line = Node(LINE_TAG, element.block)
            self.nodes.append(self._line)
        n_chars = len(data.strip())
        self._line.pieces.append(data)
        self._line.chars += n_chars
        if element.in_link and n_chars:
            self._line.link_chars += n_chars
            self._line.links += 1
            self._line.tags += 1

    def _end_implied(self, tag: str, is_block: bool) -> None:
        if is_block or tag == "p":
            self.handle_endtag("p")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth_of(*tags_to_close)) > self._depth_of(*scope_tags):
                self._close(depth)

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int) -> None:
        if self._stack[-1].block != self._stack[depth - 1].block:
            self._line = None
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    # Ignore heading ids, which are slugs of the heading text, such as "related-work".
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join([tag, *(attributes.get(key) or "" for key in keys)])
    words = {word.lower() for word in _NAME_WORDS.findall(names)}
    # A header inside an article contains the headline, so it is not boilerplate.
    return not words.isdisjoint(_BOILERPLATE_KEYWORDS) or (
        "header" in words and not in_article
    )
