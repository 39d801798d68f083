"""Parse HTML into leaf blocks: runs of visible text uninterrupted by block-level elements."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

# HTML tag categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Attributes collected into `Element.names`, and the prefix added to each value.
ATTRIBUTE_PREFIXES = {"role": "@", "class": "", "itemprop": "", "id": "#"}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element.

    `names` holds its prefixed attribute values, `order` is its index in document order, and `block_tag` is the
    tag of the nearest block-level element, including itself.
    """

    tag: str
    names: str
    parent: "Element | None"
    order: int
    block_tag: str

    @property
    def is_inline(self) -> bool:
        return self.tag != self.block_tag


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalised text, with its link density and containing element.

    Blocks separated only by inline elements share a `line`, and `raw` preserves the whitespace between them.
    """

    text: str
    link_share: float
    element: Element
    line: int
    raw: str


def extract_leaf_blocks(
    html: str, should_split: Callable[[str, str], bool] | None = None
) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements in document order, tolerating malformed HTML.

    An inline or custom element is also included, and gets its own blocks, if `should_split(tag, names)` is true.
    """
    parser = _BlockParser(should_split or (lambda tag, names: False))
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


def join_blocks_into_lines(blocks: Iterable[Block]) -> list[str]:
    """Concatenate consecutive blocks on the same line and normalise whitespace."""
    return [
        " ".join("".join(block.raw for block in line).split())
        for _, line in groupby(blocks, lambda b: b.line)
    ]


class _BlockParser(HTMLParser):
    def __init__(self, should_split: Callable[[str, str], bool]):
        super().__init__()
        self.stands_out, self.line = should_split, 0
        self.blocks = []
        self.elements = [Element("", "", None, 0, "")]
        # Stack of open tags, as (tag, current element, is_hidden, in_link).
        self.open = [("", self.elements[0], False, False)]
        self.open_tags = Counter()
        self.pieces, self.link_size = [], 0

    def handle_starttag(self, tag, attrs):
        _, element, is_hidden, in_link = self.open[-1]
        if tag in BLOCK_TAGS and not is_hidden:
            self.end_block()
        while tag in IMPLICITLY_CLOSED_BY.get(element.block_tag, ()) and (
            not is_hidden or self.open[-1][0] == element.block_tag
        ):
            self.handle_endtag(element.block_tag)
            _, element, is_hidden, in_link = self.open[-1]
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_hidden
            or tag in IGNORED_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        names = " ".join(
            [
                prefix + attributes[name]
                for name, prefix in ATTRIBUTE_PREFIXES.items()
                if name in attributes
            ]
        )
        if tag in BLOCK_TAGS:
            self.elements.append(
                element := Element(tag, names, element, len(self.elements), tag)
            )
        elif (names or "-" in tag) and not is_hidden and self.stands_out(tag, names):
            self.end_block(ends_line=False)
            self.elements.append(
                element := Element(
                    tag, names, element, len(self.elements), element.block_tag
                )
            )
        self.open.append(
            (tag, element, is_hidden, in_link or tag == "a" and "href" in attributes)
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag, element, is_hidden, _ = self.open[-1]
            if element is not self.open[-2][1] and not is_hidden:
                self.end_block(ends_line=closed_tag in BLOCK_TAGS)
            self.open.pop()
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data):
        _, _, is_hidden, in_link = self.open[-1]
        if not is_hidden:
            self.pieces.append(data)
            self.link_size += len(data.strip()) if in_link else 0

    def parse_marked_section(self, i, report=True):
        """Treat `<![` as the start of a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self, ends_line: bool = True) -> None:
        raw = "".join(self.pieces)
        if text := " ".join(raw.split()):
            self.blocks.append(
                Block(
                    text,
                    min(self.link_size / len(text), 1),
                    self.open[-1][1],
                    self.line,
                    raw,
                )
            )
        if text or ends_line:
            self.pieces, self.link_size, self.line = [], 0, self.line + ends_line
