"""Parse the visible text of an HTML page into lines, each classified by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: block (starts a line), void (no content), hidden (no visible text) and boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by a following sibling with the same tag.
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar sponsor sponsored".split()
)
# A class such as "has-sidebar" describes a wrapper and does not make the element itself boilerplate.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


class Zone(IntEnum):
    """A line's category, inferred from markup. `FURNITURE` is boilerplate and `UNSEEN` is hidden content."""

    UNMARKED = 0
    ARTICLE = 1
    FURNITURE = 2
    UNSEEN = 3


class Line(NamedTuple):
    """A line of visible text. `container` is the id of the element containing its block, or 0 for headings."""

    text: str
    zone: Zone
    container: int


class _OpenElement(NamedTuple):
    tag: str
    zone: Zone
    block: int
    container: int
    block_tag: str


def parse_page_lines(html: str | None) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", Zone.UNMARKED, 1, 1, "")]
        self._open_tags = Counter()
        self._blocks = 1
        self._pieces: list[str] = []
        self._only_links = True
        self._place = self._stack[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            open_block = self._stack[-1].block_tag
            if (
                open_block == "p"
                and tag != "br"
                or open_block == tag
                and tag in _CLOSED_BY_SIBLING
            ):
                self.handle_endtag(open_block)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        zone = _infer_zone(tag, dict(attrs), parent.zone)
        if tag in _BLOCK_TAGS:
            self._blocks += 1
            self._stack.append(
                _OpenElement(
                    tag,
                    zone,
                    self._blocks,
                    0 if tag in _HEADING_TAGS else parent.block,
                    tag,
                )
            )
        else:
            self._stack.append(_OpenElement(tag, zone, *parent[2:]))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.zone == Zone.UNSEEN or not self._pieces and data.isspace():
            return
        if self._pieces and element.zone != self._place.zone:
            # Drop boilerplate embedded in a line of other text, such as an inline advert.
            if element.zone == Zone.FURNITURE:
                return
            if self._place.zone == Zone.FURNITURE:
                self.end_line()
        self._place = element
        self._pieces.append(data)
        self._only_links &= bool(self._open_tags["a"]) or not any(
            map(str.isalnum, data)
        )

    def end_line(self) -> None:
        """Flush the current line. A link-only line outside an article is treated as a menu."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_menu = self._only_links and self._place.zone == Zone.UNMARKED
            self.lines.append(
                Line(
                    text,
                    Zone.FURNITURE if is_menu else self._place.zone,
                    self._place.container,
                )
            )
        self._pieces, self._only_links = [], True


def _infer_zone(tag: str, attributes: dict[str, str | None], parent_zone: Zone) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return Zone.UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return Zone.ARTICLE
    if tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent_zone == Zone.ARTICLE
    ):
        return Zone.FURNITURE
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).lower()
        if not _BOILERPLATE_NAMES.isdisjoint(
            re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", names))
        ):
            return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" and parent_zone == Zone.UNMARKED
        else parent_zone
    )
