"""Parse a web page as a stream of events and split it into lines at block tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML elements, grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre"
    " summary table tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | CONTAINER_TAGS | TEXT_BLOCK_TAGS

# Tokens in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe widget".split()
)

# Headings that start a section of reader comments or teasers, with or without a count.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories)"
    r"|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify the element.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LINK_DENSITY = 0.8


class Region(NamedTuple):
    """A container element. An ``article`` and its nested containers form a single region.

    Regions with the same path of tags and classes share a ``slot`` in the page template.
    ``is_named`` is true for a ``section`` or an element with a class.
    """

    number: int = 0
    parent: int = -1
    slot: int = 0
    is_named: bool = False
    is_article: bool = False


class Line(NamedTuple):
    """A block of text, with the number of tags since the previous block.

    ``is_marked`` is true inside ``article`` or ``main``. ``furniture`` is the id of the innermost
    enclosing boilerplate element, or zero if there is none. ``depth`` counts the enclosing
    containers, and ``shared_depth`` counts those that also contain the previous line.
    """

    text: str
    tags: int
    region: Region
    is_marked: bool
    is_title: bool
    is_link: bool
    furniture: int
    is_heading: bool
    inline_tags: int
    depth: int
    shared_depth: int


class _Element(NamedTuple):
    """An open element, with the state inherited from its ancestors."""

    tag: str = ""
    first_line: int = 0
    region: Region = Region()
    is_marked: bool = False
    in_link: bool = False
    heading: str = ""
    embedded: bool = False
    hidden: bool = False
    furniture: int = 0
    depth: int = 0


def parse_html_lines(html: str) -> list[Line]:
    """Return the visible lines of a page. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Convert parser events into ``lines``, tracking only open elements instead of a full DOM."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._numbers = count(1)
        self._slots: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._tags = self._inline_tags = self._link_chars = self._shared_depth = 0
        self._holder: _Element | None = None
        self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].embedded:
            self._end_line()
            self._close("p")
            if tag in ("li", "dd", "dt", "td", "th") and self._stack[-1].tag == tag:
                self._close(tag)
        elif tag == "br":
            self._parts.append(" ")
        self._count(tag)
        if tag not in VOID_TAGS:
            self._stack.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._count(tag)
        self._close(tag)
        if tag in BLOCK_TAGS and not self._stack[-1].embedded:
            self._end_line()
            if tag in HEADING_TAGS and tag != "h1":
                self._judge_box_by_heading()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.embedded or element.hidden:
            return
        self._parts.append(data)
        if element.in_link and element.heading not in ("h1", "h2"):
            self._link_chars += len(data.strip())
        if self._holder is None and data.strip():
            self._holder = element
            self._shared_depth, self._least_depth = self._least_depth, element.depth

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _count(self, tag: str) -> None:
        """Count a tag. Line breaks and syntax highlighting in ``pre`` are not inline markup."""
        self._tags += 1
        self._inline_tags += (
            tag not in BLOCK_TAGS and tag != "br" and not self._open["pre"]
        )

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._stack[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = not is_main and _is_boilerplate(
            tag, attributes, parent.is_marked
        )
        inherited_boilerplate_id = 0 if is_main else parent.furniture
        return _Element(
            tag,
            len(self.lines),
            self._region(tag, attributes.get("class") or "", parent.region),
            parent.is_marked or is_main or tag == "article",
            parent.in_link or (tag == "a" and "href" in attributes),
            tag if tag in HEADING_TAGS else parent.heading,
            parent.embedded or tag in NON_CONTENT_TAGS,
            parent.hidden
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS),
            next(self._numbers) if is_boilerplate else inherited_boilerplate_id,
            parent.depth + (tag in CONTAINER_TAGS),
        )

    def _region(self, tag: str, classes: str, parent: Region) -> Region:
        if tag not in CONTAINER_TAGS or (parent.is_article and tag != "article"):
            return parent
        region_id = next(self._numbers)
        slot = self._slots.setdefault((parent.slot, tag, classes), region_id)
        is_named = tag == "section" or bool(classes)
        return Region(region_id, parent.number, slot, is_named, tag == "article")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._least_depth = min(self._least_depth, self._stack[-1].depth)
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._parts).split())
            is_link = self._link_chars > _MAX_LINK_DENSITY * len(text)
            roles = (
                element.is_marked,
                element.heading == "h1",
                is_link,
                element.furniture,
            )
            structure = (
                bool(element.heading),
                self._inline_tags,
                element.depth,
                self._shared_depth,
            )
            self.lines.append(
                Line(text, self._tags, element.region, *roles, *structure)
            )
            self._tags = 0
        self._parts, self._inline_tags, self._link_chars, self._holder = [], 0, 0, None

    def _judge_box_by_heading(self) -> None:
        """Flag the open element as boilerplate if it starts with a heading like "3 comments"."""
        element = self._stack[-1]
        is_first_line = len(self.lines) == element.first_line + 1
        if is_first_line and _BOILERPLATE_HEADING.fullmatch(self.lines[-1].text):
            boilerplate_id = next(self._numbers)
            self._stack[-1] = element._replace(furniture=boilerplate_id)
            self.lines[-1] = self.lines[-1]._replace(furniture=boilerplate_id)


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], is_marked: bool
) -> bool:
    """Detect boilerplate from an element's tag, class, id and role.

    A header inside the article is exempt because it contains the title.
    """
    if tag in BOILERPLATE_TAGS:
        return tag != "header" or not is_marked
    if not attributes or tag in ("html", "body"):
        return False
    attribute_text = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    )
    tokens = set(
        map(str.lower, _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", attribute_text)))
    )
    return bool(tokens & BOILERPLATE_NAMES) or ("header" in tokens and not is_marked)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
