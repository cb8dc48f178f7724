"""Convert HTML to lines of text, with blank lines at layout boundaries."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = frozenset("article main".split())
_CONTAINER_TAGS = frozenset("center div td".split())
_LANDMARK_TAGS = frozenset("footer header nav".split()) | _ARTICLE_TAGS
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_PARAGRAPH_TAGS = frozenset(
    """address blockquote body caption details dl fieldset figcaption figure form hr ol p pre section summary table
    ul""".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _ARTICLE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _SIBLING_CLOSED_TAGS
    | _PARAGRAPH_TAGS
)

# Words commonly found in the class, id or role of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus foot footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe an element's content and do not mark it as boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Number of blank lines inserted around an article, menu, header or footer.
FULL_GAP = 3
SECTION_BOUNDARY = -1
_LINK_DENSITY_THRESHOLD = 0.7
_BREAK = "\N{LINE SEPARATOR}"


class Line(NamedTuple):
    """A block of text and the number of blank lines before it.

    ``shared_boxes`` is the number of containers enclosing both this line and the previous one, or
    ``SECTION_BOUNDARY`` if a landmark element separates them.
    """

    text: str
    gap: int
    is_link: bool
    in_article: bool
    fills_box: bool
    shared_boxes: int


class _ParseCounts(NamedTuple):
    """Counts of the elements, headlines and prose characters parsed so far, including boilerplate."""

    n_elements: int
    n_headlines: int
    prose_length: int


class _Element(NamedTuple):
    name: str = ""
    block_depth: int = 0
    n_boxes: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    in_heading: bool = False
    headings_only: bool = False
    suspect_since: _ParseCounts | None = None


def extract_text_lines(page: str) -> list[Line]:
    """Extract a page's visible text blocks, skipping those marked up as boilerplate (menus, ads, comments, etc.).

    Markup can cause false positives, e.g. when a form or a "content-sidebar-wrap" container wraps the whole page. If
    no headline or article remains, the page is reparsed, keeping such elements if they contain a headline and most
    of the prose.

    Malformed HTML is tolerated: unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    parser = _read(page)
    wrappers = {
        index
        for index, length in parser.suspects.items()
        if 2 * length > parser.prose_length
    }
    return (
        parser.lines
        if parser.has_article or not wrappers
        else _read(page, wrappers).lines
    )


def _read(page: str, wrappers: Collection[int] = ()) -> _HtmlBlockParser:
    parser, position = _HtmlBlockParser(wrappers), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_page()
    return parser


class _HtmlBlockParser:
    """Tracks the stack of open elements and buffers text until the next block boundary.

    Outside an article, each container opened or closed between two lines adds two blank lines to their gap, or one
    if it directly contains the line's text. Containers without text, such as image wrappers, add no gap.

    Forms, and elements flagged only by their class, id or role, are suspected boilerplate. For those containing a
    headline, ``suspects`` maps the element index to its prose length. Those listed in ``wrappers`` are parsed as
    regular containers.
    """

    def __init__(self, wrappers: Collection[int]):
        self.wrappers, self.has_article = wrappers, False
        self.suspects: dict[int, int] = {}
        self.n_elements = self.n_headlines = self.prose_length = 0
        self.lines: list[Line] = []
        self.elements = [_Element()]
        self.n_open = Counter()
        self.parts: list[str] = []
        self.gap = self.link_length = self.last_boxes = self.shared_boxes = 0

    def add_text(self, text: str) -> None:
        element = self.elements[-1]
        if not (element.in_link or element.in_heading):
            self.prose_length += len(text.strip())
        if element.is_furniture or (element.headings_only and not element.in_heading):
            return
        self.parts.append(
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if element.in_link and not element.in_heading:
            self.link_length += sum(map(str.isalnum, self.parts[-1]))

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element = self.elements[-1]
            directly_in_container = (
                self.elements[element.block_depth].name in _CONTAINER_TAGS
            )
            shared_depth = (
                SECTION_BOUNDARY if self.gap or not self.lines else self.shared_boxes
            )
            if self.last_boxes > self.shared_boxes:
                self.gap += (
                    2 * (self.last_boxes - self.shared_boxes) - self.lines[-1].fills_box
                )
            if element.n_boxes > self.shared_boxes:
                self.gap += (
                    2 * (element.n_boxes - self.shared_boxes) - directly_in_container
                )
            is_link = (
                self.link_length > 0
                and self.link_length
                > _LINK_DENSITY_THRESHOLD * sum(map(str.isalnum, text))
            )
            self.lines.append(
                Line(
                    text,
                    self.gap,
                    is_link,
                    element.in_article,
                    directly_in_container,
                    shared_depth,
                )
            )
            self.gap, self.last_boxes, self.shared_boxes = (
                0,
                element.n_boxes,
                element.n_boxes,
            )
            self.has_article = (
                self.has_article or element.in_article or self.n_open["h1"] > 0
            )
        self.parts, self.link_length = [], 0

    def end_page(self) -> None:
        self.end_line()
        while len(self.elements) > 1:
            self.close(self.elements[-1].name)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        elif tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = self._new_element(tag, attributes)
        self._set_off(tag)
        self.elements.append(element)
        self.n_open[tag] += 1
        self.n_elements += 1
        self.n_headlines += tag == "h1"

    def close(self, tag: str) -> None:
        while self.n_open[tag]:
            if self.elements[-1].name in _BLOCK_TAGS:
                self.end_line()
            closed = self.elements.pop()
            self.n_open[closed.name] -= 1
            self.shared_boxes = min(self.shared_boxes, self.elements[-1].n_boxes)
            self._set_off(closed.name)
            if (
                start_counts := closed.suspect_since
            ) and self.n_headlines > start_counts.n_headlines:
                self.suspects[start_counts.n_elements] = (
                    self.prose_length - start_counts.prose_length
                )
            if closed.name == tag:
                return

    def _new_element(self, tag: str, attributes: str) -> _Element:
        """Classify a new element. Headers are boilerplate, except for their headings in articles; ``main`` never is."""
        parent = self.elements[-1]
        words = (
            _extract_attribute_words(attributes)
            if tag not in ("html", "body")
            else set()
        )
        use_attribute_hints = (
            tag not in _HEADING_TAGS and not self.n_open["pre"] + self.n_open["code"]
        )
        is_wrapper = self.n_elements in self.wrappers
        has_header_hint = use_attribute_hints and "header" in words and not is_wrapper
        is_header = tag == "header" or has_header_hint
        maybe_boilerplate = tag == "form" or (
            use_attribute_hints and not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_boilerplate = (
            parent.is_furniture
            or tag in _WIDGET_TAGS
            or "hidden" in words
            or (
                not (parent.in_article or self.n_open["main"])
                if is_header
                else tag in _BOILERPLATE_TAGS
            )
            or (maybe_boilerplate and not is_wrapper)
        )
        return _Element(
            tag,
            block_depth=(
                len(self.elements) if tag in _BLOCK_TAGS else parent.block_depth
            ),
            n_boxes=parent.n_boxes + (tag in _CONTAINER_TAGS and not parent.in_article),
            is_furniture=is_boilerplate and tag != "main",
            in_article=parent.in_article or tag == "article",
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            in_heading=parent.in_heading or tag in _HEADING_TAGS,
            headings_only=parent.headings_only or (is_header and not is_boilerplate),
            suspect_since=(
                self._progress() if maybe_boilerplate or has_header_hint else None
            ),
        )

    def _progress(self) -> _ParseCounts:
        return _ParseCounts(self.n_elements, self.n_headlines, self.prose_length)

    def _begin_block(self, tag: str) -> None:
        self.end_line()
        if self.elements[self.elements[-1].block_depth].name == "p":
            self.close("p")
        if (
            tag in _SIBLING_CLOSED_TAGS
            and self.elements[self.elements[-1].block_depth].name == tag
        ):
            self.close(tag)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and a second consecutive one as the end of the block."""
        if "".join(self.parts[-2:]).rstrip(" \t\r\n").endswith(_BREAK):
            self.end_line()
        self.parts.append(_BREAK)

    def _set_off(self, tag: str) -> None:
        if tag in _LANDMARK_TAGS and not self.elements[-1].in_article:
            self.gap += FULL_GAP


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus "hidden" if the element is not visible."""
    words: set[str] = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role"):
            for label in value.split():
                parts = {part.lower() for part in _NAME_WORD.findall(label)}
                if parts.isdisjoint(_MODIFIER_WORDS):
                    words |= parts if len(parts) == 1 else parts - {"hidden"}
        elif attribute == "hidden" or (
            attribute == "style" and _INVISIBLE_STYLE.search(value)
        ):
            words.add("hidden")
    return words
