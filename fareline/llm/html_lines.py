"""Parse a web page into lines of text using the standard library's event-based HTML parser.

A line is the text that a browser renders as one block. Elements store only the range of lines that they contain.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# Block elements used within body text, and those that divide a page into regions.
TEXT_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul"
)
REGION_TAGS = _name_set(
    "article aside center dialog div fieldset footer form header main menu nav section td"
)
LINE_BREAK_TAGS = TEXT_BLOCK_TAGS | REGION_TAGS | _name_set("body hr html")
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video"
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright crumbs disclaimer foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
CONTENT_WORDS = _name_set("article content entry main post story")
# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
MODIFIER_WORDS = _name_set("category has no tag with without")

_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning lines ``start:end``.

    ``role`` is "article", "main", "content" or empty. Blocks with the same ``kind`` have the same path of tags and
    classes from the root. ``marks`` holds the tags, roles and keywords that indicate boilerplate.
    """

    tag: str
    parent: "Block | None" = None
    kind: int = 0
    has_class: bool = False
    role: str = ""
    marks: frozenset[str] = frozenset()
    start: int = 0
    end: int = 0

    @property
    def lines(self) -> slice:
        """Slice that selects this block's lines from any per-line sequence."""
        return slice(self.start, self.end)

    def encloses(self, other: "Block") -> bool:
        """Return whether this block's line range contains that of ``other``."""
        return self.start <= other.start and other.end <= self.end


class Line(NamedTuple):
    """A line of text with its link character count, tag count, and enclosing block and region."""

    text: str
    link_chars: int
    tags: int
    block: Block
    region: Block


class Page(NamedTuple):
    """A page's visible lines and non-empty blocks, parents before children. The first block is the page root."""

    lines: list[Line]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    # Browsers treat "<![" as the start of a comment; some versions of the parser fail on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.finish()


class _OpenElement(NamedTuple):
    """An open element and the state that its text inherits."""

    tag: str
    block: Block
    region: Block
    in_link: bool = False
    unseen: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Block("")
        self._lines, self._blocks = [], [root]
        self._open = [_OpenElement("", root, root)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_BREAK_TAGS:
            self._end_line()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block.tag == implied_tag:
                    self._close(implied_tag)
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        if tag not in VOID_TAGS and tag not in ("html", "body"):
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in LINE_BREAK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def finish(self) -> Page:
        self._end_line()
        self._close("")
        return Page(
            self._lines, [block for block in self._blocks if block.start < block.end]
        )

    def _end_line(self) -> None:
        if self._pieces:
            text = _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip(" ")
            element = self._open[-1]
            if text and not text.isspace():
                link_chars = min(self._link_chars, len(text))
                self._lines.append(
                    Line(text, link_chars, self._tags, element.block, element.region)
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.tag == element.block.tag:
                self._end_line()
                element.block.end = len(self._lines)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        classes = attrs.get("class")
        role, markers = _classify_element(
            tag, attrs.get("role") or attrs.get("itemprop"), classes, attrs.get("id")
        )
        is_hidden = "hidden" in attrs or bool(
            "style" in attrs and _HIDDEN_STYLE.search(attrs["style"] or "")
        )
        is_invisible = parent.unseen or tag in INVISIBLE_TAGS or is_hidden
        if tag not in LINE_BREAK_TAGS:
            in_link = parent.in_link or (tag == "a" and "href" in attrs)
            # In syntax-highlighted code, a "comment" class marks a code comment, not a user comment.
            is_boilerplate = bool(markers) and parent.block.tag != "pre"
            return _OpenElement(
                tag,
                parent.block,
                parent.region,
                in_link,
                is_invisible or is_boilerplate,
            )
        kind = hash((parent.block.kind, tag, classes))
        block = Block(
            tag,
            parent.block,
            kind,
            bool(classes),
            role,
            markers,
            start=len(self._lines),
        )
        self._blocks.append(block)
        return _OpenElement(
            tag,
            block,
            block if tag in REGION_TAGS else parent.region,
            parent.in_link,
            is_invisible,
        )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, role: str | None, classes: str | None, element_id: str | None
) -> tuple[str, frozenset[str]]:
    """Return an element's content role and boilerplate markers, based on its markup."""
    words = set()
    # Skip headings, whose ids and classes come from their titles, and table headers, which are not page headers.
    for name in (
        []
        if tag in HEADING_TAGS or tag in ("th", "tr")
        else f"{classes or ''} {element_id or ''}".split()
    ):
        name_words = {word.lower() for word in _NAME_WORDS.findall(name)}
        words |= set() if name_words & MODIFIER_WORDS else name_words
    markers = (
        ({tag} & BOILERPLATE_TAGS)
        | ({role} & BOILERPLATE_ROLES)
        | (words & BOILERPLATE_WORDS)
    )
    explicit_roles = {tag, "article" if role == "articleBody" else role} & {
        "article",
        "main",
    }
    return min(
        explicit_roles, default="content" if words & CONTENT_WORDS else ""
    ), frozenset(markers)
