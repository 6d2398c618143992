"""Parse an HTML page into text blocks annotated with their position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps each tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)

# A class or id with one of these prefixes describes a state or a topic, as in "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("category has is no tag with without".split())

IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Furniture:
    """A candidate boilerplate element. It is treated as a page wrapper instead if it contains the article."""

    outer: "Furniture | None"
    may_wrap_page: bool
    spares_headings: bool
    wraps_page: bool = False
    holds_title: bool = False
    body_chars: float = 0


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    block_depth: int = 0
    in_link: bool = False
    in_article: bool = False
    in_section: bool = False
    unseen: bool = False
    furniture: Furniture | None = None


class Block(NamedTuple):
    """A text block with ``depth`` block-level ancestors, ``shared_depth`` of them shared with the previous block."""

    text: str
    link_density: float
    tag: str
    in_article: bool
    in_section: bool
    depth: int
    shared_depth: int
    in_furniture: bool = False

    @property
    def body_chars(self) -> float:
        """The text length, excluding headings and links."""
        return (
            0 if self.tag in HEADING_TAGS else len(self.text) * (1 - self.link_density)
        )


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat any marked section as a comment, whereas HTMLParser would fail on an unknown one.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    if not any(
        block.in_article and not _is_boilerplate(ancestor, block.tag)
        for block, ancestor in parser.blocks
    ):
        _mark_wrappers(parser.furniture, parser.blocks)
    return [
        block._replace(in_furniture=_is_boilerplate(ancestor, block.tag))
        for block, ancestor in parser.blocks
    ]


def _mark_wrappers(
    candidates: list[Furniture], blocks: list[tuple[Block, Furniture | None]]
) -> None:
    """Mark candidates containing an ``h1`` and most of the text as wrappers, for pages without article markup."""
    for block, ancestor in blocks:
        if ancestor:
            ancestor.body_chars += block.body_chars
            ancestor.holds_title |= block.tag == "h1"
    page_chars = sum(block.body_chars for block, _ in blocks)
    for element in reversed(candidates):
        element.wraps_page |= (
            element.may_wrap_page
            and element.holds_title
            and 2 * element.body_chars > page_chars
        )
        if element.outer:
            element.outer.body_chars += element.body_chars
            element.outer.holds_title |= element.holds_title


def _is_boilerplate(ancestor: Furniture | None, tag: str) -> bool:
    while ancestor and (
        ancestor.wraps_page or (ancestor.spares_headings and tag in HEADING_TAGS)
    ):
        ancestor = ancestor.outer
    return ancestor is not None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[Block, Furniture | None]] = []
        self.furniture: list[Furniture] = []
        self._open = [Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            if self._after_line_break:
                self.end_block()
            self._parts.append(" ")
            self._after_line_break = True
        elif tag in BLOCK_TAGS:
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
            if not self._open[-1].unseen:
                self.end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            element = _create_element(
                self._open[-1], tag, {name: value or "" for name, value in attrs}
            )
            if element.furniture is not self._open[-1].furniture:
                self.furniture.append(element.furniture)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._shared_depth = min(self._shared_depth, self._open[-1].block_depth)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._after_line_break &= data.isspace()
            if element.in_link:
                self._link_chars += len("".join(data.split()))

    def end_block(self) -> None:
        """Flush any buffered text as a new block."""
        words = "".join(self._parts).split()
        if words:
            text, element = " ".join(words), self._open[-1]
            link_density = self._link_chars / (len(text) - len(words) + 1)
            context = (
                element.block_tag,
                element.in_article,
                element.in_section,
                element.block_depth,
                self._shared_depth,
            )
            self.blocks.append((Block(text, link_density, *context), element.furniture))
            self._shared_depth = element.block_depth
        self._parts, self._link_chars = [], 0


def _create_element(parent: Element, tag: str, attrs: dict[str, str]) -> Element:
    role = attrs.get("role", "").lower()
    is_main = "main" in (tag, role) or attrs.get("itemprop") == "articleBody"
    if is_main or (tag == "h1" and parent.in_article):
        ancestor = parent.furniture
        while ancestor:
            ancestor.wraps_page = ancestor.may_wrap_page
            ancestor = ancestor.outer

    identifiers = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    word_lists = (
        [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(name)]
        for name in identifiers
    )
    keyword_matches = {
        word
        for words in word_lists
        if words and words[0] not in QUALIFIERS
        for word in words
    } & BOILERPLATE_KEYWORDS
    semantic_matches = ({tag} & BOILERPLATE_TAGS) | ({role} & BOILERPLATE_ROLES)
    boilerplate = parent.furniture
    if (
        (keyword_matches or semantic_matches)
        and not is_main
        and tag not in ("html", "body")
    ):
        is_article_header = (
            parent.in_article and keyword_matches | semantic_matches == {"header"}
        )
        may_wrap_page = semantic_matches <= {"form"} and not parent.in_article
        boilerplate = Furniture(
            boilerplate, may_wrap_page, spares_headings=is_article_header
        )

    is_block = tag in BLOCK_TAGS
    is_hidden = "hidden" in attrs or (
        "style" in attrs and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    return Element(
        tag=tag,
        block_tag=tag if is_block or tag in NON_CONTENT_TAGS else parent.block_tag,
        block_depth=parent.block_depth + is_block,
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_article=parent.in_article or is_main or "article" in (tag, role),
        in_section=parent.in_section or tag == "section",
        unseen=parent.unseen or is_hidden or tag in NON_CONTENT_TAGS,
        furniture=boilerplate,
    )
