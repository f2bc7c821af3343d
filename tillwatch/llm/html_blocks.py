"""Segment an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr legend li main menu nav ol p pre section summary table
    td th tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer".split())
_MENU_TAGS = frozenset("menu nav".split())

# Keywords in a class, id or role that indicate boilerplate. The ambiguous keywords also appear in
# layout and topic names, so they are a strong signal only at the end of a name.
_BOILERPLATE_KEYWORDS = (
    r"ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|newsletter"
    r"|popup|promo|related-(articles|content|news|posts|stories)|replies|sponsor\w*|subscribe"
)
_AMBIGUOUS_KEYWORDS = (
    r"banner|footer|masthead|menu|modal|nav|navbar|navigation|notice|related|share|sidebar|social"
    r"|widget"
)
_POSITION_SUFFIXES = r"(-(\d+|area|bottom|box|inner|left|right|top))*"
_BOILERPLATE_NAME = re.compile(
    rf"\b({_BOILERPLATE_KEYWORDS})\b|\b({_AMBIGUOUS_KEYWORDS}){_POSITION_SUFFIXES}(?!\S)"
)
_AMBIGUOUS_NAME = re.compile(rf"\b({_AMBIGUOUS_KEYWORDS}|header)\b")
_HEADER_NAME = re.compile(rf"header{_POSITION_SUFFIXES}(?!\S)")
_ARTICLE_NAME = re.compile(r"\b(article|entry|post|story)[ -]?(body|content|text)\b")
_STATE_NAME = re.compile(
    r"\b(has|no|with|tag|category)-\S*|(?<!\S)\S*-(enabled|disabled|open|closed)(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

Region = Enum("Region", "PAGE MAIN ARTICLE HEADER CHROME UNREAD")
_CONTENT_REGIONS = (Region.PAGE, Region.MAIN, Region.ARTICLE)
# Only headings are extracted from an article's header. The page header is boilerplate.
_HEADER_REGION_BY_PARENT = {
    Region.ARTICLE: Region.HEADER,
    Region.HEADER: Region.HEADER,
    Region.MAIN: Region.MAIN,
}

Suspicion = Enum("Suspicion", "NONE SLIGHT STRONG")


@dataclass(eq=False)
class Division:
    """An element spanning blocks ``[start, end)``, with its region and boilerplate suspicion."""

    start: int
    region: Region = Region.PAGE
    suspicion: Suspicion = Suspicion.NONE
    end: int = 0

    @property
    def blocks(self) -> range:
        """The indices of the blocks in this division."""
        return range(self.start, self.end)


class Block(NamedTuple):
    """A run of text between block-level tags. ``text`` is empty for definite boilerplate."""

    container: Division
    text: str = ""
    link_share: float = 0.0
    stop_word_share: float = 0.0
    tag: str = ""


class Page(NamedTuple):
    """A parsed page: its blocks and divisions in document order, with the root division first."""

    blocks: list[Block]
    divisions: list[Division]


def parse_page(html: str, stop_words: frozenset[str]) -> Page:
    """Parse HTML of any length or nesting depth into blocks, tolerating malformed markup."""
    return _BlockParser(stop_words).read(html)


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    container: Division
    own: Division | None


class _BlockParser(HTMLParser):
    """HTML parser that splits a page into blocks and closes any unclosed elements."""

    def __init__(self, stop_words: frozenset[str]):
        super().__init__()
        root = Division(0)
        self._stop_words = stop_words
        self._page = Page([], [root])
        self._stack = [_Element("", "body", Region.PAGE, root, root)]
        self._open = Counter()
        self._holder = self._stack[0]
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def read(self, html: str) -> Page:
        # HTMLParser may raise on marked sections and overlong numeric character references.
        # Browsers treat these as comments and as the replacement character, respectively.
        self.feed(re.sub(r"&#[0-9]{99,}", "&#0", html.replace("<![", "<!?[")))
        self.close()
        self._end_block()
        while self._stack:
            self._close_innermost()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        enclosing_tag = self._stack[-1].block_tag
        if tag in _BLOCK_TAGS:
            self._end_block()
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.region in _CONTENT_REGIONS:
            self._pieces.append(data)
            self._holder = element
            self._link_chars += len("".join(data.split())) if self._open["a"] else 0
            self._after_break &= data.isspace()
        elif (
            element.region is not Region.UNREAD
            and not self._pieces
            and not data.isspace()
        ):
            self._page.blocks.append(Block(element.container))

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        names = _extract_element_names(tag, attributes)
        region = _classify_region(tag, attributes, names, parent.region)
        suspicion = _classify_suspicion(tag, names)
        block_tag, division = tag, None
        if tag not in _BLOCK_TAGS:
            # An inline element is only part of a block, so it cannot be classified separately.
            if suspicion is Suspicion.STRONG and region is not Region.UNREAD:
                region = Region.CHROME
            block_tag = parent.block_tag
            suspicion = Suspicion.NONE
        is_container = tag in _CONTAINER_TAGS or region is not parent.region
        if is_container or suspicion is not Suspicion.NONE:
            division = Division(len(self._page.blocks), region, suspicion)
            self._page.divisions.append(division)
        container = division if is_container else parent.container
        self._stack.append(_Element(tag, block_tag, region, container, division))
        self._open[tag] += 1

    def _close_innermost(self) -> None:
        element = self._stack.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        if element.own:
            element.own.end = len(self._page.blocks)
        self._open[element.tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            num_stop_words = sum(
                word.lower().strip(".,;:!?") in self._stop_words for word in words
            )
            block = Block(
                container=self._holder.container,
                text=" ".join(words),
                link_share=self._link_chars / sum(map(len, words)),
                stop_word_share=num_stop_words / len(words),
                tag=self._holder.block_tag,
            )
            self._page.blocks.append(block)
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _extract_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    if not attributes or tag in ("html", "body", "main"):
        return ""
    # Ignore a heading's id, which just repeats its text.
    name_attrs = ("class",) if tag in HEADINGS else ("class", "id", "role", "itemprop")
    names = " ".join(attributes.get(attr) or "" for attr in name_attrs)
    return _STATE_NAME.sub("", names.lower().replace("_", "-"))


def _classify_suspicion(tag: str, names: str) -> Suspicion:
    if tag == "form" or (names and _BOILERPLATE_NAME.search(names)):
        return Suspicion.STRONG
    is_ambiguous = tag in _MENU_TAGS or (names and _AMBIGUOUS_NAME.search(names))
    return Suspicion.SLIGHT if is_ambiguous and tag not in HEADINGS else Suspicion.NONE


def _classify_region(
    tag: str, attributes: dict[str, str | None], names: str, parent_region: Region
) -> Region:
    """Return the region of an element nested in ``parent_region``."""
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    if parent_region is Region.UNREAD or tag in _IGNORED_TAGS or is_hidden:
        return Region.UNREAD
    if tag == "main" or attributes.get("role") == "main":
        return (
            Region.ARTICLE
            if tag == "article" or parent_region is Region.ARTICLE
            else Region.MAIN
        )
    if parent_region is Region.CHROME or tag in _BOILERPLATE_TAGS:
        return Region.CHROME
    if tag == "article" or _ARTICLE_NAME.search(names):
        return Region.ARTICLE
    if tag == "header" or _HEADER_NAME.search(names):
        return _HEADER_REGION_BY_PARENT.get(parent_region, Region.CHROME)
    return (
        Region.ARTICLE
        if parent_region is Region.HEADER and tag in HEADINGS
        else parent_region
    )
