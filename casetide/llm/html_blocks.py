"""Parse a web page into text blocks annotated with metadata from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget".split()
)
# Words indicating that a name describes a layout or topic, not boilerplate, as in "has-sidebar".
QUALIFIERS = frozenset("category has layout no tag with without".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser fails on marked sections and on character references with thousands of digits.
MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between two block boundaries.

    Elements are numbered in start-tag order. ``container`` is the element containing this block and
    its siblings. ``article`` is the innermost enclosing ``<article>`` and ``furniture`` is the
    innermost enclosing boilerplate element; either is 0 if there is none.
    """

    text: str
    link_density: float
    tag: str
    container: int
    in_article: bool
    article: int
    furniture: int


class Page(NamedTuple):
    """A page's blocks and each element's range of block indices, with elements in closing order."""

    blocks: list[Block]
    elements: list[range]


class _Element(NamedTuple):
    """An open element and its inherited state. ``block`` is the depth of its block element."""

    tag: str = ""
    number: int = 0
    blocks_before: int = 0
    block: int = 0
    in_link: bool = False
    in_article: bool = False
    article: int = 0
    header: int = 0
    furniture: int = 0
    is_unseen: bool = False


def _boilerplate_names(tag: str, attributes: dict[str, str | None]) -> set[str]:
    matches = {tag} & BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        # The id of a heading or section is usually generated from its text.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        for name in " ".join(attributes.get(key) or "" for key in keys).split():
            words = {word.lower() for word in NAME_WORD.findall(name)}
            if not words & QUALIFIERS:
                matches |= words & BOILERPLATE_NAMES
    return matches


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.opened = 0
        self.elements: list[range] = []
        self.parts: list[str] = []
        self.link_chars, self.after_break = 0, False

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            depth = self.open[-1].block
            element = self.open[depth]
            container = self.open[depth - 1] if element.tag in TEXT_TAGS else element
            is_title = element.in_article and element.tag in HEADING_TAGS
            self.blocks.append(
                Block(
                    " ".join(words),
                    self.link_chars / sum(map(len, words)),
                    element.tag,
                    container.number,
                    element.in_article,
                    element.article,
                    max(element.furniture, 0 if is_title else element.header),
                )
            )
        self.parts, self.link_chars, self.after_break = [], 0, False

    def _close_from(self, depth: int) -> None:
        if self.open[-1].block >= depth:
            self.end_block()
        while len(self.open) > depth:
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            self.elements.append(range(closed.blocks_before, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            end_tags = IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self.open[self.open[-1].block]
            ).tag == "p" or block.tag in end_tags:
                self._close_from(block.block)
            if not self.open[-1].is_unseen:
                self.end_block()
        elif tag == "br":
            if self.after_break:
                self.end_block()
            self.parts.append(" ")
            self.after_break = True
        if tag not in VOID_TAGS:
            self.opened += 1
            self.open.append(self._element(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self.open[-1]
        boilerplate_names = _boilerplate_names(tag, attributes)
        is_block = tag in BLOCK_TAGS
        is_main = "main" in (tag, attributes.get("role"))
        is_article = (
            is_main or tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        is_hidden = "hidden" in attributes or HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        inherited = _Element() if is_main else parent
        return _Element(
            tag,
            self.opened,
            len(self.blocks),
            len(self.open) if is_block else parent.block,
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.in_article or is_article,
            self.opened if tag == "article" else parent.article,
            self.opened if "header" in boilerplate_names else inherited.header,
            self.opened if boilerplate_names - {"header"} else inherited.furniture,
            parent.is_unseen or tag in INVISIBLE_TAGS or bool(is_hidden),
        )

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)
        elif tag in BLOCK_TAGS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.is_unseen:
            self.parts.append(data)
            self.after_break = self.after_break and data.isspace()
            if element.in_link:
                self.link_chars += sum(map(len, data.split()))

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_block()
        self._close_from(1)


def parse_page(html: str) -> Page:
    """Parse a page into its visible blocks in document order, tolerating malformed markup.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    single ``<br>`` counts as whitespace; two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(LONG_CHAR_REFERENCE.sub(r"&#\1", MARKED_SECTION.sub("<!", html)))
    parser.close()
    return Page(parser.blocks, parser.elements)
