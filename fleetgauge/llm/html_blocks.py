"""Segment a web page into blocks of visible text, annotated with hints from the surrounding markup.

No visible text is dropped here. ``html_text`` decides which blocks belong to the article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Hints inferred from an element's tag and attributes: user comments, site boilerplate, possible
# boilerplate that may wrap the whole page, or an ambiguous keyword that may be a section's topic.
COMMENTS = "comments"
FURNITURE = "furniture"
WRAPPER = "wrapper"
TOPIC = "topic"

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CELL_TAGS = ("td", "th")
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS,
}

# Keywords in a class, id or role: boilerplate indicators, ambiguous words (boilerplate unless part
# of a longer phrase), main-content indicators, and words that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement breadcrumb breadcrumbs complementary contentinfo footer masthead
    nav navbar pager pagination popup sidebar signup sponsored toolbar widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising banner consent cookie cookies copyright dialog gdpr login menu modal navigation newsletter notice
    promo recommended related replies reply share sharing social sponsor subscribe teaser""".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container form inner item layout left links list outer page
    panel posts primary right section site stories text top wrap wrapper""".split()
)
_WRAPPER_WORDS = _CONTENT_WORDS | {"layout", "page", "wrap", "wrapper"}
_KNOWN_WORDS = _AMBIGUOUS_WORDS | _CONTENT_WORDS | _LAYOUT_WORDS
# Classes such as has-sidebar or comments-open describe a state, not the element's role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|without|is|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element with an optional markup hint (``suggestion``) and references to relevant ancestors.

    ``holder`` is the innermost block-level element, ``zone`` the innermost element with a hint,
    ``article`` the outermost article, and ``region`` the outermost element marked as content.
    Each may be the element itself.
    """

    tag: str
    parent: "Element | None" = None
    suggestion: str | None = None
    is_hidden: bool = False
    is_closed: bool = False
    in_link: bool = False
    holder: "Element | None" = None
    zone: "Element | None" = None
    article: "Element | None" = None
    region: "Element | None" = None
    blocks: range = range(0)


@dataclass(eq=False)
class Block:
    """A block of visible text.

    ``element`` is the innermost element containing all of the text, so a hint on an inline element
    that wraps only a few words does not affect the block.
    """

    number: int
    element: Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    @property
    def tag(self) -> str:
        return self.element.holder.tag

    @property
    def container(self) -> Element:
        block_element = self.element.holder
        return block_element.parent.holder if block_element.parent else block_element


def parse_blocks(html: str) -> tuple[list[Block], str]:
    """Return the text blocks in document order and the page title, with whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [block for block in parser.blocks if block.text], " ".join(
        parser.title.split()
    )


class _BlockParser(HTMLParser):
    """HTML parser that tolerates unclosed and unmatched tags and runs in linear time at any nesting depth."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.title = ""
        root = Element("")
        root.holder = root.zone = root
        self._stack = [root]
        self._open: Counter[str] = Counter([root.tag])
        self._block: Block | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._block = None
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag in _BLOCK_TAGS:
            # End tags may be omitted: a new block closes a paragraph or heading, and a new item closes the last.
            for tags_to_close in (
                HEADING_TAGS | {"p"},
                _IMPLICIT_END_TAGS.get(tag, ()),
            ):
                if self._stack[-1].holder.tag in tags_to_close:
                    self.handle_endtag(self._stack[-1].holder.tag)
        self._stack.append(self._element(tag, dict(attrs)))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block = None
        while self._open[tag]:
            element = self._stack.pop()
            element.is_closed, element.blocks = True, range(
                element.blocks.start, len(self.blocks)
            )
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        is_blank = not data.strip()
        if element.tag == "title":
            self.title = self.title or data
        if element.is_hidden or (self._block is None and is_blank):
            return
        if self._block is None:
            self._block = Block(len(self.blocks), element)
            self.blocks.append(self._block)
        while self._block.element.is_closed and not is_blank:
            self._block.element = self._block.element.parent
        self._block.pieces.append(data)
        self._block.link_chars += len(data.strip()) * element.in_link
        self._after_break &= is_blank

    def close(self) -> None:
        """Discard a truncated tag or comment at the end of input, which the base class would emit as text."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self.handle_endtag(self._stack[0].tag)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._stack[-1]
        attr_text = " ".join(
            attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        word_sets = [
            {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
            for name in attr_text.split()
            if tag not in ("html", "body", "main")
            and not _STATE_CLASS_PATTERN.fullmatch(name)
        ]
        element = Element(
            tag,
            parent,
            _infer_element_hint(tag, word_sets, parent),
            blocks=range(len(self.blocks), 0),
        )
        element.is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.holder = element if tag in _BLOCK_TAGS else parent.holder
        element.zone = element if element.suggestion else parent.zone
        element.article = parent.article or (element if tag == "article" else None)
        has_content_word = not element.suggestion and any(
            word_set & _CONTENT_WORDS for word_set in word_sets
        )
        element.region = parent.region or (
            element if tag in ("article", "main") or has_content_word else None
        )
        return element


def _infer_element_hint(
    tag: str, word_sets: list[set[str]], parent: Element
) -> str | None:
    words = set().union(*word_sets)
    is_site_header = (
        (tag == "header" or "header" in words)
        and not parent.region
        and not words & _CONTENT_WORDS
    )
    # Per the HTML standard, a nested article represents a comment on the outer article.
    if words & {"comment", "comments", "disqus"} or (
        tag == "article" and parent.article
    ):
        return COMMENTS
    if parent.zone.suggestion == COMMENTS and words & _WRAPPER_WORDS:
        return None
    if tag in _BOILERPLATE_TAGS or is_site_header:
        return FURNITURE
    if words & _BOILERPLATE_WORDS or any(
        word_set & _AMBIGUOUS_WORDS and word_set <= _KNOWN_WORDS
        for word_set in word_sets
    ):
        return WRAPPER if words & _WRAPPER_WORDS else FURNITURE
    if tag == "form":
        return WRAPPER
    return (
        TOPIC
        if words & _AMBIGUOUS_WORDS and tag != "section" and tag not in HEADING_TAGS
        else None
    )
