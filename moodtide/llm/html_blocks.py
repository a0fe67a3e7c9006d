"""Split a web page into a flat list of text blocks and extract shallow features for boilerplate detection.

The word count and link density features of a block and its neighbours follow Kohlschütter, Fankhauser and Nejdl (2010).
They drive classification on pages without semantic markup, but cannot distinguish a one-line paragraph from a one-line
ad. Each block therefore also records whether it is inside boilerplate or the likely main content ("core") element.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_header",
    "in_core",
    "has_core",
)

# Tags by category: inline, void (no content), not rendered as text, and boilerplate.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb ruby
    s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object rp rt script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_ROOT_TAGS = {"", "html", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# Keywords within a class, id or role that indicate boilerplate, and full names that indicate main content.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
_MAIN_CONTENT_NAMES = set(
    """article article-body article-content articlebody content entry entry-content main main-content
    post post-body post-content story story-body""".split()
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses)(?: \(\d+\))?|leave a \w+|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_WHITESPACE_PATTERN = re.compile(r"[\t-\r ]{2,}|[\t-\r]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes that describe an element's contents or topic rather than its role.
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")


@lru_cache(maxsize=4096)
def _classify_element_names(names: str) -> tuple[bool, bool, bool]:
    """Return (is boilerplate, is header, is main content) flags based on an element's class, id and role names."""
    words = {
        word.lower()
        for word in re.findall(
            r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", _TOPIC_CLASS_PATTERN.sub("", names)
        )
    }
    return (
        not _BOILERPLATE_KEYWORDS.isdisjoint(words),
        "header" in words,
        not _MAIN_CONTENT_NAMES.isdisjoint(names.lower().split()),
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    unshown: bool = False
    link: bool = False
    heading: bool = False
    header: bool = False
    furniture: bool = False
    mark: int = (
        0  # Strength of the main content hint: 0 for none, 1 for a name or <main>, 2 for <article>.
    )
    core: bool = False
    has_title: bool = False
    is_whole_page: bool = False
    first_block: int = 0
    end_block: float = math.inf
    words: float = 0
    box: "_Element | None" = (
        None  # The nearest block-level ancestor, or the element itself if it is not inline.
    )

    def __post_init__(self):
        self.box = self.parent.box if self.tag in _INLINE_TAGS else self


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags."""

    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    """Parser that splits a page into text blocks, repairing unclosed and unmatched tags where they affect the text."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._parts = []
        self._link_words = 0
        self._holder = None
        self._holder_words = 0
        self._after_break = False

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self.elements:
            spans_all_blocks = element.first_block == 0 and element.end_block >= len(
                self.blocks
            )
            element.is_whole_page = spans_all_blocks or element.tag in _ROOT_TAGS

    def _end_block(self) -> None:
        if self._holder:
            text = _WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip(" ")
            word_count = text.count(" ") + 1
            self.blocks.append(
                Block(
                    text,
                    word_count,
                    min(self._link_words / word_count, 1.0),
                    self._holder,
                )
            )
        self._parts, self._link_words, self._holder, self._holder_words = [], 0, None, 0

    def handle_data(self, data: str) -> None:
        if self._open.unshown:
            return
        self._parts.append(data)
        if word_count := len(data.split()):
            self._link_words += word_count * self._open.link
            self._after_break = False
            if word_count > self._holder_words:
                self._holder, self._holder_words = self._open, word_count

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open.unshown
        ):
            self._end_block()
            self._close_implied(tag)
        elif tag == "a" and self._open.tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open.unshown:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_BY.get(self._open.tag, ()):
            self._close(self._open.tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            self._open.end_block = len(self.blocks)
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._open
        element = _Element(
            tag,
            parent,
            parent.unshown or tag in _NON_TEXT_TAGS,
            parent.link,
            parent.heading or tag in _HEADING_TAGS,
        )
        if attrs and tag not in _ROOT_TAGS:
            element.link |= tag == "a" and "href" in attrs
            element.unshown |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
            name_attrs = (
                ("class", "role", "itemprop")
                if element.heading
                else ("class", "id", "role", "itemprop")
            )
            element.furniture, element.header, element.mark = _classify_element_names(
                " ".join(attrs.get(x) or "" for x in name_attrs)
            )
        element.furniture |= tag in _BOILERPLATE_TAGS or tag == "form"
        element.header |= tag == "header"
        element.mark = 2 if tag == "article" else int(element.mark or tag == "main")
        element.first_block = len(self.blocks)
        self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1


def _accumulate_word_counts(elements: list[_Element], blocks: list[Block]) -> None:
    """Set each element's word count to the total non-link words of the given blocks in its subtree."""
    for element in elements:
        element.words = 0
    for block in blocks:
        block.element.words += block.unlinked_words
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")


def _mark_boilerplate(elements: list[_Element], blocks: list[Block]) -> None:
    """Flag boilerplate elements and their descendants, except page wrappers containing the title and most words."""
    _accumulate_word_counts(elements, blocks)
    for index, block in enumerate(blocks):
        if block.element.heading and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text):
            section = block.element.box.parent
            section.furniture |= section.first_block == index and not section.has_title
    for element in elements[1:]:
        is_wrapper = (
            element.has_title
            and element.tag not in _BOILERPLATE_TAGS
            and 2 * element.words > elements[0].words
        )
        element.furniture = (
            element.parent.furniture or element.furniture and not is_wrapper
        )
        element.header = element.parent.header or element.header


def _find_main_content_by_markup(elements: list[_Element]) -> _Element | None:
    """Return the element with the strongest main content hint among the candidates with the highest word counts."""
    candidates = [
        e
        for e in elements
        if e.mark and not e.furniture and (e.words or e.tag == "article")
    ]
    max_words = max((element.words for element in candidates), default=0)
    return max(
        (e for e in candidates if 4 * e.words >= max_words),
        key=lambda e: (e.mark, e.words),
        default=None,
    )


def _infer_main_content(
    elements: list[_Element], blocks: list[Block], title: Block | None
) -> _Element:
    """Return the title's nearest ancestor that contains enough text, unless it spans the whole page.

    Otherwise, fall back to the element with the most words in its own paragraphs, counting paragraphs one level
    deeper at half weight.
    """
    scores = Counter()
    for block in blocks:
        container = block.element.box.parent or block.element.box
        scores[container] += block.unlinked_words
        scores[container.parent or container] += block.unlinked_words / 2
    top_candidate = max(elements, key=scores.__getitem__)
    ancestor = title.element if title else elements[0]
    while (
        ancestor.parent
        and 8 * (ancestor.words - title.unlinked_words) < scores[top_candidate]
    ):
        ancestor = ancestor.parent
    return top_candidate if ancestor.is_whole_page else ancestor


def _mark_main_content(elements: list[_Element], blocks: list[Block]) -> bool:
    """Flag the main content and its title. Return whether it has a markup hint or covers only part of the page."""
    candidates = [block for block in blocks if not block.element.furniture]
    _accumulate_word_counts(elements, candidates)
    titles = [block for block in candidates if block.element.box.tag == "h1"]
    title = max(titles, key=lambda block: block.unlinked_words, default=None)
    main_content = _find_main_content_by_markup(elements) or _infer_main_content(
        elements, candidates, title
    )
    main_content.core = True
    if (
        title
        and title.unlinked_words
        and not (main_content.has_title or title.element.header)
    ):
        title.element.core = True
    for element in elements[1:]:
        element.core |= element.parent.core
    return bool(main_content.mark) or not main_content.is_whole_page


def extract_block_features(html: str) -> list[tuple[str, list[float]]]:
    """Return the text and ``FEATURES`` values of each block, in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    _mark_boilerplate(parser.elements, parser.blocks)
    has_main_content = _mark_main_content(parser.elements, parser.blocks)

    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in parser.blocks),
        (0, 0.0),
    ]
    block_features = []
    for block, previous, current, following in zip(
        parser.blocks, text_features, text_features[1:], text_features[2:]
    ):
        element = block.element
        markup_features = (
            element.heading,
            element.furniture,
            element.header,
            element.core,
            has_main_content,
        )
        block_features.append(
            (block.text, [*current, *previous, *following, *markup_features])
        )
    return block_features
