"""Parse a web page into a flat list of text blocks with features for boilerplate detection.

The shallow features (word count and link density of a block and its two neighbours) come from Kohlschuetter et al.,
"Boilerplate Detection Using Shallow Text Features" (2010), and work on any page. They cannot distinguish a long
comment from a paragraph, so each block also carries hints from the surrounding markup. Hints are not used to filter
blocks here: they are often missing and sometimes misleading, so the classifier learns how much to rely on each.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

SHALLOW_FEATURES = "words link_density previous_words previous_link_density next_words next_link_density".split()
MARKUP_FEATURES = {
    "previous_gap": "the elements that end or begin between the block before and this one",
    "next_gap": "the same towards the next block",
    "element": "0 for loose text, 1 in a paragraph, item or cell, 2 in a heading and 3 in a main heading",
    "frame_hint": "the strongest hint of a frame around the block, unless its element wraps the whole page",
    "article_hint": "the strongest hint of the article on a fair share of the page, negative for a block outside it",
}
FEATURES = [*SHALLOW_FEATURES, *MARKUP_FEATURES]

# HTML tags grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
INLINE_VOID_TAGS = {"br": " ", "img": "", "wbr": ""}
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
HEADINGS = dict.fromkeys("h2 h3 h4 h5 h6".split(), 2) | {"h1": 3}
TEXT_ELEMENTS = (
    dict.fromkeys("blockquote dd dt figcaption li p pre td th".split(), 1) | HEADINGS
)

# Tags and class/id/role keywords that indicate boilerplate or article content, ranked by hint strength.
# An ambiguous keyword may just name a topic, especially in an id, since ids are often generated from headings.
TOPICAL, AMBIGUOUS, CLEAR, CERTAIN = 1, 2, 3, 4
BOILERPLATE_TAGS = dict.fromkeys(
    "aside button dialog footer label menu nav".split(), CERTAIN
)
BOILERPLATE_TAGS |= {"form": CLEAR, "header": AMBIGUOUS}
WEAK_BOILERPLATE_NAMES = frozenset(
    """advertising alert banner cookie cookies discussion header login menu navigation recommended related share
    sharing side social widget""".split()
)
STRONG_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments complementary consent
    contentinfo copyright dialog disclaimer foot footer gdpr masthead modal nav navbar newsletter notice pager
    pagination popup promo replies reply sidebar signup sponsor sponsored subscribe topbar""".split()
)
ARTICLE_TAGS = {"main": 1, "article": 2}
ARTICLE_NAMES = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
MIN_ARTICLE_SHARE = 0.3
OPENING_WORDS = 20

_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar", "category-social" or "comments-open" describe content or state, not the element's role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:category|has|no|tag|topic|with|without)[-_A-Z]\S*|(?<!\S)\S+[-_](?:closed|enabled|free|open)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    unseen: bool = False
    frame_hint: int = 0
    article_hint: int = 0
    closest_block_tag: str = ""


@dataclass
class _Block:
    element: _Element
    gap: int = 0
    pieces: list[str] = field(default_factory=list)
    linked_words: int = 0


def extract_text_blocks(html: str) -> list[tuple]:
    """Return the text and ``FEATURES`` of each visible block. Malformed HTML is parsed on a best-effort basis."""
    parser = _TextBlockParser()
    parser.read(html)
    block_words = ["".join(block.pieces).split() for block in parser.blocks]
    non_link_counts = [
        max(0, len(words) - block.linked_words)
        for block, words in zip(parser.blocks, block_words)
    ]
    shallow = [
        (0, 0),
        *(
            (len(words), 1 - n / len(words))
            for words, n in zip(block_words, non_link_counts)
        ),
        (0, 0),
    ]
    gaps = [*(block.gap for block in parser.blocks), 0]
    hints = _compute_block_hints(
        parser.elements,
        [(block.element, n) for block, n in zip(parser.blocks, non_link_counts)],
    )
    rows = []
    for i, (block, words) in enumerate(zip(parser.blocks, block_words)):
        context_features = (
            *shallow[i + 1],
            *shallow[i],
            *shallow[i + 2],
            *gaps[i : i + 2],
        )
        element_type = TEXT_ELEMENTS.get(block.element.closest_block_tag, 0)
        rows.append(
            (" ".join(words), *map(float, (*context_features, element_type, *hints[i])))
        )
    return rows


def _compute_block_hints(
    elements: list[_Element], blocks: list[tuple[_Element, int]]
) -> list[tuple[int, int]]:
    """Return the boilerplate and article hints for blocks given as (element, non-link word count) pairs.

    Teasers and bylines also use article markup, so an article hint only counts if it covers more than
    ``MIN_ARTICLE_SHARE`` of the text outside clear boilerplate.
    """
    boilerplate_hints = _compute_boilerplate_hints(elements, blocks)
    counts_by_hint = Counter()
    for element, n_words in blocks:
        if boilerplate_hints[element] < CLEAR:
            counts_by_hint.update(
                dict.fromkeys(range(element.article_hint + 1), n_words)
            )
    best = max(
        (
            hint
            for hint, n in counts_by_hint.items()
            if n > MIN_ARTICLE_SHARE * counts_by_hint[0]
        ),
        default=0,
    )
    return [
        (boilerplate_hints[element], best if element.article_hint >= best else -best)
        for element, _ in blocks
    ]


def _compute_boilerplate_hints(
    elements: list[_Element], blocks: list[tuple[_Element, int]]
) -> dict[_Element | None, int]:
    """Return the strongest boilerplate hint on each element or its ancestors. ``elements`` must list parents first.

    Hints on page wrappers, such as a form or "sidebar-left" containing most of the words, are ignored. Comment
    sections can be just as long, so a wrapper must also contain the opening block, if there is one: the first block
    marked as an article or, failing that, the first with at least ``OPENING_WORDS`` non-link words.
    """
    word_counts = Counter()
    for element, n_words in blocks:
        word_counts[element] += n_words
    for element in reversed(elements):
        word_counts[element.parent] += word_counts[element]
    wrappers = {
        el
        for el in elements
        if 2 * word_counts[el] > word_counts[None] and 0 < el.frame_hint < CERTAIN
    }

    def propagate_hints(ignored: set[_Element]) -> dict[_Element | None, int]:
        hints = {None: 0}
        for el in elements:
            hints[el] = max(hints[el.parent], 0 if el in ignored else el.frame_hint)
        return hints

    hints = propagate_hints(wrappers)
    if not wrappers:
        return hints
    candidates = [
        (element, n_words)
        for element, n_words in blocks
        if n_words and not hints[element]
    ]
    openings = [el for el, _ in candidates if el.article_hint > 1] + [
        el for el, n in candidates if n >= OPENING_WORDS
    ]
    node = next(iter(openings), None)
    opening_ancestors = set()
    while node:
        opening_ancestors.add(node)
        node = node.parent
    return propagate_hints(wrappers & opening_ancestors) if opening_ancestors else hints


class _TextBlockParser(HTMLParser):
    """HTML parser that splits text into blocks at block-level tags and tracks open elements.

    An inline element with a strong boilerplate hint, such as an ad inside a paragraph, becomes a separate block. It
    is emitted after the enclosing block and does not split it.
    """

    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._link_holder: _Element | None = None
        self._unfinished: dict[_Element, _Block] = {}
        self._gap = 0

    def read(self, html: str) -> None:
        """Parse a full page, working around three ``HTMLParser`` issues.

        It fails on unknown marked sections, which browsers treat as comments, and on numeric character references
        with thousands of digits. Its ``close`` also emits a truncated tag as text, in quadratic time, so a
        trailing tag is appended to flush the text instead.
        """
        self.feed(
            _OVERSIZED_CHAR_REF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!_[")
            )
            + "<br>"
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_VOID_TAGS:
            self.handle_data(INLINE_VOID_TAGS[tag])
        elif tag in INLINE_TAGS:
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_holder = self._current
            element = self._described(tag, attrs)
            # Inside <pre>, a span with class "comment" is syntax highlighting, not boilerplate.
            is_boilerplate = element.frame_hint >= CLEAR and not self._open_tags["pre"]
            if is_boilerplate or element.unseen or self._current.tag == tag:
                self._open(element)
        else:
            if tag not in NON_TEXT_TAGS:
                self._unfinished = {}
                if self._current.closest_block_tag == "p":
                    self._close("p")
            if tag in IMPLICITLY_CLOSED_TAGS and self._current.closest_block_tag == tag:
                self._close(tag)
            if tag not in VOID_TAGS:
                self._open(
                    self._described(tag, [] if tag in ("html", "body") else attrs)
                )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if (
            tag not in INLINE_TAGS
            and tag not in INLINE_VOID_TAGS
            and tag not in NON_TEXT_TAGS
        ):
            self._unfinished = {}
        if tag not in INLINE_TAGS or self._current.tag == tag:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        block = self._unfinished.get(self._current)
        if not block and data.strip() and not self._current.unseen:
            block = self._unfinished[self._current] = _Block(
                self._current, self._gap if self.blocks else 0
            )
            self.blocks.append(block)
            self._gap = 0
        if block:
            block.pieces.append(data)
            block.linked_words += len(data.split()) if self._link_holder else 0

    def _described(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Element:
        parent = self._current
        element = _Element(
            tag,
            parent,
            unseen=parent.unseen or tag in NON_TEXT_TAGS,
            frame_hint=BOILERPLATE_TAGS.get(tag, 0),
            article_hint=max(parent.article_hint, ARTICLE_TAGS.get(tag, 0)),
            closest_block_tag=parent.closest_block_tag if tag in INLINE_TAGS else tag,
        )
        for name, value in attrs:
            if name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                element.unseen = True
            elif name in ("class", "role") or (name == "id" and tag not in HEADINGS):
                for word in map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", value or "")),
                ):
                    weak_hint = (word in WEAK_BOILERPLATE_NAMES) * (
                        TOPICAL if name == "id" else AMBIGUOUS
                    )
                    element.frame_hint = max(
                        element.frame_hint,
                        weak_hint,
                        (word in STRONG_BOILERPLATE_NAMES) * CLEAR,
                    )
                    element.article_hint = max(
                        element.article_hint, ARTICLE_NAMES.get(word, 0)
                    )
        return element

    def _open(self, element: _Element) -> None:
        self.elements.append(element)
        self._open_tags[element.tag] += 1
        self._gap += not element.unseen
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            self._gap += not closed.unseen
            if self._link_holder is closed:
                self._link_holder = None
