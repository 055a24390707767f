"""Parse HTML pages into leaf text blocks and extract features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

# Elements whose content is never rendered as text.
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea button".split()
)

# Elements that delimit a text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset("article main nav aside header footer form dialog".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LANDMARK_TAGS,
    "body div section p pre blockquote address center figure figcaption details summary".split(),
    "ul ol li menu dl dt dd table caption thead tbody tfoot tr td th fieldset legend".split(),
)

# Inline elements that may be hidden or contain an advert within a block.
SKIPPABLE_INLINE_TAGS = frozenset("span a ins small label".split())

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in `class`, `id` and `role` attributes that indicate an element's purpose.
HINT_WORDS = {
    "content": "article content entry main post story text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "sidebar side aside widget related recommended popular complementary share social",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog disclaimer byline",
    "advert": "ad ads advert advertisement adsbygoogle banner promo sponsor sponsored",
    "form": "form search login signup newsletter subscribe",
    "comments": "comment comments reply replies respond responses discussion",
}

# Headings that indicate their section's purpose. Surrounding digits and punctuation are ignored.
HINT_HEADINGS = {
    "comments": "comment, comments, reader comments, replies, responses, leave a reply, "
    "leave a comment, kommentare, comentarios, commentaires",
    "sidebar": "related articles, related posts, related stories, most read, you may also like",
    "advert": "advertisement, sponsored, anzeige, publicidad, publicité",
}

# Marks that identify main content and boilerplate. A mark is a tag name or a dot-prefixed hint.
CONTENT_MARKS = frozenset({"article", "main", ".content", ".titled"})
BOILERPLATE_MARKS = (
    LANDMARK_TAGS.union([".hidden", ".nested"], (f".{hint}" for hint in HINT_WORDS))
    - CONTENT_MARKS
)

_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_HINT_BY_HEADING = {
    text: hint
    for hint, headings in HINT_HEADINGS.items()
    for text in headings.split(", ")
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python refuses to parse integers with thousands of digits. Eight already exceed any code point.
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level element and the context inherited from its ancestors.

    `marks` holds its tag and hints, and `within` also includes those of its ancestors. `nearest`
    is the innermost landmark or hint. `prose` counts the non-link characters in its subtree, and
    `free_prose` is the same count excluding boilerplate that contains no title.
    """

    tag: str
    marks: list[str]
    parent: "Element | None"
    within: frozenset[str] = frozenset()
    nearest: str = ""
    prose: float = 0.0
    free_prose: float = 0.0
    holds_title: bool = False
    holds_article: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        """The number of non-link characters."""
        return len(self.text) * (1 - self.link_share)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_ENTITY_PATTERN.sub(r"&#\1", html))
    parser.close()
    _aggregate_subtree_stats(parser.elements, parser.blocks)
    _mark_by_headings(parser.elements, parser.blocks)
    _propagate_marks(parser.elements)
    _mark_densest_subtree(parser.elements, parser.blocks)
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, text and position."""
    contexts = {block.element.within for block in blocks}
    page_marks = frozenset().union(*contexts)
    features_by_context = {
        marks: [
            (
                "furniture"
                if marks & BOILERPLATE_MARKS
                else "densest" if ".densest" in marks else "other"
            ),
            *(f"in={mark}" for mark in sorted(marks - HEADING_TAGS)),
            *(f"outside={mark}" for mark in sorted(page_marks & CONTENT_MARKS - marks)),
        ]
        for marks in contexts
    }
    block_features = []
    position = "before_title" if "h1" in page_marks else "untitled"
    for block in blocks:
        element, text = block.element, block.text
        position = "after_title" if element.tag == "h1" else position
        # Cross features with the zone: short lines and headings mean different things inside
        # and outside the main content.
        zone, *_ = context_features = features_by_context[element.within]
        features = [
            *context_features,
            position,
            f"nearest={element.nearest}",
            f"{zone},tag={element.tag}",
            f"{zone},length={min(len(text).bit_length() // 2, 5)}",
            f"{zone},sentence={text[-1] in '.!?。'}",
            f"{zone},links={round(3 * block.link_share)}",
        ]
        if "©" in text:
            features += [
                "copyright",
                f"{zone},copyright",
                f"copyright_first={text[0] == '©'}",
            ]
        if element.tag == "h1":
            features += [f"title,{feature}" for feature in context_features]
        block_features.append(features)
    return block_features


def _aggregate_subtree_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate prose counts and title flags bottom-up. `elements` must be in document order."""
    for block in blocks:
        block.element.free_prose = block.element.prose = (
            block.element.prose + block.prose
        )
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.prose += element.prose
        if element.holds_title or BOILERPLATE_MARKS.isdisjoint(element.marks):
            parent.free_prose += element.free_prose
        element.holds_article |= element.holds_title and not CONTENT_MARKS.isdisjoint(
            element.marks
        )
        parent.holds_article |= element.holds_article
        parent.holds_title |= element.holds_title or element.tag in ("h1", "main")


def _mark_by_headings(elements: list[Element], blocks: list[Block]) -> None:
    """Add a hint to each untitled section whose first child is a recognised heading."""
    hints = {
        block.element: _HINT_BY_HEADING.get(block.text.lower().strip("0123456789():. "))
        for block in blocks
        if block.element.tag in HEADING_TAGS
    }
    for section, next_element in pairwise(elements):
        if (
            hints.get(next_element)
            and next_element.parent is section
            and not section.holds_title
        ):
            section.marks.append(f".{hints[next_element]}")


def _propagate_marks(elements: list[Element]) -> None:
    """Propagate marks from each element to its descendants.

    An element with a title and most of the prose is a layout wrapper, so its boilerplate marks
    are ignored: some pages wrap everything in a form or a class such as "with-sidebar". If the
    title's container is marked as content, most of the non-boilerplate prose is enough, because
    comments may be longer than their article.
    """
    root, *descendants = elements
    for element in descendants:
        marks, parent = element.marks, element.parent
        if element.holds_title and element.tag != "header":
            has_main_article = (
                element.holds_article and 2 * element.free_prose > root.free_prose
            )
            if has_main_article or 2 * element.prose > root.prose:
                marks = [mark for mark in marks if mark not in BOILERPLATE_MARKS]
            if element.tag == "article":
                marks = [".titled", *marks]
        element.within = parent.within.union(marks)
        semantic_marks = (
            mark
            for mark in reversed(marks)
            if mark in BOILERPLATE_MARKS or mark in CONTENT_MARKS
        )
        element.nearest = next(semantic_marks, parent.nearest)


def _mark_densest_subtree(elements: list[Element], blocks: list[Block]) -> None:
    """Mark the subtree of the element whose direct children have the most non-boilerplate prose.

    An article with both a title and body text takes precedence over anything outside it.
    """
    candidates = [
        block
        for block in blocks
        if block.prose and not block.element.within & BOILERPLATE_MARKS
    ]
    titled = [block for block in candidates if ".titled" in block.element.within]
    prose_by_parent: Counter[Element] = Counter()
    for block in (
        titled if any(block.element.tag != "h1" for block in titled) else candidates
    ):
        element = block.element
        # Text placed directly in a container, without paragraphs, is more likely to be a notice.
        weight = 1 if element.tag == "p" or element.within & CONTENT_MARKS else 0.5
        prose_by_parent[element.parent or element] += weight * block.prose
    subtree = {element for element, _ in prose_by_parent.most_common(1)}
    for element in elements:
        if element in subtree or element.parent in subtree:
            subtree.add(element)
            element.within |= {".densest"}


class _BlockParser(HTMLParser):
    """Parse HTML into blocks, tolerating unclosed and unmatched tags as browsers do.

    Inline elements contribute only their text. Hidden inline elements and adverts are skipped
    until their end tag or the end of their block, whichever comes first.
    """

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("html", [], None)]
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._unshown: list[str] = []
        self._muted: list[str] = []
        self._parts: list[str] = []
        self._in_link, self._linked = False, 0

    def handle_starttag(self, tag, attrs):
        if self._unshown:
            if tag == self._unshown[0]:
                self._unshown.append(tag)
        elif tag in BLOCK_TAGS:
            self._begin(tag, attrs)
        elif tag in IGNORED_TAGS:
            self._unshown.append(tag)
        elif (
            tag in self._muted[:1]
            or not self._muted
            and _is_skippable_inline(tag, attrs)
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag):
        if self._unshown and tag == self._unshown[0]:
            self._unshown.pop()
        elif self._unshown and not (tag in LANDMARK_TAGS and self._open_tags[tag]):
            return
        elif tag in self._muted[:1]:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._unshown.clear()
            self._end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self._unshown and not self._muted:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i, report=1):
        # The standard library parser raises on unrecognised `<![` sections.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _begin(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_block()
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._leave()
        # Ignore body classes such as "has-sidebar", since they describe the whole page.
        marks = (
            [] if tag == "body" else [tag, *_extract_hints(attrs)] if attrs else [tag]
        )
        if tag == "article" and self._open_tags[tag]:
            marks.append(".nested")
        self.elements.append(Element(tag, marks, self._open[-1]))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._open[-1], min(self._linked / len(text), 1))
            )
        self._parts, self._muted, self._linked = [], [], 0


def _is_skippable_inline(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag in SKIPPABLE_INLINE_TAGS and not {".hidden", ".advert"}.isdisjoint(
        _extract_hints(attrs)
    )


def _extract_hints(attrs: list[tuple[str, str | None]]) -> list[str]:
    hints = set()
    for name, value in attrs:
        if name in ("class", "id", "role"):
            hints.update(
                _HINT_BY_WORD.get(word.lower())
                for word in _NAME_PART_PATTERN.findall(value or "")
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hints.add("hidden")
    hints.discard(None)
    # Other hints override "content": a name such as "comment-text" identifies a comment.
    return [f".{hint}" for hint in sorted(hints - {"content"} or hints)]
