"""Classify HTML elements as article content or boilerplate using their tags, attributes and DOM structure."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

# The type of an element's first text block.
OpeningKind = Literal["heading", "byline", "prose"]

HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}

_NO_HEADING_RANK = 7
_EMPTY_STATS = (0, 0, _NO_HEADING_RANK)
_MAX_BYLINE_LENGTH = 60
_MAX_NOTE_LENGTH = 400
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SEMANTIC_ATTRIBUTES = ("class", "role", "itemprop", "aria-label")
# Modifiers such as "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NUMBERED_ID_PATTERN = re.compile(r"""\bid=["']?[\w-]*\d""")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ARTICLE_TAGS = frozenset(("article", "main"))
_CONTAINER_TAGS = _ARTICLE_TAGS | frozenset("div form section td".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Attribute keywords that identify an element as boilerplate or as article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside banner complementary consent contentinfo copyright discussion foot gdpr header masthead menu "
    "modal nav notice pagination popup promo related replies reply respond responses share side signup social "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Stems that indicate boilerplate even as substrings, as in "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|breadcrumb|comment(?!ary)|cookie|disqus|footer|navbar|navigation|newsletter|sidebar|sponsor"
)
# Comment section headings in English, French, German and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |reader'?s?'? )?(?:comments?|commentaires?|kommentare?|comentarios?)|\d+ (?:repl(?:y|ies)|responses?)"
    r"|leave a (?:comment|reply))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Its statistics cover only its own text until its descendants' are rolled up."""

    tag: str
    parent: "Element | None"
    depth: int = 0
    attributes: str = ""
    is_furniture: bool = False
    is_named_article: bool = False
    in_article: bool = False
    opens_comments: bool = False
    opens_with_link: bool = False
    opening: OpeningKind | None = None
    n_blocks: int = 0
    top_heading: int = _NO_HEADING_RANK
    n_chars: int = 0

    @property
    def has_title(self) -> bool:
        return self.top_heading == 1

    def add_text(self, text: str, n_link_chars: int, is_sentence: bool) -> None:
        """Update the statistics with a text block directly inside this element."""
        self.n_blocks += 1
        self.n_chars += max(len(text) - n_link_chars, 0)
        opening = "prose" if is_sentence or len(text) > _MAX_BYLINE_LENGTH else "byline"
        if self.tag in HEADING_RANKS:
            opening, self.top_heading = "heading", HEADING_RANKS[self.tag]
            self.opens_comments = not self.has_title and bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(text)
            )
        element = self
        while element and not element.opening:
            element.opens_with_link = 2 * n_link_chars > len(text) and not is_sentence
            element.opening, element = opening, element.parent


def classify_tag(tag: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on a start tag's name and attributes."""
    if not attributes or tag in ("html", "body"):
        return tag in _BOILERPLATE_TAGS, tag in _ARTICLE_TAGS
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are often generated from the heading text.
    hint_attributes = (
        _SEMANTIC_ATTRIBUTES if tag in HEADING_RANKS else (*_SEMANTIC_ATTRIBUTES, "id")
    )
    hints = _MODIFIER_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in hint_attributes)
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(hints)} - (
        {"header"} if tag in HEADING_RANKS else set()
    )
    has_hidden_attribute = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden = has_hidden_attribute or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    has_boilerplate_hint = (
        words & _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(hints.lower())
    )
    is_boilerplate = bool(is_hidden or tag in _BOILERPLATE_TAGS or has_boilerplate_hint)
    return is_boilerplate, tag in _ARTICLE_TAGS or not words.isdisjoint(_ARTICLE_WORDS)


def mark_layout(elements: list[Element]) -> None:
    """Set ``is_furniture`` and ``in_article`` in place. Elements must be in document order, root first."""
    _mark_comments(elements)
    _mark_boilerplate(elements)
    _mark_comment_threads(elements)
    _ArticleCandidates(elements).mark_article()


def _mark_comments(elements: list[Element]) -> None:
    """Mark comment sections as boilerplate.

    A section runs from its heading to the end of its parent, or to the next heading of equal or higher rank.
    """
    rank_by_parent = {}
    for element in elements[1:]:
        if element.opens_comments:
            rank_by_parent[element.parent] = element.top_heading
        elif element.top_heading <= rank_by_parent.get(element.parent, 0):
            del rank_by_parent[element.parent]
        element.is_furniture |= element.parent in rank_by_parent


def _mark_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, then roll up text and heading statistics excluding boilerplate."""
    own_stats = [
        (element.n_blocks, element.n_chars, element.top_heading) for element in elements
    ]
    _roll_up_stats(elements)
    article_ancestors = set()
    for element in reversed(elements):
        if (
            element.is_named_article
            and not element.is_furniture
            or element in article_ancestors
        ):
            article_ancestors.add(element.parent)

    for element in elements[1:]:
        # A form or "sidebar-left" containing the article and most of the text is a wrapper, not boilerplate.
        is_large = 2 * element.n_chars > elements[0].n_chars and element.tag != "header"
        wraps_title = element.has_title and (is_large or element.tag in _ARTICLE_TAGS)
        wraps_page = element.tag == "form" and is_large and element in article_ancestors
        is_exempt = wraps_title or wraps_page or _is_article_header(element)
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not is_exempt
        )
    for element, stats in zip(elements, own_stats):
        element.n_blocks, element.n_chars, element.top_heading = (
            _EMPTY_STATS if element.is_furniture else stats
        )
    _roll_up_stats(elements)


def _mark_comment_threads(elements: list[Element]) -> None:
    """Mark unlabeled comment threads as boilerplate and subtract their text from the character counts."""
    posts = set(_find_comment_posts(elements))
    for element in elements[1:]:
        element.is_furniture |= element in posts or element.parent.is_furniture
    removed_chars = Counter()
    for element in reversed(elements):
        n_removed = element.n_chars if element.is_furniture else removed_chars[element]
        element.n_chars -= n_removed
        removed_chars[element.parent] += n_removed


def _find_comment_posts(elements: list[Element]) -> Iterator[Element]:
    """Yield similar siblings that each start with a byline, follow some prose and have no later sibling paragraph."""
    non_empty = [element for element in elements if element.n_chars]
    prose_indices = (
        i
        for i, element in enumerate(non_empty)
        if element.n_blocks == 1 and element.opening == "prose"
    )
    first_prose = next(prose_indices, len(non_empty))
    last_paragraph = {}
    sibling_groups = defaultdict(list)
    for i, element in enumerate(non_empty):
        if element.tag in _PROSE_TAGS:
            last_paragraph[element.parent] = i
        elif element.tag in ("div", "article"):
            sibling_groups[
                element.parent,
                element.tag,
                _NUMBERED_ID_PATTERN.sub("", element.attributes),
            ].append(i)

    for (parent, _, _), indices in sibling_groups.items():
        siblings = [non_empty[i] for i in indices]
        if (
            len(siblings) > 1
            and indices[0] > max(first_prose, last_paragraph.get(parent, 0))
            and all(map(_is_comment_post, siblings))
        ):
            yield from siblings


def _is_comment_post(box: Element) -> bool:
    return box.opening == "byline" and box.n_blocks > 1 and box.top_heading > 2


def _is_teaser(box: Element) -> bool:
    return (
        box.tag == "article"
        and box.opening == "heading"
        and box.opens_with_link
        and box.n_chars <= _MAX_NOTE_LENGTH
    )


def _is_article_header(element: Element) -> bool:
    if element.tag == "header" and element.parent.tag == "article":
        return element.top_heading < _NO_HEADING_RANK
    return element.has_title and element.parent.is_named_article


class _ArticleCandidates:
    """Selects the main article from the elements that contain non-boilerplate text."""

    def __init__(self, elements: list[Element]):
        self._elements = elements
        self._filled = [element for element in elements[1:] if element.n_chars]
        self._kinds = Counter(map(_get_sibling_key, self._filled))
        self._prose = Counter()
        for element in self._filled:
            if element.tag in _PROSE_TAGS:
                self._prose[element.parent] += element.n_chars
        self._most_prose = max(self._prose.values(), default=1)

    def mark_article(self) -> None:
        """Mark the innermost container, if any, with either the title and much of the text, or most of the text."""
        candidates = list(filter(self._holds_article, self._filled))
        if best_titled := max(
            filter(self._is_titled, candidates), key=_rank, default=None
        ):
            eligible = (
                {best_titled}
                if self._is_body(best_titled)
                else self._within({best_titled})
            )
            candidates = [box for box in candidates if box in eligible]
        if article := max(candidates, key=_rank, default=None):
            parts = self._within({article, *self._leads(article)})
            if self._is_body(article):
                # Nested articles alongside the body paragraphs may be comments or teasers.
                parts -= self._within(
                    {part for part in parts if part.tag == "article"} - {article}
                )
            for element in parts:
                element.in_article = True
            for element in self._within(set(self._notes(article, parts))):
                element.is_furniture = True

    def _notes(self, article: Element, parts: set[Element]) -> Iterator[Element]:
        """Yield teasers, plus unrelated containers on any side of the article with at most a short note of text.

        Being outside the article's container is not sufficient, since an article can span several containers.
        """
        ancestors, ancestor = set(), article
        while ancestor := ancestor.parent:
            ancestors.add(ancestor)
        article_tree = ancestors | parts
        article_index = self._filled.index(article)
        for side in self._filled[:article_index], self._filled[article_index:]:
            boxes = {
                box
                for box in side
                if box not in article_tree and box.parent in article_tree
            }
            teasers = set(filter(_is_teaser, boxes))
            yield from teasers
            if (
                0
                < sum(box.n_chars for box in boxes - teasers)
                <= min(_MAX_NOTE_LENGTH, article.n_chars)
            ):
                yield from self._set_apart(boxes - teasers, article, parts)

    def _set_apart(
        self, boxes: set[Element], article: Element, parts: set[Element]
    ) -> Iterator[Element]:
        """Yield containers that appear unrelated to the article.

        The signals are a competing title, a leading link, a skipped heading rank, or bare text where the
        article uses paragraphs.
        """
        max_rank = max(
            (HEADING_RANKS[part.tag] for part in parts if part.tag in HEADING_RANKS),
            default=_NO_HEADING_RANK,
        )
        parents = {element.parent for element in self._filled}
        has_bare_text = any(
            part.tag in _CONTAINER_TAGS and part.n_chars and part.opening == "prose"
            for part in parts - parents
        )
        for box in boxes:
            has_site_title = box.has_title and article.opening == "heading"
            skips_rank = (
                box.opening == "heading"
                and max_rank + 1 < box.top_heading < _NO_HEADING_RANK
            )
            is_bare = (
                box not in parents and article in self._prose and not has_bare_text
            )
            is_unrelated = box.tag in _CONTAINER_TAGS and (
                has_site_title or box.opens_with_link or skips_rank or is_bare
            )
            if is_unrelated or box.has_title and article.has_title:
                yield box

    def _is_titled(self, box: Element) -> bool:
        """Return whether the container has a title. An article's ``h2`` counts, as ``h1`` may be the site name."""
        return (
            box.has_title
            or box.tag == "article"
            and box.top_heading == 2
            and self._is_body(box)
        )

    def _is_body(self, box: Element) -> bool:
        """Return whether the container's direct paragraph text exceeds half the maximum for any container.

        Comments do not accumulate this way, because each has its own container.
        """
        return 2 * self._prose[box] > self._most_prose

    def _holds_article(self, box: Element) -> bool:
        """Return whether the container could hold the whole article.

        A container with a sibling paragraph or a similar sibling is treated as only part of the article.
        """
        text_ratio = box.n_chars / self._elements[0].n_chars
        if box.tag in _ARTICLE_TAGS:
            is_sole_body = (
                self._prose[box] == self._most_prose
                and self._kinds[_get_sibling_key(box)] == 1
            )
            return box.has_title or text_ratio > 1 / 2 or is_sole_body
        # Divs and cells without attributes are used for page layout, so similar siblings don't rule out a titled one.
        is_generic = not box.attributes and box.tag != "section"
        has_similar_sibling = self._kinds[_get_sibling_key(box)] > 1 and not (
            is_generic and box.has_title and self._is_body(box)
        )
        if box.tag not in _CONTAINER_TAGS or has_similar_sibling:
            return False
        if box.has_title:
            return text_ratio > 1 / 3
        is_in_article = box.parent.tag != "body" and box.parent in self._prose
        return not is_in_article and text_ratio > (
            1 / 2 if box.is_named_article else 2 / 3
        )

    def _leads(self, article: Element) -> list[Element]:
        """Return the sibling titles of an untitled article.

        Siblings that wrap a title are included unless the article starts with a heading.
        """
        if article.has_title:
            return []
        titles = (
            element
            for element in self._filled
            if element.has_title and element.parent is article.parent
        )
        return [
            title
            for title in titles
            if title.tag == "h1" or article.opening != "heading"
        ]

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree = set(roots)
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree


def _get_sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes


def _rank(box: Element) -> tuple:
    return (
        box.tag == "article",
        box.tag == "article" and box.has_title,
        box.depth,
        box.n_chars,
    )


def _roll_up_stats(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
        element.parent.top_heading = min(
            element.parent.top_heading, element.top_heading
        )
