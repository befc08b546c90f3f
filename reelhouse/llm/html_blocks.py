"""Parse possibly malformed HTML into text blocks and compute the features used to classify them."""

import html
import re
from collections import Counter
from typing import NamedTuple

from reelhouse.llm.page_layout import HEADING_RANKS, Element, mark_layout, classify_tag

BLOCK_TYPE = (
    "struct<text: string, tag: string, link_density: double, stop_density: double, is_sentence: boolean, "
    "depth: int, gap: int, in_furniture: boolean, in_article: boolean>"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_FRAGMENT_LINK_PATTERN = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


class TextBlock(NamedTuple):
    """The text between two block-level tags.

    ``is_sentence`` is true if the text ends with sentence punctuation outside a link. ``gap`` is the depth
    of the lowest common ancestor of this block and the previous one.
    """

    text: str
    tag: str
    link_density: float
    stop_density: float
    is_sentence: bool
    depth: int
    gap: int
    in_furniture: bool
    in_article: bool


def extract_blocks(page: str, stop_words: frozenset[str]) -> list[TextBlock]:
    """Return the page's non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser(page)
    mark_layout(parser.elements)
    blocks = []
    for text, n_link_chars, is_sentence, gap, element in parser.blocks:
        words = text.lower().replace(",", "").replace(".", "").split(" ")
        densities = min(n_link_chars / len(text), 1), sum(
            map(stop_words.__contains__, words)
        ) / len(words)
        layout_features = element.depth, gap, element.is_furniture, element.in_article
        blocks.append(
            TextBlock(text, element.tag, *densities, is_sentence, *layout_features)
        )
    return blocks


class _BlockParser:
    """Single-pass HTML parser. Only block elements nest; inline elements can start a link or suppress their text."""

    def __init__(self, page: str):
        self.elements = [Element("", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._pieces, self._n_linked, self._gap = [], 0, 0
        self._link_box = None
        self._ends_in_link = False
        self._muted_by = []
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            self._text(page[offset : markup.start()])
            offset = markup.end()
            if markup[3]:
                tag = markup[3].lower()
                (self._block_tag if tag in _BLOCK_TAGS else self._inline_tag)(
                    tag, bool(markup[2]), markup[4]
                )
        self._text(page[offset:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._muted_by:
            self._pieces.append(html.unescape(raw_text))
            if n_chars := len(self._pieces[-1].strip()):
                self._ends_in_link = self._link_box is not None
                self._n_linked += n_chars if self._ends_in_link else 0

    def _inline_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            is_anchor = (
                self._current.tag in HEADING_RANKS
                and _FRAGMENT_LINK_PATTERN.search(attributes)
            )
            self._link_box = (
                self._current
                if "href" in attributes.lower() and not (is_end or is_anchor)
                else None
            )
        if tag in _VOID_TAGS or attributes.endswith("/"):
            self._text(" " if tag == "br" else "")
        elif self._muted_by[-1:] == [tag]:
            self._muted_by = self._muted_by[1:] if is_end else [*self._muted_by, tag]
        # Ignore attributes inside <pre>, where class names such as "comment" are only syntax highlighting.
        elif (
            not is_end
            and not self._muted_by
            and classify_tag(tag, "" if self._n_open["pre"] else attributes)[0]
        ):
            self._muted_by = [tag]

    def _block_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if self._muted_by[:1] not in (["svg"], ["template"]):
            self._muted_by = []
        self._end_block()
        if is_end:
            n_remaining = self._n_open[tag] - 1
            while 0 <= n_remaining < self._n_open[tag]:
                self._close()
            return
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag not in _VOID_TAGS:
            depth = self._current.depth + 1
            self._current = Element(
                tag, self._current, depth, attributes, *classify_tag(tag, attributes)
            )
            self.elements.append(self._current)
            self._n_open[tag] += 1

    def _close(self) -> None:
        if self._link_box is self._current:
            self._link_box = None
        self._n_open[self._current.tag] -= 1
        self._current = self._current.parent
        self._gap = min(self._gap, self._current.depth)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_sentence = text[-1] in ".!?。" and not self._ends_in_link
            self.blocks.append(
                (text, self._n_linked, is_sentence, self._gap, self._current)
            )
            self._current.add_text(text, self._n_linked, is_sentence)
            self._gap = self._current.depth
        self._pieces, self._n_linked = [], 0
