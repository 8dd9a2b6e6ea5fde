"""Parse HTML into a tree of block elements whose leaves reference text blocks.

Inline markup is flattened and non-rendered content is dropped. Consecutive similar siblings, such
as an article's paragraphs, are merged into one node.
"""

import re
from collections import Counter
from html.parser import HTMLParser

from paperkite.llm.markup_roles import (
    BOILERPLATE,
    MAIN,
    BOILERPLATE_BY_NAME,
    classify_element,
)
from paperkite.llm.tree_matching import Slot, merge_outline

# Leaf node tags: prose blocks, and blocks that are mostly links.
TEXT, LINKS = "#text", "#links"

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = ("code", "pre")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_OVERSIZED_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,}")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_LINK_DENSITY_THRESHOLD = 0.8


def parse_page(html: str) -> tuple[Slot, list[str]]:
    """Return a page's element tree and its text blocks, which the leaves reference by index.

    Malformed or truncated markup is parsed on a best-effort basis, with no nesting depth limit.
    """
    builder = _TreeBuilder()
    # Unlike browsers, HTMLParser raises on unknown marked sections and oversized numeric entities.
    builder.feed(_OVERSIZED_NUMERIC_ENTITY.sub("&#0", html.replace("<![", "<! [")))
    if not _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [Slot("")]
        self._open_tags = Counter()
        self._open_mains = 0
        self._texts: list[str] = []
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # The tag being skipped, its nesting depth, and whether it is boilerplate by name only.
        self._skipped = ""
        self._skip_depth = 0
        self._skipped_by_name = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # An inline element containing blocks may be a layout wrapper, so never drop it by name alone.
        if self._skip_depth and not (self._skipped_by_name and tag in _BLOCK_TAGS):
            self._skip_depth += tag == self._skipped
        elif tag in _VOID_TAGS:
            self._add_void(tag)
        elif tag in _BLOCK_TAGS:
            self._skip_depth = 0
            self._open_block(tag, dict(attrs))
        elif tag in _NON_CONTENT_TAGS:
            self._skipped, self._skip_depth, self._skipped_by_name = tag, 1, False
        else:
            self._open_inline(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        is_open = tag in _BLOCK_TAGS and self._open_tags[tag]
        if self._skip_depth:
            self._skip_depth -= tag == self._skipped
            if not is_open or self._skipped in _NON_CONTENT_TAGS:
                return
            # An unclosed inline element ends with its enclosing block.
            self._skip_depth = 0
        if is_open:
            while self._close_block() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_text()
        elif tag == "a":
            self._in_link = False
        elif tag == "code":
            self._open_tags[tag] = 0

    def handle_data(self, data: str) -> None:
        if not self._skip_depth:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(" ".join(data.split()))

    def finish(self) -> tuple[Slot, list[str]]:
        while len(self._open) > 1:
            self._close_block()
        self._end_text()
        return self._open[0], self._texts

    def _add_void(self, tag: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_text()

    def _open_inline(self, tag: str, attrs: dict) -> None:
        is_link = tag == "a" and attrs.pop("href", False) is not False
        if attrs:
            _, role = classify_element(tag, attrs, in_main=True)
            # Inside code blocks, classes such as "comment" are only syntax highlighting.
            if role >= (
                BOILERPLATE
                if any(map(self._open_tags.get, _CODE_TAGS))
                else BOILERPLATE_BY_NAME
            ):
                self._skipped, self._skip_depth, self._skipped_by_name = (
                    tag,
                    1,
                    role == BOILERPLATE_BY_NAME,
                )
                return
        if tag == "a":
            self._in_link = is_link
        elif tag == "code":
            self._open_tags[tag] = 1

    def _open_block(self, tag: str, attrs: dict) -> None:
        self._end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        slot = Slot(tag, *classify_element(tag, attrs, self._open_mains > 0))
        self._open.append(slot)
        self._open_tags[tag] += 1
        self._open_mains += slot.role == MAIN

    def _close_block(self) -> str:
        self._end_text()
        self._in_link = False
        slot = self._open.pop()
        self._open_tags[slot.tag] -= 1
        self._open_mains -= slot.role == MAIN
        if slot.children:
            self._attach(slot)
        return slot.tag

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                leaf_tag = (
                    LINKS
                    if self._linked >= _LINK_DENSITY_THRESHOLD * len(text)
                    else TEXT
                )
                self._attach(Slot(leaf_tag, fills=[len(self._texts)]))
                self._texts.append(text)
            self._pieces, self._linked = [], 0

    def _attach(self, slot: Slot) -> None:
        siblings = self._open[-1].children
        if siblings and siblings[-1].family(strict=True) == slot.family(strict=True):
            merge_outline(siblings[-1], slot, strict=True)
        else:
            siblings.append(slot)
