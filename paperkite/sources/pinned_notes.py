"""Extract pinned notes from profile pages, the only step that depends on HTML element nesting."""

from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.urls import last_path_segment

# A pinned note's card contains a badge with this text.
CARD_CLASS = "note-item"
BADGE_CLASS = "top-wrapper"
PINNED_TEXT = "置顶"

# HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass
class _Element:
    name: str
    card: "_Element | None"
    outer_card: "_Element | None" = None
    first_link: str | None = None
    text_start: int = 0
    text_end: int | None = None


class _NoteCardParser(HTMLParser):
    """Collect each card's first link, and each badge's enclosing card and text range."""

    def __init__(self) -> None:
        super().__init__()
        self.open: list[_Element] = []
        self.badges: list[_Element] = []
        self.texts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        card = self.open[-1].card if self.open else None
        element = _Element(tag, card, text_start=len(self.texts))
        if tag == "section" and CARD_CLASS in classes:
            element.card, element.outer_card = element, card
        elif tag == "div" and BADGE_CLASS in classes and card:
            self.badges.append(element)
        elif tag == "a" and "href" in attributes:
            while card and card.first_link is None:
                card.first_link = attributes["href"] or ""
                card = card.outer_card
        if tag not in _VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        for depth in reversed(range(len(self.open))):
            if self.open[depth].name == tag:
                for element in self.open[depth:]:
                    element.text_end = len(self.texts)
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse '<![' as a comment, as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)


def _extract_pinned_links(html: str) -> list[str]:
    parser = _NoteCardParser()
    parser.feed(html)
    parser.close()
    return [
        badge.card.first_link
        for badge in parser.badges
        if badge.card.first_link is not None
        and "".join(parser.texts[badge.text_start : badge.text_end]) == PINNED_TEXT
    ]


def pinned_note_ids(html: Column) -> Column:
    """Return a profile page's pinned note IDs. HTML without a badge is never sent to the UDF."""

    @F.pandas_udf("array<string>")
    def pinned_links_udf(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: _extract_pinned_links(page) if page else [])

    links = pinned_links_udf(F.when(html.contains(BADGE_CLASS), html))
    return F.transform(links, last_path_segment)
