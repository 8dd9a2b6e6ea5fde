"""Identify a page's content slots by comparing it with other pages from the same site.

Slots that are constant across pages are template. Among the varying slots, the one with the most
text is the *anchor*, and the others are content if they are related to it. Markup is only a
secondary signal: a name like "sidebar" makes a slot less likely to be the anchor and excludes it
otherwise, but names on the anchor or its ancestors never cause anything to be dropped.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from paperkite.llm.markup_roles import (
    AD_OR_COMMENT,
    BOILERPLATE,
    BOILERPLATE_HINT,
    MAIN,
    BOILERPLATE_BY_NAME,
)
from paperkite.llm.page_tree import LINKS, TEXT
from paperkite.llm.tree_matching import TreeShape

TEMPLATE, DROPPED, CONTENT = range(3)

# Minimum number of unrelated pages to classify a slot as template; higher inside main content.
_WITNESSES, _WITNESSES_IN_MAIN = 2, 5
# Text length multipliers for anchor selection, applied once per enclosing element with the role.
_ROLE_WEIGHTS = {
    BOILERPLATE_HINT: 0.5,
    BOILERPLATE_BY_NAME: 0.25,
    AD_OR_COMMENT: 0.0,
    BOILERPLATE: 0.0,
}
# Minimum weight for a slot inside boilerplate-named elements to qualify as the anchor.
_MIN_SUSPECT_WEIGHT = 15
# Articles containing all of a page's headlines lose only to a slot with this many times their text.
_HEADLINE_FACTOR = 8
# An article without the headline is a teaser if the main story is this many times longer.
_TEASER_FACTOR = 2


class SlotStats(NamedTuple):
    """The number of unrelated pages filling a slot, whether its text recurs, and its mean length."""

    pages: int
    recurring: bool
    length: float


class Layout:
    """A tree structure shared by a group of pages. Nodes are identified by index in the shape."""

    def __init__(self, shape: TreeShape) -> None:
        depths, self._tags, self._names, self._roles = zip(*shape)
        self._parents, path = [], []
        for node, depth in enumerate(depths):
            path[depth:] = [node]
            self._parents.append(path[-2] if depth else 0)
        self.leaves = [
            node for node, tag in enumerate(self._tags) if tag in (TEXT, LINKS)
        ]
        self._in_main = self._within(lambda node: self._roles[node] == MAIN)
        in_boilerplate = self._within(lambda node: self._roles[node] == BOILERPLATE)
        in_heading = self._within(lambda node: self._tags[node] == "h1")
        self._headlines = {
            leaf
            for leaf in self.leaves
            if in_heading[leaf] and not in_boilerplate[leaf]
        }
        main_nodes = (node for node, tag in enumerate(self._tags) if tag == "main")
        wrappers = self._around([*main_nodes, *sorted(self._headlines)[:1]])
        self._trust = self._inherited(
            1.0,
            lambda parent_weight, node: parent_weight
            * (node in wrappers or _ROLE_WEIGHTS.get(self._roles[node], 1)),
        )

    def paths(self) -> list[int]:
        """Hash each leaf's path from the root, using each node's tag and first name token."""
        labels = [
            f"{tag}.{name.partition('-')[0]}"
            for tag, name in zip(self._tags, self._names)
        ]
        hashes = self._inherited(
            0, lambda seed, node: xxh3_64_intdigest(labels[node].encode(), seed)
        )
        return [hashes[leaf] >> 1 for leaf in self.leaves]

    def is_furniture(self, leaf: int) -> bool:
        """Check whether markup alone marks a leaf as boilerplate, so it cannot be the anchor."""
        return not self._trust[leaf]

    def witnesses_needed(self, leaf: int) -> int | None:
        """Return the minimum number of pages needed to classify a leaf as template.

        Returns None for an article's headline, which is never template.
        """
        if self._in_main[leaf]:
            return None if leaf in self._headlines else _WITNESSES_IN_MAIN
        return _WITNESSES

    def fates(self, slot_stats: Sequence[SlotStats]) -> list[int]:
        """Classify each leaf's blocks as ``TEMPLATE``, ``DROPPED`` or ``CONTENT``."""
        template_leaves, weights = set(), {}
        for leaf, stats in zip(self.leaves, slot_stats):
            min_pages = self.witnesses_needed(leaf)
            if min_pages and stats.recurring and stats.pages >= min_pages:
                template_leaves.add(leaf)
            elif (
                self._tags[leaf] == TEXT
                or self._in_main[leaf]
                or leaf in self._headlines
            ):
                weights[leaf] = stats.length * self._trust[leaf]
        labels = dict.fromkeys(template_leaves, TEMPLATE) | dict.fromkeys(
            self._content(weights), CONTENT
        )
        return [labels.get(leaf, DROPPED) for leaf in self.leaves]

    def _content(self, weights: dict[int, float]) -> list[int]:
        """Choose the anchor and return the varying leaves related to it."""
        main_leaves = [
            leaf for leaf in weights if weights[leaf] and self._in_main[leaf]
        ]
        other_leaves = [
            leaf for leaf in weights if weights[leaf] and not self._in_main[leaf]
        ]
        candidates = (
            leaf
            for leaf in other_leaves
            if self._trust[leaf] == 1 or weights[leaf] >= _MIN_SUSPECT_WEIGHT
        )
        best_candidate = max(candidates, key=weights.get, default=0)
        main_weight = sum(map(weights.get, main_leaves))
        candidate_weight = weights.get(best_candidate, 0)
        headlines = sorted(leaf for leaf in self._headlines if weights.get(leaf))
        headline_in_main = [self._in_main[leaf] for leaf in headlines]
        boost = _HEADLINE_FACTOR if headline_in_main and all(headline_in_main) else 1
        if main_leaves and boost * main_weight >= candidate_weight:
            preferred_headlines = [
                leaf for leaf in headlines if self._in_main[leaf]
            ] or headlines
            return preferred_headlines[:1] + self._declared_content(
                main_leaves, weights
            )
        if any(headline_in_main[:1]) or _TEASER_FACTOR * main_weight > candidate_weight:
            other_leaves += main_leaves
        container = self._parents[self._parents[best_candidate]]
        is_excluded = self._beside(
            best_candidate, self._within(lambda node: node == container)
        )
        return headlines[:1] + [leaf for leaf in other_leaves if not is_excluded[leaf]]

    def _declared_content(
        self, main_leaves: list[int], weights: dict[int, float]
    ) -> list[int]:
        """Select content from ``main_leaves``.

        Links and much shorter articles outside the anchor's article are dropped, since they point
        to other pages.
        """
        articles = self._inherited(
            0,
            lambda parent_article, node: parent_article
            or node * (self._tags[node] == "article"),
        )
        anchor = max(main_leaves, key=weights.get)
        article_weights = Counter()
        for leaf in main_leaves:
            article_weights[articles[leaf]] += weights[leaf]
        is_excluded = self._beside(anchor, self._in_main)
        anchor_article = articles[anchor]
        headline_articles = {
            articles[leaf]
            for leaf in sorted(self._headlines.intersection(main_leaves))[:1]
        }

        def is_content(leaf: int) -> bool:
            article = articles[leaf]
            if not article:
                return not anchor_article or self._tags[leaf] == TEXT
            return (
                article in headline_articles
                or _TEASER_FACTOR * article_weights[article]
                > article_weights[anchor_article]
            )

        return [
            leaf for leaf in main_leaves if is_content(leaf) and not is_excluded[leaf]
        ]

    def _beside(self, anchor: int, near_anchor: list[bool]) -> list[bool]:
        """Flag nodes in boilerplate subtrees that do not contain the anchor.

        Near the anchor, ``BOILERPLATE_HINT`` alone is not enough to flag a node.
        """
        ancestors = self._around([anchor])
        return self._within(
            lambda node: self._roles[node]
            >= (BOILERPLATE_BY_NAME if near_anchor[node] else BOILERPLATE_HINT)
            and node not in ancestors
        )

    def _inherited(self, root_value, combine: Callable) -> list:
        """Propagate values top-down, computing ``combine(parent_value, node)`` for each node."""
        values = [root_value]
        for node in range(1, len(self._parents)):
            values.append(combine(values[self._parents[node]], node))
        return values

    def _within(self, predicate: Callable[[int], bool]) -> list[bool]:
        """Return, for each node, whether it or a non-root ancestor satisfies ``predicate``."""
        return self._inherited(
            False, lambda parent_matches, node: parent_matches or predicate(node)
        )

    def _around(self, nodes: Iterable[int]) -> set[int]:
        visited = {0}
        for node in nodes:
            while node not in visited:
                visited.add(node)
                node = self._parents[node]
        return visited
