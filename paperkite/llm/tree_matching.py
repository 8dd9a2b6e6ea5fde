"""Page outline alignment using simple tree matching (Yang, 1991).

Nodes match if they have the same tag and name. Sites embed slugs and hashes in names, so nodes
with different names also match if the names share a prefix or enough of their descendants match.
Traversals use explicit stacks instead of recursion, so tree depth is unlimited.
"""

from collections import defaultdict
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np

from paperkite.llm.markup_roles import BOILERPLATE_HINT, BOILERPLATE_BY_NAME, PLAIN

# A tree flattened in preorder, with one (depth, tag, name, role) tuple per node.
TreeShape = list[tuple[int, str, str, int]]

# Nodes with unrelated names need more matching descendants than a single element and its text.
_MIN_SUPPORTING_NODES = 3
# Above this many child pairs, switch to the equivalent vectorised implementation.
_MAX_CHILD_PAIRS = 10_000
_MAX_CHECKPOINT_ROWS = 32


@dataclass(eq=False, repr=False)
class Slot:
    """A node in a page outline or wrapper. Leaves store their values in ``fills``."""

    tag: str
    name: str = ""
    role: int = PLAIN
    children: list["Slot"] = field(default_factory=list)
    fills: list = field(default_factory=list)

    @property
    def stem(self) -> str:
        return self.name.partition("-")[0]

    def family(self, strict: bool) -> tuple:
        """Return the match key. Only nodes with equal keys can match."""
        if strict:
            return self.tag, self.role, self.name
        return self.tag, (
            PLAIN if self.role in (BOILERPLATE_HINT, BOILERPLATE_BY_NAME) else self.role
        )

    def walk(self) -> Iterator[tuple[int, "Slot"]]:
        """Yield (depth, node) for every node in preorder."""
        stack = [(0, self)]
        while stack:
            depth, slot = stack.pop()
            yield depth, slot
            stack += ((depth + 1, child) for child in reversed(slot.children))

    def leaves(self) -> list["Slot"]:
        return [slot for _, slot in self.walk() if slot.fills]

    def shape(self) -> TreeShape:
        return [(depth, slot.tag, slot.name, slot.role) for depth, slot in self.walk()]

    @classmethod
    def of(cls, shape: TreeShape, fills: Iterator) -> "Slot":
        """Build a tree from ``shape``, assigning the next value of ``fills`` to each leaf."""
        slots = [cls(*markup) for _, *markup in shape]
        path = []
        for (depth, *_), slot in zip(shape, slots):
            path[depth:] = [slot]
            if depth:
                path[-2].children.append(slot)
        for slot in slots[1:]:
            if not slot.children:
                slot.fills.append(next(fills))
        return slots[0]


class Matching(NamedTuple):
    """The number of matched nodes with equal names, and the child pairs with their matchings."""

    size: int = 0
    pairs: tuple[tuple[int, int, "Matching"], ...] = ()


# Yields node pairs, is sent the matching of each pair's children, and returns its own matching.
_MatchGenerator = Generator[tuple[Slot, Slot], Matching, Matching]
_NO_MATCH = Matching()


def match_trees(node: Slot, other: Slot, strict: bool = False) -> Matching:
    """Return the maximum matching that preserves parent-child relationships and sibling order.

    If ``strict``, only nodes with the same name and role match.
    """
    if node.family(strict) != other.family(strict):
        return _NO_MATCH
    stack = [_match_children(node, other, strict)]
    result = None
    while stack:
        try:
            stack.append(_match_children(*stack[-1].send(result), strict))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return _accept_parent_match(node, other, result)


def merge_outline(wrapper: Slot, outline: Slot, strict: bool = False) -> None:
    """Merge an outline's values into the matching wrapper slots and insert unmatched subtrees."""
    stack = [(wrapper, outline, match_trees(wrapper, outline, strict))]
    while stack:
        slot, outline_slot, matching = stack.pop()
        slot.fills += outline_slot.fills
        matches = {j: (i, child_matching) for i, j, child_matching in matching.pairs}
        insertions, insert_after = defaultdict(list), -1
        for j, child in enumerate(outline_slot.children):
            if j in matches:
                insert_after, child_matching = matches[j]
                stack.append((slot.children[insert_after], child, child_matching))
            else:
                insertions[insert_after].append(child)
        if insertions:
            child_groups = (
                [child, *insertions[i]] for i, child in enumerate(slot.children)
            )
            slot.children = [*insertions[-1], *chain.from_iterable(child_groups)]


def prune_leaves(wrapper: Slot, max_leaves: int) -> None:
    """Remove the leaves with the fewest values until at most ``max_leaves`` remain."""
    for leaf in sorted(wrapper.leaves(), key=lambda leaf: -len(leaf.fills))[
        max_leaves:
    ]:
        leaf.fills = []
    for _, slot in reversed(list(wrapper.walk())):
        slot.children = [
            child for child in slot.children if child.children or child.fills
        ]


def _accept_parent_match(node: Slot, other: Slot, descendants: Matching) -> Matching:
    if node.name == other.name:
        return Matching(descendants.size + 1, descendants.pairs)
    return (
        descendants
        if node.stem == other.stem or descendants.size >= _MIN_SUPPORTING_NODES
        else _NO_MATCH
    )


def _match_children(node: Slot, other: Slot, strict: bool) -> _MatchGenerator:
    if len(node.children) * len(other.children) > _MAX_CHILD_PAIRS:
        return (yield from _match_children_checkpointed(node, other, strict))
    other_keys = [child.family(strict) for child in other.children]
    prev_row = [_NO_MATCH] * (len(other_keys) + 1)
    for i, child in enumerate(node.children):
        row, match_key = [_NO_MATCH], child.family(strict)
        for j, other_child in enumerate(other.children):
            best = row[j] if row[j].size > prev_row[j + 1].size else prev_row[j + 1]
            if match_key == other_keys[j]:
                descendants = (
                    (yield child, other_child) if child.children else _NO_MATCH
                )
                matching = _accept_parent_match(child, other_child, descendants)
                if prev_row[j].size + matching.size > best.size:
                    best = Matching(
                        prev_row[j].size + matching.size,
                        (*prev_row[j].pairs, (i, j, matching)),
                    )
            row.append(best)
        prev_row = row
    return prev_row[-1]


def _match_children_checkpointed(
    node: Slot, other: Slot, strict: bool
) -> _MatchGenerator:
    """Compute the same result as ``_match_children``, including ties, storing only a few DP rows."""
    node_groups, node_group_ids = _group_equivalent_children(node.children, strict)
    other_groups, other_group_ids = _group_equivalent_children(other.children, strict)
    groups_by_key = defaultdict(list)
    for group_id, child in enumerate(other_groups):
        groups_by_key[child.family(strict)].append(group_id)
    match_sizes: list[list[int]] = [[] for _ in node_groups]
    for child, sizes in zip(node_groups, match_sizes):
        for group_id in groups_by_key[child.family(strict)]:
            sizes.append((yield child, other_groups[group_id]).size)
    names, stems = np.array(
        [(hash(child.name), hash(child.stem)) for child in other.children]
    ).T

    def compute_next_row(prev_row: np.ndarray, i: int) -> np.ndarray:
        child = node.children[i]
        size_by_group = np.full(len(other_groups), -1, np.int32)
        size_by_group[groups_by_key[child.family(strict)]] = match_sizes[
            node_group_ids[i]
        ]
        size_by_child = size_by_group[other_group_ids]
        row = prev_row.copy()
        allowed = size_by_child >= np.where(
            stems == hash(child.stem), 0, _MIN_SUPPORTING_NODES
        )
        gains = (size_by_child + (names == hash(child.name))) * allowed
        np.maximum(prev_row[1:], prev_row[:-1] + gains, out=row[1:])
        return np.maximum.accumulate(row, out=row)

    steps = [i for i, group_id in enumerate(node_group_ids) if match_sizes[group_id]]
    pairs, j = [], len(other.children)
    for i, prev_row in _iter_rows_reversed(
        compute_next_row, np.zeros(j + 1, np.int32), steps
    ):
        row = compute_next_row(prev_row, i)
        if row[j] > prev_row[j]:
            j = int(row.searchsorted(row[j])) - 1
            child_pair = node.children[i], other.children[j]
            pairs.append((i, j, _accept_parent_match(*child_pair, (yield child_pair))))
    return Matching(
        sum(matching.size for *_, matching in pairs), tuple(reversed(pairs))
    )


def _group_equivalent_children(
    children: list[Slot], strict: bool
) -> tuple[list[Slot], np.ndarray]:
    """Group by match key and subtree shape; return one child per group and each child's group id."""
    id_by_shape: dict[tuple, int] = {}
    shapes = ((child.family(strict), *child.shape()[1:]) for child in children)
    group_ids = [id_by_shape.setdefault(shape, len(id_by_shape)) for shape in shapes]
    return list(dict(zip(group_ids, children)).values()), np.array(group_ids)


def _iter_rows_reversed(
    compute_next_row: Callable[[np.ndarray, int], np.ndarray],
    row: np.ndarray,
    steps: list[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (step, previous row) in reverse order, recomputing the rows between checkpoints."""
    if len(steps) <= 1:
        yield from ((step, row) for step in steps)
        return
    size = -(-len(steps) // _MAX_CHECKPOINT_ROWS)
    chunks = [steps[start : start + size] for start in range(0, len(steps), size)]
    checkpoints = [row]
    for chunk in chunks[:-1]:
        checkpoints.append(reduce(compute_next_row, chunk, checkpoints[-1]))
    for chunk in reversed(chunks):
        yield from _iter_rows_reversed(compute_next_row, checkpoints.pop(), chunk)
