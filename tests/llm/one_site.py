"""In-memory reference for one site's template detection, comparing all shingles to find near-duplicates."""

from collections import Counter, defaultdict
from itertools import count

from paperkite.llm.page_content import CONTENT, TEMPLATE, SlotStats, Layout
from paperkite.llm.page_tree import parse_page
from paperkite.llm.tree_matching import Slot, merge_outline
from paperkite.llm.wrappers import SHINGLE_WORDS, MIN_RECURRENCE_RATIO
from tests.llm.all_pairs import build_shingles


class Page:
    def __init__(self, html, wrapper):
        outline, texts = parse_page(html)
        self.shape = outline.shape()
        self.layout = Layout(outline.shape())
        self.slots = {}
        leaf_by_block = {
            block_index: n
            for n, leaf in enumerate(outline.leaves())
            for block_index in leaf.fills
        }
        self.blocks = [
            (leaf_by_block[block_index], text) for block_index, text in enumerate(texts)
        ]
        merge_outline(wrapper, Slot.of(self.shape, ((self, leaf) for leaf in count())))

    def unmarked(self):
        """Map each slot not marked as boilerplate to the page count needed to classify it as template."""
        return {
            self.slots[leaf_index]: self.layout.witnesses_needed(leaf)
            for leaf_index, leaf in enumerate(self.layout.leaves)
            if not self.layout.is_furniture(leaf)
        }


def collect_slot_occurrences(pages):
    occurrences_by_slot = defaultdict(set)
    for page in pages:
        for leaf, text in page.blocks:
            occurrences_by_slot[page.slots[leaf]].add((page, text))
    return occurrences_by_slot


def compute_evidence(occurrences):
    num_pages = len({page for page, _ in occurrences})
    text_counts = Counter(text for _, text in occurrences)
    total_length = sum(len(text) for _, text in occurrences)
    repeated_length = sum(len(text) for _, text in occurrences if text_counts[text] > 1)
    return SlotStats(
        num_pages,
        repeated_length >= MIN_RECURRENCE_RATIO * total_length,
        total_length / max(num_pages, 1),
    )


def find_unrelated_slots(pages):
    occurrences_by_slot = collect_slot_occurrences(pages)
    seen_shingles = defaultdict(set)
    stats = {
        slot: compute_evidence(occurrences)
        for slot, occurrences in occurrences_by_slot.items()
    }
    text_lengths = {
        slot: sum(map(len, {text for _, text in occurrences}))
        for slot, occurrences in occurrences_by_slot.items()
    }
    for page in pages:
        min_pages_by_slot = page.unmarked()
        if any(
            n and stats[slot].recurring and stats[slot].pages >= n
            for slot, n in min_pages_by_slot.items()
        ):
            body_slot = max(min_pages_by_slot, key=text_lengths.get)
            article = " ".join(
                text for leaf, text in page.blocks if page.slots[leaf] is body_slot
            )
            shingles = build_shingles(article, SHINGLE_WORDS)
            is_near_duplicate = 2 * len(shingles & seen_shingles[body_slot]) >= len(
                shingles
            )
            seen_shingles[body_slot] |= shingles
            if is_near_duplicate:
                continue
        yield page


def extract_main_texts(site):
    """Return (main text, block count, template block count) for each page."""
    wrapper = Slot("")
    pages = [Page(html, wrapper) for html in site]
    for slot in wrapper.leaves():
        for page, leaf in slot.fills:
            page.slots[leaf] = slot
    distinct_pages = list(
        {repr([page.shape, page.blocks]): page for page in pages}.values()
    )
    deduped_occurrences = collect_slot_occurrences(find_unrelated_slots(distinct_pages))
    results = []
    stats = {
        slot: compute_evidence(deduped_occurrences[slot])._replace(
            length=compute_evidence(occurrences).length
        )
        for slot, occurrences in collect_slot_occurrences(distinct_pages).items()
    }
    for page in pages:
        labels = page.layout.fates(
            [stats[page.slots[n]] for n in range(len(page.slots))]
        )
        text = "\n\n".join(
            text for leaf, text in page.blocks if labels[leaf] == CONTENT
        )
        num_template_blocks = sum(labels[leaf] == TEMPLATE for leaf, _ in page.blocks)
        results.append((text, len(page.blocks), num_template_blocks))
    return results
