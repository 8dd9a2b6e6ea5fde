"""Brute-force reference for near-duplicate grouping, and synthetic corpora that stress it."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.llm.corpora import generate_words, generate_text

RESULT = ("doc_id", "n_shingles", "component_id")


def build_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def all_links(shingle_sets, min_jaccard_percent):
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= min_jaccard_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def compute_expected_groups(rows, shingle_size, min_jaccard_percent):
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    components = [{doc_index} for doc_index in range(len(rows))]
    for a, b in all_links(shingle_sets, min_jaccard_percent):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for doc_index in list(components[b]):
                components[doc_index] = components[a]
    return [
        (
            doc_id,
            len(shingles),
            min({rows[doc_index][0] for doc_index in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    ]


def make_near_duplicate_corpus():
    """Generate chains of small edits, so many pairs are near any threshold, plus boilerplate texts."""
    rng, texts = random.Random(1), []
    for seed in range(25):
        versions = [generate_words(seed, rng.choice([2, 4, 12, 40, 150, 600]))]
        for _ in range(12):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = generate_words(
                    rng.random(), 1
                )
            versions.append(words)
        texts += [" ".join(words) for words in versions]
    texts += [
        f"{generate_text('shared', 100)}\n{generate_text(-n, n)}" for n in range(1, 40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_templated_corpus(num_docs, most_differences):
    """Return templated texts and their expected connected component IDs.

    Each text has 30 fixed phrases, each followed by one of two words. Two texts are linked when the
    Hamming distance between their word choices is at most ``most_differences``.
    """
    rng = random.Random(num_docs)
    bitmasks = np.array([rng.getrandbits(30) for _ in range(num_docs)])
    phrases = [" ".join(f"p{n}w{word}" for word in range(8)) for n in range(30)]
    texts = [
        " ".join(f"{phrase} s{n}v{mask >> n & 1}" for n, phrase in enumerate(phrases))
        for mask in bitmasks
    ]
    adjacency = np.bitwise_count(bitmasks[:, None] ^ bitmasks) <= most_differences
    component_ids = np.arange(num_docs)
    while np.any(
        (min_ids := np.where(adjacency, component_ids, num_docs).min(axis=1))
        < component_ids
    ):
        component_ids = min_ids
    return [f"{text} and so it ends" for text in texts], component_ids
