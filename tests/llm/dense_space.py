"""A test corpus whose singular values reveal whether certain documents were omitted from the fit."""

from collections import Counter

import numpy as np

from paperkite.llm import latent_space


def make_unique_word_corpus(num_docs):
    """Return items, texts and the singular values of all their passages, computed by dense SVD.

    Each item word occurs in exactly one text, and only that text gives it an independent direction
    in the latent space.
    """
    words = [f"rare{i}" for i in range(20)]
    items = [words[:10], words[10:]]
    texts = [["filler"]] * num_docs
    texts[:: num_docs // len(words)] = [
        [word] * (n + 10) for n, word in enumerate(words)
    ]
    idf = np.log((1 + num_docs) / 2) + 0.25

    def build_tfidf_matrix(passages):
        term_counts = np.array(
            [[Counter(passage)[word] for word in words] for passage in passages]
        )
        return (
            term_counts
            * idf
            / np.sqrt([[len(passage) * idf**2] for passage in passages])
        )

    matrix = np.vstack(
        [
            build_tfidf_matrix(items),
            build_tfidf_matrix(texts) * np.sqrt(0.1 * len(items) / num_docs),
        ]
    )
    return items, list(map(" ".join, texts)), np.linalg.svdvals(matrix).tolist()


def capture_singular_values(monkeypatch):
    """Patch ``randomized_svd`` and return a list that collects the singular values of later fits."""
    original_svd = latent_space.randomized_svd
    captured_values = []

    def recording_svd(*args):
        values, vectors = original_svd(*args)
        captured_values.extend(values.tolist())
        return values, vectors

    monkeypatch.setattr(latent_space, "randomized_svd", recording_svd)
    return captured_values
