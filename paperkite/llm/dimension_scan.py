"""Nearest neighbour search in one inverted file (IVF) shard, with partial-distance pruning.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (2023). After a random rotation of unit vectors, the
fraction of a squared distance in the first d of D dimensions follows a Beta(d/2, (D-d)/2)
distribution. Vectors are stored in column blocks. After each block, a candidate is pruned if its
partial distance shows, at the given significance level, that it cannot enter the query's top k.
"""

from dataclasses import dataclass

import numpy as np

from paperkite.llm.batches import run_start_mask

# Allows for float32 rounding error in squared distances, so that ties are never pruned.
_BOUND_TOLERANCE = 1e-5
_PAIRS_PER_CHUNK = 1 << 17
_INITIAL_STEP_SIZE = 32
_CENTROID_ITERATIONS = 8
_SEED = 2023


@dataclass(frozen=True)
class ColumnBlocks:
    """A random rotation, its column block boundaries and the distance fraction allowed at each."""

    rotation: np.ndarray
    ends: tuple[int, ...]
    allowed_shares: tuple[float, ...]

    @classmethod
    def of(
        cls, dimensions: int, width: int, significance: float, seed: int
    ) -> "ColumnBlocks":
        gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        ends = (*range(width, dimensions, width), dimensions)
        shares = [
            _beta_quantile(d / 2, (dimensions - d) / 2, 1 - significance)
            for d in ends[:-1]
        ]
        return cls(np.linalg.qr(gaussian).Q, ends, (*shares, 1.0))

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = (normalize_rows(vectors) @ self.rotation).astype(np.float32)
        return [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, self.ends[:-1])
        ]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    if probability >= 1:
        return 1.0
    edges = np.linspace(0, 1, 4097)
    midpoints = (edges[:-1] + edges[1:]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        edges[1 + np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]
    )


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two as float64, preserving cosines and keeping squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means on distinct rows, so a heavily duplicated vector gets one centroid."""
    points = np.unique(normalize_rows(sample).astype(np.float32), axis=0)
    centroids = np.random.default_rng(_SEED).choice(
        points, min(num_centroids, len(points)), replace=False
    )
    for _ in range(_CENTROID_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(
            points, len(points) * num_centroids // _PAIRS_PER_CHUNK + 1
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        has_points = sums.any(axis=1)
        centroids[has_points] = normalize_rows(sums[has_points])
    return centroids


def compute_centroid_gaps(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's cosine with its nearest centroid minus its cosine with each centroid."""
    cosines = (normalize_rows(vectors) @ centroids.T).astype(np.float32)
    return cosines.max(axis=1, keepdims=True) - cosines


class Vectors:
    """Vectors and their ids, stored unrotated for exact scoring and as rotated column blocks."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, layout: ColumnBlocks
    ) -> None:
        self.ids, self.exact = ids, rescale_rows(vectors)
        self.norms = np.sqrt((self.exact**2).sum(axis=1))
        self.blocks = layout.split(vectors)
        self.first_energies = (self.blocks[0] ** 2).sum(axis=1)


class Shard:
    """Nearby vectors held by one task, grouped into inverted lists around shard-local centroids."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        layout: ColumnBlocks,
        k: int,
        list_rows: int,
    ) -> None:
        rows = limit_duplicate_vectors(ids, vectors, k + 1)
        self._centroids = fit_centroids(vectors[rows], len(rows) // list_rows + 1)
        list_ids = compute_centroid_gaps(self._centroids, vectors[rows]).argmin(axis=1)
        order = np.lexsort((ids[rows], list_ids))
        self._lists = list_ids[order]
        self._layout = layout
        self._k = k
        self._stored = Vectors(ids[rows[order]], vectors[rows[order]], layout)
        self.pairs_probed = self.components_read = 0

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, reach: float
    ) -> tuple[np.ndarray, ...]:
        """Find each query's top k in the lists whose centroid gap is at most ``reach``.

        Queries with fewer than k results also probe the remaining lists. Returns arrays of query
        indices, neighbour ids, scores and centroid gaps.
        """
        scan = _TopKScan(
            Vectors(ids, vectors, self._layout), self._stored, self._layout, self._k
        )
        gaps = compute_centroid_gaps(self._centroids, vectors)

        def probe_lists(probe_mask: np.ndarray) -> None:
            for list_id in np.flatnonzero(probe_mask.any(axis=0)):
                row_range = np.searchsorted(self._lists, [list_id, list_id + 1])
                scan.visit(np.flatnonzero(probe_mask[:, list_id]), *row_range)

        # Probe each query's nearest list first to tighten the pruning threshold for the others.
        probe_lists(gaps == 0)
        probe_lists((gaps > 0) & (gaps <= reach))
        probe_lists((gaps > reach) & (scan.best[:, -1:] < 0))
        self.pairs_probed += scan.pairs_probed
        self.components_read += scan.components_read
        query_idx, ranks = np.nonzero(scan.best >= 0)
        rows = scan.best[query_idx, ranks]
        scores = scan.scores[query_idx, ranks]
        return (
            query_idx,
            self._stored.ids[rows],
            scores,
            gaps[query_idx, self._lists[rows]],
        )


def limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return the row indices of the ``limit`` smallest ids in each group of identical vectors.

    Ties go to the smaller id, so the other duplicates can never appear in a result.
    """
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.lexsort((ids, group_ids))
    order = order[run_start_mask(group_ids[order]) | run_start_mask(ids[order])]
    return order[_positions_within_runs(group_ids[order]) < limit]


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


class _TopKScan:
    """Tracks the current top-k rows for a batch of queries."""

    def __init__(
        self, queries: Vectors, stored: Vectors, layout: ColumnBlocks, k: int
    ) -> None:
        self._queries = queries
        self._stored = stored
        self._shares = layout.allowed_shares
        self.best = np.full((len(queries.ids), k), -1)
        self.scores = np.full(self.best.shape, -np.inf)
        self.pairs_probed = self.components_read = 0

    def visit(self, query_idx: np.ndarray, start: int, end: int) -> None:
        """Compare queries with a row range, in small steps until all have a pruning threshold."""
        while start < end:
            can_prune = self.best[query_idx, -1].min() >= 0
            step = (
                max(_PAIRS_PER_CHUNK // len(query_idx), 1)
                if can_prune
                else _INITIAL_STEP_SIZE
            )
            self._admit(*self._survivors(query_idx, start, min(start + step, end)))
            start += step

    def _survivors(
        self, query_idx: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        queries, stored = self._queries, self._stored
        thresholds = (2 - 2 * self.scores[query_idx, -1]).astype(np.float32)
        partial_dist = -2 * queries.blocks[0][query_idx] @ stored.blocks[0][start:end].T
        partial_dist += queries.first_energies[query_idx, None]
        partial_dist += stored.first_energies[start:end]
        self.pairs_probed += partial_dist.size
        self.components_read += partial_dist.size * stored.blocks[0].shape[1]
        positions, rows = np.nonzero(
            partial_dist <= thresholds[:, None] * self._shares[0] + _BOUND_TOLERANCE
        )
        partial_dist = partial_dist[positions, rows]
        rows = rows + start
        for query_block, stored_block, share in zip(
            queries.blocks[1:], stored.blocks[1:], self._shares[1:]
        ):
            diffs = query_block.take(query_idx[positions], axis=0) - stored_block.take(
                rows, axis=0
            )
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            self.components_read += diffs.size
            in_bound = partial_dist <= thresholds[positions] * share + _BOUND_TOLERANCE
            positions = positions[in_bound]
            rows = rows[in_bound]
            partial_dist = partial_dist[in_bound]
        not_self = queries.ids[query_idx[positions]] != stored.ids[rows]
        return query_idx[positions[not_self]], rows[not_self]

    def _admit(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        """Score candidates exactly and keep each query's top k ids, breaking ties by smaller id."""
        if not len(rows):
            return
        queries = self._queries
        stored = self._stored
        k = self.best.shape[1]
        scores = (queries.exact[query_idx] * stored.exact[rows]).sum(axis=1)
        scores /= queries.norms[query_idx] * stored.norms[rows]
        affected_queries = np.unique(query_idx)
        positions, ranks = np.nonzero(self.best[affected_queries] >= 0)
        query_idx = np.append(query_idx, affected_queries[positions])
        rows = np.append(rows, self.best[affected_queries[positions], ranks])
        scores = np.append(scores, self.scores[affected_queries[positions], ranks])
        ids = stored.ids[rows]
        order = np.lexsort((-scores, ids, query_idx))
        order = order[run_start_mask(query_idx[order]) | run_start_mask(ids[order])]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        ranks = _positions_within_runs(query_idx[order])
        top_k = order[ranks < k]
        self.best[query_idx[top_k], ranks[ranks < k]] = rows[top_k]
        self.scores[query_idx[top_k], ranks[ranks < k]] = scores[top_k]
