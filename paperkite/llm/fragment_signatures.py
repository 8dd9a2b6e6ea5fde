"""Fragment signatures for shingle sets. Two similar sets are guaranteed to share at least one.

When every shingle is frequent, as in templated text, sharing one is not selective, but matching on
a large fragment of the shingles is. If two sets differ in fewer than ``bits * num_parts`` shingles,
then by the pigeonhole principle one of ``num_parts`` parts holds fewer than ``bits`` differences.
Each shingle has a code of ``bits`` bits, and each non-zero mask selects the fragment of a part
whose codes have odd parity under it. Fewer than ``bits`` codes all have even parity under some
mask, so the sets are equal in that fragment. Based on Pagh, "Locality-sensitive hashing without
false negatives" (2016).

Dissimilar sets can also match on a fragment by chance, but then differ in the adjacent parts. With
the parts arranged in a ring, similar sets have a starting part from which no run of parts exceeds
its proportional share of the differences. Based on Qin and Xiao, "Pigeonring: a principle for
faster thresholded similarity search" (2018). Each signature therefore carries the parity bitmaps of
its part and the following ones. Every shingle flips one of a bitmap's 64 bits, so the Hamming
distance between two bitmaps is a lower bound on the number of differences between their parts.
"""

from functools import reduce
from itertools import accumulate
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.llm.linking import Similarity
from paperkite.llm.words import combine_hashes

_PARITY_COLUMNS = tuple(f"parity_{step}" for step in range(4))
# Columns stored with each signature for the ring filter.
RING_COLUMNS = ("parts", *_PARITY_COLUMNS)


def signatures(shingles: np.ndarray, similarity: Similarity, bits: int) -> np.ndarray:
    """Return an array with one row of signatures, then one row per name in ``RING_COLUMNS``.

    Includes the signatures needed to match smaller sets.
    """
    numerator, denominator = similarity.ratio
    # The smaller set of a similar pair bounds the number of shingles in which they can differ.
    max_diff_limit = len(shingles) * (denominator - numerator) // numerator
    min_diff_limit = len(shingles) * (denominator - numerator) // denominator
    signature_blocks, num_parts = [], 1
    while True:
        if bits * num_parts > min_diff_limit:
            signature_blocks.append(
                _compute_fragment_signatures(shingles, num_parts, bits)
            )
        if bits * num_parts > max_diff_limit:
            return np.hstack(signature_blocks).view(np.int64)
        num_parts += 1 + num_parts // 8


def passes_ring_filter(similarity: Similarity) -> Column:
    """Build the pigeonring predicate for two postings that share a signature.

    Similar sets are guaranteed to satisfy it for at least one of their shared signatures.
    """
    numerator, denominator = similarity.ratio
    max_diff = F.expr(
        f"(size + other_size) * {denominator - numerator} DIV {denominator + numerator}"
    )
    cumulative_diffs = accumulate(
        F.expr(f"bit_count({name} ^ other_{name})") for name in _PARITY_COLUMNS
    )
    runs = enumerate(cumulative_diffs, 1)
    return reduce(
        and_, (F.col("parts") * diff <= length * max_diff for length, diff in runs)
    )


def _compute_fragment_signatures(
    shingles: np.ndarray, num_parts: int, bits: int
) -> np.ndarray:
    hashes = combine_hashes(shingles, np.uint64(num_parts))
    num_codes = (1 << bits) - 1
    part_ids, codes = np.divmod(
        hashes % np.uint64(num_parts * num_codes), np.uint64(num_codes)
    )
    sums = np.zeros((num_parts, num_codes + 1), np.uint64)
    np.add.at(sums, (part_ids, codes + np.uint64(1)), hashes)
    parities = np.zeros(num_parts, np.uint64)
    np.bitwise_xor.at(parities, part_ids, np.uint64(1) << (hashes >> np.uint64(58)))
    # For every mask, the Walsh-Hadamard transform gives the even-parity sum minus the odd one.
    for _ in range(bits):
        even, odd = sums[:, ::2], sums[:, 1::2]
        sums = np.hstack([even + odd, even - odd])
    fragment_hashes = (sums[:, :1] - sums[:, 1:]).ravel()
    keys = combine_hashes(
        fragment_hashes,
        np.arange(len(fragment_hashes), dtype=np.uint64) + (num_parts << 32),
    )
    ring_parities = (
        np.roll(parities, -step).repeat(num_codes)
        for step in range(len(_PARITY_COLUMNS))
    )
    return np.array([keys, np.full_like(keys, num_parts), *ring_parities])
