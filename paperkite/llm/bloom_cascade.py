"""Exact set membership using a Bloom filter cascade built only from Spark SQL functions.

Based on Larisch et al., "CRLite" (2017). The first filter stores the listed keys. The second stores
the first filter's false positives among the remaining keys of the universe, the third stores the
listed keys that are false positives of the second, and so on until a filter has no false positives.
A key is listed if the first filter to reject it is at an even level, counting from 1. The result is
exact for every key in the universe and takes a few bytes per listed key, regardless of key length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.session import materialize, short_lived_tables

_WORD_BITS = 64
# One hash would minimize the cascade's size but maximize its depth, and each level runs Spark jobs.
_EXTRA_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter stored as 64-bit words, using ``hashes`` hash functions per key."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized so ``num_keys`` keys set half the bits."""
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        bit_positions = _places(F.col("key"), num_words, num_hashes, seed)
        bit_mask = F.expr(f"shiftleft(1L, int(place % {_WORD_BITS}))")
        words_df = (
            keys_df.select(F.explode(bit_positions).alias("place"))
            .groupBy(_word_index(F.col("place")))
            .agg(F.bit_or(bit_mask))
        )
        words = dict(words_df.collect())
        return cls(
            tuple(words.get(index, 0) for index in range(num_words)), num_hashes, seed
        )

    def might_contain(self, key: Column) -> Column:
        # The optimizer constant-folds this into a single array literal embedded in the query plan.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(position: Column) -> Column:
            return (
                F.getbit(
                    words[_word_index(position)], (position % _WORD_BITS).cast("int")
                )
                == 1
            )

        return F.forall(
            _places(key, len(self.words), self.hashes, self.seed), is_bit_set
        )


def _places(key: Column, num_words: int, num_hashes: int, seed: int) -> Column:
    hash_cols = (F.xxhash64(F.lit(seed), F.lit(i), key) for i in range(num_hashes))
    return F.array(
        *(F.pmod(hash_col, F.lit(num_words * _WORD_BITS)) for hash_col in hash_cols)
    )


def _word_index(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


@dataclass(frozen=True)
class Cascade:
    """Bloom filters that alternately store the listed and unlisted keys passing earlier levels."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, universe_df: DataFrame) -> "Cascade":
        """Build a cascade from distinct (``key``, ``listed``) rows.

        Its size grows with the number of listed keys. Each level is one aggregation over the keys
        that passed all previous levels.
        """
        levels: list[BloomFilter] = []
        remaining_df = universe_df
        with short_lived_tables():
            while True:
                is_included = F.col("listed") == (len(levels) % 2 == 0)
                num_included, num_excluded = remaining_df.agg(
                    F.count_if(is_included), F.count_if(~is_included)
                ).first()
                if not num_included:
                    return cls(tuple(levels))
                num_hashes = _choose_num_hashes(num_included, num_excluded)
                levels.append(
                    BloomFilter.of(
                        remaining_df.where(is_included),
                        num_included,
                        num_hashes,
                        len(levels),
                    )
                )
                remaining_df = materialize(
                    remaining_df.where(levels[-1].might_contain(F.col("key")))
                )

    @property
    def bits(self) -> int:
        return sum(len(level.words) for level in self.levels) * _WORD_BITS

    def contains(self, key: Column) -> Column:
        """Return whether a key is listed. Keys outside the universe may give false positives."""
        rejections = [
            F.when(~level.might_contain(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        return F.coalesce(*rejections, F.lit(len(self.levels) % 2 == 1))


def _choose_num_hashes(num_included: int, num_excluded: int) -> int:
    """Choose enough hash functions to leave far fewer false positives than the level has keys.

    Each additional hash function halves the false positive rate.
    """
    return (
        math.ceil(math.log2(max(num_excluded, num_included) / num_included))
        + _EXTRA_HASHES
    )
