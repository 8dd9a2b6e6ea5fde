"""Parquet-backed tables with incremental batch writes and atomic multi-table commits."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.operators.selection import latest_per_key
from paperkite.sinks.versions import VersionedFolder

# Reduces rows from multiple commits to one row per key.
Merge = Callable[[DataFrame], DataFrame]

_COMMIT = "_commit"
_SNAPSHOT_SUFFIX = "whole"
# Number of same-tier segments that are compacted into one segment of the next tier.
_PARTS_PER_TIER = 8


def upsert_by_keys(*keys: str) -> Merge:
    """Return a merge function that keeps the most recently committed row for each key."""
    return lambda rows: latest_per_key(rows, keys, [_COMMIT])


@dataclass(frozen=True)
class _Segment:
    """A folder with a table's rows from commit ``first`` through the commit that wrote it.

    It is named TABLE for a single batch, TABLE-whole for a snapshot, or TABLE-TIER-FIRST if compacted.
    """

    folder: str
    first: int
    tier: int | None


class TableStore:
    """A set of tables at one location. Commits are atomic across all tables.

    A commit writes only the new batch. Tables with a merge function are upserted using
    merge-on-read; other tables are append-only. With tiered compaction, both the segment count
    and the write amplification grow logarithmically with the number of commits.
    Tables listed in ``loose`` are never compacted, so they can be read with :meth:`read_batches`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merges: Mapping[str, Merge] | None = None,
        loose: Collection[str] = (),
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, location)
        self._merges = dict(merges or {})
        self._loose = set(loose)

    @property
    def location(self) -> str:
        return self._versions.location

    @property
    def last_label(self) -> str | None:
        """The label of the latest commit, which a restarted job uses to resume."""
        latest = self._versions.latest()
        return latest.label if latest else None

    def commit(
        self,
        changes: Mapping[str, DataFrame] | None = None,
        *,
        replacements: Mapping[str, DataFrame] | None = None,
        label: str = "",
    ) -> None:
        """Append or upsert ``changes`` and fully replace the tables in ``replacements``.

        Changes to an upserted table must contain one row per key.
        """
        changes = changes or {}
        snapshots = {
            f"{name}-{_SNAPSHOT_SUFFIX}": df
            for name, df in (replacements or {}).items()
        }
        with self._versions.draft(label) as draft:
            for segment_name, df in {**changes, **snapshots}.items():
                versioned_df = df.withColumn(_COMMIT, F.lit(draft.number))
                versioned_df.write.parquet(f"{draft.folder}/{segment_name}")
        while self._compact(changes.keys() - self._loose, label):
            pass

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table as of the latest commit. If a schema is given, a missing table is empty.

        The result remains valid after later commits.
        """
        if segments := self._parts(name):
            return self._merged(name, segments).drop(_COMMIT)
        if schema is None:
            raise FileNotFoundError(f"no table {name} in {self.location}")
        return self._spark.createDataFrame([], schema)

    def read_batches(
        self, name: str, labels: Collection[str], schema: StructType
    ) -> DataFrame:
        """Read only the batches of an uncompacted table that were committed with given labels."""
        folders = (
            f"{version.folder}/{name}" for version in self._versions.labelled(labels)
        )
        existing_folders = list(filter(self._versions.files.exists, folders))
        return self._spark.read.schema(schema).parquet(*existing_folders)

    def has(self, name: str) -> bool:
        """Return whether the table has any commits."""
        return bool(self._parts(name))

    def unseen(self, name: str, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose keys are not yet in the table, for idempotent appends."""
        if not self.has(name):
            return rows
        existing_keys_df = probably_listed(
            self.read(name).select(*keys), rows.select(*keys)
        )
        return skew_aware_join(
            rows, existing_keys_df, keys, "left_anti", nulls_match=True
        )

    def _merged(self, name: str, segments: list[_Segment]) -> DataFrame:
        df = self._spark.read.parquet(*(segment.folder for segment in segments))
        if name in self._merges and len(segments) > 1:
            return self._merges[name](df).select(*df.columns)
        return df

    def _compact(self, table_names: Collection[str], label: str) -> bool:
        """Compact each table's newest segments if they fill a tier. Return whether any did."""
        newest_segments = {
            name: self._parts(name)[:_PARTS_PER_TIER] for name in table_names
        }
        to_compact = {
            name: segments
            for name, segments in newest_segments.items()
            if [segment.tier for segment in segments]
            == [segments[0].tier] * _PARTS_PER_TIER
        }
        if to_compact:
            with self._versions.draft(label) as draft:
                for name, segments in to_compact.items():
                    folder = f"{draft.folder}/{name}-{segments[0].tier + 1}-{segments[-1].first}"
                    self._merged(name, segments).hint("rebalance").write.parquet(folder)
        return bool(to_compact)

    def _parts(self, name: str) -> list[_Segment]:
        """List a table's segments, newest first, skipping commits that a newer segment covers."""
        segments: list[_Segment] = []
        for version in self._versions.listed():
            if segments and version.number >= segments[-1].first:
                continue
            for entry in self._versions.contents(version):
                folder, (table, *suffixes) = f"{version.folder}/{entry}", entry.split(
                    "-"
                )
                if table == name and suffixes == [_SNAPSHOT_SUFFIX]:
                    segments.append(_Segment(folder, 0, None))
                elif table == name:
                    tier, first_commit = (
                        map(int, suffixes) if suffixes else (0, version.number)
                    )
                    segments.append(_Segment(folder, first_commit, tier))
        return segments
