"""Versioned folders with atomic publishing.

A version is written to a hidden staging folder, renamed to its version number and then given a
completion marker. Readers check the marker, so they never see a partial version, even on file
systems without atomic rename. Published versions are immutable. Concurrent writers to the same
location are not supported.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from paperkite.filesystem import FileSystem

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    folder: str


class VersionedFolder:
    """Lists and publishes the versions at one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the complete versions, newest first."""
        return filter(self.contents, self.listed())

    def labelled(self, labels: Collection[str]) -> list[Version]:
        """Return the complete versions whose label is in ``labels``."""
        return [
            version
            for version in self.listed()
            if version.label in labels and self.contents(version)
        ]

    def contents(self, version: Version) -> list[str]:
        """List the entries in a version's folder, or return an empty list if it is incomplete."""
        entries = self.files.names(version.folder)
        return entries if _COMPLETE_MARKER in entries else []

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def draft(self, label: str = "") -> Iterator[Version]:
        """Yield a hidden staging version, published if the block succeeds and writes any output."""
        next_number = max((version.number for version in self.listed()), default=0) + 1
        target_folder = f"{self.location}/v{next_number:06d}" + (
            f"-{label}" if label else ""
        )
        with self.files.work_folder(self.location) as staging_folder:
            yield Version(next_number, label, staging_folder)
            if self.files.exists(staging_folder):
                self.files.rename(staging_folder, target_folder)
                self.files.touch(f"{target_folder}/{_COMPLETE_MARKER}")

    def listed(self) -> list[Version]:
        """List all versions, newest first, including incomplete ones."""
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.files.names(self.location))
        )
        versions = (
            Version(int(match[1]), match[2] or "", f"{self.location}/{match[0]}")
            for match in matches
        )
        return sorted(versions, reverse=True)
