"""Atomic publishing of a job run's outputs as a single versioned folder."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from paperkite.filesystem import FileSystem
from paperkite.operators.ordering import Order
from paperkite.session import materialize
from paperkite.settings import LOCAL_TIME_ZONE
from paperkite.sinks import text_files
from paperkite.sinks.csv_sheets import write_csv, write_assigned_csv
from paperkite.sinks.task_files import assign_output_files
from paperkite.sinks.versions import VersionedFolder
from paperkite.sinks.workbooks import MAX_DATA_ROWS, write_workbooks

logger = logging.getLogger(__name__)


@dataclass
class Report:
    """A run's output folder (None if it wrote nothing) and its metrics."""

    folder: str | None = None
    figures: dict[str, float | None] = field(default_factory=dict)


class OutputWriter:
    """Writes each output of a run to its own named subfolder and records its row count."""

    def __init__(self, files: FileSystem, folder: str) -> None:
        self._files = files
        self._folder = folder
        self.report = Report()

    def path(self, name: str) -> str:
        """Return an output's staging path, which is valid until the run is published."""
        return f"{self._folder}/{name}"

    def note(self, **metrics: float | None) -> None:
        """Add metrics to the report."""
        self.report.figures.update(metrics)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back. The result is valid until the run is published."""
        self.report.figures[name] = text_files.write_parquet(rows, self.path(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name))

    def csv(self, name: str, rows: DataFrame) -> None:
        """Write UTF-8 CSV with a byte order mark. Empty input produces a header-only file."""
        self.report.figures[name] = write_csv(rows, self.path(name))

    def json(self, name: str, rows: DataFrame, nested: str | None = None) -> None:
        """Write JSON Lines. The ``nested`` column holds serialized JSON and is embedded verbatim."""
        self.report.figures[name] = text_files.write_json(rows, self.path(name), nested)

    def findings(self, name: str, rows: DataFrame) -> None:
        """Write rows that need manual review as JSON Lines, if there are any."""
        rows = materialize(rows)
        self.report.figures[name] = 0
        if not rows.isEmpty():
            self.json(name, rows)

    def workbooks(
        self,
        name: str,
        rows: DataFrame,
        headers: Mapping[str, str],
        order: Order,
        *,
        per: Sequence[str] = (),
        stamp: str | None = None,
        max_rows: int = MAX_DATA_ROWS,
    ) -> str | None:
        """Write workbooks with display headers and return the file extension, or None if empty.

        If writing the workbooks fails, falls back to CSV files with the same base names and rows.
        """
        rows = materialize(rows)
        self.report.figures[name] = 0
        if rows.isEmpty():
            return None
        suffix = f"_{stamp}" if stamp else ""
        split_options = {"per": per, "max_rows": max_rows}
        try:
            with self._files.work_folder(self._folder) as staging_folder:
                self.report.figures[name] = write_workbooks(
                    rows,
                    staging_folder,
                    name,
                    headers,
                    order,
                    ending=f"{suffix}.xlsx",
                    **split_options,
                )
                self._files.rename(staging_folder, self.path(name))
        except Exception as error:
            logger.warning(
                "cannot write %s as workbooks, writing CSV instead: %s", name, error
            )
            assigned_df = assign_output_files(
                rows, name, order, ending=f"{suffix}.csv", **split_options
            )
            self.report.figures[name] = write_assigned_csv(
                assigned_df, self.path(name), headers
            )
            return ".csv"
        return ".xlsx"


def format_file_timestamp() -> str:
    """Format the current local time for use in file names."""
    return f"{datetime.now(ZoneInfo(LOCAL_TIME_ZONE)):%Y%m%d_%H%M%S}"


@contextmanager
def deliver(spark: SparkSession, output: str) -> Iterator[OutputWriter]:
    """Stage a run's outputs and publish them as the next version under ``output``.

    Each run gets its own folder, so a rerun never mixes its files with those of an earlier run.
    A failed run leaves no partial output.
    """
    versions = VersionedFolder(spark, output)
    with versions.draft() as draft:
        writer = OutputWriter(versions.files, draft.folder)
        yield writer
    latest = versions.latest()
    if latest and latest.number == draft.number:
        writer.report.folder = latest.folder
    logger.info("%s", writer.report)
