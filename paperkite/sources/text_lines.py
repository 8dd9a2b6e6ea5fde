"""Read text files with sort keys that preserve line order regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.session import materialize

LINE_ORDER = ("path", "block", "arrival")


def read_ordered_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read lines as ``line_text`` with ``LINE_ORDER`` columns; any newline splits by default."""
    return materialize(
        spark.read.text(path, lineSep=separator).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("arrival"),
            F.col("value").alias("line_text"),
        )
    )
