"""Small synthetic test corpora, and helpers for reading stored corpora without Spark."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_df

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "checksum",
    "node",
    "size",
    "score",
    "start",
    "row",
    "terms",
    "rule",
    "count",
    "key",
)


def generate_words(seed, num_words):
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(20_000 ** rng.random())}" for _ in range(num_words)]


def generate_text(seed, num_words):
    return " ".join(generate_words(seed, num_words))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = 9004, generate_text("repeated", 80)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, generate_text("long", 250_000)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("one", 70)),
        (9005, generate_text("other", 70)),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-1, "ÉCOLE École\N{NO-BREAK SPACE}école 你好，世界 \N{GRINNING FACE} \0"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return make_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(2)


def read_stored_columns(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
