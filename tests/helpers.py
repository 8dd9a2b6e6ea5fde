"""Test helpers for building small inputs, reading outputs and comparing results."""

import csv
import json
import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from paperkite.operators.joins import MAX_BROADCAST_ROWS_SETTING
from paperkite.operators.ordering import MIN_SLICE_ROWS_SETTING
from paperkite.queries import sql
from paperkite.sources import workbook_files

# Lower the skew and broadcast thresholds so that small inputs exercise the large-data code paths.
LARGE_INPUT_SETTINGS = {MIN_SLICE_ROWS_SETTING: "1", MAX_BROADCAST_ROWS_SETTING: "0"}


def _make_arrow_table(layout, rows):
    """Build an Arrow table from dicts. By default, row IDs count from 1 and campaign_id is 1."""
    records = [
        {layout.row_id: row_id, "campaign_id": 1, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(DataType.fromDDL(layout.schema))
    )


def table(spark, layout, rows):
    """Create a DataFrame from dicts, using the layout's schema.

    Coalescing stops Spark from evaluating local rows during planning, which it never does for files.
    """
    schema = DataType.fromDDL(layout.schema)
    return spark.createDataFrame(_make_arrow_table(layout, rows), schema).coalesce(1)


def save(path, layout, rows):
    """Write rows as a Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(layout, rows), path)
    return str(path)


def write_sheet(path, layout, rows, encoding="utf-8", platform="平台"):
    """Write rows as a CSV form export, with no numeric suffix on duplicate headers."""
    headers = [
        h.removesuffix("_1").replace("平台", platform) for h in layout.headers.values()
    ]
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(
            [headers, *(map(row.get, layout.headers) for row in rows)]
        )
    return str(path)


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and tuples."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    input_df = make_df(
        spark, f"value {data_type}", [(value,) for value in values]
    ).coalesce(1)
    return (
        input_df.select(column_fn(input_df.value).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def collect_dicts(rows):
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written within the block, keyed by session."""
    plans = defaultdict(list)
    original_write = ClassicDataFrame.write

    def recording_write(rows):
        plans[rows.sparkSession].append(get_physical_plan(rows))
        return original_write.fget(rows)

    with patch.object(ClassicDataFrame, "write", property(recording_write)):
        yield plans


def read_stored_table(data_dir, layout):
    return pq.read_table(f"{data_dir}/{layout.name}.parquet").to_pylist()


def run_named_sql(data_dir, name):
    """Run one of the library's named SQL statements in DuckDB and return an Arrow table."""
    return run_sql(data_dir, sql.load_statement(name))


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet files in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(values):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts or tuples match in any order, with a tolerance for floats."""

    def to_sorted_tuples(rows):
        tuples = (tuple(row.values()) if isinstance(row, dict) else row for row in rows)
        return sorted(tuples, key=_sort_key)

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def local(folder):
    return Path(str(folder).removeprefix("file:"))


def read_csv(folder):
    """Return the header and rows of a folder of CSV files, asserting that each starts with a BOM."""
    header, rows = None, []
    for path in sorted(local(folder).glob("*.csv")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as file:
            header, *file_rows = csv.reader(file)
        rows += file_rows
    return header, rows


def read_json_text(folder):
    return "".join(
        path.read_text("utf-8") for path in sorted(local(folder).glob("part-*"))
    )


def read_json(folder):
    return [json.loads(line) for line in read_json_text(folder).split("\n") if line]


def read_workbooks(folder):
    """Return each workbook's header and rows, keyed by file name."""
    workbooks = {}
    for path in sorted(local(folder).iterdir()):
        header, numbered_rows = workbook_files.split_records(path.read_bytes())
        workbooks[path.name] = [header, *(cells for _, cells in numbered_rows)]
    return workbooks
