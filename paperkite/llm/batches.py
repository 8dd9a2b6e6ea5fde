"""Utilities for running vectorized code over a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperkite.operators.joins import repartition_for_parallelism
from paperkite.session import set_defaults

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs tens of bytes of memory per byte of text. Spark ends a batch with the row
# that reaches this limit, so task memory depends on the limit and on the longest single text.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
_SUM_SLICES = 1024


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Mapping | list[dict]]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column mappings or lists of rows."""
    set_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batch for batch in batches if batch.num_rows):
            if isinstance(result, list):
                yield pa.RecordBatch.from_pylist(result, arrow_schema)
            else:
                columns = [
                    _to_arrow_array(result[field.name], field.type)
                    for field in arrow_schema
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping | list[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each batch. It must return a column mapping or a list of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


class _CloudpickleWrapper:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, held: object) -> None:
        self._held = held

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._held),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object with its code, so executors don't need the code installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame without starting Python workers, unlike ``createDataFrame([])``."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = pa.array(values)
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by a numeric key so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.flatnonzero(run_start_mask(keys))[-1])
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-shape array; ``accumulate`` adds each batch in place.

    Each task sums its own batches. The partial sums are then shuffled and reduced by slice, so the
    driver receives one array regardless of the task count. Sums across tasks use double precision.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        partial_slices = np.array_split(total.ravel(), _SUM_SLICES)
        nonzero_ids = [
            slice_id for slice_id, values in enumerate(partial_slices) if values.any()
        ]
        yield {
            "slice": nonzero_ids,
            "n_bytes": [partial_slices[slice_id].nbytes for slice_id in nonzero_ids],
            "packed": [
                pa.compress(partial_slices[slice_id], "zstd", asbytes=True)
                for slice_id in nonzero_ids
            ],
        }

    def decompress_slice(record: dict) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(record["packed"], record["n_bytes"], "zstd"), dtype
        )

    def merge_partial_sums(batches: Batches) -> Iterator[dict]:
        records = (record for batch in batches for record in batch.to_pylist())
        for slice_id, group in groupby(records, itemgetter("slice")):
            total = sum(decompress_slice(record).astype(np.float64) for record in group)
            yield {"slice": [slice_id], "total": [total.astype(np.float32).tobytes()]}

    partial_sums_df = map_partitions(
        df, compute_partial_sums, "slice int, n_bytes int, packed binary"
    )
    partitioned_df = repartition_for_parallelism(
        partial_sums_df, "slice"
    ).sortWithinPartitions("slice")
    result = np.zeros(shape, np.float32)
    result_slices = np.array_split(result.ravel(), _SUM_SLICES)
    for row in map_partitions(
        partitioned_df, merge_partial_sums, "slice int, total binary"
    ).collect():
        result_slices[row.slice][:] = np.frombuffer(row.total, np.float32)
    return result
