"""PCA whitening of embeddings along their leading principal components.

The covariance matrix is never built. Rows are centred once and materialized, and each matrix
product the eigensolver requests runs as one Spark job: every task computes ``X.T @ (X @ V)`` for
its rows X and a few directions V, and the partial results are summed in a shuffle. Tasks and the
driver therefore hold only a few dozen vectors, regardless of row count and dimension. The fit uses
every row, without sampling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import Batches, to_list_array, map_batches, map_partitions
from paperkite.llm.jacobi_davidson import Eigenpairs, SolverSettings, leading_eigenpairs
from paperkite.session import materialize, short_lived_tables

# Norms of covariance products involve fourth powers, which overflow above this magnitude.
_MAX_ABS_ENTRY = 1e70


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as a reference row plus an offset, to keep precision when the mean is large."""

    origin: np.ndarray
    offset: np.ndarray

    def subtract(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.origin) - self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """The mean, covariance trace and leading eigenpairs fitted on ``count`` rows."""

    count: int
    centre: ShiftedMean
    total_variance: float
    components: Eigenpairs

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.components.values / self.total_variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``embedding`` and the ``whitened`` coordinates in a single pass.

        Rows must come from ``filter_valid_vectors`` and have the same dimension as the fitted data.
        """
        centre = self.centre
        projection = self.components.vectors / np.sqrt(self.components.values)

        def project(batch: pa.RecordBatch) -> dict:
            whitened = centre.subtract(_to_matrix(batch["embedding"])) @ projection
            lengths = np.full(batch.num_rows, projection.shape[1])
            return {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "whitened": to_list_array(whitened.ravel(), lengths),
            }

        rows = vectors.select("vec_id", "embedding")
        schema = f"{rows.schema.toNullable().toDDL()}, whitened array<double>"
        return map_batches(rows, project, schema)


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, as double arrays of equal length.

    Vectors that are null or contain a null or non-finite entry are dropped; a magnitude of 1e70 or
    more counts as infinite. Shorter vectors, including empty ones, are zero-padded to the maximum
    length. Null ids and duplicate rows are kept and included in the fit. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda entry: entry.isNotNull() & (F.abs(entry) < _MAX_ABS_ENTRY)
    )
    valid_df = rows.where(is_finite).select("vec_id", vector.alias("embedding"))
    (max_length,) = valid_df.agg(F.max(F.size("embedding"))).first()
    padding = F.array_repeat(F.lit(0.0), (max_length or 0) - F.size("embedding"))
    return valid_df.withColumn("embedding", F.concat("embedding", padding))


def fit_whitening(
    vectors: DataFrame, components: int = 8, settings: SolverSettings = SolverSettings()
) -> WhiteningModel:
    """Fit a model on rows from ``filter_valid_vectors``, using population covariance (divisor n).

    Zero-variance directions cannot be whitened and are omitted, so empty input, a single row or
    identical rows produce no components. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    vectors = vectors.select("embedding")
    first_row = vectors.first()
    origin = np.array(first_row.embedding if first_row else [], np.float64)
    if not origin.size:
        empty_eigenpairs = Eigenpairs(np.empty(0), np.empty((0, 0)), np.empty(0))
        return WhiteningModel(
            vectors.count(), ShiftedMean(origin, origin), 0.0, empty_eigenpairs
        )

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.r_[
            batch.num_rows, (_to_matrix(batch["embedding"]) - origin).sum(axis=0)
        ]

    count, *sums = _sum_over_batches(vectors, count_and_sum)
    centre = ShiftedMean(origin, np.array(sums) / count)

    def centre_and_pack(batch: pa.RecordBatch) -> dict:
        return {
            "row": [
                row.tobytes() for row in centre.subtract(_to_matrix(batch["embedding"]))
            ]
        }

    with short_lived_tables():
        centred = materialize(map_batches(vectors, centre_and_pack, "row binary"))

        def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
            def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
                rows = _unpack_rows(batch)
                return rows.T @ (rows @ directions)

            return (
                _sum_over_batches(centred, multiply_batch).reshape(directions.shape)
                / count
            )

        (sum_of_squares,) = _sum_over_batches(
            centred, lambda batch: np.square(_unpack_rows(batch)).sum()
        )
        eigenpairs = leading_eigenpairs(
            multiply_by_covariance, len(origin), components, settings
        )
    return WhiteningModel(int(count), centre, sum_of_squares / count, eigenpairs)


def identity_error(whitened: DataFrame) -> float:
    """Return the largest absolute entry of ``cov(whitened) - I``, or 0 if there is no data."""

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.r_[batch.num_rows, _to_matrix(batch["whitened"]).sum(axis=0)]

    rows = whitened.select("whitened")
    totals = _sum_over_batches(rows, count_and_sum)
    if len(totals) < 2:
        return 0.0
    count, mean = totals[0], totals[1:] / totals[0]

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        centred = _to_matrix(batch["whitened"]) - mean
        return centred.T @ centred

    return float(
        np.abs(
            _sum_over_batches(rows, compute_scatter_matrix) / count
            - np.eye(len(mean)).ravel()
        ).max()
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    entries = vectors.flatten().to_numpy()
    return entries.reshape(len(vectors), len(entries) // len(vectors))


def _unpack_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["row"].to_pylist())).reshape(batch.num_rows, -1)


def _sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches into a flat float64 array, which is empty without rows."""

    def sum_partition(batches: Batches) -> Iterator[dict]:
        batch_results = map(batch_fn, batches)
        if (first := next(batch_results, None)) is not None:
            total = np.ravel(sum(batch_results, first))
            yield {"place": np.arange(len(total)), "value": total}

    partial_sums = map_partitions(rows, sum_partition, "place int, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("place")["value"].to_numpy()
