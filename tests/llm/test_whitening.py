"""Test the eigensolver and whitening transform against dense linear algebra."""

import math

import numpy as np
import pytest

from paperkite.llm import queries
from paperkite.llm.jacobi_davidson import SolverSettings, leading_eigenpairs, minres
from paperkite.llm.whitening import fit_whitening, identity_error, filter_valid_vectors
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import read_stored_columns

SCHEMA = "vec_id long, embedding array<double>, whitened string, row int"
SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": 1 + np.linspace(0.05, 0, 300),
    "tied": np.r_[[5.0] * 3, [2.0] * 20, np.linspace(1, 0, 77)],
    "one outlier": np.r_[1e10, np.linspace(2, 1, 63)],
    "all equal": np.ones(40),
    "few dimensions": np.array([3.0, 2.0, 1.0]),
    "low rank": np.r_[4.0, 1e-3, np.zeros(150)],
    "nothing": np.zeros(20),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = SPECTRA[name]
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    data_matrix = (eigenvectors * np.sqrt(spectrum)).T
    block_widths = []

    def multiply(columns):
        block_widths.append(columns.shape[1])
        return data_matrix.T @ (data_matrix @ columns)

    eigenpairs = leading_eigenpairs(multiply, len(spectrum), 8)
    assert max(block_widths) <= 96
    assert eigenpairs.values == pytest.approx(spectrum[spectrum > 0][:8], rel=1e-9)
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-14
    )
    residuals = multiply(eigenpairs.vectors) - eigenpairs.vectors * eigenpairs.values
    assert np.all(np.linalg.norm(residuals, axis=0) <= 1e-13 * spectrum[0])


def test_solver_raises_when_max_iterations_exceeded():
    diagonal = SPECTRA["nearly flat"][:, None]
    settings = SolverSettings(max_iterations=2)
    with pytest.raises(ArithmeticError, match="0 of 8"):
        leading_eigenpairs(lambda columns: diagonal * columns, 300, 8, settings)


@pytest.mark.parametrize("steps", [1, 4])
def test_minres_minimizes_residual_over_krylov_subspace(steps):
    rng = np.random.default_rng(steps)
    random_matrix = rng.standard_normal((30, 30))
    matrix = random_matrix + random_matrix.T
    right_hand_sides = np.c_[rng.standard_normal((30, 2)), np.zeros(30)]
    solutions = minres(
        lambda columns: matrix @ columns, right_hand_sides, steps, reduction=0
    )
    for rhs, solution in zip(right_hand_sides.T, solutions.T):
        krylov_basis = np.array(
            [np.linalg.matrix_power(matrix, n) @ rhs for n in range(steps)]
        ).T
        assert solution == pytest.approx(
            krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0]
        )


def test_model_fitted_with_large_offset_transforms_held_out_rows(spark):
    noise = np.random.default_rng(2).standard_normal((400, 12)) * np.arange(1, 13)
    rows = 1e9 + np.round(noise * 1024) / 1024
    vectors_df = filter_valid_vectors(
        make_df(spark, SCHEMA, list(enumerate(rows.tolist()))).repartition(3)
    )
    model = fit_whitening(vectors_df.where("vec_id < 300"), components=3)
    centred = (rows - 1e9) - (rows[:300] - 1e9).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred[:300].T @ centred[:300] / 300)
    actual = np.array(
        [
            x
            for _, x in collect_sorted_tuples(
                model.apply(vectors_df), "vec_id", "whitened"
            )
        ]
    )
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-4:-1]
    assert np.abs(actual) == pytest.approx(np.abs(expected), abs=1e-10)
    assert identity_error(model.apply(vectors_df.where("vec_id < 300"))) < 1e-12
    assert identity_error(model.apply(vectors_df.where("vec_id >= 300"))) > 1e-3


def assert_whitened(actual, rows):
    """Assert that the query output matches a dense eigendecomposition of the valid vectors."""
    quantized = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for _, vector in rows]
    )
    count = len(rows)
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    deviations = ((count * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    num_components = min(8, np.count_nonzero(eigenvalues > 1e-6))
    assert len(actual) == count * num_components
    for component in range(1, num_components + 1):
        component_rows = sorted(
            (x for x in actual if x["component"] == component),
            key=lambda x: x["vec_id"] or 0,
        )
        expected_stats = [
            (vec_id, count, deviation)
            for (vec_id, _), deviation in zip(rows, deviations)
        ]
        assert [
            (x["vec_id"], x["n"], x["deviation"]) for x in component_rows
        ] == expected_stats
        whitened = np.array([x["whitened"] for x in component_rows])
        expected = (
            centred @ eigenvectors[:, -component] / math.sqrt(eigenvalues[-component])
        )
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-9
        )
        assert component_rows[0]["explained"] == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-10
        )
        assert component_rows[0]["identity_error"] < 1e-10


def run_whitening_query(spark, dataset_dir, rows):
    make_df(spark, SCHEMA, rows).write.parquet(f"{dataset_dir}/embeddings.parquet")
    return collect_dicts(queries.whiten_embeddings(spark, str(dataset_dir)))


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark, tmp_path):
    valid_rows = [(None, [0.5, -0.25, 0.1, 1.0]), *[(1, [0.3, 0.3, -0.7, 1.0])] * 2]
    invalid_vectors = [
        None,
        [1.0, None, 0.0],
        [math.nan] * 4,
        [-math.inf] * 4,
        [1e300] * 4,
        [1e30] * 4,
    ]
    actual = run_whitening_query(
        spark, tmp_path, [*valid_rows, (2, [0.9]), *enumerate(invalid_vectors, 3)]
    )
    assert_whitened(actual, [*valid_rows, (2, [0.9, 0.0, 0.0, 0.0])])


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    actual = run_whitening_query(spark, tmp_path, [(1, [1e12]), (2, [-1e12])])
    assert {(x["deviation"], x["whitened"]) for x in actual} == {
        (None, 1.0),
        (None, -1.0),
    }


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    assert run_whitening_query(spark, tmp_path, rows) == []


def test_query_matches_dense_eigendecomposition(spark, data_dir):
    rows = read_stored_columns(data_dir, "embeddings", "vec_id", "embedding")
    valid_rows = sorted(
        (n, x) for n, x in rows if x and None not in x and np.isfinite(x).all()
    )
    assert_whitened(
        collect_dicts(queries.whiten_embeddings(spark, data_dir)), valid_rows
    )
