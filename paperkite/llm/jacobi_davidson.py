"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements block Jacobi-Davidson, following Sleijpen and van der Vorst, "A Jacobi-Davidson iteration
method for linear eigenvalue problems" (1996). Rayleigh-Ritz extracts approximate eigenpairs from a
small subspace. Pairs whose residuals reach rounding error are locked and deflated. For the rest, a
few MINRES steps on the projected correction equation give the directions that expand the subspace.

Each matrix product is assumed to cost a table scan, so all pairs are updated together and share it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Multiplies a symmetric matrix by a block of column vectors.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(np.float64).eps
# A pair has converged when its residual is within this multiple of one product's rounding error.
_ROUNDING_MARGIN = 8
# Summing over the data rows adds about as much rounding error as this many extra dimensions.
_ROW_NOISE = 64
_SEED = 1996


@dataclass(frozen=True)
class SolverSettings:
    """Performance settings for the solver. None of them affects the precision of the result.

    ``spare_pairs`` extra pairs are refined, which widens the spectral gap after the last requested
    one. The subspace restarts from its best half on reaching ``subspace_blocks`` times the block
    size. MINRES stops after ``inner_steps``, or once every relative residual is at most
    ``inner_reduction``.
    """

    spare_pairs: int = 4
    subspace_blocks: int = 8
    inner_steps: int = 4
    inner_reduction: float = 0.01
    max_iterations: int = 500


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    matvec: MatrixProduct,
    dim: int,
    num_pairs: int,
    settings: SolverSettings = SolverSettings(),
) -> Eigenpairs:
    """Compute up to ``num_pairs`` eigenpairs of a positive semi-definite matrix with ``dim`` rows.

    Eigenvalues below the rounding error of the largest are omitted. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    num_pairs = min(num_pairs, dim)
    block_size = num_pairs + settings.spare_pairs
    locked = np.empty((dim, 0))
    values = np.empty(0)
    norms = np.empty(0)
    directions = np.random.default_rng(_SEED).standard_normal((dim, block_size))
    for _ in range(settings.max_iterations):
        basis = np.linalg.qr(np.c_[locked, directions]).Q[:, len(values) :]
        ritz_values, ritz_vectors, residuals = _rayleigh_ritz(basis, matvec(basis))
        residuals = _project_out(residuals, locked)
        errors = np.linalg.norm(residuals, axis=0)
        max_eigenvalue = values.max(initial=max(ritz_values[0], 0))
        # Multiplying by the data twice gives an error that scales with the geometric mean of the
        # largest eigenvalue and the current one.
        rounding_error = (
            _EPSILON
            * np.sqrt((dim + _ROW_NOISE) * max_eigenvalue)
            * np.sqrt(np.abs(ritz_values))
        )
        negligible = ritz_values + errors <= _EPSILON * max_eigenvalue
        converged = (errors <= _ROUNDING_MARGIN * rounding_error) & ~negligible
        num_to_lock = min(int(np.cumprod(converged).sum()), num_pairs - len(values))
        locked = np.c_[locked, ritz_vectors[:, :num_to_lock]]
        values = np.r_[values, ritz_values[:num_to_lock]]
        norms = np.r_[norms, errors[:num_to_lock]]
        if len(values) == num_pairs or negligible[0]:
            return _sort_eigenpairs(values, locked, norms)
        active = slice(num_to_lock, num_to_lock + block_size)
        # Shift above the Ritz value so a poor early estimate does not target interior eigenvalues.
        shifts = (ritz_values + errors)[active]
        deflation_basis = np.c_[locked, ritz_vectors[:, active]]
        directions = ritz_vectors[:, num_to_lock:]
        if len(values) + directions.shape[1] < dim:
            corrections = _solve_correction_equations(
                matvec, deflation_basis, shifts, residuals[:, active], settings
            )
            if directions.shape[1] + block_size > settings.subspace_blocks * block_size:
                directions = directions[
                    :, : max(settings.subspace_blocks // 2, 1) * block_size
                ]
            directions = np.c_[directions, corrections]
    raise ArithmeticError(
        f"only {len(values)} of {num_pairs} eigenpairs converged: {settings}"
    )


def minres(
    matvec: MatrixProduct, rhs: np.ndarray, max_steps: int, reduction: float
) -> np.ndarray:
    """Return the minimum-residual solution in the Krylov subspace of each right-hand side.

    Follows Paige and Saunders (1975): a Lanczos recurrence, triangularized by Givens rotations.
    Each column may have its own symmetric matrix, which may be indefinite.
    """
    initial_norms = residual = np.linalg.norm(rhs, axis=0)
    solution = prev_vector = step = prev_step = np.zeros_like(rhs)
    vector = _safe_divide(rhs, initial_norms)
    beta = 0.0
    cosine = 1.0
    sine = 0.0
    prev_cosine = 1.0
    prev_sine = 0.0
    for _ in range(max_steps):
        if np.all(np.abs(residual) <= reduction * initial_norms):
            break
        product = matvec(vector)
        alpha = (vector * product).sum(axis=0)
        product = product - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(product, axis=0)
        pivot = cosine * alpha - prev_cosine * sine * beta
        diagonal = np.hypot(pivot, next_beta)
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(pivot, diagonal)
        sine = _safe_divide(next_beta, diagonal)
        direction = vector - superdiag * step - second_superdiag * prev_step
        prev_step = step
        step = _safe_divide(direction, diagonal)
        solution = solution + cosine * residual * step
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values (descending), Ritz vectors and residuals for an orthonormal basis."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values, rotation = values[::-1], rotation[:, ::-1]
    vectors = basis @ rotation
    return values, vectors, products @ rotation - vectors * values


def _solve_correction_equations(
    matvec: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    settings: SolverSettings,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual, where P projects out ``deflation_basis``."""

    def projected_matvec(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matvec(vectors) - shifts * vectors, deflation_basis)

    rhs = -_project_out(residuals, deflation_basis)
    return minres(projected_matvec, rhs, settings.inner_steps, settings.inner_reduction)


def _project_out(vectors: np.ndarray, orthonormal_basis: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide, returning zero for a zero divisor, as when a column's Krylov subspace is exhausted."""
    return values / np.where(divisors > 0, divisors, np.inf)


def _sort_eigenpairs(
    values: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> Eigenpairs:
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return Eigenpairs(values[order], (vectors * signs)[:, order], norms[order])
