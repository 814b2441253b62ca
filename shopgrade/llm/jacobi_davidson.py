"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

This is the Jacobi-Davidson method (Sleijpen and van der Vorst, "A Jacobi-Davidson Iteration Method for Linear
Eigenvalue Problems", 1996) in block form. Each matrix product is a pass over the data, which costs about the same for
a block of vectors as for a single vector, so every iteration processes a whole block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps

# A unit vector is linearly independent of a subspace if the norm of its orthogonal component exceeds this.
_LINEAR_INDEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class EigensolverConfig:
    """Settings for the Jacobi-Davidson eigensolver.

    Attributes:
        block: Number of Ritz pairs corrected per iteration.
        inner_steps: Number of MINRES iterations (one matrix product each) per block of correction equations.
        blocks_kept: Maximum search space size, in blocks. Exceeding it triggers a restart that keeps the leading half.
        max_steps: Maximum number of outer iterations before the solver fails.
        seed: Random seed for the initial block.
    """

    block: int = 16
    inner_steps: int = 3
    blocks_kept: int = 12
    max_steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, with the corresponding unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide column-wise, returning 0 where the denominator is zero, as when a column's recurrence has terminated."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def minres(matmat: LinearOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of `rhs`, minimizing the residual over `steps` MINRES iterations.

    `matmat` applies a separate, possibly indefinite, matrix to each column. Lanczos vectors are combined using Givens
    rotations (Paige and Saunders, "Solution of Sparse Indefinite Systems of Linear Equations", 1975).
    """
    signed_residual_norm = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, signed_residual_norm)
    solution = np.zeros_like(rhs)
    prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(signed_residual_norm)
    sine = prev_sine = beta = np.zeros_like(signed_residual_norm)
    for _ in range(steps):
        next_lanczos = matmat(lanczos) - beta * prev_lanczos
        alpha = np.sum(lanczos * next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)

        rotated_diag = cosine * alpha - prev_cosine * sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        pivot = np.hypot(rotated_diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(rotated_diag, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution += cosine * signed_residual_norm * direction
        signed_residual_norm = -sine * signed_residual_norm
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _solve_correction_equations(
    matmat: LinearOperator,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Solve P (V - shift) P t = -residual for each Ritz pair, where P projects out `deflation_basis`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmat(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator, -_project_out(deflation_basis, residuals), steps
    )


def _orthonormalize_against(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the components of `candidates` orthogonal to the orthonormal `basis`."""
    normalized = _safe_divide(candidates, np.linalg.norm(candidates, axis=0))
    directions, singular_values, _ = np.linalg.svd(
        _project_out(basis, _project_out(basis, normalized)), full_matrices=False
    )
    return np.linalg.qr(
        _project_out(
            basis, directions[:, singular_values > _LINEAR_INDEPENDENCE_TOLERANCE]
        )
    ).Q


class _Subspace:
    """Solver state: `locked` eigenvectors, a `basis` of Ritz vectors orthogonal to them, and the basis's `images`."""

    def __init__(self, dimensions: int) -> None:
        self.locked = self.basis = self.images = np.empty((dimensions, 0))
        self.locked_values = self.values = np.empty(0)

    @property
    def noise(self) -> float:
        """A conservative bound on the rounding error of multiplying the matrix by a unit vector."""
        return (
            32
            * _EPSILON
            * np.sqrt(len(self.basis))
            * np.append(self.locked_values, self.values).max(initial=0)
        )

    def residuals(self, shifts: np.ndarray | float) -> np.ndarray:
        return _project_out(self.locked, self.images - shifts * self.basis)

    def span(self, basis: np.ndarray, images: np.ndarray) -> None:
        """Apply Rayleigh-Ritz to an orthonormal basis and store the Ritz pairs in descending order of value."""
        projection = basis.T @ images
        self.values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh((projection + projection.T) / 2)
        )
        self.basis, self.images = basis @ rotation, images @ rotation

    def lock_leading(self) -> bool:
        """Lock the largest Ritz value if any vector in the search space has a residual for it within rounding error.

        Checking only the Ritz vectors is not enough: with repeated eigenvalues, converged vectors mix with unconverged
        ones on every iteration.
        """
        _, singular_values, rotation = np.linalg.svd(
            self.residuals(self.values[0]), full_matrices=False
        )
        if singular_values[-1] > self.noise:
            return False
        self.locked = np.column_stack([self.locked, self.basis @ rotation[-1]])
        self.locked_values = np.append(self.locked_values, self.values[0])
        self.span(self.basis @ rotation[:-1].T, self.images @ rotation[:-1].T)
        return True

    def eigenpairs(self) -> Eigenpairs:
        order = np.argsort(-self.locked_values, kind="stable")[
            : np.count_nonzero(self.locked_values > self.noise)
        ]
        signs = np.sign(
            self.locked.max(axis=0)
            + self.locked.min(axis=0)
            + _LINEAR_INDEPENDENCE_TOLERANCE
        )
        return Eigenpairs(self.locked_values[order], (self.locked * signs)[:, order])


def compute_top_eigenpairs(
    matmat: LinearOperator,
    dimensions: int,
    num_pairs: int,
    config: EigensolverConfig = EigensolverConfig(),
) -> Eigenpairs:
    """Compute the top `num_pairs` eigenpairs of a positive semidefinite matrix, omitting zero eigenvalues.

    A pair is locked and removed from the search space once its residual is within the rounding error of one matrix
    product. Eigenvalues within that error are treated as zero. Each vector's largest-magnitude entry is positive.
    """
    num_pairs = min(num_pairs, dimensions)
    subspace = _Subspace(dimensions)
    # Start with at least one vector per requested pair, so repeated eigenvalues are found with full multiplicity.
    candidates = np.random.default_rng(config.seed).standard_normal(
        (dimensions, max(config.block, num_pairs))
    )
    max_basis_size = max(
        config.block * config.blocks_kept, 2 * (num_pairs + config.block)
    )

    for _ in range(config.max_steps):
        restart_size = (
            max_basis_size // 2
            if len(subspace.values) + config.block > max_basis_size
            else None
        )
        basis = subspace.basis[:, :restart_size]
        images = subspace.images[:, :restart_size]
        new_vectors = _orthonormalize_against(
            np.hstack([subspace.locked, basis]), candidates
        )
        subspace.span(
            np.hstack([basis, new_vectors]),
            np.hstack(
                [images, matmat(new_vectors) if new_vectors.size else new_vectors]
            ),
        )
        while len(subspace.locked_values) < num_pairs and subspace.lock_leading():
            pass
        if len(subspace.locked_values) == num_pairs:
            return subspace.eigenpairs()

        candidates = subspace.residuals(subspace.values)[:, : config.block]
        # If the last corrections added no new directions, use the residuals, which are orthogonal to the search space.
        if new_vectors.size:
            deflation_basis = np.hstack(
                [subspace.locked, subspace.basis[:, : config.block]]
            )
            candidates = _solve_correction_equations(
                matmat,
                deflation_basis,
                subspace.values[: config.block],
                candidates,
                config.inner_steps,
            )
    raise ArithmeticError(
        f"Only {len(subspace.locked_values)} of {num_pairs} pairs converged in {config.max_steps} steps"
    )
