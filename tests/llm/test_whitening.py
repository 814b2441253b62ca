"""Tests for embedding whitening and its eigensolver, compared with a dense eigendecomposition."""

import numpy as np
import pytest

from shopgrade.llm.jacobi_davidson import (
    EigensolverConfig,
    compute_top_eigenpairs,
    minres,
)
from shopgrade.llm.runs import run_embedding_whitening
from tests.helpers import assert_arrow_table_equals
from tests.llm.corpus import read_table_rows
from tests.llm.embeddings import (
    make_edge_case_rows,
    quantize_rows,
    random_rows,
    write_embeddings,
)

SPECTRA = {
    "slowly falling": np.linspace(2, 1, 500),
    "clustered": 1 + 1e-9 * np.arange(300) ** 2,
    "repeated": np.repeat([5.0, 3.0, 1.0], [3, 20, 100]),
    "all equal": np.ones(40),
    "steep": 10.0 ** -np.arange(80),
    "of rank two": np.append([7.0, 2.0], np.zeros(70)),
    "zero": np.zeros(30),
    "one dimension": np.array([4.0]),
}


def make_symmetric_matrix(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def test_minres_minimizes_residual_over_each_krylov_subspace():
    matrix = make_symmetric_matrix(np.linspace(-3, 5, 30))
    shifts = np.array([0.0, 1.3, -2.0])
    rhs_vectors = np.random.default_rng(2).normal(size=(30, 3)) * [1, 1, 0]
    solutions = minres(
        lambda vectors: matrix @ vectors - shifts * vectors, rhs_vectors, steps=5
    )
    for shift, rhs, solution in zip(shifts, rhs_vectors.T, solutions.T, strict=True):
        shifted = matrix - shift * np.eye(30)
        krylov_basis = np.column_stack(
            [np.linalg.matrix_power(shifted, power) @ rhs for power in range(5)]
        )
        assert solution == pytest.approx(
            krylov_basis @ np.linalg.lstsq(shifted @ krylov_basis, rhs)[0], abs=1e-9
        )


@pytest.mark.parametrize(
    "search",
    [EigensolverConfig(), EigensolverConfig(block=2, inner_steps=8, blocks_kept=10)],
    ids=["wide", "narrow"],
)
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_top_eigenpairs_converge_to_double_precision(spectrum, search):
    matrix = make_symmetric_matrix(SPECTRA[spectrum])
    expected = [
        value for value in sorted(SPECTRA[spectrum], reverse=True)[:6] if value > 0
    ]
    eigenpairs = compute_top_eigenpairs(
        lambda vectors: matrix @ vectors, len(matrix), 6, search
    )
    assert eigenpairs.values == pytest.approx(expected, rel=1e-10)
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(expected)), abs=1e-13
    )
    assert matrix @ eigenpairs.vectors == pytest.approx(
        eigenpairs.vectors * eigenpairs.values, abs=2e-13 * max(expected, default=0)
    )


def test_large_matrix_needs_far_fewer_matmuls_than_columns():
    eigenvalues = 1 / np.arange(1, 4097)
    block_sizes = []

    def matmul(vectors):
        block_sizes.append(vectors.shape[1])
        return eigenvalues[:, None] * vectors

    assert compute_top_eigenpairs(matmul, 4096, 4).values == pytest.approx(
        eigenvalues[:4], rel=1e-13
    )
    assert max(block_sizes) <= EigensolverConfig.block and len(block_sizes) < 60


def expected_whitening(rows, dimensions=64):
    quantized_rows = quantize_rows(rows, 256, dimensions)
    distinct_vectors = np.array(
        sorted({tuple(vector) for _, vector in quantized_rows}), object
    )
    count = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = ((count * distinct_vectors - sums) / count).astype(float)
    covariance = centred.T @ centred / count
    eigenvalues, eigenvectors = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    eigenvectors = eigenvectors * np.sign(
        eigenvectors.max(axis=0) + eigenvectors.min(axis=0)
    )
    for vec_id, vector in quantized_rows:
        scaled = count * np.array(vector, object) - sums
        for component in range(min(4, np.linalg.matrix_rank(covariance))):
            yield {
                "vec_id": vec_id,
                "component": component + 1,
                "n": count,
                "deviation": scaled @ scaled if scaled @ scaled < 2**63 else None,
                "whitened": (scaled / count)
                @ eigenvectors[:, component]
                / np.sqrt(eigenvalues[component]),
                "explained": eigenvalues[component] / np.trace(covariance),
                "identity_error": 0.0,
            }


def make_shifted_rows(scale, offset):
    return [
        row | {"embedding": [scale * value + offset for value in row["embedding"]]}
        for row in random_rows(40, 6)
    ]


@pytest.mark.parametrize(
    ("rows", "dimensions"),
    [
        (make_edge_case_rows(), 64),
        (random_rows(3), 64),
        (make_shifted_rows(1, 1e12), 6),
        (make_shifted_rows(1e9, 0), 6),
    ],
    ids=[
        "odd rows",
        "two components only",
        "a distant mean",
        "deviations beyond 64 bits",
    ],
)
def test_whitening_matches_dense_decomposition_on_small_tables(
    spark, tmp_path, rows, dimensions
):
    result_df = run_embedding_whitening(spark, write_embeddings(tmp_path, rows))
    assert_arrow_table_equals(result_df.toArrow(), expected_whitening(rows, dimensions))


@pytest.mark.parametrize(
    "rows",
    [[], random_rows(1) * 3, [{"vec_id": 1}]],
    ids=["empty", "one vector", "only nulls"],
)
def test_zero_variance_produces_no_components(spark, tmp_path, rows):
    result_df = run_embedding_whitening(spark, write_embeddings(tmp_path, rows))
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]


def test_whitening_matches_dense_decomposition_on_sample_embeddings(spark, data_dir):
    expected = expected_whitening(read_table_rows(data_dir, "embeddings"))
    assert_arrow_table_equals(
        run_embedding_whitening(spark, data_dir).toArrow(), expected
    )


def test_values_overflowing_int64_saturate_and_dominate_other_components(
    spark, tmp_path
):
    rows = [*random_rows(9, 3), {"vec_id": 9, "embedding": [3e38, -1e308, 0.0]}]
    outlier_rows = (
        run_embedding_whitening(spark, write_embeddings(tmp_path, rows))
        .filter("vec_id = 9")
        .collect()
    )
    assert [(row["deviation"], abs(row["whitened"])) for row in outlier_rows] == [
        (None, pytest.approx(3))
    ]
