"""Compare subspace iteration and whitening with a dense eigendecomposition."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from numpy.polynomial.chebyshev import chebval

from kithlex.llm import queries, whitening
from kithlex.llm.chebyshev import chebyshev_filter, leading_eigenpairs
from kithlex.llm.matrices import pack_rows, unpack_rows
from kithlex.llm.whitening import (
    Covariance,
    Whitening,
    fit_whitening,
    identity_error,
    unwhiten,
    whiten,
)
from tests.building import read_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "nearly flat": np.linspace(1.05, 0.95, 200),
    "decaying": 1 / np.arange(1, 201) ** 2,
    "one giant": np.append(1e7, np.linspace(2, 1, 199)),
    "low rank": np.append([5.0, 3.0, 1.0], np.zeros(197)),
    "tied": np.repeat([4.0, 3.0, 2.0, 1.0], [3, 3, 4, 190]),
    "wide cluster": np.append(1 + 1e-7 * np.arange(90)[::-1], np.linspace(0.9, 0, 110)),
}


def make_covariance_matrix(spectrum):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    return eigenvectors * spectrum @ eigenvectors.T


def test_filter_matches_chebyshev_polynomial():
    spectrum = np.linspace(0, 1.5, 30)[:, None]
    block = np.ones_like(spectrum)
    filtered = chebyshev_filter(
        lambda x: spectrum * x, block, spectrum, (0.0, 1.0), 7, block[:, :0]
    )
    expected = chebval(2 * spectrum - 1, [0] * 7 + [1])
    np.testing.assert_allclose(
        filtered / filtered[-1], expected / expected[-1], atol=1e-14
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision(name):
    spectrum = SPECTRA[name]
    matrix = make_covariance_matrix(spectrum)
    eigenpairs = leading_eigenpairs(matrix.__matmul__, len(matrix), 8)
    np.testing.assert_allclose(
        eigenpairs.values, spectrum[:8], atol=1e-13 * spectrum[0], rtol=0
    )
    np.testing.assert_allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors, np.eye(8), atol=1e-13
    )
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        < 1e-13 * spectrum[0]
    )


def test_flat_spectrum_converges_in_few_passes():
    # Without filtering, the eighth eigenvector would grow only 1.3% per pass relative to the first one outside the block.
    matrix = make_covariance_matrix(SPECTRA["nearly flat"])
    assert leading_eigenpairs(matrix.__matmul__, len(matrix), 8).passes < 70


def test_row_packing_is_lossless():
    matrix = np.array([[0.5, -2.0], [0.1, 1.0], [1e300, 0.0], [3.0, 4.0]])
    assert [len(row) for row in pack_rows(matrix).to_pylist()] == [8, 16, 16, 8]
    assert np.array_equal(unpack_rows(pack_rows(matrix)[1:], 2), matrix[1:])


@pytest.mark.parametrize("collected_cells", [0, 1 << 18])
def test_partial_sums_are_aggregated_via_shuffle_or_on_driver(
    spark, monkeypatch, collected_cells
):
    monkeypatch.setattr(whitening, "_LEAST_TASK_BYTES", 2_000)
    monkeypatch.setattr(whitening, "_COLLECTED_CELLS", collected_cells)
    vectors = np.random.default_rng(3).normal(size=(200, 6))
    covariance = Covariance(
        table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))).repartition(8),
        "embedding",
    )
    np.testing.assert_allclose(
        covariance.times(np.eye(6)), np.cov(vectors.T, bias=True), atol=1e-14
    )


def test_whitening_matches_numpy_with_large_mean_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(300, 40))
        * 0.7 ** np.arange(40)
        @ make_covariance_matrix(np.ones(40))
        + 1e6
    )
    vectors[:100] = vectors[0]
    invalid_vectors = [None, [1.0, None], [math.nan] * 40, [math.inf] * 40]
    df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            list(enumerate([*vectors.tolist(), *invalid_vectors])),
        )
    ).repartition(3)
    model = fit_whitening(df, 5)
    whitened_df = whiten(df.selectExpr("*", "0 AS whitened", "0 AS vector"), model)
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (
        (vectors - vectors.mean(axis=0))
        @ eigenvectors[:, :-6:-1]
        / np.sqrt(eigenvalues[:-6:-1])
    )
    np.testing.assert_allclose(
        actual[:300] * np.sign(actual[0] * expected[0]), expected, atol=1e-6
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-10
    )
    assert actual[300:] == [None] * 4 and whitened_df.columns == [
        *df.columns,
        "whitened",
        "vector",
    ]
    assert model.passes > 1 and identity_error(
        whitened_df
    ) < 1e-10 < 0.5 < identity_error(df, "embedding")


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[]], [[]]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 2.0, 0.0], [1.0]], [[1.0], [-1.0]]),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, expected):
    df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors)))
    assert [
        row.whitened
        for row in whiten(df, fit_whitening(df, 8)).orderBy("vec_id").collect()
    ] == expected


@pytest.mark.parametrize("rank", [0, 3])
def test_saved_model_round_trips_and_reconstructs_vectors(spark, tmp_path, rank):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(50, rank)) @ rng.normal(size=(rank, 7)) + 5
    df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            list(enumerate([*vectors.tolist(), None, [math.nan]])),
        )
    )
    fitted = fit_whitening(df, 5)
    fitted.save(spark, f"{tmp_path}/the [model]")
    loaded = Whitening.load(spark, f"{tmp_path}/the [model]")
    assert all(
        map(np.array_equal, astuple(loaded), astuple(fitted))
    ) and loaded.components.shape == (7, rank)
    restored = [
        row.restored
        for row in unwhiten(whiten(df, loaded), loaded).orderBy("vec_id").collect()
    ]
    np.testing.assert_allclose(restored[:50], vectors, atol=1e-12)
    assert restored[50:] == [None, None]


def test_report_matches_numpy(spark, medium_dir):
    embeddings = np.array(
        [row[1] for row in sorted(read_rows(medium_dir, "embeddings"))]
    )
    x = np.floor(1024 * embeddings).astype(np.int64) + 100_000
    n = len(embeddings)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])
    )

    report = (
        queries.whitened_embeddings(spark, medium_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(n, 8) for name in report.column_names
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"]
        == np.square(n * x - x.sum(axis=0)).sum(axis=1, keepdims=True)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        (
            [[1.0], [0.0, 0.0], None, [math.nan], [1.0, None], [1e300]],
            [(0, 1, 2, 2**20, 1.0), (1, 1, 2, 2**20, -1.0)],
        ),
        ([[2.0**21], []], [(0, 1, 2, 2**62, 1.0), (1, 1, 2, 2**62, -1.0)]),
        ([[2.0**22], [0.0]], [(0, 1, 2, None, 1.0), (1, 1, 2, None, -1.0)]),
    ],
)
def test_report_handles_edge_case_vectors_and_empty_input(
    spark, tmp_path, vectors, expected
):
    table(spark, VECTORS_SCHEMA, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((*row[:4], round(row.whitened, 12)) for row in actual) == expected
