"""Whitening against a full eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kinetiq.llm.whitening import fit_whitening, whitened, whole_entries

ROWS = "vec_id long, embedding array<float>, x string, n long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], ROWS)


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(8)
    sound = (rng.normal(size=(300, 40)) * np.linspace(0.4, 1.5, 40)).astype("float32")
    given = [*sound.tolist(), sound[0].tolist(), sound[1].tolist(), None, [None, *sound[2, 1:].tolist()], [float("nan"), *sound[3, 1:].tolist()], [float("inf")] * 40]
    vectors = whole_entries(table(spark, given))
    found = whitened(vectors, fit_whitening(vectors)).toPandas()
    assert sorted(found["vec_id"].unique()) == list(range(302)) and len(found) == 302 * 16

    x = np.floor(np.array(given[:302], float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    assert set(found["n"]) == {len(fit)} == {300}
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - fit.mean(0)) @ axes[:, :16] / np.sqrt(values[:16])
    np.testing.assert_allclose(np.abs(wide), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), values[:16] / values.sum(), rtol=1e-10)
    assert found["identity_error"].max() < 1e-10 and found["identity_error"].nunique() == 1
    sums = fit.sum(0)
    assert found.groupby("vec_id")["deviation"].first().tolist() == ((300 * x - sums) ** 2).sum(1).tolist()


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0], [2.0, 4.0], [3.0, 8.0], [3.0, 0.5]], 2), ([[1.0, 5.0], [2.0, 5.0]], 1)])
def test_few_directions(spark, vectors, components):
    given = whole_entries(table(spark, vectors))
    found = whitened(given, fit_whitening(given)).toPandas()
    assert len(found) == components * len(vectors)
    assert np.allclose(found.groupby("component")["whitened"].var(ddof=0), 1)
