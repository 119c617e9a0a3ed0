"""Whitening and the permutation index against dense linear algebra on small tables."""

import math

import numpy as np
import pytest

from parcelkit.llm.permutation_index import permutation_neighbours
from parcelkit.llm.whitening import refined_eigenvectors, whiten

VECTORS = "vec_id long, embedding array<double>, id string, vector string, x string"


def table(spark, vectors):
    """Vectors numbered from 0, beside columns whose names the operators use themselves."""
    rows = [(i, v if v is None else [None if e is None else float(e) for e in v], "i", "v", "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    found = (rng.normal(size=(400, 8)) * np.linspace(1, 3, 8)).tolist()
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] + [1.0] * 7, [1.0, 2.0], [0.0] * 8]
    return found + [found[0], found[0]] + odd


@pytest.mark.parametrize("eigenvalues", [
    np.arange(1.0, 31), np.r_[np.full(10, 5), 5 + 1e-9 * np.arange(10), np.arange(10)], np.zeros(30),
    60 + 1e-4 * np.arange(30) ** 1.5,
], ids=["apart", "equal and clustered", "zero", "close"])
def test_eigenvectors_are_exact_to_double_precision(eigenvalues):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    matrix = (basis * eigenvalues) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, found = refined_eigenvectors(matrix)
    assert np.allclose(values, np.sort(eigenvalues)[::-1], atol=1e-12)
    assert np.abs(matrix @ found - found * values).max() < 1e-13
    assert np.abs(found.T @ found - np.eye(30)).max() < 1e-14


def test_whitening_matches_dense_algebra(spark, vectors):
    rows = whiten(table(spark, vectors), "vec_id", "embedding", components=3).collect()
    used = {i: np.floor(64 * np.array(v)).astype(int) for i, v in enumerate(vectors)
            if v and len(v) == 8 and all(e is not None and math.isfinite(e) for e in v)}
    fit = np.unique(list(used.values()), axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 3 * len(used)
    for row in rows:
        centred = used[row["id"]] - fit.mean(axis=0)
        wanted = centred @ basis[:, -row["component"]] / math.sqrt(values[-row["component"]])
        assert abs(row["whitened"]) == pytest.approx(abs(wanted), abs=1e-9)
        assert row["explained"] == pytest.approx(values[-row["component"]] / values.sum(), rel=1e-9)
        assert int(row["deviation"]) == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(used[row["id"]], fit.sum(axis=0)))
        assert row["n"] == len(fit) and row["identity_error"] < 1e-9


def test_whitening_of_tables_without_variance(spark):
    assert whiten(table(spark, []), "vec_id", "embedding").count() == 0
    alike = whiten(table(spark, [[1.0, 2.0]] * 3), "vec_id", "embedding").collect()
    assert len(alike) == 6 and all(row["whitened"] is None and row["deviation"] == 0 for row in alike)


def nearest(vectors, i, k):
    """Ids of the k nearest usable vectors by brute force."""
    usable = [j for j, v in enumerate(vectors) if j != i and v and len(v) == len(vectors[i]) and any(v)
              and all(e is not None and math.isfinite(e) for e in v)]
    return sorted((math.dist(vectors[i], vectors[j]), j) for j in usable)[:k]


def test_small_tables_are_searched_exactly(spark, vectors):
    df = table(spark, vectors)
    rows = permutation_neighbours(df.where("vec_id % 50 = 0"), df, "vec_id", "embedding", k=4).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(row["query_id"], []).append((row["distance"], row["id"]))
    assert set(found) == set(range(0, 401, 50))
    for i, pairs in found.items():
        wanted = nearest(vectors, i, 4)
        assert [j for _, j in pairs] == [j for _, j in wanted]
        assert np.allclose([d for d, _ in pairs], [d for d, _ in wanted], atol=1e-12)


def test_index_finds_nearly_all_neighbours_in_part_of_the_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 24)).tolist()
    df = table(spark, vectors).coalesce(1)
    rows = permutation_neighbours(df.where("vec_id % 200 = 0"), df, "vec_id", "embedding", reranked=0.2, pivots=400).collect()
    hits = sum(row["id"] in {j for _, j in nearest(vectors, row["query_id"], 10)} for row in rows)
    assert len(rows) == 200 and hits >= 0.9 * 200


def test_searches_without_candidates(spark):
    assert permutation_neighbours(table(spark, []), table(spark, []), "vec_id", "embedding").count() == 0
    assert permutation_neighbours(table(spark, [[1.0]]), table(spark, [[1.0]]), "vec_id", "embedding").count() == 0
