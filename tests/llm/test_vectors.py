"""Vector codes and whitening against brute force on made-up vectors."""

import math

import numpy as np
import pytest

from clickflow.llm import vector_codes, whitening
from clickflow.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with ties, copies, unusable rows and ids that a double cannot hold."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + random.normal(size=16) * 0.3).astype(np.float32).tolist(), i % 3 or None) for i in range(300)]
    rows += [(2**60 + i, rows[7][1], 9) for i in range(40)] + [(None, rows[8][1], None), (3, rows[3][1], 1)]
    bad = [None, [], [None] + [0.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15]
    return rows + [(-i - 1, v, 1) for i, v in enumerate(bad)]


def usable(vectors, scale):
    kept = [(i, v) for i, v, _ in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    return [i for i, _ in kept], np.floor(scale * np.array([v for _, v in kept], np.float64)).astype(np.int64)


def nearest(points, entries):
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("cells_held", [vector_codes.CELLS_HELD, 10])
def test_codes_match_measuring_every_entry(spark, vectors, monkeypatch, cells_held):
    monkeypatch.setattr(vector_codes, "CELLS_HELD", cells_held)
    ids, points = usable(vectors, 4096)
    by_id = dict(sorted(((i, p) for i, p in zip(ids, points) if i is not None), key=lambda pair: pair[0]))
    books = np.array([p.reshape(8, 2) for p in list(by_id.values())[:16]]).swapaxes(0, 1)
    for _ in range(6):
        for part in range(8):
            own = points[:, 2 * part : 2 * part + 2]
            chosen = nearest(own, books[part])[0]
            for k in set(chosen):
                books[part][k] = own[chosen == k].sum(axis=0) // (chosen == k).sum()
    whole = whole_vectors(frame(spark, vectors), 4096, "vec_id", "label")
    found = vector_codes.codebooks_of(whole)
    assert (found == books).all()
    expected = [nearest(points[:, 2 * p : 2 * p + 2], books[p]) for p in range(8)]
    codes = np.array([chosen for chosen, _ in expected]).T.tolist()
    wanted = sorted(zip(map(str, ids), codes, sum(distance for _, distance in expected).tolist()))
    assert sorted((str(r["vec_id"]), r["code"], r["error"]) for r in vector_codes.coded(whole, found).collect()) == wanted


def test_codes_of_few_vectors(spark, vectors):
    for few in ([], vectors[:3]):
        whole = whole_vectors(frame(spark, few), 4096, "vec_id")
        rows = vector_codes.coded(whole, vector_codes.codebooks_of(whole)).collect()
        assert [r["error"] for r in rows] == [0] * len(few)


def test_whitened_vectors_match_a_full_decomposition(spark, vectors):
    ids, points = usable(vectors, 256)
    distinct = np.unique(points, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    whole = whole_vectors(frame(spark, vectors), 256, "vec_id")
    found = whitening.fitted(whole)
    assert found.count == len(distinct) and found.identity_error < 1e-9
    assert np.allclose(found.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((found.directions * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    rows = sorted(whitening.whitened(whole, found).collect(), key=lambda r: str(r["vec_id"]))
    order = sorted(range(len(ids)), key=lambda i: str(ids[i]))
    assert [r["vec_id"] for r in rows] == [ids[i] for i in order]
    far = ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [r["deviation"] for r in rows] == far[order].tolist()
    assert np.allclose([r["whitened"] for r in rows], found(points[order]))


def test_directions_of_a_flat_spectrum():
    """Eigenvalues close to each other, where plain iteration would hardly move."""
    random = np.random.default_rng(1)
    axes = np.linalg.qr(random.normal(size=(80, 80)))[0]
    spectrum = np.linspace(1000, 1080, 80)[::-1]
    covariance = axes * spectrum @ axes.T
    values, directions = whitening.leading_directions(lambda block: covariance @ block, 80, 4)
    assert np.allclose(values, spectrum[:4], rtol=1e-13)
    assert np.allclose(np.abs((directions * axes[:, :4]).sum(axis=0)), 1, atol=1e-10)


def test_directions_without_variance_give_nulls(spark):
    line = [(i, [float(i), 2.0 * i, 5.0], 1) for i in range(6)]
    whole = whole_vectors(frame(spark, line), 256, "vec_id")
    found = whitening.fitted(whole)
    assert found.varied.tolist() == [True, False, False] and found.identity_error < 1e-12
    same = whole_vectors(frame(spark, line[:1] * 3), 256, "vec_id")
    assert [r["whitened"] for r in whitening.whitened(same, whitening.fitted(same)).collect()] == [[None] * 3] * 3
    assert whitening.fitted(whole_vectors(frame(spark, []), 256, "vec_id")) is None
