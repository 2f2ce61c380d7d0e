from fractions import Fraction

import numpy as np
import pytest

from tests.conftest import data_dir
from tributo.llm.whitening import count_above, leading_eigenpairs, learn_whitening, whiten, whitened_embeddings, whole_vectors


def test_counts_and_eigenpairs_equal_a_full_decomposition():
    rng = np.random.default_rng(4)
    spectra = [rng.exponential(size=20), [3, 3, 3, 1, 1, 0.5], [5, 5 - 1e-9, 2, 0, 0], [1, 0, 0], [0, 0], [7], np.geomspace(1e6, 1e-6, 30)]
    for spectrum in spectra:
        q, _ = np.linalg.qr(rng.normal(size=(len(spectrum),) * 2))
        m = q @ np.diag(spectrum) @ q.T
        m = (m + m.T) / 2
        for shift in rng.uniform(-1, max(spectrum) + 1, 10):
            assert count_above(m, shift) == np.sum(np.linalg.eigvalsh(m) > shift)
        values, vectors = leading_eigenpairs(m, 4)
        want = np.sort(spectrum)[::-1][:4]
        want = want[want > 1e-12]
        np.testing.assert_allclose(values, want, rtol=1e-10, atol=1e-13)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        np.testing.assert_allclose(m @ vectors, vectors * values, atol=1e-12 * max(spectrum) + 1e-14)


def test_embeddings_against_a_plain_computation(spark):
    root = data_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    x = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 256).astype(int) for r in rows}
    fitted = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = whitened_embeddings(spark, root).collect()
    assert len(got) == 4 * len(x) and len({(r["vec_id"], r["component"]) for r in got}) == len(got)
    sign = {}
    for r in got:
        e, u = values[-r["component"]], vectors[:, -r["component"]]
        want = (x[r["vec_id"]] - sums / n) @ u / np.sqrt(e)
        sign.setdefault(r["component"], np.sign(want * r["whitened"]))
        assert abs(sign[r["component"]] * want - r["whitened"]) < 1e-8
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] / (e / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<double>, x string"
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (None, [0.0, -0.0], None), (3, [1.0, None], ""), (4, [float("nan"), 1.0], ""), (5, None, ""), (6, [], "")]
    whole = whole_vectors(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r["x"]) for r in whole.collect()) == [(0, 0), (256, 0), (256, 0)]
    w = learn_whitening(whole)
    assert w.n == 2 and w.sums == [256, 0] and len(w.values) == 1 and w.values[0] == pytest.approx(128**2)
    assert sorted(round(abs(r["whitened"][0]), 12) for r in whiten(whole, w).collect()) == [1, 1, 1]
    assert learn_whitening(whole.limit(0)) is None
    same = learn_whitening(whole.where("vec_id = 1"))
    assert same.n == 1 and len(same.values) == 0 and [r["whitened"] for r in whiten(whole, same).collect()] == [[], [], []]


def test_deviations_beyond_64_bits_are_exact(spark):
    big = spark.createDataFrame([(k, [float(k * 2**20), 1.0]) for k in range(200)], "vec_id long, embedding array<double>")
    w = learn_whitening(whole_vectors(big))
    x = [k * 2**28 for k in range(200)]
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(whole_vectors(big), w).collect()}
    assert got == {k: (200 * x[k] - sum(x)) ** 2 for k in range(200)} and max(got.values()) > 2**63
    assert float(Fraction(sum((200 * v - sum(x)) ** 2 for v in x), 200**3)) == pytest.approx(w.values[0])
