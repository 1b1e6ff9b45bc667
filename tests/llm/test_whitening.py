"""Whitened components against numpy and exact arithmetic."""

from __future__ import annotations

import math

import numpy as np

from kestrel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_polynomial_and_repeated_roots(spark):
    turned = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)       # roots 1, 3, 3
    assert whitening.characteristic_polynomial(spark, turned) == [-9, 15, -7, 1]
    values, vectors = whitening.components(spark, turned, 3)
    assert np.allclose(values, [3, 3, 1]) and np.allclose(vectors.T @ vectors, np.eye(3))
    assert np.allclose(turned.astype(float) @ vectors, vectors * values)
    close = np.diag([10 ** 30, 10 ** 30 + 1, 5, 0]).astype(object)
    close = np.array([[int(x) for x in row] for row in close], dtype=object)
    close[0, 0], close[1, 1] = 10 ** 30, 10 ** 30 + 1
    values, vectors = whitening.components(spark, close, 4)
    assert len(values) == 3 and np.allclose(np.abs(vectors), np.eye(4)[:, [1, 0, 2]])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 10).astype(np.float32)
    rows = [(2 ** 60 + i, [float(c) for c in v], "other") for i, v in enumerate(data)]
    rows += [(None, rows[0][1], "same")] * 40 + [(7, rows[1][1], "same")]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 20, ""), (903, [math.nan] * 20, ""), (904, [math.inf] + [0.0] * 19, ""),
           (905, [1.0, 2.0], "short"), (906, [3e38] * 20, "huge")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(got) == 341 * 16 and got.vec_id.isna().sum() == 40 * 16 and got.identity_error.max() < 1e-9
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    whole = spark.createDataFrame(rows[:300], SCHEMA)
    got = whitening.whiten(whole).orderBy("vec_id", "component").toPandas()
    whitened = got.whitened.to_numpy().reshape(300, 16)
    want = (x[:300] - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-7)
    assert np.allclose(got.explained[:16], values[:16] / values.sum(), rtol=1e-9)
    assert [int(d) for d in got.deviation[::16]] == [int(d) for d in ((n * x[:300] - sums) ** 2).sum(axis=1)]


def test_large_entries_and_few_directions(spark):
    rows = [(i, [float(i % 3) * 2 ** 40, 1.0, 0.5], "") for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 9 and {r.component for r in got} == {1}
    assert {int(r.deviation) for r in got} == {0, (3 * 2 ** 46) ** 2}
    assert {round(abs(r.whitened), 9) for r in got} == {0, round(math.sqrt(1.5), 9)}
    for nothing in ([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")], []):
        assert whitening.whiten(spark.createDataFrame(nothing, SCHEMA)).count() == 0
