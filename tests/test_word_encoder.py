"""Learned text vectors: similar texts are closer than others."""

from __future__ import annotations

import os
import re

import numpy as np

from kestrel.operators import word_encoder
from kestrel.plans import scoring


def test_similar_postings_have_similar_vectors(spark, data_dir, fresh_warehouse):
    rows = scoring.learned_encoder(spark, os.path.join(data_dir, "odd")).collect()
    words = [set(re.findall(r"[^\W_]+", r.text.lower())) for r in rows]
    vectors = np.array([r.embedding for r in rows])
    lengths = np.linalg.norm(vectors, axis=1)
    assert vectors.shape[1] == 384 and all(abs(n - bool(w)) < 1e-3 for n, w in zip(lengths, words))
    number = {w: i for i, w in enumerate(set().union(*words))}
    has = np.zeros((len(words), len(number)), dtype=np.float32)
    for i, own in enumerate(words):
        has[i, [number[w] for w in own]] = 1
    shared, n = has @ has.T, has.sum(axis=1)
    pairs = np.triu_indices(len(words), 1)
    overlap = (shared / np.maximum(n[:, None] + n - shared, 1))[pairs]
    cosines = (vectors @ vectors.T)[pairs]
    near, far = cosines[overlap >= 0.5], cosines[overlap < 0.1]
    assert len(near) >= 50 and len(far) >= 50 and near.mean() - far.mean() > 0.45


def test_later_and_empty_texts(spark):
    learned = word_encoder.learn_weights(spark.createDataFrame([("data engineer",), ("data analyst",), ("é2",)], "text string"))
    assert {r.word: round(r.weight, 3) for r in learned.collect()} == {"": 1.177, "data": 0.833, "engineer": 1.177, "analyst": 1.177, "é2": 1.177}
    got = {r.text: np.array(r.embedding) for r in word_encoder.encode(
        spark.createDataFrame([("DATA!",), ("data",), ("never seen",), ("...",), (None,)], "text string"), learned).collect()}
    assert np.allclose(got["DATA!"], got["data"]) and abs(np.linalg.norm(got["never seen"]) - 1) < 1e-3
    assert not got["..."].any() and not got[None].any()
