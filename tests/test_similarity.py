"""Near-duplicate detection against brute force over the stored vectors."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import similarity as sim
from kestrel.sources import tables


def key_order(k):
    rid, country = k
    return (rid, country is not None, country or "")


def brute(vec_rows, threshold=0.92):
    """Exact pairs and nearest neighbours by comparing every pair of a date."""
    by_date = {}
    for r in vec_rows:
        by_date.setdefault(r.batch_date, []).append(r)
    pairs, best = set(), {}
    for d, rows in by_date.items():
        keys = [(r.record_id, r.country) for r in rows]
        m = np.array([np.asarray(r.embedding, dtype=np.float64) for r in rows])
        n = np.sqrt((m * m).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            c = np.where(np.outer(n, n) > 0, (m @ m.T) / np.outer(n, n), 0.0)
        c = np.round(np.minimum(c, 1.0), 6)
        for i, a in enumerate(keys):
            cand = [(c[i, j], keys[j]) for j in range(len(keys)) if j != i]
            top = max([v for v, _ in cand], default=0.0)
            top = max(top, 0.0)
            nb = min((k for v, k in cand if v == top), key=key_order, default=None) if top > 0 else None
            best[(d, a)] = (top, nb)
            for j in range(i + 1, len(keys)):
                if c[i, j] >= threshold:
                    x, y = sorted([a, keys[j]], key=key_order)
                    pairs.add((d, x, y, float(c[i, j])))
    return pairs, best


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def vectors(request, spark, data_dir):
    raw = tables.posting_vectors(spark, os.path.join(data_dir, request.param))
    latest = sim.latest_vectors(raw)
    return raw, latest.collect()


@pytest.mark.parametrize("block_size", [2048, 3])
def test_pairs_equal_brute_force(spark, vectors, block_size):
    raw, rows = vectors
    exp_pairs, _ = brute(rows)
    got = {(r.batch_date, (r.record_id_a, r.country_a), (r.record_id_b, r.country_b), r.cosine)
           for r in sim.cosine_pairs(raw, block_size=block_size).collect()}
    assert got == exp_pairs


@pytest.mark.parametrize("block_size", [2048, 2])
def test_nearest_neighbor_equals_brute_force(spark, vectors, block_size):
    raw, rows = vectors
    _, exp = brute(rows)
    got = {(r.batch_date, (r.record_id, r.country)):
           (r.max_sim, (r.neighbor_id, r.neighbor_country) if r.neighbor_id is not None else None)
           for r in sim.nearest_neighbor(raw, block_size=block_size).collect()}
    assert got == exp


def test_scores(spark):
    nn = spark.createDataFrame(
        [(str(i), "US", dt.date(2026, 6, 9), v, None, None)
         for i, v in enumerate([1.0, 0.97, 0.92, 0.9199, 0.0])],
        "record_id string, country string, batch_date date, max_sim double, neighbor_id string, "
        "neighbor_country string")
    out = {r.max_sim: (r.is_duplicate, r.similarity_score)
           for r in sim.similarity_score(nn).collect()}
    assert out == {1.0: (True, Decimal("0.00")), 0.97: (True, Decimal("3.00")),
                   0.92: (True, Decimal("8.00")), 0.9199: (False, Decimal("100.00")),
                   0.0: (False, Decimal("100.00"))}


def test_lsh_pairs_are_exact_and_recall_is_high(spark, data_dir):
    raw = tables.posting_vectors(spark, os.path.join(data_dir, "sf0.1"))
    exact = {(r.batch_date, r.record_id_a, r.country_a, r.record_id_b, r.country_b): r.cosine
             for r in sim.cosine_pairs(raw).collect()}
    approx = {(r.batch_date, r.record_id_a, r.country_a, r.record_id_b, r.country_b): r.cosine
              for r in sim.approx_similar_pairs(raw, block_size=64).collect()}
    assert all(exact.get(k) == v for k, v in approx.items())
    assert len(approx) >= 0.95 * len(exact)
    strong = [k for k, v in exact.items() if v >= 0.97]
    assert sum(k in approx for k in strong) >= 0.99 * len(strong)
    again = {(r.batch_date, r.record_id_a, r.country_a, r.record_id_b, r.country_b)
             for r in sim.approx_similar_pairs(raw, block_size=64).collect()}
    assert again == set(approx)


def test_clusters_equal_union_find(spark):
    # Made-up pairs forming a chain a~b~c, a pair d~e, and a key with NULL country.
    day = dt.date(2026, 6, 9)
    pairs = spark.createDataFrame(
        [(day, "a", "US", "b", "US", 0.95), (day, "b", "US", "c", "US", 0.93),
         (day, "d", None, "e", "GB", 0.99), (dt.date(2026, 6, 8), "a", "US", "z", "US", 0.96)],
        "batch_date date, record_id_a string, country_a string, record_id_b string, "
        "country_b string, cosine double")
    got = {(r.batch_date, r.record_id, r.country): (r.cluster_id, r.cluster_country, r.size)
           for r in sim.duplicate_clusters(pairs).collect()}
    assert got == {
        (day, "a", "US"): ("a", "US", 3), (day, "b", "US"): ("a", "US", 3),
        (day, "c", "US"): ("a", "US", 3), (day, "d", None): ("d", None, 2),
        (day, "e", "GB"): ("d", None, 2),
        (dt.date(2026, 6, 8), "a", "US"): ("a", "US", 2), (dt.date(2026, 6, 8), "z", "US"): ("a", "US", 2)}


def test_clusters_of_stored_vectors_match_union_find(spark, data_dir):
    raw = tables.posting_vectors(spark, os.path.join(data_dir, "sf0.1"))
    pairs = sim.cosine_pairs(raw)
    edges = [(r.batch_date, (r.record_id_a, r.country_a), (r.record_id_b, r.country_b))
             for r in pairs.collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a, b in edges:
        ra, rb = find((d, a)), find((d, b))
        if ra != rb:
            parent[max(ra, rb, key=lambda n: (n[0], key_order(n[1])))] = min(
                ra, rb, key=lambda n: (n[0], key_order(n[1])))
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for root, nodes in members.items():
        label = min(nodes, key=lambda n: key_order(n[1]))
        for n in nodes:
            expected[(n[0], n[1][0], n[1][1])] = (label[1][0], label[1][1], len(nodes))
    got = {(r.batch_date, r.record_id, r.country): (r.cluster_id, r.cluster_country, r.size)
           for r in sim.duplicate_clusters(pairs).collect()}
    assert got == expected


def test_cap_keeps_first_keys(spark, data_dir):
    raw = tables.posting_vectors(spark, os.path.join(data_dir, "sf0.01"))
    capped = sim.cap_records(raw, n=2)
    per_date = capped.groupBy("batch_date").count().where(F.col("count") > 2).count()
    assert per_date == 0
    firsts = sim.latest_vectors(raw).groupBy("batch_date").agg(F.min("record_id").alias("m"))
    assert firsts.join(capped, (firsts.batch_date == capped.batch_date)
                       & (firsts.m == capped.record_id), "left_anti").count() == 0


def made_up_vectors(spark, days: int, keys: int):
    """The same few made-up vectors under ``keys`` keys on each of some days."""
    rows = [(dt.date(2026, 6, d + 1), f"{k:03d}", "US" if k % 3 else None, [1.0, float(k % 2)]) for d in range(days) for k in range(keys)]
    return spark.createDataFrame(rows, "batch_date date, record_id string, country string, embedding array<float>")


def test_candidates_are_dealt_without_their_vectors(spark):
    members = made_up_vectors(spark, 2, 30).drop("embedding")
    dealt = sim._block_pairs(members, ["batch_date"], 8)
    assert "embedding" not in dealt.columns
    assert dealt.groupBy("_task", "_bi", "_bj").count().count() == 2 * 10   # 4 blocks a date, each with itself and the others
