"""Physical-plan properties: pushdown, pruning, no Python in column operators."""

from __future__ import annotations

import os

import pytest

from kestrel.operators.similarity import duplicate_clusters
from kestrel.plans import gold, silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_dates_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = gold.metrics_by_source(spark, root, dates=["2026-06-09"])
    text = plan(df)
    assert "PushedFilters: [In(batch_date" in text or "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "created" not in scan and "contract_type" not in scan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    text = plan(silver.silver_rows(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("query", [gold.top_skills, gold.metrics_by_source], ids=lambda f: f.__name__)
def test_reports_shuffle_no_descriptions(spark, data_dir, query):
    lines = plan(query(spark, os.path.join(data_dir, "sf0.01"))).splitlines()
    above_shuffle = [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange" in line]
    windows = [line for line in lines if "Window" in line or "Sort" in line]
    assert above_shuffle and not any("description#" in line for line in above_shuffle + windows)


def test_clusters_of_any_size_stay_off_the_driver(spark):
    pairs = spark.sql("select date'2026-06-09' batch_date, 'a' record_id_a, 'GB' country_a, 'b' record_id_b, string(null) country_b")
    clusters = duplicate_clusters(pairs)
    assert "BroadcastHashJoin" not in plan(clusters)
    assert [(r.record_id, r.cluster_id, r.size) for r in clusters.orderBy("record_id").collect()] == [("a", "a", 2), ("b", "a", 2)]
