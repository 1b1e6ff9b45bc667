"""Edges of the platform: page fetching, Bronze landing, model calls and encoding.

Providers, fetchers and page bodies here are fakes made up for the tests.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import functions as F
from kestrel.plans import ingest, scoring
from kestrel.sources import api
from kestrel.session import warehouse_dir
from kestrel.sources.bronze import landed_bronze


def test_requests_of_one_country_are_fetched_by_several_tasks(spark):
    requests = spark.createDataFrame([(i, "de", "data") for i in range(40)], "run_id long, country string, query string")
    pages = api.fetch_pages(spark, requests, lambda country, query, page: (200, "{}"))
    assert pages.select("run_id", F.spark_partition_id().alias("task")).distinct().select("task").distinct().count() > 1
    assert pages.count() == 40


def test_fetch_pages_retries_and_stops(spark):
    calls = []

    def fetch(country, query, page):
        calls.append((country, page))
        if country == "us" and page == 1 and calls.count(("us", 1)) == 1:
            return 429, None
        if page == 3:
            return 200, json.dumps({"results": []})
        return 200, json.dumps({"results": [{"id": f"{country}{page}"}]})

    requests = spark.createDataFrame([(1, "us", "data"), (2, "gb", "data")],
                                     "run_id bigint, country string, query string")
    pages = api.fetch_pages(spark, requests, fetch, wait=lambda seconds: None).collect()
    us = sorted((r.page, r.attempt, r.status) for r in pages if r.country == "us")
    assert us == [(1, 1, 429), (1, 2, 200), (2, 1, 200), (3, 1, 200)]
    kept = api.paged_source(spark.createDataFrame(pages)).collect()
    assert sorted((r.run_id, r.page) for r in kept) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_landed_bronze_keeps_unknown_fields_and_reads_back(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "sf0.01")
    rows = ingest.ingest_job(spark, root)
    wh = warehouse_dir(spark, root)
    landed = spark.read.text(f"{wh}/bronze")
    assert landed.count() == rows.count()
    sample = json.loads(landed.first().value)
    assert {"id", "title", "_ingested_at", "source_key"} <= set(sample)
    assert "adref" in sample or "category" in sample or "created" in sample
    back = landed_bronze(spark, f"{wh}/bronze")
    assert back.count() == rows.count()
    assert set(back.columns) >= {"id", "title", "salary_min", "source_key", "_country"}
    assert back.where(F.col("source_key").isNull()).count() == 0


def test_judge_job_uses_recorded_replies_then_providers(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "sf0.001")

    def fake(system, prompt):
        return '{"score": 77, "issues": ["made up"]}'

    silver = scoring.silver_rows(spark, root)
    day = silver.agg(F.max("batch_date")).first()[0]
    day_rows = silver.where(F.col("batch_date") == day).count()
    rows = scoring.judge_job(spark, root, dates=[day], providers=[("fake", "fake-1", fake)],
                             n=5).collect()
    judged = [r for r in rows if r.llm_score is not None]
    assert len(rows) == day_rows
    assert len(judged) == min(5, day_rows)
    assert all(r.composite_score is not None for r in judged)
