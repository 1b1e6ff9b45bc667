"""Jobs that write: whole-date replacement, gates, idempotent reruns, streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.config import SILVER_COLUMNS
from kestrel.operators import clean
from kestrel.plans import  silver, upsert
from kestrel.sources import tables
from kestrel.streaming import upserts
from tests.rows import base, frame

CLOCK = dt.datetime(2026, 6, 10, 6, 0, 0)
D1, D2 = dt.date(2026, 6, 8), dt.date(2026, 6, 9)


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_rerun_replaces_dates_even_when_empty(spark, fresh_warehouse):
    first = frame(spark, [base(id="1", batch_date=D1), base(id="2", batch_date=D2),
                          base(id="3", title="", batch_date=D2)])
    run = silver.run_silver(first, fresh_warehouse, [D1, D2], CLOCK)
    assert rows_of(run.silver, ["id", "batch_date"]) == [("1", D1), ("2", D2)]
    assert rows_of(run.quarantine, ["id", "rejection_reason"]) == [("3", "MISSING_TITLE")]
    before = rows_of(run.silver, SILVER_COLUMNS)
    again = silver.run_silver(first, fresh_warehouse, [D1, D2], CLOCK)
    assert rows_of(again.silver, SILVER_COLUMNS) == before
    # D2 now lands only a rejected row: its Silver must empty, its quarantine must change.
    second = frame(spark, [base(id="9", description=" ", batch_date=D2)])
    with pytest.raises(silver.EmptyBatchError):
        silver.run_silver(second, fresh_warehouse, [D2], CLOCK)
    stored = spark.read.parquet(f"{fresh_warehouse}/silver")
    assert rows_of(stored, ["id", "batch_date"]) == [("1", D1)]
    q = spark.read.parquet(f"{fresh_warehouse}/quarantine")
    assert rows_of(q, ["id", "rejection_reason"]) == [("9", "MISSING_DESCRIPTION")]
    summary = silver.run_silver(second, fresh_warehouse, [D2], CLOCK, fail_on_empty=False).summary
    assert rows_of(summary, ["date", "input_rows", "valid", "quarantined"]) == [(D2, 1, 0, 1)]


def test_postings_merge_is_order_free_and_idempotent(spark):
    rows = [base(id="1", batch_date=D1, _ingested_at="2026-06-08T08:00:00+00:00", title="old"),
            base(id="1", batch_date=D2, _ingested_at="2026-06-07T08:00:00+00:00", title="stale"),
            base(id="2", batch_date=D2)]
    s = clean.silver_rows(frame(spark, rows), clock=CLOCK)
    day1 = upsert.as_state(s.where(F.col("batch_date") == D1))
    day2 = upsert.as_state(s.where(F.col("batch_date") == D2))
    empty = spark.createDataFrame([], upsert.TABLE_SCHEMA)
    forward = upsert.merge_postings(upsert.merge_postings(empty, day1), day2)
    backward = upsert.merge_postings(upsert.merge_postings(empty, day2), day1)
    twice = upsert.merge_postings(forward, day2)
    cols = ["id", "country", "first_seen", "last_seen", "days_seen", "title"]
    a = rows_of(upsert.current_postings(forward), cols)
    assert a == rows_of(upsert.current_postings(backward), cols)
    assert a == rows_of(upsert.current_postings(twice), cols)
    assert a == [("1", "US", D1, D2, 2, "old"), ("2", "US", D2, D2, 1, "Data Engineer")]


def test_silver_stream_matches_batch_and_survives_restart(spark, data_dir):
    bronze = tables.bronze(spark, os.path.join(data_dir, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="kestrel-test-landing-")
    parts = bronze.randomSplit([1.0, 1.0, 1.0], seed=7)
    state = tempfile.mkdtemp(prefix="kestrel-test-stream-")
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{folder}/batch{i}")
    # The stream reads the landing folder's Parquet files; two land before a stop.
    upserts.silver_stream_run(spark, f"{folder}/batch*", "*.parquet", state, CLOCK, max_files=1)
    parts[2].coalesce(1).write.parquet(f"{folder}/batch2")
    upserts.silver_stream_run(spark, f"{folder}/batch*", "*.parquet", state, CLOCK, max_files=1)
    got = spark.read.schema(upserts.SILVER_STREAM_SCHEMA).parquet(f"{state}/silver")
    cols = [c for c in SILVER_COLUMNS if c != "processed_at"]
    expected = clean.silver_rows(bronze, clock=CLOCK)
    assert rows_of(got, cols) == rows_of(expected, cols)


def test_verdict_stream_equals_batch_choice(spark, data_dir, fresh_warehouse):
    from kestrel.operators import judge
    root = os.path.join(data_dir, "odd")
    got = upserts.verdict_stream(spark, root)
    cols = ["record_id", "country", "batch_date", "reply_id", "score", "issues", "suggestions",
            "status"]
    expected = judge.current_verdicts(tables.judge_replies(spark, root))
    assert rows_of(got, cols) == rows_of(expected, cols)
    assert rows_of(upserts.verdict_stream(spark, root), cols) == rows_of(expected, cols)


def test_heuristic_stream_equals_batch_scores(spark, data_dir, fresh_warehouse):
    from kestrel.operators import rules
    root = os.path.join(data_dir, "odd")
    got = upserts.heuristic_stream(spark, root, clock=CLOCK)
    expected = rules.heuristic_score(clean.silver_rows(tables.bronze(spark, root), clock=CLOCK))
    cols = ["record_id", "batch_date", "source", "country", "heuristic_score", "rejection_reasons"]
    assert rows_of(got, cols) == rows_of(expected, cols)


def test_evaluation_job_equals_layers_joined(spark, data_dir, fresh_warehouse):
    from kestrel.operators import evaluation as ev
    from kestrel.plans import scoring
    root = os.path.join(data_dir, "sf0.001")
    cols = list(ev.EVAL_COLUMNS)
    job = rows_of(scoring.evaluation_job(spark, root, clock=CLOCK), cols)
    assert job == rows_of(scoring.attach_verdict(spark, root), cols)
    sim = {(r.record_id, r.batch_date, r.country): r.similarity_score
           for r in scoring.similarity_score(spark, root).collect()}
    for r in scoring.attach_similarity(spark, root).collect():
        assert r.similarity_score == sim.get((r.record_id, r.batch_date, r.country))


def test_mart_load_twice_equals_once(spark, data_dir, fresh_warehouse):
    from kestrel.plans import gold
    from kestrel.session import warehouse_dir
    root = os.path.join(data_dir, "sf0.001")
    first = rows_of(gold.mart_load(spark, root), ["table_name", "batch_date", "rows_loaded", "status"])
    wh = warehouse_dir(spark, root)
    before = {t: rows_of(spark.read.parquet(f"{wh}/mart/{t}"), spark.read.parquet(f"{wh}/mart/{t}").columns)
              for t in gold.GOLD_TABLES}
    second = rows_of(gold.mart_load(spark, root), ["table_name", "batch_date", "rows_loaded", "status"])
    after = {t: rows_of(spark.read.parquet(f"{wh}/mart/{t}"), spark.read.parquet(f"{wh}/mart/{t}").columns)
             for t in gold.GOLD_TABLES}
    assert first == second and before == after
    assert all(r[3] == "ok" for r in first)
