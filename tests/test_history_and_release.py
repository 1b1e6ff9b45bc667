"""Versions, release, reprocessing outcomes and recorded verdicts, by their rules and on whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kestrel.operators.clean import silver_rows
from kestrel.plans import history, release, scoring
from tests.compare import compare, duck
from tests.rows import DAY, base, frame

OUTCOME_SQL = """
WITH q AS (
  SELECT queue_key, feedback_date, written_at, body->>'id' AS id, upper(trim(body->>'_country', ' ')) AS country,
         CASE WHEN json_type(body, '$._failure_scores.composite') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN (body->>'$._failure_scores.composite')::DOUBLE END AS before
  FROM reprocess_queue WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (
  SELECT queue_key, arg_max(composite_score, (evaluated_at, composite_score)) AS after
  FROM q JOIN evaluation_history e ON e.record_id = q.id AND e.country = q.country AND e.evaluated_at > q.written_at
  WHERE composite_score IS NOT NULL GROUP BY queue_key)
SELECT feedback_date, count(*) AS queued, count(after) AS rescored, avg(before) FILTER (after IS NOT NULL) AS avg_before,
       avg(after::DOUBLE) AS avg_after, count(*) FILTER (after >= 60) AS now_passing
FROM q LEFT JOIN s USING (queue_key) GROUP BY feedback_date
"""


def test_versions_start_where_a_field_changes(spark):
    days = [DAY + dt.timedelta(n) for n in range(4)]
    titles = ["Data Engineer", "Data Engineer", "Analyst", "Data Engineer"]
    rows = [base(title=t, batch_date=d, _ingested_at=f"{d}T08:00:00+00:00") for t, d in zip(titles, days)]
    out = history.versions(silver_rows(frame(spark, rows + [base(id=None)]))).orderBy("version").collect()
    assert [(r.version, r.title, r.changed, r.is_current) for r in out] == [
        (1, "Data Engineer", [], False), (2, "Analyst", ["title"], False), (3, "Data Engineer", ["title"], True)]
    assert [r.valid_to for r in out] == [out[1].valid_from, out[2].valid_from, None]


def test_release_keeps_the_best_passing_member(spark):
    silver = silver_rows(frame(spark, [base(id=i) for i in ("a", "b", "c", "d", None)]))
    scores = [("a", 70.0), ("b", 90.0), ("c", 59.99), ("d", 60.0), (None, 80.0)]
    evals = spark.createDataFrame([(i, DAY, "US", s) for i, s in scores],
                                  "record_id string, batch_date date, country string, composite_score double")
    clusters = spark.createDataFrame([(DAY, i, "US", "a", "US") for i in "abc"], "batch_date date, record_id string, "
                                     "country string, cluster_id string, cluster_country string")
    assert {r.id for r in release.releasable(silver, evals, clusters).collect()} == {"b", "d", None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reprocessing_outcome(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    only_spark, only_ref = compare(history.reprocessing_outcome(spark, root), duck(root), OUTCOME_SQL, None)
    assert not only_spark and not only_ref, (list(only_spark)[:2], list(only_ref)[:2])


def test_recorded_and_live_postings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = scoring.judge_cache_hits(spark, root).collect()
    assert sum(r.postings for r in rows) == scoring.silver_rows(spark, root).count()
    assert sum(r.recorded for r in rows) > 0 and all(r.recorded + r.live == r.postings for r in rows)


def test_equal_silver_texts_are_duplicates(spark, data_dir):
    root, day = os.path.join(data_dir, "odd"), ["2026-06-09"]
    scores = scoring.similarity_from_silver(spark, root, day).collect()
    assert len(scores) == scoring.silver_rows(spark, root, day).count()
    assert all(r.is_duplicate == (r.max_sim >= 0.92) for r in scores)
