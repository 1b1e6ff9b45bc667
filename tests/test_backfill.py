"""Completing the evaluation table keeps what holds and scores the rest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kestrel.operators.evaluation import EVAL_COLUMNS, current_evaluations
from kestrel.plans import backfill, scoring, silver
from kestrel.plans.scoring import EVAL_SCHEMA
from kestrel.plans.storage import distinct_dates, read_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables

KEY = ("batch_date", "record_id", "country")


def by_key(rows, columns=EVAL_COLUMNS):
    out = {tuple(r[c] for c in KEY): tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_completes_and_keeps(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "odd")
    got = backfill.evaluation_backfill(spark, root).collect()
    action = by_key(got, ["action"])
    stored = current_evaluations(tables.evaluation_history(spark, root)).collect()
    stamp, kept = by_key(stored, ["evaluated_at"]), by_key(stored)
    ingested = {(r.batch_date, r.id, r.country): r.ingested_at for r in silver.silver_rows(spark, root).collect()}
    want = {k: ("new",) if k not in stamp else ("stale",) if ingested.get(k) and ingested[k] > stamp[k][0] else ("kept",)
            for k in {*stamp, *ingested}}
    assert action == want and len(set(want.values())) > 1
    written = read_dates(spark, scoring.evaluation_path(warehouse_dir(spark, root)), EVAL_SCHEMA)
    assert by_key(written.collect()) == by_key(got)
    fresh = by_key(scoring.attach_verdict(spark, root).collect(), EVAL_COLUMNS)
    for key, row in by_key(got).items():
        assert row == (kept if action[key] == ("kept",) else fresh)[key]


def test_second_backfill_changes_nothing(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "sf0.001")
    first = backfill.evaluation_backfill(spark, root, clock=dt.datetime(2030, 1, 1)).collect()
    completed = read_dates(spark, scoring.evaluation_path(warehouse_dir(spark, root)), EVAL_SCHEMA).checkpoint()
    landed = distinct_dates(tables.bronze(spark, root))
    again = backfill.complete_evaluations(spark, root, completed, distinct_dates(completed), landed).collect()
    assert by_key(again) == by_key(first) and {r.action for r in again} == {"kept"}


def test_given_dates_leave_others_alone(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "sf0.001")
    days = distinct_dates(tables.bronze(spark, root))[:2]
    backfill.evaluation_backfill(spark, root)
    path = scoring.evaluation_path(warehouse_dir(spark, root))
    before = read_dates(spark, path, EVAL_SCHEMA).groupBy("batch_date").agg(F.count("*")).collect()
    got = backfill.evaluation_backfill(spark, root, dates=days).collect()
    assert {r.batch_date for r in got} <= set(days)
    after = read_dates(spark, path, EVAL_SCHEMA).groupBy("batch_date").agg(F.count("*")).collect()
    assert sorted(before) == sorted(after) and len(before) > len(days)
