"""Estimates against exact answers computed from the same rows."""

from __future__ import annotations

import math
import os

from kestrel.operators import evaluation as ev
from kestrel.operators import gold
from kestrel.plans import silver
from kestrel.sources import tables


def test_quantiles_within_rank_error(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        root = os.path.join(data_dir, folder)
        current = ev.current_evaluations(tables.evaluation_history(spark, root))
        est = {(r.batch_date, r.source): r for r in ev.score_quantiles(current).collect()}
        groups = {}
        for r in current.select("batch_date", "source", "composite_score").collect():
            if r.composite_score is not None:
                groups.setdefault((r.batch_date, r.source), []).append(float(r.composite_score))
        for key, r in est.items():
            values = sorted(groups.get(key, []))
            assert r.n == len(values)
            if not values:
                assert r.p10 is None and r.p50 is None and r.p90 is None
                continue
            slack = max(1, math.ceil(0.01 * len(values)))
            for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert v in values
                lo = sum(x < v for x in values)
                hi = sum(x <= v for x in values)
                target = q * len(values)
                assert lo - slack <= target <= hi + slack, (key, q, v)


def test_approx_company_count_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    s = silver.silver_rows(spark, root)
    exact = {tuple(r[:4]): r.company_count for r in gold.metrics_by_source(s).collect()}
    for r in gold.approx_company_count(s).collect():
        true = exact[tuple(r[:4])]
        assert abs(r.approx_company_count - true) <= max(0.06 * true, 2)
