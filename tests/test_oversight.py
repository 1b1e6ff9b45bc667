"""Alerts and reconciliation against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

from kestrel.operators import clean
from kestrel.plans import oversight
from kestrel.sources import tables
from kestrel.sources.bronze import bronze_scan
from tests.rows import DAY, base, frame


def test_alerts_equal_a_plain_reading(spark, data_dir):
    for name in ("odd", "sf0.01"):
        bronze = tables.bronze(spark, os.path.join(data_dir, name))
        days, series = sorted({r[0] for r in bronze.select("batch_date").distinct().collect()}), defaultdict(lambda: defaultdict(list))
        for r in clean.tagged_rows(bronze_scan(bronze)).select("_source", "country", "batch_date", "rejection_reason", "salary_min").collect():
            series[r._source, r.country][r.batch_date].append((r.rejection_reason is not None, r.salary_min is None))
        want = {}
        for key, by_day in series.items():
            own = [d for d in days if d >= min(by_day)]
            for i, metric in enumerate(oversight.METRICS):
                values = [float(len(by_day.get(d, ()))) if i == 0 else
                          sum(x[i - 1] for x in by_day[d]) / len(by_day[d]) if by_day.get(d) else None for d in own]
                for at, value in enumerate(values):
                    before = [v for v in values[max(0, at - 7):at] if v is not None]
                    if value is not None and len(before) >= 3 and abs(value - statistics.mean(before)) > 3 * statistics.stdev(before) + 1e-9:
                        want[own[at], *key, metric] = round(value, 9)
        got = oversight.quality_alerts(spark, os.path.join(data_dir, name)).collect()
        assert {(r.batch_date, r.source, r.country, r.metric): round(r.value, 9) for r in got} == want and len(got) == len(want) > 0


def test_missing_delivery_raises_an_alert(spark):
    rows = [base(id=str(i), batch_date=DAY - dt.timedelta(days=d), _country=c) for d in range(5) for i in range(9) for c in ("us", "gb") if d or c == "us"]
    days = [DAY - dt.timedelta(days=d) for d in range(5)]
    got = oversight.sharp_changes(oversight.delivery_metrics(clean.tagged_rows(bronze_scan(frame(spark, rows))), days)).collect()
    assert [(r.batch_date, r.country, r.metric, r.value, r.expected) for r in got] == [(DAY, "GB", "landed", 0, 9)]


def test_every_row_is_accounted_for(spark):
    rows = [base(id="1"), base(id="1"), base(id="2"), base(id="3", title=""), base(id="4"), base(id=None), base(id="5", _country=None)]
    evaluations = spark.createDataFrame([("1", "US", DAY, 50.0), ("2", "US", DAY, 59.9), ("4", "US", DAY, 60.0), ("9", "US", DAY, 1.0)],
                                        "record_id string, country string, batch_date date, composite_score double")
    queued = spark.createDataFrame([("1", "US", DAY), ("1", "US", DAY), ("2", "US", DAY - dt.timedelta(days=1)), ("4", "US", DAY)],
                                   "id string, country string, feedback_date date")
    got = oversight.account_for_rows(clean.tagged_rows(bronze_scan(frame(spark, rows))), evaluations, queued).collect()
    assert {tuple(r)[1:] for r in got} == {("US", 6, 1, 1, 4, 3, 2, 1, 1), (None, 1, 0, 0, 1, 0, 0, 0, 0)}


def test_layers_add_up(spark, data_dir):
    got = oversight.reconcile_layers(spark, os.path.join(data_dir, "odd")).collect()
    assert sum(r.landed for r in got) == tables.bronze(spark, os.path.join(data_dir, "odd")).count()
    assert all(r.landed == r.quarantined + r.superseded + r.silver and r.evaluated <= r.silver and r.failing == r.queued + r.unqueued for r in got)
