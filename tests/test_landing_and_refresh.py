"""Silver from landed files, refreshed reports, resumed runs and crawls."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from kestrel.plans import refresh, silver
from kestrel.plans.storage import read_dates
from kestrel.sources import api, tables
from kestrel.sources.bronze import landed_bronze
from tests.rows import DAY, base, frame

CLOCK = dt.datetime(2026, 6, 10, 12)
PAGES = "fetch_id long, run_id long, country string, query string, page int, attempt int, status int, fetched_at timestamp, body string"


def page(fetch_id, run_id, number, results, attempt=1, status=200, country="us"):
    body = json.dumps({"results": results}) if results is not None else None
    return fetch_id, run_id, country, "data", number, attempt, status, dt.datetime(2026, 6, 9, 8), body


def test_silver_from_landed_files(spark, fresh_warehouse):
    odd = {"id": True, "title": "Line\nbreak \"quoted\" é😀\r", "description": "back\\slash ", "company": "", "salary_max": 50000.55, "extra": 1}
    root = tempfile.mkdtemp(prefix="landed-test-")
    pages = [page(1, 1, 1, [odd, {"id": 7, "title": "a", "description": "b"}, {"id": 8}]),
             page(2, 2, 1, [{"id": 9, "title": "c", "description": "d"}], country="gb")]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{root}/api_pages.parquet")
    rows = {r.id: r for r in silver.silver_from_landed(spark, root, clock=CLOCK).collect()}
    assert set(rows) == {"true", "7", "9"}
    got = rows["true"]
    assert (got.title, got.description, got.company, got.salary_max) == (odd["title"], odd["description"], "", 50000.55)
    # A rerun in which one country has no results any more leaves none of its rows.
    spark.createDataFrame(pages[:1] + [page(2, 2, 1, [], country="gb")], PAGES).write.mode("overwrite").parquet(f"{root}/api_pages.parquet")
    assert {r.id for r in silver.silver_from_landed(spark, root, clock=CLOCK).collect()} == {"true", "7"}


def test_unreadable_lines_are_kept_apart(spark):
    path = tempfile.mkdtemp(prefix="landed-test-")
    spark.createDataFrame([('{"id": "1", "title": "a"}', "us"), ("not json", "us")], "value string, _country string").write.mode(
        "overwrite").partitionBy("_country").text(f"{path}/batch_date={DAY}")
    rows = landed_bronze(spark, path).collect()
    assert sorted((r.id or "", r.unreadable or "", r._country, r.batch_date) for r in rows) == [("", "not json", "us", DAY), ("1", "", "us", DAY)]


def test_refresh_rebuilds_changed_dates_only(spark, fresh_warehouse):
    days = [DAY - dt.timedelta(days=i) for i in range(3)]
    rows = [base(id=str(i), batch_date=d) for d in days for i in range(4)]
    assert refresh.refresh(frame(spark, rows), fresh_warehouse, CLOCK) == sorted(days)
    assert refresh.refresh(frame(spark, rows[::-1]), fresh_warehouse, CLOCK) == []
    changed = [*rows[:4], base(id="new", batch_date=days[0]), *rows[4:8]]
    assert refresh.refresh(frame(spark, changed), fresh_warehouse, CLOCK) == [days[2], days[0]]
    stored = read_dates(spark, f"{fresh_warehouse}/silver", silver.SILVER_SCHEMA)
    assert {(r.batch_date, r["count"]) for r in stored.groupBy("batch_date").count().collect()} == {(days[0], 5), (days[1], 4)}


def test_reports_refresh_equals_full_build(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "odd")
    rows = refresh.reports_refresh(spark, root, clock=CLOCK).collect()
    want = {r.date: r.valid for r in silver.silver_summary(spark, root).collect()}
    assert {r.batch_date: r.silver_rows for r in rows} == want
    assert all(r.rebuilt == (r.new_rows > 0) for r in rows) and any(r.rebuilt for r in rows) and not all(r.rebuilt for r in rows)


def test_crawl_waits_longer_and_gives_up():
    answers = iter([OSError(), (503, None), (200, '{"results": [1]}'), (429, None), (429, None), (429, None), (429, None)])

    def fetch(number):
        answer = next(answers)
        if isinstance(answer, OSError):
            raise answer
        return answer

    waits = []
    got = list(api.crawl(fetch, wait=waits.append))
    assert [(p, a, s, last) for p, a, s, _, last in got] == [
        (1, 1, None, False), (1, 2, 503, False), (1, 3, 200, True), (2, 1, 429, False), (2, 2, 429, False), (2, 3, 429, False), (2, 4, 429, True)]
    assert waits == [1, 2, 1, 2, 4]


def test_replayed_crawls(spark):
    one = [{"id": 1}]
    pages = [page(1, 1, 1, None, status=503), page(2, 1, 1, one, attempt=2), page(3, 1, 1, one * 2, attempt=2), page(4, 1, 2, None, status=401),
             page(5, 1, 3, one), page(6, 2, 2, one), page(7, 3, 1, one), page(8, 3, 2, [])]
    got = api.replay_crawl(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted(tuple(r) for r in got if r.status is not None) == [
        (1, 1, 2, 200, True, 2), (1, 2, 1, 401, False, 0), (3, 1, 1, 200, True, 1), (3, 2, 1, 200, False, 0)]
    assert [tuple(r) for r in got if r.status is None] == [(2, 1, 4, None, False, 0)]
