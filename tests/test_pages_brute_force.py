"""Search-API page queries against a plain-Python walk of the same page rows."""

from __future__ import annotations

import json
import os

import pytest

from kestrel.plans import ingest
from kestrel.sources import tables


def parse_object(body):
    try:
        value = json.loads(body) if body is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def walk(rows):
    """Kept pages per run: final attempt of pages 1-4, up to the first bad page."""
    outcome = {}
    for r in rows:
        key = (r.run_id, r.page)
        order = (r.attempt, r.fetched_at, r.fetch_id)
        if key not in outcome or order > outcome[key][0]:
            outcome[key] = (order, r)
    kept = {}
    for run in {r.run_id for r in rows}:
        for page in range(1, 5):
            o = outcome.get((run, page))
            if o is None or o[1].status != 200:
                break
            body = parse_object(o[1].body)
            results = body.get("results") if body else None
            if not isinstance(results, list) or not results:
                break
            kept[(run, page)] = (o[1].fetch_id, len(results))
    return kept


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_page_queries_match_python_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = tables.api_pages(spark, root).collect()
    kept = walk(rows)
    got = {(r.run_id, r.page): (r.fetch_id, r.n_results)
           for r in ingest.paged_source(spark, root).collect()}
    assert got == kept
    flat = ingest.flatten_payload(spark, root).groupBy("fetch_id").count().collect()
    assert {r.fetch_id: r["count"] for r in flat} == {f: n for f, n in kept.values()}

    start = {}
    for r in rows:
        start[r.run_id] = min(start.get(r.run_id, r.fetched_at), r.fetched_at)
    country = {r.run_id: r.country for r in rows}
    health = {}
    for r in rows:
        k = (r.country, r.fetched_at.date())
        h = health.setdefault(k, {"runs": set(), "requests": 0, "retries": 0, "failed": 0,
                                  "unreadable": 0, "kept": 0})
        h["runs"].add(r.run_id)
        h["requests"] += 1
        h["retries"] += r.attempt > 1
        h["failed"] += r.status != 200
        h["unreadable"] += r.status == 200 and parse_object(r.body) is None
    for (run, _), (_, n) in kept.items():
        health[(country[run], start[run].date())]["kept"] += n
    got_health = {(r.country, r.fetch_date): (r.runs, r.requests, r.retries, r.failed,
                                              r.unreadable, r.kept_results)
                  for r in ingest.page_fetch_health(spark, root).collect()}
    assert got_health == {k: (len(h["runs"]), h["requests"], h["retries"], h["failed"],
                              h["unreadable"], h["kept"]) for k, h in health.items()}

    landed = {}
    for (run, _), (_, n) in kept.items():
        key = (start[run].date(), country[run])
        landed[key] = landed.get(key, 0) + n
    fetch_dates = {r.fetched_at.date() for r in rows}
    expected = {(d, c): landed.get((d, c), 0) for d in fetch_dates for c in ("us", "gb", "br", "at")}
    got_summary = {(r.date, r.country): r.rows for r in ingest.ingestion_summary(spark, root).collect()}
    assert got_summary == expected
