"""Search-API page walking and payload flattening on hand-built pages.

All page bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from kestrel.sources import api

PAGE_DDL = ("fetch_id bigint, run_id bigint, country string, query string, page int, attempt int, "
            "status int, fetched_at timestamp, body string")
T0 = dt.datetime(2026, 6, 9, 8, 0, 0)


def body(*results):
    return json.dumps({"count": len(results), "mean": 1.0, "results": list(results)})


def page(fid, run, pg, status=200, b=None, attempt=1, seconds=0, country="us"):
    return (fid, run, country, "data engineer", pg, attempt, status,
            T0 + dt.timedelta(seconds=seconds or fid), b)


R = {"id": "1", "title": "Data Engineer"}


def test_walk_stops_at_first_bad_page(spark):
    rows = [
        page(1, 10, 1, b=body(R)), page(2, 10, 2, b=body(R, R)), page(3, 10, 3, status=503),
        page(4, 10, 4, b=body(R)),
        page(5, 11, 1, status=429), page(6, 11, 1, b=body(R), attempt=2), page(7, 11, 2, b=body()),
        page(8, 11, 3, b=body(R)),
        page(9, 12, 1, b="{\"count\": 1, \"results\": [{\"id\": 1"),
        page(10, 13, 1, b=body(R)), page(11, 13, 3, b=body(R)),
        page(12, 14, 1, b=body(R)), page(13, 14, 2, b=body(R)), page(14, 14, 3, b=body(R)),
        page(15, 14, 4, b=body(R)), page(16, 14, 5, b=body(R)),
        page(17, 15, 1, b="not json"), page(18, 16, 1, b=None),
    ]
    pages = spark.createDataFrame(rows, PAGE_DDL)
    kept = {(r.run_id, r.page): (r.fetch_id, r.n_results)
            for r in api.paged_source(pages).collect()}
    assert kept == {(10, 1): (1, 1), (10, 2): (2, 2), (11, 1): (6, 1), (13, 1): (10, 1),
                    (14, 1): (12, 1), (14, 2): (13, 1), (14, 3): (14, 1), (14, 4): (15, 1)}


def test_flatten_shapes(spark):
    results = [
        {"id": 4100000001, "title": "A", "company": {"display_name": "Acme"},
         "location": {"display_name": "Town, County", "area": ["US", "County", "Town"]},
         "salary_min": 50000, "salary_max": "60000", "redirect_url": "https://x", "extra": [1]},
        {"id": "2", "title": None, "company": "Plain Co", "location": "Somewhere",
         "salary_min": "competitive"},
        {"id": "3", "company": {}, "location": {"display_name": "Solo", "area": []},
         "description": "  padded text  "},
        {"id": "4", "location": {"area": ["X"]}},
    ]
    pages = spark.createDataFrame([page(1, 10, 1, b=body(*results))], PAGE_DDL)
    flat = {r.id: r for r in api.flatten_results(api.paged_source(pages)).collect()}
    a, b, c, d = flat["4100000001"], flat["2"], flat["3"], flat["4"]
    assert (a.company, a.location, a.city, a.salary_min, a.salary_max) == (
        "Acme", "Town, County", "Town", 50000.0, None)
    assert (b.title, b.company, b.location, b.city, b.salary_min) == (
        None, "Plain Co", "Somewhere", None, None)
    assert (c.company, c.location, c.city, c.description) == ("", "Solo", "Solo", "  padded text  ")
    assert (d.company, d.location, d.city) == (None, "", "X")
    assert sorted(r.pos for r in flat.values()) == [0, 1, 2, 3]


def test_ingest_rows_share_run_stamp(spark):
    rows = [page(1, 10, 1, b=body(R, R), seconds=1), page(2, 10, 2, b=body(R), seconds=30),
            page(3, 11, 1, b=body(R), country="gb", seconds=5)]
    pages = spark.createDataFrame(rows, PAGE_DDL)
    landed = api.ingest_rows(pages).collect()
    assert len(landed) == 4
    us = [r for r in landed if r._country == "us"]
    assert {r._ingested_at for r in us} == {"2026-06-09T08:00:01+00:00"}
    assert {r.source_key for r in us} == {"jobs_api/us/2026-06-09.json"}
    assert all(r._source == "jobs_api" for r in landed)


def test_schema_drift_counts_types(spark):
    results = [{"id": "1", "salary_min": 1.5, "tags": None}, {"id": 2, "salary_min": "x"}]
    pages = spark.createDataFrame([page(1, 10, 1, b=body(*results)),
                                   page(2, 10, 2, status=500, b=body(*results))], PAGE_DDL)
    got = {r.field: (r.elements, r.n_null, r.n_string, r.n_number, r.in_bronze)
           for r in api.payload_schema_drift(pages).collect()}
    assert got == {"id": (2, 0, 1, 1, True), "salary_min": (2, 0, 1, 1, True),
                   "tags": (1, 1, 0, 0, False)}
