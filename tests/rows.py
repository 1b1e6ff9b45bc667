"""Small hand-built Bronze rows for boundary tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

BRONZE_DDL = ("id string, title string, company string, description string, location string, "
              "city string, salary_min double, salary_max double, redirect_url string, "
              "_country string, _source string, _ingested_at string, source_key string, "
              "batch_date date")

DAY = dt.date(2026, 6, 9)


def base(**changes) -> dict:
    row = dict(id="1", title="Data Engineer", company="Acme", description="<p>Build pipelines</p>",
               location="Springfield", city="Springfield", salary_min=50000.0, salary_max=90000.0,
               redirect_url="https://example.test/1", _country="us", _source="jobs_api",
               _ingested_at="2026-06-09T08:00:00+00:00", source_key="jobs_api/us/2026-06-09.json",
               batch_date=DAY)
    row.update(changes)
    return row


def frame(spark, rows):
    cols = [c.split()[0] for c in BRONZE_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], BRONZE_DDL)
