"""Browsing reads the newest dates only, and as many as it needs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import gold
from kestrel.plans.silver import silver_rows


@pytest.mark.parametrize("country,limit", [(None, 5), (None, 100_000), ("at", 60), ("nowhere", 5)])
def test_equals_sorting_all_postings(spark, data_dir, country, limit):
    root = os.path.join(data_dir, "odd")
    rows = silver_rows(spark, root).select("batch_date", "id", "country")
    if country:
        rows = rows.where(F.col("country") == country.upper())
    want = sorted((tuple(r) for r in rows.collect()), key=lambda r: (-r[0].toordinal(), r[1] or "", r[2] or ""))[:limit]
    got = gold.browse_postings(spark, root, country=country, limit=limit).select("batch_date", "id", "country").collect()
    assert [tuple(r) for r in got] == want


def test_a_full_page_needs_few_dates(spark, data_dir, monkeypatch):
    asked = []
    monkeypatch.setattr(gold, "silver_rows", lambda spark, root, dates: asked.append(len(dates)) or silver_rows(spark, root, dates))
    gold.browse_postings(spark, os.path.join(data_dir, "sf0.01"), limit=20)
    assert asked == [gold.BROWSE_DAYS]
