"""Tables stored as folders of part files, empty date lists, long chains and the requeued Silver."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators import judge
from kestrel.operators.graph import connected_components
from kestrel.plans import silver
from kestrel.streaming import upserts
from kestrel.sources import tables


def test_stream_reads_a_table_of_several_files(spark, data_dir, fresh_warehouse):
    source, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="kestrel-test-parts-")
    tables.read_table(spark, source, tables.BRONZE).repartition(3).write.parquet(f"{root}/{tables.BRONZE}.parquet")
    key = ["batch_date", "id", "country"]
    got, want = (sorted(map(str, df.select(*key).collect())) for df in (upserts.silver_stream(spark, root), silver.silver_rows(spark, source)))
    assert got == want and got


def test_an_empty_list_of_dates_touches_nothing(spark, data_dir, fresh_warehouse):
    assert silver.silver_job(spark, os.path.join(data_dir, "sf0.001"), dates=[]).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_replies_with_more_text_and_long_numbers(spark):
    replies = ['{"score": 80}] bye', '{"score": 80}]}', '{"score": 80}}', '{"score": 85.99999999}', '{"score": "%s70"}' % ("0" * 40), '{"score": 999.9999999}']
    rows = [(i, "r", "US", dt.date(2026, 6, 9), text, None) for i, text in enumerate(replies)]
    frame = spark.createDataFrame(rows, "reply_id long, record_id string, country string, batch_date date, reply string, error string")
    got = {r.reply_id: (r.score, r.status) for r in judge.parse_verdict(frame).collect()}
    assert got == {0: (50, "parse_error"), 1: (50, "parse_error"), 2: (50, "parse_error"), 3: (85, "ok"), 4: (70, "ok"), 5: (999, "ok")}


def test_requeued_records_join_silver(spark, data_dir, fresh_warehouse):
    root = os.path.join(data_dir, "sf0.001")
    got = silver.silver_with_requeued(spark, root)
    keys = ["batch_date", "id", "country"]
    plain = {tuple(r) for r in silver.silver_rows(spark, root).select(*keys).collect()}
    rows = got.select(*keys, "requeued").collect()
    assert plain <= {tuple(r)[:3] for r in rows} and len(rows) == len({tuple(r)[:3] for r in rows})
    assert all(r.requeued for r in rows if tuple(r)[:3] not in plain)
