"""Keep stored Silver and Gold up to date, rebuilding only the dates whose Bronze changed.

Each stored date carries a fingerprint of the Bronze rows it was built from: their number
and a sum of row hashes, which depends neither on the order of rows nor on their files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.gold import run_gold
from kestrel.plans.silver import run_silver
from kestrel.plans.storage import read_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables
from kestrel.sources.bronze import bronze_scan

STATE = "batch_date date, rows bigint, hashes decimal(38,0), silver_rows bigint"


def fingerprints(bronze: DataFrame) -> DataFrame:
    """(batch_date, rows, hashes) of each date's rows as Silver reads them."""
    rows = bronze_scan(bronze)
    return rows.groupBy("batch_date").agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hashes"))


def refresh(bronze: DataFrame, warehouse: str, clock=None) -> list[_dt.date]:
    """Make the Silver, quarantine and Gold tables in ``warehouse`` those of ``bronze``; return the dates rebuilt.

    A date is rebuilt if its rows differ from those it was built from, also if none are left.  Its
    fingerprint is stored last, so a date on which a run stopped is built again.
    """
    spark = bronze.sparkSession
    schema = spark.createDataFrame([], STATE).schema
    path = f"{warehouse}/built_from"
    stored = read_dates(spark, path, schema).select("batch_date", F.struct("rows", "hashes").alias("built"))
    now = fingerprints(bronze).select("batch_date", F.struct("rows", "hashes").alias("now"))
    dates = sorted(r[0] for r in now.join(stored, "batch_date", "full").where(~F.col("now").eqNullSafe(F.col("built"))).select("batch_date").collect())
    if dates:
        changed = bronze.where(F.col("batch_date").isin(dates))
        run = run_silver(changed, warehouse, dates, clock, fail_on_empty=False)
        run_gold(run.silver, warehouse, dates)
        state = fingerprints(changed).join(run.summary.select(F.col("date").alias("batch_date"), F.col("valid").alias("silver_rows")), "batch_date")
        replace_dates(state.select(*schema.names), path, dates)
    return dates


def reports_refresh(spark: SparkSession, root: str, last_build="2026-06-07T00:00:00Z", clock=None) -> DataFrame:
    """Build Silver and Gold from the rows ingested before ``last_build``, then refresh them with all rows.

    Per date: rows that arrived after the build, whether the refresh rebuilt it, and its stored Silver rows.
    """
    warehouse = f"{warehouse_dir(spark, root)}/refreshed"
    bronze = tables.bronze(spark, root)
    late = F.coalesce(F.to_timestamp(F.lit(last_build)) <= F.col("_ingested_at").try_cast("timestamp"), F.lit(False))
    refresh(bronze.where(~late), warehouse, clock)
    rebuilt = refresh(bronze, warehouse, clock)
    stored = read_dates(spark, f"{warehouse}/built_from", spark.createDataFrame([], STATE).schema).select("batch_date", "silver_rows")
    new = bronze.groupBy("batch_date").agg(F.count_if(late).alias("new_rows"))
    return new.join(stored, "batch_date").select("batch_date", "new_rows", F.col("batch_date").isin(rebuilt).alias("rebuilt"), "silver_rows")
