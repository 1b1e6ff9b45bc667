"""Search-API pages -> Bronze queries and the ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.config import API_SOURCE, PAYLOAD_FIELDS
from kestrel.plans.storage import as_dates
from kestrel.session import warehouse_dir
from kestrel.sources import api, tables
from kestrel.sources.bronze import only_dates
from kestrel.sources.folders import clear_stale_folders

INGEST_COLUMNS = (*PAYLOAD_FIELDS, "_country", "_source", "_ingested_at", "source_key")


LANDING_KEYS = ("_source", "_country", "batch_date")


def paged_source(spark: SparkSession, root: str) -> DataFrame:
    """Pages that count, with their result counts."""
    return api.paged_source(tables.api_pages(spark, root)).select(*api.PAGE_COLUMNS)


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every result of the kept pages as flat Bronze business fields."""
    kept = api.paged_source(tables.api_pages(spark, root))
    return api.flatten_results(kept).select("fetch_id", "pos", *PAYLOAD_FIELDS)


def ingest_rows(spark: SparkSession, root: str, dates=None) -> DataFrame:
    return api.ingest_rows(tables.api_pages(spark, root), as_dates(dates))


def run_ingest(pages: DataFrame, warehouse: str, dates=None, counts: dict | None = None) -> DataFrame:
    """Land the run dates' kept results as Bronze JSON, one folder set per
    source, country and date, replacing those folders on a rerun.  Folders of
    these dates that no longer have rows are emptied.

    The files keep every field of the API result (the flat business fields
    replace the nested ones); returned rows carry the Bronze fields only.
    When ``counts`` is given it receives the rows landed per date, counted
    while writing.
    """
    rows = api.ingest_rows(pages, as_dates(dates))
    flat_cols = (*PAYLOAD_FIELDS, "_ingested_at", "source_key")
    original = F.try_variant_get(F.parse_json("payload"), "$", "map<string,variant>")
    others = F.map_filter(original, lambda k, v: ~k.isin(*flat_cols))
    flat = F.create_map(*[x for c in flat_cols for x in (F.lit(c), F.col(c).cast("variant"))])
    value = F.to_json(F.to_variant_object(F.map_concat(others, flat)))
    out = rows.select(value.alias("value"), "_source", "_country", "batch_date")
    run_dates = as_dates(dates) or []
    obs = Observation()
    if counts is not None and run_dates:
        out = out.observe(obs, *[F.count_if(F.col("batch_date") == F.lit(d)).alias(f"d{i}")
                                 for i, d in enumerate(run_dates)])
    (out.hint("rebalance", "_source", "_country", "batch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LANDING_KEYS).text(f"{warehouse}/bronze"))
    landed = pages.sparkSession.read.schema("_source string, _country string, batch_date date").json(f"{warehouse}/bronze")
    clear_stale_folders(only_dates(landed.where(F.col("_source") == API_SOURCE), run_dates or None), out, f"{warehouse}/bronze", LANDING_KEYS)
    if counts is not None and run_dates:
        try:
            got = obs.get
        except Exception:
            # Spark reports no metrics when nothing was landed.
            got = {}
        counts.update({d: int(got.get(f"d{i}", 0) or 0) for i, d in enumerate(run_dates)})
    return rows.select(*INGEST_COLUMNS, "batch_date")


def ingest_job(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Turn each run date's API fetches into Bronze records, land them and report
    rows per configured country."""
    from kestrel.plans.report import report
    rows = run_ingest(tables.api_pages(spark, root), warehouse_dir(spark, root), dates)
    report("ingest", ingestion_summary(spark, root, dates))
    return rows.select(*INGEST_COLUMNS)


def ingestion_summary(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Rows landed per run date and configured country, zeros included.

    Run dates default to every UTC date with a fetch.
    """
    pages = tables.api_pages(spark, root)
    if dates is not None:
        run_dates = spark.createDataFrame([(d,) for d in as_dates(dates)], "run_date date")
    else:
        run_dates = pages.select(F.to_date("fetched_at").alias("run_date")).distinct()
    landed = api.ingest_rows(pages, as_dates(dates))
    return api.ingestion_summary(landed, run_dates)


def search_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Crawl the recorded answers of the search API, every run for itself."""
    return api.replay_crawl(tables.api_pages(spark, root))


def page_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return api.page_fetch_health(tables.api_pages(spark, root))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return api.payload_schema_drift(tables.api_pages(spark, root))

