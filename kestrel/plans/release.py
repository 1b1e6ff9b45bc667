"""Release of postings that pass the evaluation, one of each near-duplicate group."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.config import SCORE_THRESHOLD, SILVER_COLUMNS
from kestrel.operators import similarity
from kestrel.plans.scoring import evaluation_rows
from kestrel.plans.silver import run_silver
from kestrel.plans.storage import chosen_dates, read_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables

RELEASE_COLUMNS = (*[c for c in SILVER_COLUMNS if c != "processed_at"], "composite_score")


def releasable(silver: DataFrame, evaluations: DataFrame, clusters: DataFrame,
               threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Silver rows whose composite score reaches ``threshold``, the best one of each cluster.

    Only passing members stand for a cluster; ties go to the smallest (id, country),
    NULL first.  Rows in no cluster are all kept.
    """
    s, e, c = silver.alias("s"), evaluations.alias("e"), clusters.alias("c")
    scored = s.join(e, (F.col("s.batch_date") == F.col("e.batch_date")) & F.col("s.id").eqNullSafe(F.col("e.record_id"))
                    & F.col("s.country").eqNullSafe(F.col("e.country"))).where(F.col("e.composite_score") >= threshold)
    grouped = scored.join(c, (F.col("s.batch_date") == F.col("c.batch_date")) & (F.col("s.id") == F.col("c.record_id"))
                          & F.col("s.country").eqNullSafe(F.col("c.country")), "left")
    alone = F.when(F.col("c.cluster_id").isNull(), F.struct("s.id", "s.country"))
    rows = grouped.select("s.*", "e.composite_score", F.struct("c.cluster_id", "c.cluster_country", alone.alias("alone")).alias("_group"))
    best = Window.partitionBy("batch_date", "_group").orderBy(
        F.desc("composite_score"), F.asc_nulls_first("id"), F.asc_nulls_first("country"))
    return rows.withColumn("_rn", F.row_number().over(best)).where("_rn = 1").select(*RELEASE_COLUMNS)


def release_job(spark: SparkSession, root: str, dates=None, threshold: float = SCORE_THRESHOLD, clock=None) -> DataFrame:
    """Write each run date's release, replacing an earlier one of that date, and return it."""
    warehouse = warehouse_dir(spark, root)
    bronze, vectors = tables.bronze(spark, root), tables.posting_vectors(spark, root)
    dates = chosen_dates(dates, bronze)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    silver = run_silver(bronze, warehouse, dates, clock, fail_on_empty=False).silver
    evaluations = evaluation_rows(silver, vectors, tables.judge_replies(spark, root), dates)
    clusters = similarity.duplicate_clusters(similarity.cosine_pairs(vectors, dates=dates))
    rows = releasable(silver, evaluations, clusters, threshold)
    replace_dates(rows, f"{warehouse}/release", dates)
    return read_dates(spark, f"{warehouse}/release", rows.schema, dates).select(*RELEASE_COLUMNS)
