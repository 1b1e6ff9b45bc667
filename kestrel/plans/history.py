"""What became of postings over time: their versions, and their scores after reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.config import SCORE_THRESHOLD
from kestrel.plans.silver import silver_rows
from kestrel.sources import tables
from kestrel.sources.queue import queued_records

VERSIONED = ("title", "company", "description", "location", "city", "salary_min", "salary_max", "redirect_url")


def versions(silver: DataFrame) -> DataFrame:
    """One row per version of each posting (id, country), rows without an id left out.

    A row starts a version when any VERSIONED field differs from the row before; a value
    that returns is a new version.  A posting has at most one row a day, so its rows
    are a small group however large the table is.
    """
    posting = Window.partitionBy("id", "country")
    in_order = posting.orderBy(F.asc_nulls_first("ingested_at"), "batch_date")
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in VERSIONED]),
                         lambda name: name.isNotNull())
    rows = (silver.where("id is not null").withColumn("_row", F.row_number().over(in_order)).withColumn("_differing", differing)
            .where("_row = 1 or size(_differing) > 0"))
    by_row = posting.orderBy("_row")
    return rows.select(
        "id", "country", F.row_number().over(by_row).alias("version"),
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(by_row).alias("valid_to"),
        F.lead("_row").over(by_row).isNull().alias("is_current"), *VERSIONED,
        F.when(F.col("_row") == 1, F.array().cast("array<string>")).otherwise(F.col("_differing")).alias("changed"))


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each posting over all landing dates."""
    return versions(silver_rows(spark, root))


def outcomes(queued: DataFrame, evaluations: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Per feedback date: objects queued, those evaluated again later, and their scores before and after."""
    q, e = queued.alias("q"), evaluations.where("composite_score is not null").alias("e")
    again = (q.join(e, (F.col("q.id") == F.col("e.record_id")) & (F.col("q.country") == F.col("e.country"))
                    & (F.col("e.evaluated_at") > F.col("q.written_at")))
             .groupBy("q.queue_key").agg(F.max(F.struct("e.evaluated_at", "e.composite_score")).alias("last"))
             .select("queue_key", F.col("last.composite_score").alias("after")))
    rescored = F.col("after").isNotNull()
    return queued.join(again, "queue_key", "left").groupBy("feedback_date").agg(
        F.count("*").alias("queued"), F.count("after").alias("rescored"),
        F.avg(F.when(rescored, F.col("composite"))).alias("avg_before"), F.avg(F.col("after").cast("double")).alias("avg_after"),
        F.count_if(F.col("after") >= threshold).alias("now_passing"))


def reprocessing_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Whether postings sent to reprocessing score better when they are evaluated again."""
    return outcomes(queued_records(tables.reprocess_queue(spark, root)), tables.evaluation_history(spark, root))
