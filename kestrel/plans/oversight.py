"""Watch over the layers: records lost between them, and deliveries that change sharply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.config import SCORE_THRESHOLD
from kestrel.operators import clean
from kestrel.operators.evaluation import current_evaluations
from kestrel.plans.storage import distinct_dates
from kestrel.sources import tables
from kestrel.sources.bronze import bronze_scan
from kestrel.sources.queue import queued_records

METRICS = ("landed", "rejected_share", "no_salary_share")


def delivery_metrics(tagged: DataFrame, dates: list) -> DataFrame:
    """METRICS of each source and country (a series) on every one of ``dates`` from its first on.

    Dates without rows count too: nothing landed, and shares are NULL.
    """
    series = ["source", "country"]
    counts = tagged.select(F.col("_source").alias("source"), "country", "batch_date", F.lit(1).alias("landed"),
                           F.col("rejection_reason").isNotNull().cast("int").alias("rejected"), F.col("salary_min").isNull().cast("int").alias("no_salary"))
    daily = counts.groupBy(*series, "batch_date").agg(*[F.sum(c).alias(c) for c in ("landed", "rejected", "no_salary")])
    silent = (daily.groupBy(*series).agg(F.min("batch_date").alias("first"))
              .select("*", F.explode(F.array(*[F.lit(d) for d in dates]).cast("array<date>")).alias("batch_date")).where("batch_date >= first")
              .select(*series, "batch_date", *[F.lit(0).cast("long").alias(c) for c in ("landed", "rejected", "no_salary")]))
    whole = daily.union(silent).groupBy(*series, "batch_date").agg(*[F.sum(c).alias(c) for c in ("landed", "rejected", "no_salary")])
    rows = F.nullif("landed", F.lit(0))
    return whole.select(*series, "batch_date", F.col("landed").cast("double").alias("landed"), (F.col("rejected") / rows).alias("rejected_share"),
                        (F.col("no_salary") / rows).alias("no_salary_share"))


def sharp_changes(metrics: DataFrame, spreads: float = 3.0, days: int = 7, least_values: int = 3) -> DataFrame:
    """Values further than ``spreads`` standard deviations from the mean of the series' ``days`` dates before.

    Only earlier dates are looked at, so later ones never change an alert.
    """
    before = Window.partitionBy("source", "country").orderBy("batch_date").rowsBetween(-days, -1)
    judged = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.avg(m).over(before).alias("expected"),
                       F.when(F.count(m).over(before) >= least_values, F.stddev_samp(m).over(before)).alias("spread")) for m in METRICS]
    return (metrics.select("batch_date", "source", "country", F.array(*judged).alias("judged"))
            .select("batch_date", "source", "country", F.inline("judged"))
            .where(F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread") + 1e-9))


def quality_alerts(spark: SparkSession, root: str, spreads: float = 3.0) -> DataFrame:
    """Alerts on every country's deliveries: how much landed, was rejected or came without a salary."""
    bronze = tables.bronze(spark, root)
    return sharp_changes(delivery_metrics(clean.tagged_rows(bronze_scan(bronze)), distinct_dates(bronze)), spreads)


def account_for_rows(tagged: DataFrame, evaluations: DataFrame, queued: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Where the landed rows of each date and country went.

    ``tagged`` are cleaned Bronze rows with their rejection reasons, ``evaluations`` current
    evaluation rows, ``queued`` (id, country, feedback_date) the objects sent to reprocessing.
    """
    place = ["batch_date", "country"]
    landed = tagged.groupBy(*place).agg(F.count("*").alias("landed"), F.count("rejection_reason").alias("quarantined"))
    s = clean.keep_newest(clean.valid(tagged)).select("id", *place).alias("s")
    e = evaluations.select("record_id", "country", "batch_date", "composite_score").alias("e")
    q = queued.groupBy("id", "country").agg(F.max("feedback_date").alias("last_queued")).alias("q")
    same_posting = (F.col("s.id") == F.col("e.record_id")) & (F.col("s.batch_date") == F.col("e.batch_date")) & F.col("s.country").eqNullSafe(F.col("e.country"))
    rows = s.join(e, same_posting, "left").join(q, (F.col("s.id") == F.col("q.id")) & F.col("s.country").eqNullSafe(F.col("q.country")), "left")
    failing = F.coalesce(F.col("e.composite_score") < threshold, F.lit(False))
    kept = rows.groupBy(F.col("s.batch_date").alias("batch_date"), F.col("s.country").alias("country")).agg(
        F.count("*").alias("silver"), F.count("e.record_id").alias("evaluated"), F.count_if(failing).alias("failing"),
        F.count_if(failing & (F.col("last_queued") >= F.col("s.batch_date"))).alias("queued"))
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("silver", "evaluated", "failing", "queued")]
    together = landed.alias("l").join(kept.alias("k"), (F.col("l.batch_date") == F.col("k.batch_date")) & F.col("l.country").eqNullSafe(F.col("k.country")), "left")
    return together.select("l.*", *counts).select(
        *place, "landed", "quarantined", (F.col("landed") - F.col("quarantined") - F.col("silver")).alias("superseded"),
        "silver", "evaluated", "failing", "queued", (F.col("failing") - F.col("queued")).alias("unqueued"))


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Account for every landed record across Silver, evaluation and reprocessing."""
    return account_for_rows(clean.tagged_rows(bronze_scan(tables.bronze(spark, root))), current_evaluations(tables.evaluation_history(spark, root)),
                            queued_records(tables.reprocess_queue(spark, root)))
