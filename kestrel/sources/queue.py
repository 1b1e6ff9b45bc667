"""The reprocessing queue: JSON envelopes of failing records, one object per record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.config import BRONZE_DOUBLE_FIELDS, BRONZE_FIELDS
from kestrel.functions.json import field, json_type, number_or_null, strict_object
from kestrel.operators.clean import clean_country
from kestrel.sources.bronze import only_dates
from kestrel.sources.folders import clear_stale_folders


def _body(queue: DataFrame) -> DataFrame:
    return queue.withColumn("_v", strict_object(F.col("body"))).where(F.col("_v").isNotNull())


def _text(v):
    t = json_type(v)
    return F.when(t.isNull() | (t == "null"), F.lit(None).cast("string")) \
        .otherwise(F.try_variant_get(v, "$", "string"))


def reingest_pending(queue: DataFrame) -> DataFrame:
    """Pending envelopes turned back into Bronze-shaped records.

    The twelve Bronze fields come from the body's top level (salaries only
    when JSON numbers), metadata fields are dropped, source_key is the
    original Bronze key and batch_date the feedback date.
    """
    df = _body(queue)
    v = F.col("_v")
    status = F.try_variant_get(field(v, "_reprocessing_status"), "$", "string")
    cols = [number_or_null(field(v, c)).alias(c) if c in BRONZE_DOUBLE_FIELDS
            else _text(field(v, c)).alias(c) for c in BRONZE_FIELDS]
    return df.where(status == "pending").select(
        "queue_key", *cols,
        _text(field(v, "_original_bronze_key")).alias("source_key"),
        F.col("feedback_date").alias("batch_date"))


def queue_summary(queue: DataFrame) -> DataFrame:
    """Per feedback date, source and status: objects, distinct records, mean composite, zero judge scores."""
    df = _body(queue)
    v = F.col("_v")
    scores = field(v, "_failure_scores")
    comp = number_or_null(F.try_variant_get(scores, "$.composite", "variant"))
    llm = number_or_null(F.try_variant_get(scores, "$.llm", "variant"))
    rows = df.select(
        "feedback_date",
        _text(field(v, "_source")).alias("source"),
        _text(field(v, "_reprocessing_status")).alias("status"),
        _text(field(v, "id")).alias("id"), comp.alias("comp"), llm.alias("llm"))
    return rows.groupBy("feedback_date", "source", "status").agg(
        F.count(F.lit(1)).alias("objects"), F.count_distinct("id").alias("records"),
        F.avg("comp").alias("avg_composite"), F.count_if(F.col("llm") == 0).alias("zero_llm"))


def queued_records(queue: DataFrame) -> DataFrame:
    """Each queued object's record (id, country) and the composite score it failed with."""
    v = F.col("_v")
    composite = F.try_variant_get(field(v, "_failure_scores"), "$.composite", "variant")
    return _body(queue).select("queue_key", "feedback_date", "written_at", _text(field(v, "id")).alias("id"),
                               clean_country(_text(field(v, "_country"))).alias("country"),
                               number_or_null(composite).alias("composite"))


def write_envelopes(envelopes: DataFrame, root: str, dates: Iterable) -> None:
    """Write envelopes as JSON Lines under <root>/feedback_date=<d>/source=<s>/.

    The folders of ``dates`` are replaced, also where no envelope is left; within them one
    object per queue key survives, of several the greatest as text, so reruns agree.  The body
    keeps every envelope field, the folder columns are copies.
    """
    body = F.struct(*[c for c in envelopes.columns if c != "queue_key"])
    latest = (envelopes.groupBy("queue_key").agg(F.max_by(body, F.to_json(body)).alias("body"))
              .select("queue_key", "body.*").select(*envelopes.columns))
    rows = (latest.withColumn("feedback_date", F.col("_feedback_date").cast("date"))
            .withColumn("source", F.coalesce(F.col("_source"), F.lit("unknown"))))
    try:
        stored = envelopes.sparkSession.read.schema("feedback_date date, source string").json(root)
        clear_stale_folders(only_dates(stored, dates, "feedback_date"), rows, root, ("feedback_date", "source"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feedback_date", "source").json(root))
