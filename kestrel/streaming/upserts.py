"""Streaming upserts into date-partitioned Parquet tables.

Each stream reads its source table as files land and handles every
micro-batch in ``foreachBatch``: the batch's rows are merged with the stored
rows of the dates it touches and those dates are replaced.  Every merge is a
commutative, idempotent aggregate, so the final tables do not depend on how
input is split into micro-batches or in which order files arrive, and a
micro-batch replayed after a failure changes nothing.  Progress is kept in
the stream checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import SILVER_COLUMNS
from kestrel.operators import clean, judge, rules
from kestrel.plans.storage import distinct_dates, read_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables
from kestrel.sources.bronze import bronze_scan

SILVER_STREAM_COLUMNS = (*SILVER_COLUMNS, "source_key")


def _source(spark: SparkSession, folder: str, pattern: str, max_files: int | None) -> DataFrame:
    """Stream the files of the tables matching ``pattern`` in ``folder`` as they land.

    A table is one Parquet file or a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A path with a glob may name a single file as well as a folder; a plain one may not.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


SILVER_STREAM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("batch_date", T.DateType()), T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("salary_min", T.DoubleType()), T.StructField("salary_max", T.DoubleType()),
    T.StructField("redirect_url", T.StringType()), T.StructField("_source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("seniority", T.StringType()), T.StructField("is_remote", T.BooleanType()),
    T.StructField("source_key", T.StringType())])
HEURISTIC_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("batch_date", T.DateType()),
    T.StructField("source", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("heuristic_score", T.DecimalType(5, 2)),
    T.StructField("rejection_reasons", T.ArrayType(T.StringType()))])


def merge_silver_batch(batch: DataFrame, batch_id: int, silver_path: str, quarantine_path: str,
                       clock) -> list:
    """Merge one micro-batch of Bronze into a streaming Silver table and its quarantine.

    Rejected rows are written under their date and the micro-batch id, so a
    replayed micro-batch overwrites its own output.  Returns the dates the
    batch touched.
    """
    spark = batch.sparkSession
    tagged = clean.tagged_rows(bronze_scan(batch), clock)
    tagged = tagged.checkpoint()
    rejected = clean.quarantined(tagged, clock).withColumn("stream_batch", F.lit(batch_id))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date", "stream_batch").parquet(quarantine_path))
    dates = distinct_dates(tagged)
    if not dates:
        return []
    new = clean.keep_newest(clean.valid(tagged)).select(*SILVER_STREAM_COLUMNS)
    stored = read_dates(spark, silver_path, SILVER_STREAM_SCHEMA, dates).select(*SILVER_STREAM_COLUMNS)
    merged = clean.keep_newest(stored.unionByName(new)).select(*SILVER_STREAM_COLUMNS).checkpoint()
    replace_dates(merged, silver_path, dates)   # by date alone: a folder name cannot tell a blank country from none
    return dates


def silver_stream_run(spark: SparkSession, folder: str, pattern: str, state_dir: str, clock=None,
                      max_files: int | None = None, on_dates=None):
    """Process every Bronze file in ``folder`` matching ``pattern`` into ``state_dir``'s Silver.

    ``on_dates(dates)`` is called after each micro-batch with the dates it
    changed, for downstream rescoring.
    """
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    def handle(batch, batch_id):
        dates = merge_silver_batch(batch, batch_id, f"{state_dir}/silver",
                                   f"{state_dir}/quarantine", clock)
        if on_dates and dates:
            on_dates(dates)

    return _run(_source(spark, folder, pattern, max_files), handle, f"{state_dir}/_checkpoint")


def silver_stream(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Stream Bronze into Silver and return the Silver the stream holds."""
    state = f"{warehouse_dir(spark, root)}/stream/silver"
    silver_stream_run(spark, root, f"{tables.BRONZE}.parquet", state, clock)
    out = read_dates(spark, f"{state}/silver", SILVER_STREAM_SCHEMA)
    return out.select(*[c for c in SILVER_COLUMNS if c != "processed_at"])


def heuristic_stream(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Stream Bronze into rule scores, rescoring every date a micro-batch touches.

    Uniqueness depends on all of a date's rows, so a touched date is rescored
    from its merged Silver and replaced as a whole.
    """
    state = f"{warehouse_dir(spark, root)}/stream/heuristic"
    scores_path = f"{state}/scores"

    def rescore(dates):
        silver = read_dates(spark, f"{state}/silver", SILVER_STREAM_SCHEMA, dates)
        replace_dates(rules.heuristic_score(silver).checkpoint(), scores_path, dates)

    silver_stream_run(spark, root, f"{tables.BRONZE}.parquet", state, clock, on_dates=rescore)
    return read_dates(spark, scores_path, HEURISTIC_SCHEMA).select(
        *[f.name for f in HEURISTIC_SCHEMA.fields])


VERDICT_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("batch_date", T.DateType()), T.StructField("reply_id", T.LongType()),
    T.StructField("score", T.IntegerType()), T.StructField("issues", T.ArrayType(T.StringType())),
    T.StructField("suggestions", T.ArrayType(T.StringType())), T.StructField("status", T.StringType()),
    T.StructField("_ok", T.BooleanType()), T.StructField("_called_at", T.TimestampType()),
    T.StructField("_rid", T.LongType())])
VERDICT_COLUMNS = ("record_id", "country", "batch_date", "reply_id", "score", "issues",
                   "suggestions", "status")


def verdict_rows(replies: DataFrame) -> DataFrame:
    """Replies as candidate verdicts carrying the fields that order them."""
    p = judge.parse_replies(replies.select("record_id", "country", "batch_date", "reply_id",
                                           "called_at", "error", "reply"))
    return p.select(
        "record_id", "country", "batch_date",
        F.when(F.col("error").isNull(), F.col("reply_id")).alias("reply_id"),
        "score", "issues", "suggestions", "status",
        F.col("error").isNull().alias("_ok"), F.col("called_at").alias("_called_at"),
        F.col("reply_id").alias("_rid"))


def merge_verdicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep per record the latest successful reply, else the latest failure."""
    both = stored.unionByName(incoming)
    order = F.struct("_ok", "_called_at", "_rid")
    payload = [f.name for f in VERDICT_SCHEMA.fields if f.name not in judge.VERDICT_KEY]
    return (both.groupBy(*judge.VERDICT_KEY)
            .agg(F.max_by(F.struct(*payload), order).alias("r"))
            .select(*judge.VERDICT_KEY, "r.*"))


def verdict_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream judge replies into each record's current verdict."""
    wh = warehouse_dir(spark, root)
    path = f"{wh}/stream/verdicts"  # the verdict table, partitioned by batch_date

    def handle(batch, batch_id):
        incoming = verdict_rows(batch).checkpoint()
        dates = distinct_dates(incoming)
        if not dates:
            return
        stored = read_dates(spark, path, VERDICT_SCHEMA, dates)
        merged = merge_verdicts(stored.select(*incoming.columns), incoming).checkpoint()
        replace_dates(merged.select(*[f.name for f in VERDICT_SCHEMA.fields]), path, dates)

    _run(_source(spark, root, f"{tables.REPLIES}.parquet", None), handle,
         f"{wh}/stream/verdicts_checkpoint")
    return read_dates(spark, path, VERDICT_SCHEMA).select(*VERDICT_COLUMNS)
