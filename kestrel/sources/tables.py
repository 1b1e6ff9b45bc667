"""Named tables under a data root.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Readers return the
lazy scan; operators select only the columns they use, so Catalyst prunes the
read schema and pushes filters (dates, statuses) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import use_utc

BRONZE = "bronze_postings"
API_PAGES = "api_pages"
VECTORS = "posting_vectors"
REPLIES = "judge_replies"
EVALUATIONS = "evaluation_history"
QUEUE = "reprocess_queue"
FEEDBACK_HISTORY = "feedback_history"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BRONZE)


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_PAGES)


def posting_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VECTORS)


def judge_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPLIES)


def evaluation_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVALUATIONS)


def reprocess_queue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUEUE)


def feedback_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEEDBACK_HISTORY)
