"""The current-postings table: each day's Silver merged by (id, country)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.plans.silver import silver_rows
from kestrel.plans.storage import read_dates
from kestrel.session import warehouse_dir

FIELDS = ("title", "company", "salary_min", "salary_max", "ingested_at", "seniority", "is_remote")
TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("seen_dates", T.ArrayType(T.DateType())),
    T.StructField("copy_date", T.DateType()),
    T.StructField("title", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("salary_min", T.DoubleType()), T.StructField("salary_max", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("seniority", T.StringType()),
    T.StructField("is_remote", T.BooleanType())])


def as_state(silver: DataFrame) -> DataFrame:
    """Silver rows in the table's layout: one sighting each."""
    return silver.select("id", "country", F.array("batch_date").alias("seen_dates"),
                         F.col("batch_date").alias("copy_date"), *FIELDS)


def merge_postings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rows in the table's layout by (id, country), NULL equal to NULL.

    The kept copy has the newest ingested_at (NULL oldest), ties going to the
    later date; sightings are a set of dates.  The merge is a commutative,
    idempotent aggregate, so days may arrive in any order or twice.
    """
    both = current.unionByName(incoming)
    order = F.struct(F.col("ingested_at").isNotNull().alias("h"), F.col("ingested_at").alias("t"),
                     F.col("copy_date").alias("d"),
                     F.xxhash64(*[F.col(c) for c in FIELDS]).alias("x"))
    out = both.groupBy("id", "country").agg(
        F.max_by(F.struct("copy_date", *FIELDS), order).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_dates")))).alias("seen_dates"))
    return out.select("id", "country", "seen_dates", "r.*")


def current_postings(table: DataFrame) -> DataFrame:
    """The table as reported: first and last sightings and the number of days seen."""
    return table.select(
        "id", "country", F.array_min("seen_dates").alias("first_seen"),
        F.array_max("seen_dates").alias("last_seen"),
        F.size("seen_dates").cast("bigint").alias("days_seen"), *FIELDS
    ).select("id", "country", "first_seen", "last_seen", "days_seen", "title", "company",
             "salary_min", "salary_max", "ingested_at", "seniority", "is_remote")


def upsert_postings(spark: SparkSession, table_path: str, silver: DataFrame) -> DataFrame:
    """Merge Silver rows into the stored table and rewrite it.

    The merged result is checkpointed before the table is replaced, since a
    Parquet path cannot be overwritten while it is being read.
    """
    current = read_dates(spark, table_path, TABLE_SCHEMA)
    merged = merge_postings(current, as_state(silver)).checkpoint()
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path)


def postings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every Silver day into the current-postings table and return it."""
    path = f"{warehouse_dir(spark, root)}/postings"
    return current_postings(upsert_postings(spark, path, silver_rows(spark, root)))
