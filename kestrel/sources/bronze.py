"""Bronze: raw postings landed per source, country and day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import BRONZE_DOUBLE_FIELDS, BRONZE_FIELDS
from kestrel.functions.text import nan_to_null

BRONZE_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f in BRONZE_DOUBLE_FIELDS else T.StringType())
     for f in BRONZE_FIELDS])


def only_dates(df: DataFrame, dates: Iterable | None, column: str = "batch_date") -> DataFrame:
    """Keep the given run dates (all when ``dates`` is None); pushed into the scan."""
    if dates is None:
        return df
    dates = [F.lit(d).cast("date") for d in dates]
    return df.where(F.col(column).isin(*dates))


def bronze_scan(bronze: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Bronze rows under the fixed schema: twelve fields plus source_key and batch_date.

    Other fields are dropped and a NaN salary becomes NULL.  Nothing is
    trimmed, recased or validated.
    """
    df = only_dates(bronze, dates)
    cols = []
    for f in BRONZE_FIELDS:
        c = F.col(f).cast(BRONZE_SCHEMA[f].dataType)
        cols.append((nan_to_null(c) if f in BRONZE_DOUBLE_FIELDS else c).alias(f))
    return df.select(*cols, "source_key", F.col("batch_date").cast("date").alias("batch_date"))


def landed_bronze(spark, path: str, dates: Iterable | None = None) -> DataFrame:
    """Bronze records from the files that ingest landed under ``path``, as ``bronze_scan`` gives them.

    ``landed_file`` names the file a record came from.  A line that is no JSON object of this
    form is kept in ``unreadable``, with its fields NULL.  Further fields are dropped.
    """
    schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("source_key", T.StringType()),
                           T.StructField("unreadable", T.StringType()), T.StructField("batch_date", T.DateType())])
    rows = spark.read.schema(schema).option("columnNameOfCorruptRecord", "unreadable").json(path)
    return only_dates(rows, dates).select("*", F.col("_metadata.file_path").alias("landed_file"))
