"""Date-partitioned Parquet tables with whole-date replacement."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_dates(dates: Iterable | None) -> list[_dt.date] | None:
    if dates is None:
        return None
    return [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in dates]


def distinct_dates(df: DataFrame, column: str = "batch_date") -> list[_dt.date]:
    """The distinct dates of a column (a small set: one per day of history)."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull())
                  .distinct().collect())


def chosen_dates(dates: Iterable | None, df: DataFrame) -> list[_dt.date]:
    """The given dates, or all dates of ``df`` when none are named; an empty list stays empty."""
    return distinct_dates(df) if dates is None else as_dates(dates)


def read_dates(spark: SparkSession, path: str, schema: T.StructType,
               dates: Sequence[_dt.date] | None = None, column: str = "batch_date") -> DataFrame:
    """Read a date-partitioned table (empty when it does not exist yet)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if dates is not None:
        df = df.where(F.col(column).isin(*[F.lit(d) for d in dates]))
    return df


def replace_dates(df: DataFrame, path: str, dates: Sequence[_dt.date],
                  partition_by: Sequence[str] = ("batch_date",)) -> dict[_dt.date, int]:
    """Replace each of ``dates`` in the table at ``path`` with the rows of ``df``.

    Dates with rows are written in one job with dynamic partition overwrite,
    which leaves every other date alone.  A date without rows that still
    holds rows from an earlier run gets an empty overwrite of its folder, so a
    rerun never leaves stale rows behind; those small jobs run concurrently.  Rows per date are counted by ``observe``
    while writing, so nothing is read twice.  A ``rebalance`` on the
    partition columns gives each folder few files while AQE splits a skewed
    one.  Returns the rows written per date.
    """
    spark = df.sparkSession
    date_col = partition_by[0]
    dates = list(dates)
    obs = Observation()
    metrics = [F.count_if(F.col(date_col) == F.lit(d)).alias(f"d{i}") for i, d in enumerate(dates)]
    observed = df.observe(obs, *metrics) if metrics else df
    (observed.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    try:
        got = obs.get if metrics else {}
    except Exception:
        # Spark reports no metrics when the write saw no rows at all.
        if not df.isEmpty():
            raise
        got = {}
    counts = {d: int(got.get(f"d{i}", 0) or 0) for i, d in enumerate(dates)}
    rest = list(partition_by[1:])
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != date_col])

    def clear(d):
        writer = (spark.createDataFrame([], empty_schema).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static"))
        if rest:
            writer = writer.partitionBy(*rest)
        writer.parquet(f"{path.rstrip('/')}/{date_col}={d.isoformat()}")

    empty = [d for d in dates if counts[d] == 0]
    if empty:
        # Only dates still holding rows from an earlier run need clearing.
        held = read_dates(spark, path, df.schema, empty, date_col).select(date_col).distinct()
        stale = [r[0] for r in held.collect()]
        if stale:
            with ThreadPoolExecutor(max_workers=min(8, len(stale))) as pool:
                list(pool.map(clear, stale))
    return counts


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
