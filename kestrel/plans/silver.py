"""Bronze -> Silver queries and the Silver job.

Each run date is processed on its own (the date is part of every key), but
all requested dates run together as one Spark job rather than a loop.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import SILVER_COLUMNS
from kestrel.operators import clean
from kestrel.plans.storage import as_dates, chosen_dates, read_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables
from kestrel.sources.queue import reingest_pending
from kestrel.sources.bronze import bronze_scan as scan_bronze
from kestrel.sources.bronze import landed_bronze, only_dates

QUARANTINE_COLUMNS = ("source_key", "id", "country", "title", "description", "salary_max",
                      "rejection_reason", "quarantined_at")
QUARANTINE_TABLE = ("batch_date", *QUARANTINE_COLUMNS)
SILVER_SCHEMA = T.StructType([T.StructField(c, {
    "batch_date": T.DateType(), "salary_min": T.DoubleType(), "salary_max": T.DoubleType(), "ingested_at": T.TimestampType(),
    "processed_at": T.TimestampType(), "is_remote": T.BooleanType()}.get(c, T.StringType())) for c in SILVER_COLUMNS])


class EmptyBatchError(RuntimeError):
    """Raised when a run date has no valid Silver rows."""


def _bronze(spark, root, dates=None) -> DataFrame:
    return only_dates(tables.bronze(spark, root), as_dates(dates))


def bronze_scan(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Bronze of the run dates under the fixed twelve-field schema."""
    return scan_bronze(tables.bronze(spark, root), as_dates(dates))


def normalize_fields(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Every Bronze row in Silver's field forms, nothing dropped or merged."""
    return clean.normalize_fields(scan_bronze(tables.bronze(spark, root)), clock)


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze description with its markup tags removed."""
    from kestrel.functions.text import strip_tags
    b = tables.bronze(spark, root)
    return b.select("id", "batch_date", strip_tags(F.col("description")).alias("description"))


def classify_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Seniority of every Bronze title."""
    b = tables.bronze(spark, root)
    return b.select("id", "batch_date", "title", clean.seniority(F.col("title")).alias("seniority"))


def flag_remote(spark: SparkSession, root: str) -> DataFrame:
    """Remote flag of every Bronze row."""
    b = tables.bronze(spark, root)
    country = clean.clean_country(F.col("_country"))
    return b.select("id", "batch_date", country.alias("country"), "location",
                    clean.remote_flag(country, F.col("location")).alias("is_remote"))


def _tagged(spark, root, dates=None, clock=None) -> DataFrame:
    b = scan_bronze(tables.bronze(spark, root), as_dates(dates))
    return clean.tagged_rows(b, clock)


def validate_split(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Rejected rows of the run dates with their first failing reason, as written to the quarantine."""
    rejected = clean.quarantined(_tagged(spark, root, dates, clock), clock).select(*QUARANTINE_TABLE)
    path, dates = silver_paths(warehouse_dir(spark, root))[1], chosen_dates(dates, tables.bronze(spark, root))
    replace_dates(rejected, path, dates)
    return read_dates(spark, path, rejected.schema, dates).select(*QUARANTINE_COLUMNS)


def silver_rows(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Silver rows of the run dates, computed without writing."""
    return clean.silver_rows(scan_bronze(tables.bronze(spark, root)), as_dates(dates), clock)


def dedup_latest(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Newest valid copy per (id, country) over a landing-date range, with copy counts."""
    return clean.dedup_latest(scan_bronze(tables.bronze(spark, root)), date_from, date_to)


def silver_counts(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Per run date: Bronze rows, valid Silver rows (after dedup) and quarantined rows."""
    tagged = _tagged(spark, root, dates)
    inputs = tagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("quarantined"))
    valid = (clean.keep_newest(clean.valid(tagged)).groupBy("batch_date")
             .agg(F.count(F.lit(1)).alias("valid")))
    out = inputs.join(valid, "batch_date", "left")
    return out.select(F.col("batch_date").alias("date"), "input_rows",
                      F.coalesce("valid", F.lit(0).cast("bigint")).alias("valid"), "quarantined")


def run_dates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """The given run dates, or every landing date of Bronze, as rows (batch_date)."""
    if dates is not None:
        return spark.createDataFrame([(d,) for d in as_dates(dates)], "batch_date date")
    return tables.bronze(spark, root).select("batch_date").distinct()


def silver_summary(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Valid and quarantined counts of each run date."""
    counts = silver_counts(spark, root, dates)
    if dates is not None:
        wanted = spark.createDataFrame([(d,) for d in as_dates(dates)], "date date")
        counts = wanted.join(counts, "date", "left").select(
            "date", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                      for c in ("input_rows", "valid", "quarantined")])
    return counts


def empty_batch_gate(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """passed = the run date has at least one valid Silver row."""
    s = silver_summary(spark, root, dates)
    return s.select("date", "valid", (F.col("valid") > 0).alias("passed"))


def quarantine_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per landing date, source, country and reason, with their share."""
    tagged = _tagged(spark, root)
    grp = ["batch_date", "_source", "country"]
    return (tagged.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("_all"),
        F.map_from_entries(F.filter(F.array(*[
            F.struct(F.lit(r).alias("k"), F.count_if(F.col("rejection_reason") == r).alias("v"))
            for r in clean.REASONS]), lambda e: e.v > 0)).alias("_m"))
        .select(*grp, "_all", F.explode("_m").alias("rejection_reason", "rejected"))
        .select(*grp, "rejection_reason", "rejected",
                (F.col("rejected") / F.col("_all")).alias("share")))


# --- the Silver job ----------------------------------------------------------------------

@dataclass
class SilverRun:
    silver: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def silver_paths(warehouse: str) -> tuple[str, str]:
    return f"{warehouse}/silver", f"{warehouse}/quarantine"


def run_silver(bronze: DataFrame, warehouse: str, dates=None, clock=None,
               fail_on_empty: bool = True, keep: tuple[str, ...] = ()) -> SilverRun:
    """Build Silver for the run dates and write it, with the quarantine.

    Both are written partitioned by date; each run date is replaced as a
    whole, even when it has no rows.  ``keep`` names further columns of
    ``bronze`` that Silver keeps.
    Raises ``EmptyBatchError`` when a run date has no valid row, after the
    writes, so the quarantine still records why.
    """
    spark = bronze.sparkSession
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    dates = chosen_dates(dates, bronze)
    b = scan_bronze(bronze, dates)
    # Two sinks read the cleaned rows: keep them rather than clean twice.
    tagged = clean.tagged_rows(b, clock).persist()
    silver_path, quarantine_path = silver_paths(warehouse)
    columns = (*SILVER_COLUMNS, *keep)
    silver = clean.keep_newest(clean.valid(tagged)).select(*columns)
    q = clean.quarantined(tagged, clock).select(*QUARANTINE_TABLE)
    # Filling the cache with the input counts first lets both sinks read it concurrently.
    inputs = {r[0]: r[1] for r in tagged.groupBy("batch_date").count().collect()}
    with ThreadPoolExecutor(max_workers=2) as pool:
        valid_f = pool.submit(replace_dates, silver, silver_path, dates)
        quarantined_f = pool.submit(replace_dates, q, quarantine_path, dates)
        valid, quarantined = valid_f.result(), quarantined_f.result()
    tagged.unpersist()
    summary = spark.createDataFrame(
        [(d, inputs.get(d, 0), valid[d], quarantined[d]) for d in dates],
        "date date, input_rows bigint, valid bigint, quarantined bigint")
    out = SilverRun(read_dates(spark, silver_path, silver.schema, dates).select(*columns),
                    read_dates(spark, quarantine_path, q.schema, dates), summary)
    empty = [d for d in dates if valid[d] == 0]
    if fail_on_empty and empty:
        raise EmptyBatchError(f"no valid Silver rows for {', '.join(map(str, empty))}")
    return out


def silver_from_landed(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Silver of each run date from the Bronze files that its ingest lands, not from a Bronze table.

    The pages' results are landed as JSON first, and only what the files hold is cleaned.
    Lines that cannot be read are rejected with the rows that lack a title.  Files, Silver
    and quarantine lie in a folder of their own; every run date is replaced as a whole.
    """
    from kestrel.plans.ingest import run_ingest
    home = f"{warehouse_dir(spark, root)}/from_landed"
    landed = run_ingest(tables.api_pages(spark, root), home, dates)
    dates = chosen_dates(dates, landed)
    run = run_silver(landed_bronze(spark, f"{home}/bronze", dates), home, dates, clock, fail_on_empty=False)
    return run.silver.select(*SILVER_COLUMNS)


def silver_with_requeued(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Silver of each run date from Bronze and the pending queue records of that date.

    ``requeued`` tells whether the surviving copy came from the queue.  The result
    and its quarantine are tables of their own; the queue stays as it is.
    """
    mark = "reprocess_queue:"
    pending = reingest_pending(tables.reprocess_queue(spark, root)).drop("queue_key").withColumn(
        "source_key", F.concat(F.lit(mark), F.coalesce("source_key", F.lit(""))))
    rows = tables.bronze(spark, root).select(*pending.columns).unionByName(pending)
    run = run_silver(rows, f"{warehouse_dir(spark, root)}/with_requeued", dates, clock,
                     fail_on_empty=False, keep=("source_key",))
    return run.silver.select(*SILVER_COLUMNS, F.col("source_key").startswith(mark).alias("requeued"))


def silver_job(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Run the Silver job over the run dates, report its counts, return the Silver rows it wrote."""
    from kestrel.plans.report import report
    run = run_silver(tables.bronze(spark, root), warehouse_dir(spark, root), dates, clock)
    report("silver", run.summary)
    return run.silver.select("id", "country", "batch_date", *[c for c in SILVER_COLUMNS
                                                              if c not in ("id", "country", "batch_date")])


# --- reference SQL (DuckDB) --------------------------------------------------------------
# Independent statements of what the queries above return, over the source
# tables as views; tests compare them with the Spark results.

def avg_half_up_sql(x: str, digits: int = 2) -> str:
    """Exact mean of ``x`` rounded half up (away from zero), in integer micro-units."""
    s = f"sum(CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"count({x})"
    q = 10 ** (6 - digits)
    return (f"((sign({s}) * ((2 * abs({s}) + {n} * {q}) // nullif(2 * {n} * {q}, 0)))"
            f"::DOUBLE / {10 ** digits})")


SILVER_CTE_SQL = r"""
cleaned AS (
  SELECT source_key, batch_date, id,
         trim(title, ' ') AS title, trim(company, ' ') AS company,
         regexp_replace(description, '<[^>]*>', '', 'g') AS description,
         location, city,
         CASE WHEN isnan(salary_min) THEN NULL ELSE salary_min END AS salary_min,
         CASE WHEN isnan(salary_max) THEN NULL ELSE salary_max END AS salary_max,
         redirect_url, _source, upper(trim(_country, ' ')) AS country,
         try_cast(_ingested_at AS TIMESTAMPTZ) AS ingested_at
  FROM bronze_postings),
tagged AS (
  SELECT *,
         CASE WHEN regexp_matches(lower(trim(title, ' ')), 'senior|sr\.?|lead|principal') THEN 'senior'
              WHEN regexp_matches(lower(trim(title, ' ')), 'junior|jr\.?|entry(.|\n)level|intern') THEN 'junior'
              ELSE 'mid' END AS seniority,
         coalesce(country = 'REMOTE', false)
           OR coalesce(contains(lower(location), 'remote') OR contains(lower(location), 'anywhere'), false)
           AS is_remote,
         CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'MISSING_TITLE'
              WHEN description IS NULL OR trim(description, ' ') = '' THEN 'MISSING_DESCRIPTION'
              WHEN salary_max > 500000 THEN 'EXTREME_SALARY_OUTLIER' END AS rejection_reason
  FROM cleaned),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, id, country
             ORDER BY ingested_at DESC NULLS LAST, source_key DESC NULLS LAST, title DESC NULLS LAST,
                      company DESC NULLS LAST, location DESC NULLS LAST,
                      city DESC NULLS LAST, salary_min DESC NULLS LAST, salary_max DESC NULLS LAST,
                      redirect_url DESC NULLS LAST, _source DESC NULLS LAST,
                      md5(description) DESC NULLS LAST) AS rn
    FROM tagged WHERE rejection_reason IS NULL) WHERE rn = 1)
"""

CLASSIFY_SENIORITY_SQL = r"""
SELECT id, batch_date, title,
       CASE WHEN regexp_matches(lower(trim(title, ' ')), 'senior|sr\.?|lead|principal') THEN 'senior'
            WHEN regexp_matches(lower(trim(title, ' ')), 'junior|jr\.?|entry(.|\n)level|intern') THEN 'junior'
            ELSE 'mid' END AS seniority
FROM bronze_postings
"""

FLAG_REMOTE_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT id, batch_date, country, location, is_remote FROM tagged
"""

STRIP_HTML_SQL = """
SELECT id, batch_date, regexp_replace(description, '<[^>]*>', '', 'g') AS description
FROM bronze_postings
"""

VALIDATE_SPLIT_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT source_key, id, country, title, description, salary_max, rejection_reason
FROM tagged WHERE rejection_reason IS NOT NULL
"""

SILVER_SUMMARY_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT t.batch_date AS date, count(*) AS input_rows,
       (SELECT count(*) FROM silver s WHERE s.batch_date = t.batch_date) AS valid,
       count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined
FROM tagged t GROUP BY t.batch_date
"""

EMPTY_BATCH_GATE_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT d.batch_date AS date, count(s.batch_date) AS valid, count(s.batch_date) > 0 AS passed
FROM (SELECT DISTINCT batch_date FROM bronze_postings) d
LEFT JOIN silver s ON s.batch_date = d.batch_date GROUP BY d.batch_date
"""

QUARANTINE_BREAKDOWN_SQL = "WITH " + SILVER_CTE_SQL + """,
per_reason AS (SELECT batch_date, _source, country, rejection_reason, count(*) AS rejected
               FROM tagged GROUP BY batch_date, _source, country, rejection_reason),
totals AS (SELECT batch_date, _source, country, sum(rejected) AS all_rows
           FROM per_reason GROUP BY batch_date, _source, country)
SELECT p.batch_date, p._source, p.country, p.rejection_reason, p.rejected, p.rejected / t.all_rows AS share
FROM per_reason p JOIN totals t ON p.batch_date = t.batch_date AND p._source = t._source
     AND p.country IS NOT DISTINCT FROM t.country
WHERE p.rejection_reason IS NOT NULL
"""

DEDUP_LATEST_KEYS_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT id, country, count(*) AS copies FROM tagged WHERE rejection_reason IS NULL GROUP BY ALL
"""
