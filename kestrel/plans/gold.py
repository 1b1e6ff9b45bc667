"""Silver -> Gold queries, the Gold job and the reporting mart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import (BROWSE_DAYS, BROWSE_LIMIT, DEFAULT_AS_OF, FRESHNESS_DAYS, SKILL_RANKING_K, SKILLS,
                            TOP_COMPANIES_K)
from kestrel.operators import gold
from kestrel.plans.silver import SILVER_CTE_SQL, avg_half_up_sql, run_dates, silver_rows
from kestrel.plans.storage import as_dates, chosen_dates, distinct_dates, read_dates, replace_dates
from kestrel.session import ensure_checkpoint_dir, warehouse_dir
from kestrel.sources import tables
from kestrel.sources.bronze import only_dates

GOLD_TABLES = ("metrics_by_source", "top_skills", "quality_summary")
METRIC_COLUMNS = ("batch_date", "source", "country", "ingestion_date", "job_count", "company_count",
                  "avg_salary_min", "avg_salary_max", "stddev_salary", "remote_count", "remote_pct")


def metrics_by_source(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Per date, source, country and ingestion date: volumes, companies, salaries, remote share."""
    return gold.metrics_by_source(silver_rows(spark, root, dates)).select(*METRIC_COLUMNS)


def approx_company_count(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """metrics_by_source's groups with a HyperLogLog estimate of distinct companies."""
    return gold.approx_company_count(silver_rows(spark, root, dates))


def top_skills(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Titles mentioning each tracked skill per date, country and source."""
    return gold.top_skills(silver_rows(spark, root, dates))


def quality_summary(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Field-presence and seniority shares per run date."""
    return gold.quality_summary(silver_rows(spark, root, dates), run_dates(spark, root, dates))


def salary_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Salary ranges per country and seniority over every Silver day."""
    return gold.salary_by_seniority(silver_rows(spark, root))


def top_companies(spark: SparkSession, root: str, k: int = TOP_COMPANIES_K) -> DataFrame:
    """Top companies by distinct postings per country over every Silver day."""
    return gold.top_companies(silver_rows(spark, root), k)


def skill_trends_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mentions and share of each tracked skill."""
    return gold.skill_trends_daily(silver_rows(spark, root))


def skill_ranking(spark: SparkSession, root: str, k: int = SKILL_RANKING_K,
                  country: str | None = None) -> DataFrame:
    """Top (skill, country) pairs by mentions over all dates and sources."""
    return gold.skill_ranking(gold.top_skills(silver_rows(spark, root)), k, country)


def browse_postings(spark: SparkSession, root: str, source: str | None = None,
                    country: str | None = None, limit: int = BROWSE_LIMIT) -> DataFrame:
    """Silver postings filtered by source and country, newest date first, first ``limit`` rows.

    Only the newest dates are read and cleaned, four times as many again while they don't fill the limit.
    """
    days = distinct_dates(tables.bronze(spark, root))[::-1]
    ensure_checkpoint_dir(spark)
    read = BROWSE_DAYS
    while True:
        s = silver_rows(spark, root, days[:read])
        if source is not None:
            s = s.where(F.col("_source") == source)
        if country is not None:
            s = s.where(F.col("country") == country.upper())
        page = (s.drop("processed_at")
                .orderBy(F.desc("batch_date"), F.asc_nulls_first("id"), F.asc_nulls_first("country"))
                .limit(limit).checkpoint())
        if read >= len(days) or page.count() >= limit:
            return page
        read *= 4


def freshness_filter(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     days: int = FRESHNESS_DAYS) -> DataFrame:
    """Bronze rows whose posting time is on or after as_of - days."""
    b = tables.bronze(spark, root)
    created = F.expr("try_cast(created AS timestamp)")
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return (b.select("id", "source_key", "batch_date", created.alias("created_ts"))
            .where(F.to_date("created_ts") >= start))


# --- the Gold job and the mart ----------------------------------------------------------

@dataclass
class GoldRun:
    metrics: DataFrame
    rows: dict


def gold_frames(silver: DataFrame, run_dates: DataFrame) -> dict[str, DataFrame]:
    return {
        "metrics_by_source": gold.metrics_by_source(silver).select(*METRIC_COLUMNS),
        "top_skills": gold.top_skills(silver),
        "quality_summary": gold.quality_summary(silver, run_dates),
    }


def run_gold(silver: DataFrame, warehouse: str, dates) -> GoldRun:
    """Write the three Gold tables for the run dates, each date replaced as a whole.

    Rows are stamped with the run date, never the clock; an empty Silver day
    still replaces all three (quality_summary then holds total_records 0).
    """
    spark = silver.sparkSession
    dates = as_dates(dates)
    run_dates = spark.createDataFrame([(d,) for d in dates], "batch_date date")
    s = only_dates(silver, dates)
    frames = gold_frames(s, run_dates)
    # The three tables are independent jobs; Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(replace_dates, df, f"{warehouse}/gold/{name}", dates)
                   for name, df in frames.items()}
        rows = {name: f.result() for name, f in futures.items()}
    metrics = read_dates(spark, f"{warehouse}/gold/metrics_by_source",
                         frames["metrics_by_source"].schema, dates).select(*METRIC_COLUMNS)
    return GoldRun(metrics, rows)


def gold_job(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Aggregate each run date's Silver into the three Gold tables; return metrics_by_source."""
    from kestrel.plans.silver import run_silver
    wh = warehouse_dir(spark, root)
    bronze = tables.bronze(spark, root)
    dates = chosen_dates(dates, bronze)
    run = run_silver(bronze, wh, dates, clock, fail_on_empty=False)
    return run_gold(run.silver, wh, dates).metrics


def load_mart(warehouse: str, spark: SparkSession, dates) -> DataFrame:
    """Copy each run date's Gold tables into the mart, stamping batch_date.

    Each table is loaded on its own: a failure is reported as ``failed`` and
    the other tables still load.  Reloading a date replaces it.
    """
    def load(name):
        try:
            src = spark.read.parquet(f"{warehouse}/gold/{name}")
            src = src.where(F.col("batch_date").isin(*[F.lit(d) for d in dates]))
            held = replace_dates(src, f"{warehouse}/mart/{name}", dates)
            return [(name, d, held[d], "ok") for d in dates]
        except Exception:  # one table failing must not stop the others
            return [(name, d, 0, "failed") for d in dates]

    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        out = [row for rows in pool.map(load, GOLD_TABLES) for row in rows]
    return spark.createDataFrame(out, "table_name string, batch_date date, rows_loaded bigint, "
                                      "status string")


def mart_load(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Load the run dates' Gold tables into the mart and report rows per table."""
    wh = warehouse_dir(spark, root)
    bronze = tables.bronze(spark, root)
    dates = chosen_dates(dates, bronze)
    gold_job(spark, root, dates)
    return load_mart(wh, spark, dates)


def export_mart(spark: SparkSession, warehouse: str, url: str, properties: dict,
                tables_=GOLD_TABLES) -> None:
    """Optional export of the mart to an external database over JDBC (overwrites each table)."""
    for name in tables_:
        spark.read.parquet(f"{warehouse}/mart/{name}").write.jdbc(url, name, "overwrite", properties)


# --- reference SQL (DuckDB) --------------------------------------------------------------

_SKILL_LIST_SQL = ", ".join(f"'{s}'" for s in SKILLS)

SKILL_MENTIONS_CTE_SQL = f"""
mentions AS (
  SELECT s.batch_date, s.country, s._source, k.skill
  FROM silver s, (SELECT unnest([{_SKILL_LIST_SQL}]) AS skill) k
  WHERE regexp_matches(lower(s.title), '(^|[^a-z0-9_])' || k.skill || '($|[^a-z0-9_])'))
"""

METRICS_BY_SOURCE_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT batch_date, _source AS source, country, CAST(ingested_at AS DATE) AS ingestion_date,
       count(*) AS job_count, count(DISTINCT company) AS company_count,
       """ + avg_half_up_sql("salary_min") + """ AS avg_salary_min,
       """ + avg_half_up_sql("salary_max") + """ AS avg_salary_max,
       round(stddev_samp(salary_min), 2) AS stddev_salary,
       count(*) FILTER (WHERE is_remote) AS remote_count,
       round(100.0 * count(*) FILTER (WHERE is_remote) / count(*), 1) AS remote_pct
FROM silver GROUP BY ALL
"""

TOP_SKILLS_SQL = "WITH " + SILVER_CTE_SQL + "," + SKILL_MENTIONS_CTE_SQL + """
SELECT batch_date, country, _source AS source, skill, count(*) AS mention_count
FROM mentions GROUP BY ALL
"""

QUALITY_SUMMARY_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT d.batch_date, count(s.batch_date) AS total_records,
  round(100.0 * count(s.title) / nullif(count(s.batch_date), 0), 2) AS pct_has_title,
  round(100.0 * count(s.company) / nullif(count(s.batch_date), 0), 2) AS pct_has_company,
  round(100.0 * count(s.description) / nullif(count(s.batch_date), 0), 2) AS pct_has_description,
  round(100.0 * count(s.salary_min) / nullif(count(s.batch_date), 0), 2) AS pct_has_salary,
  round(100.0 * count(s.location) / nullif(count(s.batch_date), 0), 2) AS pct_has_location,
  round(100.0 * count(*) FILTER (WHERE s.seniority = 'senior') / nullif(count(s.batch_date), 0), 2) AS pct_senior,
  round(100.0 * count(*) FILTER (WHERE s.seniority = 'mid') / nullif(count(s.batch_date), 0), 2) AS pct_mid,
  round(100.0 * count(*) FILTER (WHERE s.seniority = 'junior') / nullif(count(s.batch_date), 0), 2) AS pct_junior,
  round(100.0 * count(*) FILTER (WHERE s.is_remote) / nullif(count(s.batch_date), 0), 2) AS pct_remote
FROM (SELECT DISTINCT batch_date FROM bronze_postings) d
LEFT JOIN silver s ON s.batch_date = d.batch_date GROUP BY d.batch_date
"""

SKILL_RANKING_SQL = "WITH " + SILVER_CTE_SQL + "," + SKILL_MENTIONS_CTE_SQL + """
SELECT skill, country, count(*) AS total_mentions FROM mentions GROUP BY ALL
ORDER BY total_mentions DESC, country ASC NULLS FIRST, skill LIMIT 10
"""

SALARY_BY_SENIORITY_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT country, seniority, count(*) AS postings, count(salary_min) AS with_salary,
       avg(salary_min) AS avg_salary_min, avg(salary_max) AS avg_salary_max,
       min(salary_min) AS min_salary_min, max(salary_max) AS max_salary_max
FROM silver GROUP BY ALL
"""

TOP_COMPANIES_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT country, CAST(rnk AS INTEGER) AS rank, company_key, postings FROM (
  SELECT country, company_key, postings,
         row_number() OVER (PARTITION BY country ORDER BY postings DESC, company_key) AS rnk
  FROM (SELECT country, lower(company) AS company_key, count(DISTINCT id) AS postings FROM silver
        WHERE company IS NOT NULL AND id IS NOT NULL
          AND regexp_replace(company, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+$', '', 'g')
              NOT IN ('', 'nan', 'None')
        GROUP BY ALL)) WHERE rnk <= 10
"""

SKILL_TRENDS_DAILY_SQL = "WITH " + SILVER_CTE_SQL + "," + SKILL_MENTIONS_CTE_SQL + """
SELECT m.batch_date, skill, count(*) AS mentions, any_value(p.postings) AS postings,
       count(*) / any_value(p.postings) AS share
FROM mentions m JOIN (SELECT batch_date, count(*) AS postings FROM silver GROUP BY 1) p USING (batch_date)
GROUP BY m.batch_date, skill
"""

FRESHNESS_FILTER_SQL = """
SELECT id, source_key, batch_date, try_cast(created AS TIMESTAMPTZ) AS created_ts
FROM bronze_postings
WHERE CAST(try_cast(created AS TIMESTAMPTZ) AS DATE) >= DATE '2026-06-09' - INTERVAL 21 DAY
"""

BROWSE_POSTINGS_KEYS_SQL = "WITH " + SILVER_CTE_SQL + """
SELECT id, country, batch_date FROM silver
ORDER BY batch_date DESC, id ASC NULLS FIRST, country ASC NULLS FIRST LIMIT 100
"""
