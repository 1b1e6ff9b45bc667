"""Silver -> Gold aggregates and the reports built on Silver.

Each aggregate is one hash aggregate over one scan: skills are matched with
20 literal patterns in a single projection and exploded, never by 20 filtered
scans.  Partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import MISSING_TOKENS, SKILLS, TOP_COMPANIES_K
from kestrel.functions.text import full_strip, matched_skills

METRIC_KEY = ("batch_date", "source", "country", "ingestion_date")


def _with_groups(silver: DataFrame) -> DataFrame:
    return silver.select(
        "batch_date", F.col("_source").alias("source"), "country",
        F.to_date("ingested_at").alias("ingestion_date"),
        "company", "salary_min", "salary_max", "is_remote")


def exact_mean(column: str, digits: int = 2) -> F.Column:
    """Mean of a double column computed in decimal and rounded half up."""
    return F.round(F.avg(F.col(column).cast("decimal(38,10)")), digits).cast("double")


def metrics_by_source(silver: DataFrame) -> DataFrame:
    """Per source, country and ingestion date: volume, distinct companies, salaries, remote share."""
    g = _with_groups(silver)
    out = g.groupBy(*METRIC_KEY).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company").alias("company_count"),
        exact_mean("salary_min").alias("avg_salary_min"),
        exact_mean("salary_max").alias("avg_salary_max"),
        F.round(F.stddev_samp("salary_min"), 2).alias("stddev_salary"),
        F.count_if(F.col("is_remote")).alias("remote_count"),
    )
    return out.withColumn(
        "remote_pct", F.round(F.col("remote_count") * 100.0 / F.col("job_count"), 1))


def approx_company_count(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """metrics_by_source's groups with an approximate distinct company count.

    HyperLogLog++ keeps a fixed-size sketch per group, so the aggregate never
    holds the distinct values themselves; rsd 0.01 is within the 2% bound.
    """
    g = _with_groups(silver)
    return g.groupBy(*METRIC_KEY).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.approx_count_distinct("company", rsd).alias("approx_company_count"))


def skill_mentions(silver: DataFrame, skills=SKILLS) -> DataFrame:
    """One row per (Silver row, mentioned skill)."""
    return silver.select(
        "batch_date", "country", "_source",
        F.explode(matched_skills(F.col("title"), skills)).alias("skill"))


def top_skills(silver: DataFrame, skills=SKILLS) -> DataFrame:
    """Titles mentioning each skill per date, country and source; zero counts omitted."""
    return (skill_mentions(silver, skills)
            .groupBy("batch_date", "country", F.col("_source").alias("source"), "skill")
            .agg(F.count(F.lit(1)).alias("mention_count")))


def _pct(cond, total) -> F.Column:
    return F.round(F.try_divide(F.count_if(cond) * 100.0, total), 2)


def quality_summary(silver: DataFrame, run_dates: DataFrame) -> DataFrame:
    """One row per run date of field-presence and seniority shares.

    ``run_dates`` (one ``batch_date`` column) lists every date to report, so a
    date whose Silver is empty still gets a row with total_records 0.
    """
    total = F.count(F.lit(1))
    agg = silver.groupBy("batch_date").agg(
        total.alias("total_records"),
        _pct(F.col("title").isNotNull(), total).alias("pct_has_title"),
        _pct(F.col("company").isNotNull(), total).alias("pct_has_company"),
        _pct(F.col("description").isNotNull(), total).alias("pct_has_description"),
        _pct(F.col("salary_min").isNotNull(), total).alias("pct_has_salary"),
        _pct(F.col("location").isNotNull(), total).alias("pct_has_location"),
        _pct(F.col("seniority") == "senior", total).alias("pct_senior"),
        _pct(F.col("seniority") == "mid", total).alias("pct_mid"),
        _pct(F.col("seniority") == "junior", total).alias("pct_junior"),
        _pct(F.col("is_remote"), total).alias("pct_remote"),
    )
    out = run_dates.select("batch_date").distinct().join(agg, "batch_date", "left")
    return out.withColumn("total_records", F.coalesce("total_records", F.lit(0).cast("bigint")))


def salary_by_seniority(silver: DataFrame) -> DataFrame:
    """Salary ranges per country and seniority over all Silver days.

    Means are summed in decimal, so they do not depend on the order rows meet.
    """
    def mean(c):
        return F.avg(F.col(c).cast("decimal(38,10)")).cast("double")

    return silver.groupBy("country", "seniority").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_min").alias("with_salary"),
        mean("salary_min").alias("avg_salary_min"),
        mean("salary_max").alias("avg_salary_max"),
        F.min("salary_min").alias("min_salary_min"),
        F.max("salary_max").alias("max_salary_max"),
    )


def top_companies(silver: DataFrame, k: int = TOP_COMPANIES_K) -> DataFrame:
    """Top k companies per country by distinct posting ids (case-insensitive company).

    The distinct count is a two-level aggregate; the ranking window then sees
    one row per (country, company), and its ``rank <= k`` filter becomes a
    per-partition group limit before the shuffle.
    """
    company = full_strip(F.col("company"))
    rows = silver.where(
        F.col("company").isNotNull() & ~company.isin(*MISSING_TOKENS) & F.col("id").isNotNull()
    ).select("country", F.lower(F.col("company")).alias("company_key"), "id")
    counts = rows.groupBy("country", "company_key").agg(F.count_distinct("id").alias("postings"))
    w = Window.partitionBy("country").orderBy(F.desc("postings"), F.asc("company_key"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int").alias("rank"), "company_key", "postings"))


def skill_trends_daily(silver: DataFrame, skills=SKILLS) -> DataFrame:
    """Per date and skill: titles mentioning it, all postings that date, and the share."""
    per_date = silver.groupBy("batch_date").agg(F.count(F.lit(1)).alias("postings"))
    mentions = (skill_mentions(silver, skills).groupBy("batch_date", "skill")
                .agg(F.count(F.lit(1)).alias("mentions")))
    return (mentions.join(per_date, "batch_date")
            .withColumn("share", F.col("mentions") / F.col("postings"))
            .select("batch_date", "skill", "mentions", "postings", "share"))


def skill_ranking(top_skill_rows: DataFrame, k: int = 10, country: str | None = None) -> DataFrame:
    """The k (skill, country) pairs with most mentions over all dates and sources."""
    df = top_skill_rows
    if country is not None:
        df = df.where(F.col("country") == country.upper())
    totals = df.groupBy("skill", "country").agg(F.sum("mention_count").alias("total_mentions"))
    return (totals.orderBy(F.desc("total_mentions"), F.asc_nulls_first("country"), F.asc("skill"))
            .limit(k))
