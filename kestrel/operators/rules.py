"""Rule scoring: completeness, consistency and uniqueness blended into one score.

Every rule is a column expression, so a day's scoring is a single projection
plus one small window for uniqueness.  Scores are exact decimals rounded half
up, as the evaluation table stores DECIMAL(5,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import (COMPLETENESS_POINTS, HEURISTIC_WEIGHTS, KNOWN_COUNTRIES,
                            MISSING_TOKENS)
from kestrel.functions.numeric import SCORE_TYPE, dec
from kestrel.functions.text import full_strip, nan_to_null



def no_issues() -> Column:
    return F.array().cast("array<string>")


def _issues(*pairs) -> Column:
    """Array of the issue names whose condition holds, in order."""
    return F.filter(F.array(*[F.when(cond, name) for cond, name in pairs]),
                    lambda x: x.isNotNull())


def is_missing(c: Column) -> Column:
    """NULL, or a stripped value of "", "nan" or "None"."""
    return c.isNull() | full_strip(c).isin(*MISSING_TOKENS)


def completeness(fields: dict[str, Column] | None = None, points=COMPLETENESS_POINTS) -> tuple[Column, Column]:
    """(score, issues): points of present fields and missing_<field> per missing one."""
    fields = fields or {}
    missing = [(is_missing(fields.get(name, F.col(name))), name, pts) for name, pts in points]
    score = sum((F.when(~m, F.lit(pts)).otherwise(F.lit(0)) for m, _, pts in missing), F.lit(0))
    issues = _issues(*[(m, f"missing_{name}") for m, name, _ in missing])
    return score.cast(SCORE_TYPE), issues


def consistency(title: Column, country: Column, url: Column,
                salary_min: Column, salary_max: Column,
                known=KNOWN_COUNTRIES) -> tuple[Column, Column]:
    """(score, issues) of the four conditional rules.

    Penalties are averaged over the rules that apply:
    max(0, (1 - penalties / checks) * 100), or 100 when none applies.
    """
    salary_check = salary_min.isNotNull() & salary_max.isNotNull()
    negative = salary_check & ((salary_min < 0) | (salary_max < 0))
    inverted = salary_check & ~negative & (salary_min > salary_max)
    url_check = F.coalesce(full_strip(url) != "", F.lit(False))
    bad_url = url_check & ~url.startswith("http")
    t = full_strip(title)
    title_check = F.coalesce(t != "", F.lit(False))
    too_short = title_check & (F.length(t) < 3)
    too_long = title_check & (F.length(t) > 200)
    country_check = F.coalesce(full_strip(country) != "", F.lit(False))
    unknown = country_check & ~F.upper(country).isin(*known)

    def n(cond):
        return F.when(cond, 1).otherwise(0)

    checks = n(salary_check) + n(url_check) + n(title_check) + n(country_check)
    penalties = (F.when(negative | inverted, dec(1)).otherwise(dec(0))
                 + F.when(bad_url, dec("0.5")).otherwise(dec(0))
                 + F.when(too_short, dec(1)).otherwise(dec(0))
                 + F.when(too_long, dec("0.3")).otherwise(dec(0))
                 + F.when(unknown, dec("0.5")).otherwise(dec(0)))
    raw = (checks * dec(100) - penalties * dec(100)) / checks
    score = F.when(checks == 0, dec(100)).otherwise(F.greatest(F.round(raw, 2), dec(0)))
    issues = _issues((negative, "negative_salary"), (inverted, "salary_min_exceeds_max"),
                     (bad_url, "invalid_url_format"), (too_short, "title_too_short"),
                     (too_long, "title_too_long"))
    issues = F.when(unknown, F.concat(issues, F.array(F.concat(F.lit("unknown_country_"), country)))
                    ).otherwise(issues)
    return score.cast(SCORE_TYPE), issues


def uniqueness(rows: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Adds uniqueness and its issue list: per date and id, only the row with the
    smallest country (NULL first) scores 100; the others 0 with duplicate_id_in_batch.

    Silver holds one row per (date, id, country), so each window partition is
    at most one row per country.
    """
    w = Window.partitionBy(date_col, "id").orderBy(F.asc_nulls_first("country"))
    first = F.row_number().over(w) == 1
    return rows.select(
        "*",
        F.when(first, dec(100)).otherwise(dec(0)).cast(SCORE_TYPE).alias("uniqueness"),
        F.when(first, no_issues()).otherwise(F.array(F.lit("duplicate_id_in_batch")))
        .alias("uniqueness_issues"))


def blend(c: Column, k: Column, u: Column, weights=HEURISTIC_WEIGHTS) -> Column:
    """Rule score: exact weighted sum of the rounded parts, rounded half up."""
    total = (c * dec(weights["completeness"]) + k * dec(weights["consistency"])
             + u * dec(weights["uniqueness"]))
    return F.round(total, 2).cast(SCORE_TYPE)


def score_parts(silver: DataFrame) -> DataFrame:
    """Silver rows with completeness, consistency and uniqueness and their issues."""
    comp, comp_issues = completeness()
    cons, cons_issues = consistency(F.col("title"), F.col("country"), F.col("redirect_url"),
                                    F.col("salary_min"), F.col("salary_max"))
    scored = silver.select(
        "batch_date", "id", "country", "_source",
        comp.alias("completeness"), comp_issues.alias("completeness_issues"),
        cons.alias("consistency"), cons_issues.alias("consistency_issues"))
    return uniqueness(scored)


def heuristic_score(silver: DataFrame) -> DataFrame:
    """Evaluation row of the rule layer for each Silver row."""
    p = score_parts(silver)
    return p.select(
        F.col("id").alias("record_id"), "batch_date",
        F.coalesce(F.col("_source"), F.lit("unknown")).alias("source"), "country",
        blend(F.col("completeness"), F.col("consistency"), F.col("uniqueness"))
        .alias("heuristic_score"),
        F.concat("completeness_issues", "consistency_issues", "uniqueness_issues")
        .alias("rejection_reasons"))


def heuristic_summary(scores: DataFrame, run_dates: DataFrame | None = None) -> DataFrame:
    """Per date: rows scored, mean score (0 when empty), below 60 and three bands.

    With ``run_dates`` (``batch_date``) each of these dates has a row, all zeros if
    nothing was scored.
    """
    s = F.col("heuristic_score")
    summary = scores.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.coalesce(F.round(F.avg(s), 2), dec(0)).cast(SCORE_TYPE).alias("avg_score"),
        F.count_if(s < 60).alias("below_threshold"),
        F.count_if(s < 50).alias("low"),
        F.count_if((s >= 50) & (s < 80)).alias("medium"),
        F.count_if(s >= 80).alias("high"))
    if run_dates is None:
        return summary
    return run_dates.select("batch_date").distinct().join(summary, "batch_date", "left").fillna(0)


def evaluate_adhoc(records: DataFrame, threshold: float = 60) -> DataFrame:
    """Score arbitrary records on the rule layer alone, each as a batch of one.

    Columns absent from ``records`` count as NULL; the country is the record's
    ``_country`` (or ``country``) as given.  Uniqueness is always 100.
    """
    cols = set(records.columns)

    def get(name, *alts):
        for n in (name, *alts):
            if n in cols:
                return F.col(n)
        return F.lit(None).cast("string")

    title, company, desc = get("title"), get("company"), get("description")
    location, country = get("location"), get("_country", "country")
    url = get("redirect_url")
    smin = nan_to_null(get("salary_min").cast("double"))
    smax = nan_to_null(get("salary_max").cast("double"))
    comp, comp_issues = completeness({"title": title, "company": company, "description": desc,
                                      "location": location, "country": country})
    cons, cons_issues = consistency(title, country, url, smin, smax)
    score = blend(comp, cons, dec(100))
    keep = [c for c in ("id", "source_key", "batch_date") if c in cols]
    return records.select(
        *keep, score.alias("score"), F.concat(comp_issues, cons_issues).alias("issues"),
        (score >= threshold).alias("passed"))
