"""Bronze -> Silver: cleaning, classification, validation and newest-copy dedup.

All steps are column expressions in one projection, so they run inside
whole-stage codegen.  The only shuffle is the dedup aggregate on the Silver
key, which combines map-side: a hot key (say NULL ids) is reduced to one row
per map task before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import JUNIOR_PATTERN, MAX_SALARY, SENIOR_PATTERN, SILVER_COLUMNS
from kestrel.functions.text import nan_to_null, space_trim, strip_tags
from kestrel.sources.bronze import only_dates

SILVER_KEY = ("batch_date", "id", "country")
REASONS = ("MISSING_TITLE", "MISSING_DESCRIPTION", "EXTREME_SALARY_OUTLIER")


def _clock(clock) -> Column:
    if clock is None:
        clock = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(clock).cast("timestamp")


def clean_country(c: Column) -> Column:
    """Country code: the landing country trimmed of spaces and upper-cased."""
    return F.upper(space_trim(c))


def seniority(title: Column, senior: str = SENIOR_PATTERN, junior: str = JUNIOR_PATTERN) -> Column:
    """senior, junior or mid from case-insensitive substring patterns; first match wins."""
    t = space_trim(title)
    return (F.when(t.rlike(f"(?is){senior}"), "senior")
            .when(t.rlike(f"(?is){junior}"), "junior")
            .otherwise("mid"))


def remote_flag(country: Column, location: Column) -> Column:
    """True for the REMOTE country or a location mentioning remote or anywhere; never NULL."""
    loc = F.lower(location)
    return (F.coalesce(country == "REMOTE", F.lit(False))
            | F.coalesce(loc.contains("remote") | loc.contains("anywhere"), F.lit(False)))


# A description is blank once cleaned exactly when it is only spaces and whole tags.
# Testing the raw text keeps the validity filter free of the tag-removal regex,
# which Catalyst would otherwise inline into the pushed-down filter.
BLANK_MARKUP = r"^(?: |<[^>]*+>)*+\z"


def normalize_fields(bronze: DataFrame, clock=None, with_flags: bool = False) -> DataFrame:
    """Clean Bronze rows into Silver's field forms, one row per input row.

    Title and company lose surrounding spaces, tags are deleted from the
    description, the country is trimmed and upper-cased, the ingest time is
    parsed as an ISO-8601 instant (NULL if unreadable) and NaN salaries become
    NULL.  ``processed_at`` is the caller's clock.  ``with_flags`` adds
    ``_desc_blank`` for the validation step.
    """
    flags = []
    if with_flags:
        raw = F.col("description")
        flags = [(raw.isNull() | raw.rlike(BLANK_MARKUP)).alias("_desc_blank")]
    return bronze.select(
        "source_key",
        F.col("batch_date").cast("date").alias("batch_date"),
        "id",
        space_trim("title").alias("title"),
        space_trim("company").alias("company"),
        strip_tags(F.col("description")).alias("description"),
        "location", "city",
        nan_to_null(F.col("salary_min").cast("double")).alias("salary_min"),
        nan_to_null(F.col("salary_max").cast("double")).alias("salary_max"),
        "redirect_url", "_source",
        clean_country(F.col("_country")).alias("country"),
        F.expr("try_cast(_ingested_at AS timestamp)").alias("ingested_at"),
        _clock(clock).alias("processed_at"),
        *flags,
    )


def classify(cleaned: DataFrame) -> DataFrame:
    """Add seniority and is_remote to cleaned rows."""
    return cleaned.select(
        "*",
        seniority(F.col("title")).alias("seniority"),
        remote_flag(F.col("country"), F.col("location")).alias("is_remote"),
    )


def rejection_reason(max_salary: float = MAX_SALARY, desc_blank: Column | None = None) -> Column:
    """First failing reason of a cleaned row, NULL when the row is valid.

    A NULL salary_max never rejects.
    """
    title, desc = F.col("title"), F.col("description")
    if desc_blank is None:
        desc_blank = desc.isNull() | (space_trim(desc) == "")
    return (F.when(title.isNull() | (space_trim(title) == ""), REASONS[0])
            .when(desc_blank, REASONS[1])
            .when(F.coalesce(F.col("salary_max") > max_salary, F.lit(False)), REASONS[2]))


def tag_reasons(classified: DataFrame, max_salary: float = MAX_SALARY) -> DataFrame:
    """Add the rejection reason (using ``_desc_blank`` when present, then dropping it)."""
    if "_desc_blank" in classified.columns:
        return (classified.withColumn("rejection_reason",
                                      rejection_reason(max_salary, F.col("_desc_blank")))
                .drop("_desc_blank"))
    return classified.withColumn("rejection_reason", rejection_reason(max_salary))


def tagged_rows(bronze: DataFrame, clock=None, max_salary: float = MAX_SALARY) -> DataFrame:
    """Cleaned and classified rows with their rejection reason (NULL when valid)."""
    return tag_reasons(classify(normalize_fields(bronze, clock, with_flags=True)), max_salary)


def quarantined(tagged: DataFrame, clock=None) -> DataFrame:
    """Rejected rows with their reason and the quarantine time as ISO text."""
    stamp = F.date_format(_clock(clock), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return (tagged.where(F.col("rejection_reason").isNotNull())
            .withColumn("quarantined_at", stamp))


def valid(tagged: DataFrame, compat: bool = False) -> DataFrame:
    """Rows without a rejection reason.

    ``compat=True`` gives the legacy filter's NULL logic: a row with a
    good title and description but a NULL salary_max passes neither filter
    and is dropped from both outputs.
    """
    ok = F.col("rejection_reason").isNull()
    if compat:
        ok = ok & F.col("salary_max").isNotNull()
    return tagged.where(ok).drop("rejection_reason")


# Copies tied on their ingest time: greatest landing file, then title, company, ...  The
# description comes last and only as its digest, so that long texts are not shuffled for
# reports that do not read them.
TIEBREAK_COLUMNS = ("source_key", "title", "company", "location", "city",
                    "salary_min", "salary_max", "redirect_url", "_source", "_digest")


def newest_first_key(columns) -> Column:
    """Ordering of copies: newest ingest time first, NULL times last, ties by content.

    The surviving copy is the same on every run and in every engine.
    """
    return F.struct(
        F.col("ingested_at").isNotNull().alias("has_time"),
        F.col("ingested_at").alias("t"),
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(TIEBREAK_COLUMNS) if c in columns])


def keep_newest(rows: DataFrame, key: Iterable[str] = SILVER_KEY, count_as: str | None = None,
                keep: Iterable[str] | None = None) -> DataFrame:
    """One row per key (NULL equal to NULL): the copy with the newest ingest time.

    Without a count this is ``row_number() == 1`` over the key, which Spark
    plans with a partial group limit before the shuffle: each map task
    forwards at most one row per key, so a key holding a large share of rows
    never lands whole in one task.  With ``count_as`` it is an aggregate of
    ``max_by`` and ``count``, combined map-side as well; ``keep`` then limits
    the survivor's columns carried through the aggregate.
    """
    key = list(key)
    digested = rows.withColumn("_digest", F.md5("description")) if "description" in rows.columns else rows
    if count_as is None:
        order = [F.col(c).desc_nulls_last() for c in ("ingested_at", *TIEBREAK_COLUMNS) if c in digested.columns]
        w = Window.partitionBy(*key).orderBy(*order)
        return digested.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*rows.columns)
    payload = list(keep) if keep is not None else [c for c in rows.columns if c not in key]
    out = digested.groupBy(*key).agg(
        F.max_by(F.struct(*payload), newest_first_key(digested.columns)).alias("_row"),
        F.count(F.lit(1)).alias(count_as))
    return out.select(*key, "_row.*", count_as)


def silver_rows(bronze: DataFrame, dates=None, clock=None, max_salary: float = MAX_SALARY,
                compat: bool = False) -> DataFrame:
    """Silver for the given dates: cleaned, classified, validated, newest copy per key.

    Each date is processed on its own: the date is part of the dedup key.
    ``compat`` is passed to ``valid``.
    """
    tagged = tagged_rows(only_dates(bronze, dates), clock, max_salary)
    return keep_newest(valid(tagged, compat)).select(*SILVER_COLUMNS)


def dedup_latest(bronze: DataFrame, date_from=None, date_to=None, clock=None) -> DataFrame:
    """Newest valid copy per (id, country) across a landing-date range, with its copy count."""
    df = bronze
    if date_from is not None:
        df = df.where(F.col("batch_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col("batch_date") <= F.lit(date_to).cast("date"))
    rows = valid(tag_reasons(normalize_fields(df, clock, with_flags=True))).select(
        "id", "country", "batch_date", "ingested_at", "source_key",
        "title", "company", "description", "location", "city",
        "salary_min", "salary_max", "redirect_url", "_source")
    kept = keep_newest(rows, key=("id", "country"), count_as="copies",
                       keep=("batch_date", "ingested_at", "source_key"))
    return kept.select("id", "country", "batch_date", "ingested_at", "source_key", "copies")
