"""Cleaning, validation and rule-score boundaries on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from kestrel.operators import clean, rules
from tests.rows import base, frame


def silver(spark, rows):
    return clean.silver_rows(frame(spark, rows))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("title,expected", [
    ("Sr. Engineer", "senior"), ("SRE", "senior"), ("Lead Intern", "senior"),
    ("Entry-level Analyst", "junior"), ("International Analyst", "junior"),
    ("Analista Júnior", "mid"), (None, "mid"), ("   ", "mid"), ("Data Engineer", "mid"),
])
def test_seniority(spark, title, expected):
    df = frame(spark, [base(title=title)]).select(clean.seniority(F.col("title")).alias("s"))
    assert one(df).s == expected


@pytest.mark.parametrize("changes,expected", [
    (dict(location="Work from Anywhere"), True), (dict(_country=" remote "), True),
    (dict(location="REMOTE (EU)"), True), (dict(location=None, _country=None), False),
    (dict(), False),
])
def test_remote_flag(spark, changes, expected):
    assert one(silver(spark, [base(**changes)])).is_remote is expected


def test_strip_html_keeps_entities_and_is_idempotent(spark):
    r = one(silver(spark, [base(description="<b>a</b><i>b</i> &amp; <script>x</script> 1 < 2")]))
    assert r.description == "ab &amp; x 1 < 2"


@pytest.mark.parametrize("changes,reason", [
    (dict(title="  ", description="  "), "MISSING_TITLE"),
    (dict(description="<p> </p>"), "MISSING_DESCRIPTION"),
    (dict(salary_max=500001.0), "EXTREME_SALARY_OUTLIER"),
    (dict(salary_max=500000.0), None),
    (dict(salary_max=None), None),
    (dict(title="\tx"), None),
])
def test_validation_reason(spark, changes, reason):
    tagged = clean.tag_reasons(clean.classify(clean.normalize_fields(frame(spark, [base(**changes)]))))
    assert one(tagged).rejection_reason == reason


def test_dedup_keeps_newest_valid_copy(spark):
    rows = [base(title="Old", _ingested_at="2026-06-08T08:00:00+00:00"),
            base(title="", _ingested_at="2026-06-09T09:00:00+00:00"),
            base(id="1", _country="gb"),
            base(id="2", _ingested_at=None, title="No time"),
            base(id="2", _ingested_at="n/a", title="Unreadable time"),
            base(id="2", _ingested_at="2026-06-01 00:00:00", title="Timed")]
    out = {(r.id, r.country): r.title for r in silver(spark, rows).collect()}
    assert out == {("1", "US"): "Old", ("1", "GB"): "Data Engineer", ("2", "US"): "Timed"}


SCORE_CASES = [
    (dict(), 100, 100, 100, "100.00", []),
    (dict(_country=None), 90, 100, 100, "95.00", ["missing_country"]),
    (dict(company="None", location=None), 65, 100, 100, "82.50", ["missing_company", "missing_location"]),
    (dict(salary_min=90000.0, salary_max=50000.0), 100, 75, 100, "92.50", ["salary_min_exceeds_max"]),
    (dict(salary_min=-1.0), 100, 75, 100, "92.50", ["negative_salary"]),
    (dict(salary_min=-1.0, salary_max=None), 100, 100, 100, "100.00", []),
    (dict(salary_min=None, salary_max=None, redirect_url="www.example.com"), 100, "83.33", 100,
     "95.00", ["invalid_url_format"]),
    (dict(title="QA"), 100, 75, 100, "92.50", ["title_too_short"]),
    (dict(title="x" * 201), 100, "92.50", 100, "97.75", ["title_too_long"]),
    (dict(_country="de"), 100, "87.50", 100, "96.25", ["unknown_country_DE"]),
    (dict(company="NONE", location=" nan "), 85, 100, 100, "92.50", ["missing_location"]),
]


@pytest.mark.parametrize("changes,comp,cons,uniq,score,issues", SCORE_CASES)
def test_rule_scores(spark, changes, comp, cons, uniq, score, issues):
    p = one(rules.score_parts(silver(spark, [base(**changes)])))
    assert p.completeness == Decimal(str(comp)).quantize(Decimal("0.01"))
    assert p.consistency == Decimal(str(cons)).quantize(Decimal("0.01"))
    assert p.uniqueness == Decimal(str(uniq)).quantize(Decimal("0.01"))
    h = one(rules.heuristic_score(silver(spark, [base(**changes)])))
    assert h.heuristic_score == Decimal(score)
    assert list(h.rejection_reasons) == issues


def test_everything_but_id_null_scores_50(spark):
    row = {k: None for k in base()} | dict(id="9", _source="jobs_api", source_key="k",
                                           batch_date=base()["batch_date"])
    out = one(rules.evaluate_adhoc(frame(spark, [row])))
    assert out.score == Decimal("50.00")
    assert list(out.issues) == ["missing_title", "missing_company", "missing_description",
                                "missing_location", "missing_country"]
    assert out.passed is False


def test_second_row_with_same_id_scores_80(spark):
    rows = [base(), base(_country="gb")]
    scores = {r.country: r for r in rules.heuristic_score(silver(spark, rows)).collect()}
    assert scores["US"].heuristic_score == Decimal("80.00")
    assert list(scores["US"].rejection_reasons) == ["duplicate_id_in_batch"]
    assert scores["GB"].heuristic_score == Decimal("100.00")


def test_uniqueness_prefers_null_country(spark):
    rows = [base(_country="us"), base(_country=None)]
    parts = {r.country: r.uniqueness for r in rules.score_parts(silver(spark, rows)).collect()}
    assert parts[None] == Decimal("100.00") and parts["US"] == Decimal("0.00")


def test_summary_bands(spark):
    from pyspark.sql import functions as F
    scores = spark.createDataFrame(
        [(base()["batch_date"], Decimal(s)) for s in ("49.99", "50.00", "59.99", "79.99", "80.00")],
        "batch_date date, heuristic_score decimal(5,2)")
    r = one(rules.heuristic_summary(scores))
    assert (r.scored, r.below_threshold, r.low, r.medium, r.high) == (5, 3, 1, 3, 1)
    assert r.avg_score == Decimal("63.99")
    empty = rules.heuristic_summary(scores.where(F.lit(False)))
    assert empty.count() == 0


def test_null_salary_max_compat_drops_the_row(spark):
    tagged = clean.tagged_rows(frame(spark, [base(salary_max=None)]))
    assert clean.valid(tagged).count() == 1
    assert clean.valid(tagged, compat=True).count() == 0
    assert clean.quarantined(tagged).count() == 0


def test_blank_markup_shortcut_equals_strip_then_trim(spark):
    import random
    import re
    rng = random.Random(11)
    alphabet = [" ", " ", "<", ">", "<p>", "</p>", "a", "\n", "\t", "<b>x</b>", "&amp;"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    stripped = F.regexp_replace(F.col("d"), "<[^>]*>", "")
    rows = df.select("d", F.col("d").rlike(clean.BLANK_MARKUP).alias("fast"),
                     (F.trim(stripped) == "").alias("slow"), stripped.alias("s"),
                     F.regexp_replace(stripped, "<[^>]*>", "").alias("twice")).collect()
    for r in rows:
        assert r.fast == r.slow, r.d
        assert r.s == r.twice and not re.search("<[^>]*>", r.s)
        assert r.s == re.sub("<[^>]*>", "", r.d)
