"""Estimated judge scores: their error, and that no posting's own verdict reaches its estimate."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.operators import judge_estimate
from kestrel.plans import scoring
from kestrel.plans.silver import silver_rows
from kestrel.operators.clean import silver_rows as clean_rows
from tests.rows import base, frame


def test_error_is_near_that_of_the_mean_or_better(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = scoring.judge_estimates(spark, root).checkpoint()
    error = judge_estimate.estimate_error(got).first()
    assert error.judged >= 200 and error.error <= 1.1 * error.error_of_mean
    assert got.where("estimate is null or estimate not between 0 and 100").isEmpty()
    assert got.count() == silver_rows(spark, root).count()


def postings(spark, score_of, n=600):
    """Made-up postings of which those with a salary are judged better."""
    rows = [base(id=str(i), salary_min=None, salary_max=1000.0 if i % 2 else None) for i in range(n)]
    return clean_rows(frame(spark, rows)).withColumn("known_score", score_of)


def test_learns_from_other_postings_only(spark):
    number = F.col("id").cast("int")
    score = F.when(number % 3 > 0, F.when(number % 2 == 1, 90).otherwise(40))
    got = {r.id: r.estimate for r in judge_estimate.estimate_scores(postings(spark, score)).collect()}
    assert min(got[str(i)] for i in range(1, 600, 2)) > max(got[str(i)] for i in range(0, 600, 2)) + 20
    changed = F.when(number == 7, 0).otherwise(score)
    again = {r.id: r.estimate for r in judge_estimate.estimate_scores(postings(spark, changed)).collect()}
    assert again["7"] == got["7"] and again != got


def test_few_or_no_verdicts(spark):
    none = judge_estimate.estimate_scores(postings(spark, F.lit(None).cast("int"), 20)).collect()
    assert len(none) == 20 and {r.estimate for r in none} == {50.0}
    odd = judge_estimate.estimate_scores(postings(spark, F.when(F.col("id") < "5", 70).otherwise(900), 20)).collect()
    assert {r.estimate for r in odd} == {70.0}
    assert judge_estimate.estimate_scores(postings(spark, F.lit(1), 20).where("false")).collect() == []
