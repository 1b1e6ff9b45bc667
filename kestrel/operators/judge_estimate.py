"""Estimates of the judge's score for postings that it never saw.

The judge rates a sample only.  A ridge regression learns from its verdicts how the fields of
a posting move the score.  Postings are dealt into folds by id, and a fold is estimated by a
model of the other folds, so a posting's own verdicts, on any date, never reach its estimate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_blank
from kestrel.operators.rules import completeness, consistency

FOLDS = 5
HASHED_FEATURES = 256
RIDGE = 1.0
NO_SCORE = 50.0           # the estimate where no verdict can teach anything
LEAST_VERDICTS = 100      # with fewer, their mean is the estimate
IN_RANGE = "known_score between 0 and 100"
KEY = ("batch_date", "id", "country")


def posting_features(postings: DataFrame) -> DataFrame:
    """KEY, known_score, fold and the feature vector of Silver rows with ``known_score``."""
    text_size = [F.log1p(F.coalesce(F.length(c), F.lit(0)).cast("double")).alias(f"{c}_size") for c in ("title", "description")]
    rules = consistency(F.col("title"), F.col("country"), F.col("redirect_url"), F.col("salary_min"), F.col("salary_max"))
    numbers = [completeness()[0].cast("double").alias("completeness"), rules[0].cast("double").alias("consistency"), *text_size,
               F.col("salary_max").isNotNull().cast("double").alias("has_salary"), (~is_blank("redirect_url")).cast("double").alias("has_url")]
    names = [F.coalesce(c, F.lit("")).alias(f"{c}_name") for c in ("_source", "country", "seniority")]
    rows = postings.select(*KEY, "known_score", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold"), *numbers, *names)
    hasher = FeatureHasher(inputCols=rows.columns[5:], outputCol="features", numFeatures=HASHED_FEATURES)
    return hasher.transform(rows).select(*KEY, "known_score", "fold", "features")


def estimate_scores(postings: DataFrame) -> DataFrame:
    """(batch_date, id, country, known_score, estimate) of each Silver row with a ``known_score`` or NULL.

    Estimates lie between 0 and 100 and are never NULL.  Known scores outside that range
    teach nothing.
    """
    rows = posting_features(postings).checkpoint()
    known = rows.where(IN_RANGE).withColumn("known_score", F.col("known_score").cast("double"))
    by_fold = {r.fold: (r.n, r.total) for r in known.groupBy("fold").agg(F.count("*").alias("n"), F.sum("known_score").alias("total")).collect()}
    ridge = LinearRegression(featuresCol="features", labelCol="known_score", predictionCol="estimate", regParam=RIDGE, solver="normal")

    def estimated(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        others = [v for k, v in by_fold.items() if k != fold]
        n = sum(v[0] for v in others)
        if n >= LEAST_VERDICTS:
            return ridge.fit(known.where(F.col("fold") != fold)).transform(own)
        return own.withColumn("estimate", F.lit(sum(v[1] for v in others) / n if n else NO_SCORE))

    within = F.greatest(F.lit(0.0), F.least(F.lit(100.0), "estimate")).alias("estimate")
    return reduce(DataFrame.unionByName, map(estimated, range(FOLDS))).select(*KEY, "known_score", within)


def estimate_error(estimates: DataFrame) -> DataFrame:
    """One row: judged postings, the mean absolute error of their estimates, and that of always giving their mean."""
    judged = estimates.where(IN_RANGE)
    mean = judged.agg(F.avg("known_score").alias("mean"))
    return judged.join(F.broadcast(mean)).agg(   # ``mean`` is one row
        F.count("*").alias("judged"), F.avg(F.abs(F.col("estimate") - F.col("known_score"))).alias("error"),
        F.avg(F.abs(F.col("mean") - F.col("known_score"))).alias("error_of_mean"))
