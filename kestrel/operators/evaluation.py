"""The evaluation table: joining the three layers, the composite, and its reports.

The three layers are computed independently and joined by record key, then
written once, so the result does not depend on which layer finishes first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import COMPOSITE_WEIGHTS, DEFAULT_AS_OF, PERIOD_DAYS
from kestrel.functions.numeric import SCORE_TYPE, avg_score, dec

EVAL_KEY = ("record_id", "batch_date", "country")
EVAL_COLUMNS = ("record_id", "batch_date", "source", "country", "heuristic_score",
                "similarity_score", "llm_score", "composite_score", "rejection_reasons",
                "llm_issues", "llm_suggestions")
SCORES = ("heuristic_score", "similarity_score", "llm_score", "composite_score")


def _key_match(left: str, right: str) -> Column:
    """Record-key equality with NULL countries equal."""
    return ((F.col(f"{left}.record_id") == F.col(f"{right}.record_id"))
            & (F.col(f"{left}.batch_date") == F.col(f"{right}.batch_date"))
            & F.col(f"{left}.country").eqNullSafe(F.col(f"{right}.country")))


def current_evaluations(history: DataFrame, count_stamps: bool = False) -> DataFrame:
    """Per record key, the row with the latest evaluated_at (ties: greatest
    composite, then greatest heuristic; NULL scores lose ties).

    A ``row_number() == 1`` window: Spark limits each key to one row per map
    task before the shuffle, and columns a report does not use are pruned
    from the scan.  With ``count_stamps`` the number of distinct evaluated_at
    of the key is added as ``stamps`` (an aggregate over the score columns).
    """
    if count_stamps:
        payload = [c for c in ("source", *SCORES) if c in history.columns]
        order = F.struct(F.col("evaluated_at").alias("t"), F.col("composite_score").alias("c"),
                         F.col("heuristic_score").alias("h"))
        out = history.groupBy(*EVAL_KEY).agg(
            F.max_by(F.struct(*payload), order).alias("_r"),
            F.count_distinct("evaluated_at").alias("stamps"))
        return out.select(*EVAL_KEY, "_r.*", "stamps")
    w = Window.partitionBy(*EVAL_KEY).orderBy(
        F.col("evaluated_at").desc_nulls_last(), F.col("composite_score").desc_nulls_last(),
        F.col("heuristic_score").desc_nulls_last())
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def composite(heuristic: Column, similarity: Column, llm: Column,
              weights=COMPOSITE_WEIGHTS, compat: bool = False,
              renormalise: bool = False) -> Column:
    """Blend for judged rows; a missing heuristic is 50 and a missing similarity 100
    (only NULL is replaced: a 0 stays 0).  Unjudged rows keep the heuristic.

    ``compat=True`` gives the legacy defaults, where a score of 0 (an exact
    duplicate, say) is replaced as if it were missing.
    ``renormalise=True`` instead blends only the layers present, with their
    weights rescaled to sum to one, and applies to unjudged rows as well.
    """
    h_in, s_in, l_in = (c.cast(SCORE_TYPE) for c in (heuristic, similarity, llm))
    wh, ws, wl = (dec(weights[k]) for k in ("heuristic", "similarity", "llm"))
    if renormalise:
        parts = [(h_in, wh), (s_in, ws), (l_in, wl)]
        num = sum((F.coalesce(c * w, dec(0)) for c, w in parts), dec(0))
        den = sum((F.when(c.isNotNull(), w).otherwise(dec(0)) for c, w in parts), dec(0))
        return F.round(num / F.when(den > 0, den), 2).cast(SCORE_TYPE)
    if compat:
        h = F.when(F.coalesce(h_in, dec(0)) != 0, h_in).otherwise(dec(50))
        s = F.when(F.coalesce(s_in, dec(0)) != 0, s_in).otherwise(dec(100))
    else:
        h = F.coalesce(h_in, dec(50))
        s = F.coalesce(s_in, dec(100))
    blended = h * wh + s * ws + l_in * wl
    return F.when(llm.isNotNull(), F.round(blended, 2)).otherwise(heuristic).cast(SCORE_TYPE)


def composite_check(history: DataFrame) -> DataFrame:
    """Recompute each stored composite and flag where the stored value differs."""
    expected = composite(F.col("heuristic_score"), F.col("similarity_score"), F.col("llm_score"))
    return history.select(
        "record_id", "batch_date", "country", "evaluated_at",
        F.col("composite_score").alias("stored"), expected.alias("expected"),
        F.coalesce(F.col("composite_score") == expected, F.lit(False)).alias("matches"))


def heuristic_rows(scores: DataFrame) -> DataFrame:
    """Evaluation rows of the rule layer alone: composite = heuristic, other layers empty."""
    empty = F.array().cast("array<string>")
    return scores.select(
        "record_id", "batch_date", "source", "country", "heuristic_score",
        F.lit(None).cast(SCORE_TYPE).alias("similarity_score"),
        F.lit(None).cast(SCORE_TYPE).alias("llm_score"),
        F.col("heuristic_score").alias("composite_score"),
        "rejection_reasons", empty.alias("llm_issues"), empty.alias("llm_suggestions"))


def attach_similarity(evals: DataFrame, similarity: DataFrame) -> DataFrame:
    """Set similarity_score by record key; unmatched rows keep NULL, composite unchanged."""
    sim = similarity.select("record_id", "batch_date", "country",
                            F.col("similarity_score").alias("_sim"))
    joined = evals.alias("e").join(sim.alias("s"), _key_match("e", "s"), "left")
    cols = [F.col("s._sim").cast(SCORE_TYPE).alias("similarity_score") if c == "similarity_score"
            else F.col(f"e.{c}") for c in evals.columns]
    return joined.select(*cols)


def attach_verdict(evals: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Set the judge columns and the blended composite on judged rows.

    ``verdicts`` holds one row per record key with score, issues and
    suggestions; verdicts without an evaluation row are dropped.
    """
    v = verdicts.select("record_id", "batch_date", "country",
                        F.col("score").alias("_score"), F.col("issues").alias("_issues"),
                        F.col("suggestions").alias("_sugg"))
    joined = evals.alias("e").join(v.alias("v"), _key_match("e", "v"), "left")
    judged = F.col("v._score").isNotNull()
    llm = F.col("v._score").cast(SCORE_TYPE)
    empty = F.array().cast("array<string>")
    repl = {
        "llm_score": F.when(judged, llm).otherwise(F.col("e.llm_score")).cast(SCORE_TYPE),
        "llm_issues": F.when(judged, F.col("v._issues")).otherwise(
            F.coalesce(F.col("e.llm_issues"), empty)),
        "llm_suggestions": F.when(judged, F.col("v._sugg")).otherwise(
            F.coalesce(F.col("e.llm_suggestions"), empty)),
        "composite_score": F.when(judged, composite(F.col("e.heuristic_score"),
                                                    F.col("e.similarity_score"), llm)
                                  ).otherwise(F.col("e.composite_score")),
    }
    return joined.select(*[repl[c].alias(c) if c in repl else F.col(f"e.{c}")
                           for c in EVAL_COLUMNS])


def evaluation_summary(current: DataFrame) -> DataFrame:
    """One line per date across layers."""
    return current.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("similarity_score") < 100).alias("flagged"),
        F.count("llm_score").alias("judged"),
        avg_score("llm_score").alias("avg_llm"),
        avg_score("composite_score").alias("avg_composite"))


def in_period(current: DataFrame, as_of=DEFAULT_AS_OF, period: int = PERIOD_DAYS,
              source: str | None = None) -> DataFrame:
    """Current rows with batch_date >= as_of - period (no upper bound), optionally one source."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    df = current.where(F.col("batch_date") >= F.lit(as_of - _dt.timedelta(days=period)))
    if source is not None:
        df = df.where(F.col("source") == source)
    return df


def period_metrics(current: DataFrame, as_of=DEFAULT_AS_OF, period: int = PERIOD_DAYS,
                   source: str | None = None) -> DataFrame:
    """Mean layer scores, count and below-threshold count over a trailing window."""
    df = in_period(current, as_of, period, source)
    return df.agg(
        avg_score("heuristic_score").alias("avg_heuristic"),
        avg_score("similarity_score").alias("avg_similarity"),
        avg_score("llm_score").alias("avg_llm"),
        avg_score("composite_score").alias("avg_composite"),
        F.count(F.lit(1)).alias("total_evaluated"),
        F.count_if(F.col("composite_score") < 60).alias("below_threshold"))


def score_distribution(current: DataFrame, as_of=DEFAULT_AS_OF, period: int = PERIOD_DAYS,
                       source: str | None = None) -> DataFrame:
    """High (>= 80), medium (60-80) and low (< 60) composite counts; NULL when empty."""
    c = F.col("composite_score")
    df = in_period(current, as_of, period, source)

    def band(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return df.agg(band(c >= 80).alias("high"), band((c >= 60) & (c < 80)).alias("medium"),
                  band(c < 60).alias("low"))


def score_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of composite per date and source.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    n / accuracy) and returns actual scores of the group.
    """
    q = F.percentile_approx(F.col("composite_score").cast("double"), [0.1, 0.5, 0.9], accuracy)
    out = current.groupBy("batch_date", "source").agg(
        F.count("composite_score").alias("n"), q.alias("q"))
    return out.select("batch_date", "source", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def evaluation_trend_daily(history: DataFrame) -> DataFrame:
    """Per date and source: volumes, mean layer scores, failing count and reruns."""
    cur = current_evaluations(history, count_stamps=True)
    return cur.groupBy("batch_date", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        avg_score("heuristic_score").alias("avg_heuristic"),
        avg_score("similarity_score").alias("avg_similarity"),
        avg_score("llm_score").alias("avg_llm"),
        avg_score("composite_score").alias("avg_composite"),
        F.count_if(F.col("composite_score") < 60).alias("below_threshold"),
        F.count_if(F.col("stamps") > 1).alias("reruns"))


def company_quality(current: DataFrame, silver: DataFrame, threshold: float = 60) -> DataFrame:
    """Quality of each company's postings: evaluated rows, mean scores, failing share.

    Current evaluation rows are joined to their Silver postings by record key
    (NULL countries equal); the company key is the lower-cased company, and
    missing companies (NULL, "", "nan", "None") are left out.  A company
    holding a large share of rows is reduced map-side by the aggregate.
    """
    from kestrel.config import MISSING_TOKENS
    from kestrel.functions.text import full_strip
    s = silver.where(F.col("company").isNotNull()
                     & ~full_strip(F.col("company")).isin(*MISSING_TOKENS)).select(
        F.col("id").alias("record_id"), "batch_date", "country",
        F.lower(F.col("company")).alias("company_key"))
    joined = current.alias("e").join(s.alias("s"), _key_match("e", "s"))
    c = F.col("e.composite_score")
    return joined.groupBy(F.col("s.company_key").alias("company_key")).agg(
        F.count(F.lit(1)).alias("evaluated"),
        avg_score(F.col("e.heuristic_score")).alias("avg_heuristic"),
        avg_score(c).alias("avg_composite"),
        F.count_if(c < threshold).alias("failing"),
        (F.count_if(c < threshold) / F.count(F.lit(1))).alias("failing_share"))
