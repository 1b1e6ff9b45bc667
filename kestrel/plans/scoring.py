"""Three-layer evaluation: rule, similarity and judge queries and jobs.

The layers read Silver (or stored vectors and replies) independently and are
joined by record key; the evaluation table is replaced per date in one write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import CAP_RECORDS, JUDGE_SAMPLE_SIZE, JUDGE_SEED, SIMILARITY_THRESHOLD
from kestrel.operators import evaluation as ev
from kestrel.operators import judge, judge_estimate, rules, similarity, word_encoder
from kestrel.operators.embed import embed_distinct, embed_postings
from kestrel.plans.report import report
from kestrel.plans.silver import SILVER_CTE_SQL, avg_half_up_sql, run_dates, run_silver, silver_rows
from kestrel.plans.storage import as_dates, chosen_dates, distinct_dates, read_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables
from kestrel.sources.bronze import only_dates

PART_KEY = ("batch_date", "id", "country")


# --- rule layer ---------------------------------------------------------------------------

def score_completeness(spark: SparkSession, root: str, dates=None) -> DataFrame:
    p = rules.score_parts(silver_rows(spark, root, dates))
    return p.select(*PART_KEY, "completeness", F.col("completeness_issues").alias("issues"))


def score_consistency(spark: SparkSession, root: str, dates=None) -> DataFrame:
    p = rules.score_parts(silver_rows(spark, root, dates))
    return p.select(*PART_KEY, "consistency", F.col("consistency_issues").alias("issues"))


def score_uniqueness(spark: SparkSession, root: str, dates=None) -> DataFrame:
    p = rules.score_parts(silver_rows(spark, root, dates))
    return p.select(*PART_KEY, "uniqueness", F.col("uniqueness_issues").alias("issues"))


def heuristic_score(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Rule score and reasons of every Silver row."""
    return rules.heuristic_score(silver_rows(spark, root, dates))


def heuristic_summary(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Rule-score bands of each run date, also of those without Silver rows."""
    scores = rules.heuristic_score(silver_rows(spark, root, dates))
    return rules.heuristic_summary(scores, run_dates(spark, root, dates))


def evaluate_adhoc(spark: SparkSession, root: str) -> DataFrame:
    """Rule-layer score of every Bronze row as stored, each scored alone."""
    return rules.evaluate_adhoc(tables.bronze(spark, root))


def evaluation_path(warehouse: str) -> str:
    return f"{warehouse}/evaluation"


def _write_evaluations(rows: DataFrame, warehouse: str, dates, clock) -> DataFrame:
    spark = rows.sparkSession
    stamped = rows.select(*ev.EVAL_COLUMNS, F.lit(clock).cast("timestamp").alias("evaluated_at"))
    replace_dates(stamped, evaluation_path(warehouse), dates)
    return read_dates(spark, evaluation_path(warehouse), stamped.schema, dates)


def heuristic_job(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Score each run date's Silver on the rule layer and replace its evaluation rows."""
    wh = warehouse_dir(spark, root)
    bronze = tables.bronze(spark, root)
    dates = chosen_dates(dates, bronze)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    silver = run_silver(bronze, wh, dates, clock, fail_on_empty=False).silver
    rows = ev.heuristic_rows(rules.heuristic_score(silver))
    written = _write_evaluations(rows, wh, dates, clock).select(*ev.EVAL_COLUMNS)
    report("heuristic", rules.heuristic_summary(written))
    return written


# --- similarity layer ---------------------------------------------------------------------

def _vectors(spark, root):
    return tables.posting_vectors(spark, root)


def embedding_text(spark: SparkSession, root: str, dates=None) -> DataFrame:
    return similarity.embedding_text(silver_rows(spark, root, dates))


def exact_text_duplicates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    return similarity.exact_text_duplicates(similarity.embedding_text(silver_rows(spark, root, dates)))


def cosine_pairs(spark: SparkSession, root: str, threshold: float = SIMILARITY_THRESHOLD,
                 dates=None) -> DataFrame:
    return similarity.cosine_pairs(_vectors(spark, root), threshold, as_dates(dates))


def nearest_neighbor(spark: SparkSession, root: str, dates=None) -> DataFrame:
    return similarity.nearest_neighbor(_vectors(spark, root), as_dates(dates))


def similarity_score(spark: SparkSession, root: str, threshold: float = SIMILARITY_THRESHOLD,
                     dates=None) -> DataFrame:
    nn = similarity.nearest_neighbor(_vectors(spark, root), as_dates(dates))
    return similarity.similarity_score(nn, threshold)


def similarity_summary(spark: SparkSession, root: str,
                       threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    return similarity.similarity_summary(similarity_score(spark, root, threshold), threshold)


def cap_records(spark: SparkSession, root: str, n: int = CAP_RECORDS,
                threshold: float = SIMILARITY_THRESHOLD, dates=None) -> DataFrame:
    return similarity.cap_records(_vectors(spark, root), n, threshold, as_dates(dates))


def approx_similar_pairs(spark: SparkSession, root: str, threshold: float = SIMILARITY_THRESHOLD,
                         dates=None, seed: int = 42) -> DataFrame:
    return similarity.approx_similar_pairs(_vectors(spark, root), threshold, as_dates(dates), seed=seed)


def duplicate_clusters(spark: SparkSession, root: str, threshold: float = SIMILARITY_THRESHOLD,
                       dates=None) -> DataFrame:
    return similarity.duplicate_clusters(
        similarity.cosine_pairs(_vectors(spark, root), threshold, as_dates(dates)))


def attach_similarity(spark: SparkSession, root: str, dates=None,
                      threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Rule-layer evaluation rows with their similarity score attached."""
    dates = as_dates(dates)
    evals = ev.heuristic_rows(rules.heuristic_score(silver_rows(spark, root, dates)))
    sim = similarity_score(spark, root, threshold, dates)
    out = ev.attach_similarity(evals, sim)
    return out.select("record_id", "batch_date", "source", "country", "heuristic_score",
                      "similarity_score", "composite_score", "rejection_reasons")


def similarity_job(spark: SparkSession, root: str, dates=None,
                   threshold: float = SIMILARITY_THRESHOLD, clock=None) -> DataFrame:
    """Score near-duplicates from stored vectors and set them on the evaluation rows.

    Evaluation rows without a vector keep NULL; scores of records without an
    evaluation row are returned but not stored.
    """
    wh = warehouse_dir(spark, root)
    vectors = _vectors(spark, root)
    dates = chosen_dates(dates, vectors)
    scores = similarity.similarity_score(similarity.nearest_neighbor(vectors, dates), threshold)
    scores = scores.checkpoint()
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    current = _evaluations_to_update(spark, root, wh, dates, clock)
    updated = ev.attach_similarity(current, scores).checkpoint()
    _write_evaluations(updated, wh, dates, clock)
    report("similarity", similarity.similarity_summary(scores, threshold))
    return scores


def similarity_from_silver(spark: SparkSession, root: str, dates=None, encoder=None,
                           threshold: float = SIMILARITY_THRESHOLD, clock=None) -> DataFrame:
    """Score near-duplicates from the Silver postings' own texts and set them on the evaluation rows.

    ``encoder`` is an encoder factory (see ``operators.embed``); each distinct text is
    encoded once.  Stored vectors are not read.
    """
    wh = warehouse_dir(spark, root)
    dates = chosen_dates(dates, tables.bronze(spark, root))
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    texts = similarity.embedding_text(silver_rows(spark, root, dates)).checkpoint()
    scores = similarity.similarity_score(similarity.nearest_from_latest(embed_postings(texts, encoder)), threshold).checkpoint()
    current = _evaluations_to_update(spark, root, wh, dates, clock)
    _write_evaluations(ev.attach_similarity(current, scores).checkpoint(), wh, dates, clock)
    report("similarity", similarity.similarity_summary(scores, threshold))
    return scores


def _evaluations_to_update(spark, root, warehouse: str, dates, clock) -> DataFrame:
    """Stored evaluation rows of the run dates; a date that has none gets its rule scores."""
    stored = read_dates(spark, evaluation_path(warehouse), EVAL_SCHEMA, dates).select(*ev.EVAL_COLUMNS)
    missing = sorted(set(dates) - set(distinct_dates(stored)))
    if not missing:
        return stored
    silver = run_silver(tables.bronze(spark, root), warehouse, missing, clock, fail_on_empty=False).silver
    return stored.unionByName(ev.heuristic_rows(rules.heuristic_score(silver)))


EVAL_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("batch_date", T.DateType()),
    T.StructField("source", T.StringType()), T.StructField("country", T.StringType()),
    *[T.StructField(c, T.DecimalType(5, 2)) for c in ev.SCORES],
    *[T.StructField(c, T.ArrayType(T.StringType()))
      for c in ("rejection_reasons", "llm_issues", "llm_suggestions")],
    T.StructField("evaluated_at", T.TimestampType())])


# --- judge layer ----------------------------------------------------------------------------

def judge_sample(spark: SparkSession, root: str, dates=None, n: int = JUDGE_SAMPLE_SIZE,
                 seed: int = JUDGE_SEED) -> DataFrame:
    return judge.judge_sample(silver_rows(spark, root, dates), n, seed)


def judge_prompt(spark: SparkSession, root: str, dates=None) -> DataFrame:
    return judge.judge_prompt(silver_rows(spark, root, dates))


def parse_verdict(spark: SparkSession, root: str) -> DataFrame:
    return judge.parse_verdict(tables.judge_replies(spark, root))


def judge_summary(spark: SparkSession, root: str) -> DataFrame:
    return judge.judge_summary(tables.judge_replies(spark, root))


def judge_provider_stats(spark: SparkSession, root: str) -> DataFrame:
    return judge.judge_provider_stats(tables.judge_replies(spark, root))


def sampled_prompts(silver: DataFrame, n: int = JUDGE_SAMPLE_SIZE, seed: int = JUDGE_SEED) -> DataFrame:
    chosen = judge.judge_sample(silver, n, seed).alias("chosen")
    prompts = judge.judge_prompt(silver)
    same = [prompts[c].eqNullSafe(chosen[c]) for c in ("batch_date", "id", "country")]
    return prompts.join(chosen, same, "left_semi")


def judge_invoke(spark: SparkSession, root: str, dates=None, providers=(),
                 n: int = JUDGE_SAMPLE_SIZE, seed: int = JUDGE_SEED) -> DataFrame:
    """Judge the sampled prompts: recorded replies are replayed, the rest go to ``providers``.

    The result is the raw-reply table of the sample (one row per call).
    """
    prompts = sampled_prompts(silver_rows(spark, root, dates), n, seed)
    recorded = tables.judge_replies(spark, root)
    hits, misses = judge.replay_provider(recorded, prompts)
    live = judge.judge_invoke(misses, providers)
    cols = ["record_id", "country", "batch_date", "provider", "model", "prompt_hash", "attempt",
            "called_at", "latency_ms", "error", "reply"]
    return hits.select(*cols).unionByName(live.select(*cols))


def judge_cache_hits(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Per run date: Silver postings, those with a recorded reply, and those that need a live call."""
    replies = only_dates(tables.judge_replies(spark, root), as_dates(dates)).where("error is null")
    r = replies.select("batch_date", "record_id", "country", F.lit(True).alias("hit")).distinct().alias("r")
    s = silver_rows(spark, root, dates).select("batch_date", "id", "country").alias("s")
    counts = (s.join(r, (F.col("s.batch_date") == F.col("r.batch_date")) & (F.col("s.id") == F.col("r.record_id"))
                     & F.col("s.country").eqNullSafe(F.col("r.country")), "left")
              .groupBy("s.batch_date").agg(F.count("*").alias("postings"), F.count("r.hit").alias("recorded")))
    zero = F.lit(0).cast("bigint")
    return run_dates(spark, root, dates).join(counts, "batch_date", "left").select(
        "batch_date", F.coalesce("postings", zero).alias("postings"), F.coalesce("recorded", zero).alias("recorded"),
        F.coalesce(F.col("postings") - F.col("recorded"), zero).alias("live"))


def judge_estimates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """The judge's score of every Silver posting where it is known, and an estimate learned from the others' verdicts.

    Verdicts of all dates teach, also with ``dates`` given.  The error on judged postings is reported.
    """
    v = judge.current_verdicts(tables.judge_replies(spark, root)).where("status = 'ok'").select(*judge.VERDICT_KEY, "score").alias("v")
    s = silver_rows(spark, root).alias("s")
    same = ((F.col("s.batch_date") == F.col("v.batch_date")) & (F.col("s.id") == F.col("v.record_id"))
            & F.col("s.country").eqNullSafe(F.col("v.country")))
    estimates = judge_estimate.estimate_scores(s.join(v, same, "left").select("s.*", F.col("v.score").alias("known_score"))).checkpoint()
    report("judge estimates", judge_estimate.estimate_error(estimates))
    return only_dates(estimates, as_dates(dates))


def attach_verdict(spark: SparkSession, root: str, dates=None,
                   threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Evaluation rows of all three layers: rules, similarity and stored judge verdicts."""
    dates = as_dates(dates)
    evals = ev.heuristic_rows(rules.heuristic_score(silver_rows(spark, root, dates)))
    sim = similarity_score(spark, root, threshold, dates)
    replies = only_dates(tables.judge_replies(spark, root), dates)
    verdicts = judge.current_verdicts(replies)
    return ev.attach_verdict(ev.attach_similarity(evals, sim), verdicts)


def judge_job(spark: SparkSession, root: str, dates=None, providers=(), clock=None,
              n: int = JUDGE_SAMPLE_SIZE, seed: int = JUDGE_SEED) -> DataFrame:
    """Sample each run date, judge it (replaying recorded replies, then ``providers``),
    keep the raw replies, and set the verdicts on the evaluation rows."""
    wh = warehouse_dir(spark, root)
    bronze = tables.bronze(spark, root)
    dates = chosen_dates(dates, bronze)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    calls = judge_invoke(spark, root, dates, providers, n, seed)
    calls = calls.withColumn("reply_id", F.xxhash64("record_id", "country", "batch_date",
                                                     "provider", "called_at"))
    replace_dates(calls, f"{wh}/judge_calls", dates)
    stored = read_dates(spark, f"{wh}/judge_calls", calls.schema, dates)
    verdicts = judge.current_verdicts(stored)
    current = _evaluations_to_update(spark, root, wh, dates, clock)
    updated = ev.attach_verdict(current, verdicts).checkpoint()
    return _write_evaluations(updated, wh, dates, clock).select(*ev.EVAL_COLUMNS)


def evaluation_rows(silver: DataFrame, vectors: DataFrame, replies: DataFrame, dates,
                    threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """All three layers of the run dates joined by record key."""
    evals = ev.heuristic_rows(rules.heuristic_score(silver))
    sim = similarity.similarity_score(similarity.nearest_neighbor(vectors, dates), threshold)
    verdicts = judge.current_verdicts(only_dates(replies, dates))
    return ev.attach_verdict(ev.attach_similarity(evals, sim), verdicts)


def run_evaluation(spark: SparkSession, root: str, warehouse: str, dates, clock,
                   silver: DataFrame | None = None) -> DataFrame:
    if silver is None:
        silver = run_silver(tables.bronze(spark, root), warehouse, dates, clock,
                            fail_on_empty=False).silver
    rows = evaluation_rows(silver, _vectors(spark, root), tables.judge_replies(spark, root), dates)
    return _write_evaluations(rows, warehouse, dates, clock)


def evaluation_job(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Score each run date on all three layers and write its evaluation rows once."""
    wh = warehouse_dir(spark, root)
    bronze = tables.bronze(spark, root)
    dates = chosen_dates(dates, bronze)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    written = run_evaluation(spark, root, wh, dates, clock)
    report("evaluation", ev.evaluation_summary(written))
    return written.select(*ev.EVAL_COLUMNS)


# --- reports over the evaluation table ------------------------------------------------------

def _current(spark, root) -> DataFrame:
    return ev.current_evaluations(tables.evaluation_history(spark, root))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    return ev.composite_check(tables.evaluation_history(spark, root))


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_summary(_current(spark, root))


def period_metrics(spark: SparkSession, root: str, as_of=None, period: int | None = None,
                   source: str | None = None) -> DataFrame:
    kw = {k: v for k, v in (("as_of", as_of), ("period", period)) if v is not None}
    return ev.period_metrics(_current(spark, root), source=source, **kw)


def score_distribution(spark: SparkSession, root: str, as_of=None, period: int | None = None,
                       source: str | None = None) -> DataFrame:
    kw = {k: v for k, v in (("as_of", as_of), ("period", period)) if v is not None}
    return ev.score_distribution(_current(spark, root), source=source, **kw)


def score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ev.score_quantiles(_current(spark, root))


def evaluation_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_trend_daily(tables.evaluation_history(spark, root))


def embed_texts(spark: SparkSession, root: str, dates=None, encoder=None) -> DataFrame:
    """Encode each distinct embedding text of the run dates' Silver (see ``similarity.embed``)."""
    texts = similarity.embedding_text(silver_rows(spark, root, dates))
    return embed_distinct(texts, encoder)


def learned_encoder(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Learn an encoder from the postings' texts, keep its word weights, and encode each distinct text with it."""
    texts = embedding_text(spark, root, dates).groupBy("text").agg(F.count("*").alias("postings"))
    path = f"{warehouse_dir(spark, root)}/word_weights"
    word_encoder.learn_weights(texts).write.mode("overwrite").parquet(path)
    return word_encoder.encode(texts, spark.read.parquet(path))



# --- reference SQL (DuckDB) --------------------------------------------------------------

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(expr: str) -> str:
    return f"({expr} IS NULL OR {_strip(expr)} IN ('', 'nan', 'None'))"


def _rule_columns(title, company, desc, location, country, url, smin, smax) -> str:
    """SQL select list of completeness, consistency and their issue lists."""
    comp = " + ".join(f"CASE WHEN {_missing(e)} THEN 0 ELSE {p} END" for e, p in
                      ((title, 30), (company, 20), (desc, 25), (location, 15), (country, 10)))
    comp_issues = "list_filter([" + ", ".join(
        f"CASE WHEN {_missing(e)} THEN 'missing_{n}' END" for e, n in
        ((title, "title"), (company, "company"), (desc, "description"), (location, "location"),
         (country, "country"))) + "], lambda x: x IS NOT NULL)"
    sal = f"({smin} IS NOT NULL AND {smax} IS NOT NULL)"
    neg = f"({sal} AND ({smin} < 0 OR {smax} < 0))"
    inv = f"({sal} AND NOT {neg} AND {smin} > {smax})"
    urlc = f"coalesce({_strip(url)} <> '', false)"
    badu = f"({urlc} AND NOT starts_with({url}, 'http'))"
    tc = f"coalesce({_strip(title)} <> '', false)"
    short = f"({tc} AND length({_strip(title)}) < 3)"
    long_ = f"({tc} AND length({_strip(title)}) > 200)"
    cc = f"coalesce({_strip(country)} <> '', false)"
    unk = f"({cc} AND upper({country}) NOT IN ('US', 'GB', 'BR', 'AT', 'REMOTE', 'XX'))"
    checks = f"({sal}::INT + {urlc}::INT + {tc}::INT + {cc}::INT)"
    pen = (f"(CASE WHEN {neg} OR {inv} THEN 1.0 ELSE 0 END + CASE WHEN {badu} THEN 0.5 ELSE 0 END"
           f" + CASE WHEN {short} THEN 1.0 ELSE 0 END + CASE WHEN {long_} THEN 0.3 ELSE 0 END"
           f" + CASE WHEN {unk} THEN 0.5 ELSE 0 END)")
    cons = (f"CASE WHEN {checks} = 0 THEN 100 ELSE greatest(round(CAST(({checks} * 100 - {pen} * 100)"
            f" AS DECIMAL(18,6)) / {checks}, 2), 0) END")
    cons_issues = ("list_filter([" + f"CASE WHEN {neg} THEN 'negative_salary' END, "
                   f"CASE WHEN {inv} THEN 'salary_min_exceeds_max' END, "
                   f"CASE WHEN {badu} THEN 'invalid_url_format' END, "
                   f"CASE WHEN {short} THEN 'title_too_short' END, "
                   f"CASE WHEN {long_} THEN 'title_too_long' END, "
                   f"CASE WHEN {unk} THEN 'unknown_country_' || {country} END], lambda x: x IS NOT NULL)")
    return (f"CAST({comp} AS DECIMAL(5,2)) AS completeness, {comp_issues} AS completeness_issues, "
            f"CAST({cons} AS DECIMAL(5,2)) AS consistency, {cons_issues} AS consistency_issues")


RULE_PARTS_CTE_SQL = SILVER_CTE_SQL + f""",
parts AS (
  SELECT batch_date, id, country, _source,
         {_rule_columns('title', 'company', 'description', 'location', 'country', 'redirect_url',
                        'salary_min', 'salary_max')},
         CASE WHEN row_number() OVER (PARTITION BY batch_date, id ORDER BY country NULLS FIRST) = 1
              THEN 100.00 ELSE 0.00 END::DECIMAL(5,2) AS uniqueness
  FROM silver),
scores AS (
  SELECT id AS record_id, batch_date, coalesce(_source, 'unknown') AS source, country,
         round(completeness * 0.5 + consistency * 0.3 + uniqueness * 0.2, 2)::DECIMAL(5,2) AS heuristic_score,
         completeness_issues || consistency_issues
           || CASE WHEN uniqueness = 0 THEN ['duplicate_id_in_batch'] ELSE [] END AS rejection_reasons
  FROM parts)
"""

SCORE_COMPLETENESS_SQL = "WITH " + RULE_PARTS_CTE_SQL + """
SELECT batch_date, id, country, completeness, completeness_issues AS issues FROM parts
"""

SCORE_CONSISTENCY_SQL = "WITH " + RULE_PARTS_CTE_SQL + """
SELECT batch_date, id, country, consistency, consistency_issues AS issues FROM parts
"""

SCORE_UNIQUENESS_SQL = "WITH " + RULE_PARTS_CTE_SQL + """
SELECT batch_date, id, country, uniqueness,
       CASE WHEN uniqueness = 0 THEN ['duplicate_id_in_batch'] ELSE [] END AS issues FROM parts
"""

HEURISTIC_SCORE_SQL = "WITH " + RULE_PARTS_CTE_SQL + "SELECT * FROM scores"

HEURISTIC_SUMMARY_SQL = "WITH " + RULE_PARTS_CTE_SQL + """
SELECT batch_date, count(heuristic_score) AS scored, coalesce(""" + avg_half_up_sql("heuristic_score") + """, 0)::DECIMAL(5,2) AS avg_score,
       count(*) FILTER (WHERE heuristic_score < 60) AS below_threshold,
       count(*) FILTER (WHERE heuristic_score < 50) AS low,
       count(*) FILTER (WHERE heuristic_score >= 50 AND heuristic_score < 80) AS medium,
       count(*) FILTER (WHERE heuristic_score >= 80) AS high
FROM (SELECT DISTINCT batch_date FROM bronze_postings) LEFT JOIN scores USING (batch_date) GROUP BY batch_date
"""

EVALUATE_ADHOC_SQL = f"""
WITH raw AS (
  SELECT id, source_key, batch_date, title, company, description, location, _country, redirect_url,
         CASE WHEN isnan(salary_min) THEN NULL ELSE salary_min END AS smin,
         CASE WHEN isnan(salary_max) THEN NULL ELSE salary_max END AS smax
  FROM bronze_postings),
p AS (
  SELECT id, source_key, batch_date,
         {_rule_columns('title', 'company', 'description', 'location', '_country', 'redirect_url',
                        'smin', 'smax')}
  FROM raw)
SELECT id, source_key, batch_date,
       round(completeness * 0.5 + consistency * 0.3 + 20, 2)::DECIMAL(5,2) AS score,
       completeness_issues || consistency_issues AS issues,
       round(completeness * 0.5 + consistency * 0.3 + 20, 2) >= 60 AS passed
FROM p
"""

EMBEDDING_TEXT_SQL = "WITH " + SILVER_CTE_SQL + f"""
SELECT batch_date, id, country,
       {_strip(f"{_strip('coalesce(title, chr(0)[1:0])')} || '. ' || substr({_strip('coalesce(description, chr(0)[1:0])')}, 1, 200)")} AS text
FROM silver
"""

EXACT_TEXT_DUPLICATES_SQL = "WITH " + SILVER_CTE_SQL + f""",
texts AS (
  SELECT batch_date, id,
         {_strip(f"{_strip('coalesce(title, chr(0)[1:0])')} || '. ' || substr({_strip('coalesce(description, chr(0)[1:0])')}, 1, 200)")} AS text
  FROM silver)
SELECT batch_date, text, count(*) AS members, list_sort(list(id) FILTER (WHERE id IS NOT NULL)) AS record_ids
FROM texts GROUP BY ALL HAVING count(*) >= 2
"""

CURRENT_EVALUATIONS_CTE_SQL = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, batch_date, country
             ORDER BY evaluated_at DESC, composite_score DESC NULLS LAST,
                      heuristic_score DESC NULLS LAST) AS rn
    FROM evaluation_history) WHERE rn = 1)
"""

COMPOSITE_SCORE_SQL = """
SELECT record_id, batch_date, country, evaluated_at, composite_score AS stored,
       CASE WHEN llm_score IS NOT NULL
            THEN round(coalesce(heuristic_score, 50) * 0.40 + coalesce(similarity_score, 100) * 0.25
                       + llm_score * 0.35, 2)
            ELSE heuristic_score END::DECIMAL(5,2) AS expected,
       coalesce(composite_score = CASE WHEN llm_score IS NOT NULL
            THEN round(coalesce(heuristic_score, 50) * 0.40 + coalesce(similarity_score, 100) * 0.25
                       + llm_score * 0.35, 2)
            ELSE heuristic_score END, false) AS matches
FROM evaluation_history
"""

EVALUATION_SUMMARY_SQL = "WITH " + CURRENT_EVALUATIONS_CTE_SQL + """
SELECT batch_date, count(*) AS scored, count(*) FILTER (WHERE similarity_score < 100) AS flagged,
       count(llm_score) AS judged, """ + avg_half_up_sql("llm_score") + """::DECIMAL(5,2) AS avg_llm,
       """ + avg_half_up_sql("composite_score") + """::DECIMAL(5,2) AS avg_composite
FROM current_rows GROUP BY batch_date
"""

PERIOD_METRICS_SQL = "WITH " + CURRENT_EVALUATIONS_CTE_SQL + """
SELECT """ + avg_half_up_sql("heuristic_score") + """::DECIMAL(5,2) AS avg_heuristic,
       """ + avg_half_up_sql("similarity_score") + """::DECIMAL(5,2) AS avg_similarity,
       """ + avg_half_up_sql("llm_score") + """::DECIMAL(5,2) AS avg_llm,
       """ + avg_half_up_sql("composite_score") + """::DECIMAL(5,2) AS avg_composite,
       count(*) AS total_evaluated, count(*) FILTER (WHERE composite_score < 60) AS below_threshold
FROM current_rows WHERE batch_date >= DATE '2026-06-09' - INTERVAL 7 DAY
"""

SCORE_DISTRIBUTION_SQL = "WITH " + CURRENT_EVALUATIONS_CTE_SQL + """
SELECT sum(CASE WHEN composite_score >= 80 THEN 1 ELSE 0 END)::BIGINT AS high,
       sum(CASE WHEN composite_score >= 60 AND composite_score < 80 THEN 1 ELSE 0 END)::BIGINT AS medium,
       sum(CASE WHEN composite_score < 60 THEN 1 ELSE 0 END)::BIGINT AS low
FROM current_rows WHERE batch_date >= DATE '2026-06-09' - INTERVAL 7 DAY
"""

EVALUATION_TREND_DAILY_SQL = "WITH " + CURRENT_EVALUATIONS_CTE_SQL + """,
stamps AS (SELECT record_id, batch_date, country, count(DISTINCT evaluated_at) AS n
           FROM evaluation_history GROUP BY ALL)
SELECT c.batch_date, c.source, count(*) AS rows,
       """ + avg_half_up_sql("heuristic_score") + """::DECIMAL(5,2) AS avg_heuristic,
       """ + avg_half_up_sql("similarity_score") + """::DECIMAL(5,2) AS avg_similarity,
       """ + avg_half_up_sql("llm_score") + """::DECIMAL(5,2) AS avg_llm,
       """ + avg_half_up_sql("composite_score") + """::DECIMAL(5,2) AS avg_composite,
       count(*) FILTER (WHERE composite_score < 60) AS below_threshold,
       count(*) FILTER (WHERE s.n > 1) AS reruns
FROM current_rows c JOIN stamps s ON c.record_id = s.record_id AND c.batch_date = s.batch_date
     AND c.country IS NOT DISTINCT FROM s.country
GROUP BY c.batch_date, c.source
"""


def company_quality(spark: SparkSession, root: str, threshold: float = 60) -> DataFrame:
    """Per company: evaluated postings, mean rule and composite scores, failing share."""
    return ev.company_quality(_current(spark, root), silver_rows(spark, root), threshold)


COMPANY_QUALITY_SQL = "WITH " + SILVER_CTE_SQL + "," + CURRENT_EVALUATIONS_CTE_SQL + f""",
joined AS (
  SELECT lower(s.company) AS company_key, c.heuristic_score, c.composite_score
  FROM current_rows c JOIN silver s
    ON s.id = c.record_id AND s.batch_date = c.batch_date AND s.country IS NOT DISTINCT FROM c.country
  WHERE s.company IS NOT NULL AND {_strip('s.company')} NOT IN ('', 'nan', 'None'))
SELECT company_key, count(*) AS evaluated,
       """ + avg_half_up_sql("heuristic_score") + """::DECIMAL(5,2) AS avg_heuristic,
       """ + avg_half_up_sql("composite_score") + """::DECIMAL(5,2) AS avg_composite,
       count(*) FILTER (WHERE composite_score < 60) AS failing,
       count(*) FILTER (WHERE composite_score < 60) / count(*) AS failing_share
FROM joined GROUP BY company_key
"""
