"""Language-model judge: sampling, prompts, provider calls and verdict parsing.

Provider calls are the only side effect.  They run in ``mapInPandas`` over a
repartitioned sample, so concurrency is the partition count, and their raw
replies are kept as a table; parsing, verdict choice and blending are column
expressions over that table, so a rerun never has to call a model again.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import Future
from concurrent.futures import TimeoutError as FutureTimeout
from collections.abc import Callable, Sequence
from threading import Thread

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import JUDGE_SAMPLE_SIZE, JUDGE_SEED
from kestrel.functions.json import field, json_type, strict_object
from kestrel.functions.numeric import avg_score
from kestrel.functions.text import full_strip

VERDICT_KEY = ("record_id", "country", "batch_date")

# Opening line of every prompt; the rubric travels as the system prompt.
PROMPT_HEADING = "Assess the quality of the job posting below."
SYSTEM_PROMPT = (
    "You review job postings for a data-quality platform. Judge how clear the title is, "
    "how useful the description is, how complete the posting is and whether it is relevant "
    "to its audience. Reply with JSON only, in the form "
    '{"score": <integer 0-100>, "issues": [<short strings>], "suggestions": [<short strings>]}. '
    "Anchor the score as follows: 0 means unusable, 60 acceptable, 80 good and 100 flawless."
)


# --- sampling and prompts ---------------------------------------------------------------

def judge_sample(silver: DataFrame, n: int = JUDGE_SAMPLE_SIZE, seed: int = JUDGE_SEED) -> DataFrame:
    """A uniform, repeatable sample of min(n, rows) Silver keys per date.

    Rows are ranked by a seeded hash of their key, which is a uniform random
    order that depends only on the key, not on partitioning or row order.
    The ``row_number <= n`` filter is planned as a per-partition group limit,
    so each map task forwards at most n rows per date.
    """
    h = F.xxhash64(F.lit(seed), F.col("id"), F.col("country"), F.col("batch_date"))
    w = Window.partitionBy("batch_date").orderBy(h, F.asc_nulls_first("id"),
                                                 F.asc_nulls_first("country"))
    return (silver.select("id", "country", "batch_date")
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn"))


def _na(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("N/A"))


def salary_text(smin: Column, smax: Column) -> Column:
    """$min - $max, From $min with only a minimum, else Not provided."""
    fmt_min = F.concat(F.lit("$"), F.format_number(smin, 0))
    fmt_max = F.concat(F.lit("$"), F.format_number(smax, 0))
    return (F.when(smin.isNotNull() & smax.isNotNull(), F.concat(fmt_min, F.lit(" - "), fmt_max))
            .when(smin.isNotNull(), F.concat(F.lit("From "), fmt_min))
            .otherwise(F.lit("Not provided")))


def judge_prompt(silver: DataFrame, heading: str = PROMPT_HEADING) -> DataFrame:
    """The per-record prompt: six labelled fields with fixed truncation."""
    fields = silver.select(
        "batch_date", "id", "country",
        _na(F.substring("title", 1, 200)).alias("title_field"),
        _na(F.substring("company", 1, 100)).alias("company_field"),
        _na(F.col("country")).alias("country_field"),
        _na(F.col("seniority")).alias("seniority_field"),
        salary_text(F.col("salary_min"), F.col("salary_max")).alias("salary_field"),
        _na(F.substring("description", 1, 500)).alias("description_field"))
    prompt = F.concat(
        F.lit(heading + "\n\n"),
        F.lit("Title: "), F.col("title_field"), F.lit("\n"),
        F.lit("Company: "), F.col("company_field"), F.lit("\n"),
        F.lit("Country: "), F.col("country_field"), F.lit("\n"),
        F.lit("Seniority: "), F.col("seniority_field"), F.lit("\n"),
        F.lit("Salary: "), F.col("salary_field"), F.lit("\n"),
        F.lit("Description: "), F.col("description_field"))
    return fields.withColumn("prompt", prompt)


# --- parsing ----------------------------------------------------------------------------

def _cut_fenced(text: Column) -> Column:
    """Inside a code fence, keep the span from the first { to the last }."""
    start = F.instr(text, "{")
    end = F.length(text) - F.instr(F.reverse(text), "}") + 1
    cut = F.when(F.instr(F.reverse(text), "}") == 0, F.lit("")) \
        .when(end < start, F.lit("")) \
        .otherwise(F.substring(text, start, end - start + 1))
    return F.when(text.contains("```") & (start > 0), cut).otherwise(text)


def _list_items(v: Column, t: Column) -> Column:
    """issues/suggestions items: absent -> [], array -> items as text, string -> [it]; else NULL."""
    return (F.when(v.isNull(), F.array().cast("array<string>"))
            .when(t == "array", F.try_variant_get(v, "$", "array<string>"))
            .when(t == "string", F.array(F.try_variant_get(v, "$", "string"))))


def parse_replies(df: DataFrame, reply: str = "reply", error: str = "error") -> DataFrame:
    """Add score (int), issues, suggestions and status parsed from raw judge replies.

    A failed call gives 50 and llm_unavailable.  Otherwise the stripped reply
    (cut to its braces when fenced) must be one strict JSON object.  A numeric
    score truncates toward zero (an integer cast, not rounding), a string of
    digits is read as an integer, absent means 50; scores are not clamped but
    must be below 1000 in size.  Lists may be absent (empty), arrays or one
    string.  Anything else gives 50 and llm_parse_error.

    Each step is its own projection, so every intermediate (the parsed JSON,
    each field's type) is computed once per row.
    """
    tmp = ["_stripped", "_txt", "_obj", "_sv", "_iv", "_gv", "_st", "_it", "_gt", "_num", "_iss",
           "_sug", "_ok"]
    staged = (df
              .withColumn("_stripped", full_strip(F.col(reply)))
              .withColumn("_txt", _cut_fenced(F.col("_stripped")))
              .withColumn("_obj", strict_object(F.col("_txt")))
              .withColumn("_ok", F.col("_obj").isNotNull())
              .withColumn("_sv", field(F.col("_obj"), "score"))
              .withColumn("_iv", field(F.col("_obj"), "issues"))
              .withColumn("_gv", field(F.col("_obj"), "suggestions"))
              .withColumn("_st", json_type(F.col("_sv")))
              .withColumn("_it", json_type(F.col("_iv")))
              .withColumn("_gt", json_type(F.col("_gv"))))
    digits = F.try_variant_get(F.col("_sv"), "$", "string")
    staged = staged.withColumn(
        "_num", F.when(F.col("_sv").isNull(), F.lit(50).cast("decimal(38,18)"))
        .when(F.col("_st") == "number", F.try_variant_get(F.col("_sv"), "$", "decimal(38,18)"))
        .when((F.col("_st") == "string") & digits.rlike(r"^\s*[+-]?[0-9]+\s*$"),
              F.regexp_replace(digits, r"\s", "").try_cast("decimal(38,18)")))
    staged = (staged.withColumn("_iss", _list_items(F.col("_iv"), F.col("_it")))
              .withColumn("_sug", _list_items(F.col("_gv"), F.col("_gt"))))
    ok = (F.col("_ok") & F.col("_num").isNotNull() & (F.abs(F.col("_num")) < 1000)
          & F.col("_iss").isNotNull() & F.col("_sug").isNotNull())
    empty = F.array().cast("array<string>")
    failed = F.col(error).isNotNull()
    out = staged.withColumn("_ok", ok).select(
        "*",
        F.when(failed, F.lit(50)).when(F.col("_ok"), F.col("_num").cast("bigint").cast("int"))
        .otherwise(F.lit(50)).alias("score"),
        F.when(failed, F.array(F.lit("llm_unavailable"))).when(F.col("_ok"), F.col("_iss"))
        .otherwise(F.array(F.lit("llm_parse_error"))).alias("issues"),
        F.when(failed | ~F.col("_ok"), empty).otherwise(F.col("_sug")).alias("suggestions"),
        F.when(failed, F.lit("unavailable")).when(F.col("_ok"), F.lit("ok"))
        .otherwise(F.lit("parse_error")).alias("status"))
    return out.drop(*tmp)


def parse_verdict(replies: DataFrame) -> DataFrame:
    """Score, issues, suggestions and status of every raw reply."""
    base = replies.select("reply_id", "record_id", "country", "batch_date", "reply", "error")
    return parse_replies(base).select("reply_id", "record_id", "country", "batch_date", "score",
                                      "issues", "suggestions", "status")


def current_verdicts(replies: DataFrame) -> DataFrame:
    """Each record's verdict: its latest successful reply (ties: greatest reply_id),
    else the latest failed call, which makes it unavailable.

    The choice is one aggregate with ``max_by``, combined map-side; only the
    chosen reply is parsed.
    """
    order = F.struct(F.col("error").isNull().alias("ok"), F.col("called_at").alias("t"),
                     F.col("reply_id").alias("rid"))
    chosen = replies.groupBy(*VERDICT_KEY).agg(
        F.max_by(F.struct("reply_id", "reply", "error", "model", "provider", "called_at"), order)
        .alias("c"))
    flat = chosen.select(*VERDICT_KEY, "c.*")
    parsed = parse_replies(flat)
    return parsed.select(
        *VERDICT_KEY, F.when(F.col("error").isNull(), F.col("reply_id")).alias("reply_id"),
        "model", "provider", "called_at", F.col("error").isNull().alias("succeeded"),
        "score", "issues", "suggestions", "status")


def judge_summary(replies: DataFrame) -> DataFrame:
    """Per date and model: records judged, mean score, below 60 and fallbacks."""
    v = current_verdicts(replies)
    return v.groupBy("batch_date", "model").agg(
        F.count(F.lit(1)).alias("evaluated"),
        avg_score(F.col("score")).alias("avg_score"),
        F.count_if(F.col("score") < 60).alias("below_threshold"),
        F.count_if(F.col("status").isin("unavailable", "parse_error")).alias("fallbacks"))


def judge_provider_stats(replies: DataFrame) -> DataFrame:
    """Per date, provider and model: calls, failures, parse errors, retries and latency."""
    p = parse_replies(replies.select("batch_date", "provider", "model", "error", "attempt",
                                     "latency_ms", "reply"))
    return p.groupBy("batch_date", "provider", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("status") == "parse_error").alias("parse_errors"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.avg(F.col("latency_ms").cast("double")).alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


# --- provider calls ---------------------------------------------------------------------

Provider = Callable[[str, str], str]
"""A judge provider: (system prompt, prompt) -> raw reply text; raises on failure."""


def prompt_hash(prompt: str) -> str:
    return hashlib.sha256(prompt.encode("utf-8")).hexdigest()[:16]


def _on_own_thread(fn, *args) -> Future:
    """Start ``fn`` on a thread of its own, so that a call that hangs holds up no other call."""
    future = Future()

    def work():
        try:
            future.set_result(fn(*args))
        except Exception as exc:
            future.set_exception(exc)

    Thread(target=work, daemon=True).start()
    return future


def judge_invoke(prompts: DataFrame, providers: Sequence[tuple[str, str, Provider]],
                 concurrency: int = 4, timeout_s: float = 60.0,
                 system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """Ask each prompt's providers in order and keep every call's raw reply.

    ``providers`` is an ordered list of (provider name, model, callable).  A
    call that raises or exceeds ``timeout_s`` is recorded with its error and
    the next provider is tried; the first reply ends the chain.  When every
    provider fails, the record's calls are all errors and its verdict becomes
    unavailable.  Output: one row per call, in the judge_replies layout.
    """
    providers = list(providers)
    schema = ("record_id string, country string, batch_date date, provider string, model string, "
              "prompt_hash string, attempt int, called_at timestamp, latency_ms bigint, "
              "error string, reply string")

    def call_all(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                ph = prompt_hash(rec.prompt)
                if not providers:
                    out.append((rec.id, rec.country, rec.batch_date, None, None, ph, 1,
                                pd.Timestamp.utcnow().tz_localize(None), 0,
                                "no provider configured", None))
                    continue
                for name, model, fn in providers:
                    start = time.monotonic()
                    called = pd.Timestamp.utcnow().tz_localize(None)
                    try:
                        reply, err = _on_own_thread(fn, system_prompt, rec.prompt).result(timeout=timeout_s), None
                    except FutureTimeout:
                        reply, err = None, f"timeout after {timeout_s}s"
                    except Exception as exc:  # a provider failure moves to the next one
                        reply, err = None, f"{type(exc).__name__}: {exc}"
                    elapsed = time.monotonic() - start
                    out.append((rec.id, rec.country, rec.batch_date, name, model, ph, 1,
                                called, int(elapsed * 1000), err, reply))
                    if err is None:
                        break
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return (prompts.select("id", "country", "batch_date", "prompt")
            .repartition(concurrency, "id", "country", "batch_date")
            .mapInPandas(call_all, schema))


def replay_provider(recorded: DataFrame, prompts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Serve prompts from recorded replies of the same record, no model call.

    Rows are matched on (record_id, country, batch_date).  Returns (recorded
    calls of the sampled prompts, prompts without a recorded reply); the latter
    go to live providers.  A call that failed is no reply.
    """
    recorded = recorded.where(F.col("error").isNull())
    key = [F.col("p.id") == F.col("r.record_id"),
           F.col("p.country").eqNullSafe(F.col("r.country")),
           F.col("p.batch_date") == F.col("r.batch_date")]
    hits = prompts.alias("p").join(recorded.alias("r"), key, "inner").select("r.*")
    misses = prompts.alias("p").join(
        recorded.select("record_id", "country", "batch_date").alias("r"), key, "left_anti")
    return hits, misses
