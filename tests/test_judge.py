"""Judge reply parsing, verdict choice, composite blending and prompts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.operators import evaluation as ev
from kestrel.operators import judge

# Replies below are made up for the tests.
REPLY_CASES = [
    ('{"score": 85.9}', 85, [], "ok"),
    ('{"score": "70"}', 70, [], "ok"),
    ('{"score": " -5 "}', -5, [], "ok"),
    ("{}", 50, [], "ok"),
    ('Here you go:\n```json\n{"score": 64, "issues": ["vague"]}\n```\nThanks', 64, ["vague"], "ok"),
    ('```\n{"score": 56.9, "issues": [], "suggestions": []}\n```', 56, [], "ok"),
    ('Sure! {"score": 80}', 50, ["llm_parse_error"], "parse_error"),
    ('{"score": 80} bye', 50, ["llm_parse_error"], "parse_error"),
    ("{'score': 80}", 50, ["llm_parse_error"], "parse_error"),
    ('{"score": "85.5"}', 50, ["llm_parse_error"], "parse_error"),
    ("", 50, ["llm_parse_error"], "parse_error"),
    ('{"score": null}', 50, ["llm_parse_error"], "parse_error"),
    ("[1]", 50, ["llm_parse_error"], "parse_error"),
    ('{"score": 140}', 140, [], "ok"),
    ('{"score": 1000}', 50, ["llm_parse_error"], "parse_error"),
    ('{"score": 70, "issues": "one string"}', 70, ["one string"], "ok"),
    ('{"score": 70, "issues": {"a": 1}}', 50, ["llm_parse_error"], "parse_error"),
    ('{"score": true}', 50, ["llm_parse_error"], "parse_error"),
    ('  {"score": 77, "issues": ["Überschrift unklar"]}  ', 77, ["Überschrift unklar"], "ok"),
    ('```\nno braces here\n```', 50, ["llm_parse_error"], "parse_error"),
]


@pytest.mark.parametrize("reply,score,issues,status", REPLY_CASES)
def test_parse_reply(spark, reply, score, issues, status):
    df = spark.createDataFrame([(reply, None)], "reply string, error string")
    r = judge.parse_replies(df).first()
    assert (r.score, list(r.issues), r.status) == (score, issues, status)


def test_failed_call_is_unavailable(spark):
    df = spark.createDataFrame([(None, "timeout")], "reply string, error string")
    r = judge.parse_replies(df).first()
    assert (r.score, list(r.issues), list(r.suggestions), r.status) == (
        50, ["llm_unavailable"], [], "unavailable")


def test_latest_success_wins_over_later_failure(spark):
    t = dt.datetime(2026, 6, 9, 10)
    rows = [(1, "r1", "US", dt.date(2026, 6, 9), "m", t, None, '{"score": 70}'),
            (2, "r1", "US", dt.date(2026, 6, 9), "m", t + dt.timedelta(hours=1), None, '{"score": 90}'),
            (3, "r1", "US", dt.date(2026, 6, 9), "m", t + dt.timedelta(hours=2), "boom", None),
            (4, "r2", None, dt.date(2026, 6, 9), "m2", t, "boom", None),
            (5, "r2", None, dt.date(2026, 6, 9), "m3", t + dt.timedelta(hours=1), "boom", None)]
    replies = spark.createDataFrame(rows, "reply_id bigint, record_id string, country string, "
                                          "batch_date date, model string, called_at timestamp, "
                                          "error string, reply string").withColumn("provider", F.lit("p"))
    v = {r.record_id: r for r in judge.current_verdicts(replies).collect()}
    assert (v["r1"].reply_id, v["r1"].score, v["r1"].status) == (2, 90, "ok")
    assert (v["r2"].reply_id, v["r2"].score, v["r2"].status, v["r2"].model) == (None, 50, "unavailable", "m3")


@pytest.mark.parametrize("h,s,llm,expected", [
    ("95", "100", "76", "89.60"), ("95", "3", "50", "56.25"), ("95", "0", "80", "66.00"),
    (None, None, "50", "62.50"), ("95", "3", None, "95.00"),
])
def test_composite(spark, h, s, llm, expected):
    df = spark.createDataFrame([(h, s, llm)], "h string, s string, l string").select(
        *[F.col(c).cast("decimal(5,2)").alias(c) for c in ("h", "s", "l")])
    out = df.select(ev.composite(F.col("h"), F.col("s"), F.col("l")).alias("c")).first().c
    assert out == Decimal(expected)


def test_prompt_fields(spark):
    rows = [("1", "US", dt.date(2026, 6, 9), "T" * 250, None, "d" * 600, "senior", 1234567.5, 2500.5),
            ("2", None, dt.date(2026, 6, 9), "t", "c", "d", "mid", 1000.0, None),
            ("3", "GB", dt.date(2026, 6, 9), "t", "c", "d", "mid", None, 5000.0)]
    silver = spark.createDataFrame(rows, "id string, country string, batch_date date, title string, "
                                         "company string, description string, seniority string, "
                                         "salary_min double, salary_max double")
    p = {r.id: r for r in judge.judge_prompt(silver).collect()}
    assert len(p["1"].title_field) == 200 and len(p["1"].description_field) == 500
    assert p["1"].company_field == "N/A" and p["2"].country_field == "N/A"
    assert p["1"].salary_field == "$1,234,568 - $2,500"
    assert p["2"].salary_field == "From $1,000"
    assert p["3"].salary_field == "Not provided"
    assert "\nSalary: $1,234,568 - $2,500\n" in p["1"].prompt
    assert p["1"].prompt.split("\n")[1] == ""


def test_sample_is_uniform_size_and_repeatable(spark):
    rows = [(str(i), c, dt.date(2026, 6, 1 + d)) for i in range(80) for c in ("US", None)
            for d in range(2)]
    silver = spark.createDataFrame(rows, "id string, country string, batch_date date")
    a = judge.judge_sample(silver, 50, 42).collect()
    b = judge.judge_sample(silver.repartition(7), 50, 42).collect()
    def key(r):
        return (r.batch_date, r.id, r.country or "")
    assert sorted(a, key=key) == sorted(b, key=key)
    per_date = {}
    for r in a:
        per_date[r.batch_date] = per_date.get(r.batch_date, 0) + 1
    assert per_date == {dt.date(2026, 6, 1): 50, dt.date(2026, 6, 2): 50}
    assert judge.judge_sample(silver.limit(3), 50, 42).count() == 3


def test_invoke_falls_back_and_records_every_call(spark):
    prompts = spark.createDataFrame([("1", "US", dt.date(2026, 6, 9), "p1")],
                                    "id string, country string, batch_date date, prompt string")

    def broken(system, prompt):
        raise ConnectionError("down")

    def works(system, prompt):
        return '{"score": 81}'

    calls = judge.judge_invoke(prompts, [("local", "small", broken), ("hosted", "large", works)],
                               concurrency=1).orderBy("called_at").collect()
    assert [c.provider for c in calls] == ["local", "hosted"]
    assert calls[0].error.startswith("ConnectionError") and calls[0].reply is None
    assert calls[1].error is None and calls[1].reply == '{"score": 81}'


def python_reading(reply, error):
    """The reply rules written plainly in Python, as an independent check."""
    import json
    import re
    bad = (50, ["llm_parse_error"], [], "parse_error")
    if error is not None:
        return 50, ["llm_unavailable"], [], "unavailable"
    if reply is None:
        return bad
    text = reply.strip()
    if "```" in text:
        start, end = text.find("{"), text.rfind("}") + 1
        if start != -1:
            text = text[start:end]
    try:
        obj = json.loads(text)
    except ValueError:
        return bad
    if not isinstance(obj, dict):
        return bad
    if "score" not in obj:
        score = 50
    else:
        value = obj["score"]
        if isinstance(value, bool) or value is None:
            return bad
        if isinstance(value, (int, float)):
            if not abs(value) < 1000:
                return bad
            score = int(value)
        elif isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value, re.ASCII):
            score = int(value)
            if abs(score) >= 1000:
                return bad
        else:
            return bad
    lists = []
    for name in ("issues", "suggestions"):
        v = obj.get(name, [])
        if isinstance(v, str):
            lists.append([v])
        elif isinstance(v, list) and all(isinstance(x, str) for x in v):
            lists.append(v)
        elif isinstance(v, list):
            return None
        else:
            return bad
    return score, lists[0], lists[1], "ok"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_parse_matches_plain_reading_of_stored_replies(spark, data_dir, folder):
    import os
    from kestrel.sources import tables
    replies = tables.judge_replies(spark, os.path.join(data_dir, folder))
    parsed = judge.parse_verdict(replies).collect()
    raw = {r.reply_id: (r.reply, r.error) for r in replies.select("reply_id", "reply", "error").collect()}
    checked = 0
    for r in parsed:
        want = python_reading(*raw[r.reply_id])
        if want is None:
            continue
        assert (r.score, list(r.issues), list(r.suggestions), r.status) == want, raw[r.reply_id]
        checked += 1
    assert checked >= 0.99 * len(parsed)


@pytest.mark.parametrize("h,s,llm,compat,expected", [
    ("95", "0", "80", True, "91.00"), ("0", "3", "50", True, "38.25"),
    ("95", "0", "80", False, "66.00"),
])
def test_composite_compat(spark, h, s, llm, compat, expected):
    df = spark.createDataFrame([(h, s, llm)], "h string, s string, l string").select(
        *[F.col(c).cast("decimal(5,2)").alias(c) for c in ("h", "s", "l")])
    out = df.select(ev.composite(F.col("h"), F.col("s"), F.col("l"), compat=compat).alias("c"))
    assert out.first().c == Decimal(expected)


def test_composite_renormalised_over_present_layers(spark):
    df = spark.createDataFrame([("95", None, None), ("95", "3", None), (None, None, None)],
                               "h string, s string, l string").select(
        *[F.col(c).cast("decimal(5,2)").alias(c) for c in ("h", "s", "l")])
    out = [r.c for r in df.select(ev.composite(F.col("h"), F.col("s"), F.col("l"),
                                               renormalise=True).alias("c")).collect()]
    assert out == [Decimal("95.00"), Decimal("59.62"), None]


def test_invoke_abandons_a_hanging_provider(spark):
    import time as _time
    prompts = spark.createDataFrame([("1", "US", dt.date(2026, 6, 9), "p1")],
                                    "id string, country string, batch_date date, prompt string")

    def hangs(system, prompt):
        _time.sleep(30)
        return '{"score": 10}'

    def works(system, prompt):
        return '{"score": 81}'

    start = _time.monotonic()
    calls = judge.judge_invoke(prompts, [("slow", "s", hangs), ("fast", "f", works)],
                               concurrency=1, timeout_s=1.0).orderBy("called_at").collect()
    assert _time.monotonic() - start < 25
    assert calls[0].error.startswith("timeout") and calls[1].reply == '{"score": 81}'


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_judge_summaries_match_plain_choice(spark, data_dir, folder):
    import os
    from decimal import ROUND_HALF_UP

    from kestrel.sources import tables
    replies = tables.judge_replies(spark, os.path.join(data_dir, folder))
    rows = replies.collect()
    chosen = {}
    for r in rows:
        key = (r.record_id, r.country, r.batch_date)
        order = (r.error is None, r.called_at, r.reply_id)
        if key not in chosen or order > chosen[key][0]:
            chosen[key] = (order, r)
    groups = {}
    for _, r in chosen.values():
        reading = python_reading(r.reply, r.error) or (None, None, None, "ok")
        g = groups.setdefault((r.batch_date, r.model), [])
        g.append((reading[0], reading[3]))
    expected = {}
    for k, g in groups.items():
        if any(score is None for score, _ in g):
            continue
        mean = (Decimal(sum(s for s, _ in g)) / len(g)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected[k] = (len(g), mean, sum(s < 60 for s, _ in g),
                       sum(st in ("unavailable", "parse_error") for _, st in g))
    got = {(r.batch_date, r.model): (r.evaluated, r.avg_score, r.below_threshold, r.fallbacks)
           for r in judge.judge_summary(replies).collect()}
    assert {k: v for k, v in got.items() if k in expected} == expected
    assert len(expected) >= 0.95 * len(got)

    stats = {}
    for r in rows:
        reading = python_reading(r.reply, r.error)
        s = stats.setdefault((r.batch_date, r.provider, r.model), [0, 0, 0, 0, [], 0])
        s[0] += 1
        s[1] += r.error is not None
        s[2] += reading is not None and reading[3] == "parse_error"
        s[3] += r.attempt > 1
        s[4].append(r.latency_ms)
    got_stats = {(r.batch_date, r.provider, r.model): (r.calls, r.failed, r.parse_errors, r.retries,
                                                       round(r.avg_latency_ms, 6), r.max_latency_ms)
                 for r in judge.judge_provider_stats(replies).collect()}
    assert got_stats == {k: (s[0], s[1], s[2], s[3], round(sum(s[4]) / len(s[4]), 6), max(s[4]))
                         for k, s in stats.items()}
