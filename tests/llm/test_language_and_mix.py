"""Language models, source mixing and URL rules on small made-up rows."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import language, mixing, urls

SYLLABLES = {"aa": ["ba", "do", "ki", "lu"], "bb": ["xen", "tri", "vox", "que"]}


def made_up_text(lang: str, seed: int, words: int = 60) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_on_held_out_and_odd_rows(spark):
    rows = [(i, made_up_text(lang, i), lang, "extra") for i, lang in enumerate(["aa", "bb"] * 60)]
    models = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    odd = [(900, None), (901, ""), (902, "12 34 !?"), (903, made_up_text("aa", 999)), (904, made_up_text("bb", 998) + "\0"),
           (905, made_up_text("bb", 997, 300_000)), (906, "漢字 仮名 " * 200)]
    got = {r.doc_id: r.language for r in language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), models).collect()}
    assert [got[i].lang_pred for i in range(900, 906)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert [got[i].accepted for i in range(900, 907)] == [False] * 3 + [True] * 3 + [False]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.train(empty) is None
    row = language.identify_languages(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), None).first()
    assert (row.language.lang_pred, row.language.accepted) == ("und", False)


def test_language_with_long_texts_only(spark):
    rows = [(i, made_up_text("aa", i), "aa") for i in range(60)] + [(100 + i, "1 " * 15_000 + made_up_text("bb", i, 5_000), "bb") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train(docs).languages == ["aa", "bb"]
    assert corpus_pipeline.keep_known_languages(spark, docs, "").where("lang = 'bb'").count() == 12
    assert corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == len(rows)


def water_fill(sizes, weights, volume, most):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full, total = set(), volume * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[n] for n in full)
        share = {n: left * weight[n] / sum(weight[m] for m in names if m not in full) for n in names if n not in full}
        over = {n for n, t in share.items() if t > most * sizes[n]}
        if not over:
            return share | {n: most * sizes[n] for n in full}
        full |= over


def test_mix_targets_and_copies(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "B", "c", "é", None, "a", "a"]), "w " * rng.randint(0, 30)) for i in range(600)] + [(1000, "zero", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.mixing_plan(docs).collect()
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = water_fill(sizes, (3, 1, 2), 1.5, 2)
    assert all(abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source] and 0 <= r.copies <= 2 for r in plan)
    for source, target in want.items():
        taken = sum(r.size * r.copies for r in plan if r.source == source)
        assert abs(taken - target) <= 0.15 * target + 30
    again = mixing.mix_sources(docs)
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in plan)


def test_mix_keeps_columns_with_names_of_its_own(spark):
    docs = spark.createDataFrame([(i, "a", "w " * 5, "mine", 7.5, None) for i in range(20)],
                                 "doc_id long, source string, text string, size string, target double, copies string")
    assert {tuple(r)[3:] for r in mixing.mix_sources(docs).collect()} == {("mine", 7.5, None)}


def test_many_languages(spark):
    rows = [(i, f"{chr(0x4E00 + i % 80)}a " * 50, f"l{i % 80}") for i in range(160)]
    assert len(language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages) == 80


def test_url_parts_rules_and_templates(spark):
    named = {"https://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
             "http://blog.example.com/en/1": ("blog.example.com", "/en/1", "example.com/en/", "block"),
             "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
             "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "http://a.net": ("a.net", "", None, "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    got = urls.filter_urls(spark.createDataFrame([(u, 1) for u in named], "url string, host int")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == named


def test_bad_template_spreads_to_its_unlabelled_urls(spark):
    rules = [("block", f"a.org/x/{i}") for i in range(10, 40)]
    rows = [(f"http://a.org/x/{i}",) for i in range(10, 45)] + [(f"http://a.org/good/{i}",) for i in range(40)]
    got = urls.filter_urls(spark.createDataFrame(rows, "url string"), rules)
    counts = {(r.template, r.verdict): r["count"] for r in got.where(F.col("rule").isNull()).groupBy("template", "verdict").count().collect()}
    assert counts == {("/x/*", "block"): 5, ("/good/*", "allow"): 40}


def test_short_texts_are_scored_in_small_batches():
    sizes = []

    def entropies(texts):
        sizes.append(sum(map(len, texts)))
        return np.zeros((len(texts), 1)), np.ones(len(texts), dtype=np.int64)

    models = SimpleNamespace(languages=["en"], limits=None, entropies=entropies)
    assert len(language.CharacterModels.identify(models, ["x" * 1000] * 1000)) == 1000
    assert sum(sizes) == 1_000_000 and max(sizes) <= 250_000
