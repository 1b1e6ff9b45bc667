"""Near-duplicates, repeated text, benchmark leaks and search against brute force; texts are made up."""

from __future__ import annotations

import math
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, dedup_index, near_duplicates
from kestrel.llm.runtime import written
from kestrel.llm.words import split_words


def words(rng, n):
    return [f"w{rng.randint(0, 3000)}" for _ in range(n)]


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passage, base = words(rng, 40), words(rng, 120)
    rows = [None, "", " \n ", "one", "one", "two words", "a b c", "x " * 400, "x " * 401]
    rows += [" ".join(words(rng, rng.randint(5, 80)) + passage) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = "edited"
        rows.append(" ".join(copy))
    return list(enumerate(rows))


def test_near_duplicate_groups(spark):
    rows = corpus(1)
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, keys string")
    got = near_duplicates.group_near_duplicates(docs, size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_ids_come_back_as_given(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(2 ** 60 + 1, passage), (None, passage), (2 ** 60 + 2, "other words altogether"), (None, None), (5, "five " + passage), (5, "x " * 20 + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = sorted((i for i, _ in rows), key=str)
    groups = near_duplicates.group_near_duplicates(docs, size=4).collect()
    assert sorted((r.doc_id for r in groups), key=str) == ids
    assert {r.doc_id: r.component_id for r in groups if r.doc_id} == {2 ** 60 + 1: 5, 2 ** 60 + 2: 2 ** 60 + 2, 5: 5}
    cut = dedup_index.remove_repeats(docs).collect()
    assert sorted((r.doc_id for r in cut), key=str) == ids
    kept = {(r.doc_id, r.n_bytes): r.n_removed for r in cut}
    n = len(passage)
    assert kept == {(None, n): 0, (None, 0): 0, (2 ** 60 + 1, n): n, (2 ** 60 + 2, 22): 0, (5, n + 5): n, (5, n + 40): n + 1}   # the last also repeats the space before the passage


def test_signs_around_words_count_for_nothing():
    found = split_words([b'(foo "foo" foo, f.oo -foo', b"foo"], b'()",.').hashes
    assert found[0] == found[1] == found[2] == found[3] == found[5] != found[4]


def test_repeated_bytes(spark):
    rows = [(i, t) for i, t in corpus(2)] + [(500, "é" * 120 + "tail"), (501, "é" * 49 + "x"), (502, "é" * 60)]
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        want[i] = (len(data), sum(gone), len([s for s in gone.split(b"\0") if s]), bytes(b for b, g in zip(data, gone) if not g))
    got = dedup_index.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_contexts_are_shuffled_once(spark, capsys):
    docs = spark.createDataFrame([(1, b"a" * 300), (2, b"a" * 200)], "row long, data binary").coalesce(1)
    units = dedup_index.anchor_contexts(docs)
    dedup_index.compare(units).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count("Sort ") == 1
    assert units.where("not later").groupBy("context").count().where("count > 1").isEmpty()


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    counts = written(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    for _ in range(50):    # Spark deletes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert counts.count() == 7


def test_leaks_with_other_parameters(spark):
    item = "A train with 12 wagons leaves Springfield at 9 and needs 12 minutes for every stop before it reaches the last station on the line."
    changed = item.replace("12", "35").replace("Springfield", "Shelbyville")
    uneven = item.replace("12 wagons", "35 wagons").replace("12 minutes", "70 minutes")
    rng = random.Random(3)
    other = " ".join(words(rng, 200))
    docs = [(1, f"{other}\n{item}\n{other}"), (2, f"{other}\n{changed}"), (3, f"{other}\n{uneven}"), (4, other), (5, None), (6, item[:60])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}


def leaks(spark, item: str, *texts: str) -> list[int]:
    """Which of ``texts`` hold ``item``."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(r.doc_id for r in decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect())


def test_leaks_in_other_case(spark):
    item = "Am Morgen fährt Élodie mit 12 großen Körben nach Ávila, und dort verkauft Íñigo ihr noch 3 Äpfel für den Weg."
    other = "hier steht vorher etwas ganz anderes ohne Bezug"
    assert leaks(spark, item, f"{other.upper()}. {item.upper()} {other.upper()}", f"{other}\n{item.lower()}", item.upper().replace("12", "40"), other) == [0, 1, 2]
    assert leaks(spark, item.upper(), item, item.replace("12", "40"), other) == [0, 1]


def test_leaks_with_other_names_at_sentence_starts(spark):
    item = "Anna has 12 apples. Ben gives her 5 more. Carl takes 3. How many apples are left?"
    changed = item.replace("Anna", "Dora").replace("Ben", "Emil").replace("Carl", "Finn")
    other = "Dora has a garden. Emil waters it. Finn sleeps. How many trees are there?"
    assert leaks(spark, item, changed, f"Some words before it\n{changed} And some after.", changed.replace("12", "30"), other) == [0, 1, 2]


def test_leaks_of_items_that_are_mostly_slots(spark):
    other = "some words around it"
    for item in ("3 7 12 18 25 33 42 52", "Anna Berg, Carl Dorn, Emil Falk, Gerd Hahn"):
        assert leaks(spark, item, f"{other} {item} {other}", item.upper(), "4 8 13 19 26 34 43 53", "Ida Jung, Karl Lang, Max Nolte, Otto Pohl") == [0, 1]


def test_workers_get_long_texts_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 4000).alias("text"))
    groups = near_duplicates.group_near_duplicates(docs)
    assert groups.where("component_id = 0").count() == 1000

    def sizes(batches):
        for frame in batches:
            yield pd.DataFrame({"n": [frame["text"].str.len().sum()]})

    batches = [r.n for r in docs.mapInPandas(sizes, "n long").collect()]
    assert sum(batches) == 20_000_000 and max(batches) < 5_000_000
