"""Periodic runs against a plain search of every period; texts are made up."""

from __future__ import annotations

import random

from kestrel.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_and_collapsed_text(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "a b " * 6, "é ü x " * 9, "A a " * 20, "x " * 3000]
    for _ in range(150):
        n, letters = rng.choice([5, 30, 100, 400]), "abcde"[:rng.randint(1, 5)]
        words = [rng.choice(letters) for _ in range(n)]
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(2, 9)
        texts.append(rng.choice(" \n").join(words[i] if i < start else words[start + (i - start) % period] for i in range(n)))
    rows = [(None if i % 7 == 0 else 2 ** 60 + i // 2, t, str(i)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.collapse_runs(docs).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def test_longest_run_of_equals_is_the_first(spark):
    text = "a " * 12 + "b " + "c d " * 6 + "e"
    row = periodic_runs.run_summary(spark.createDataFrame([(1, text), (2, "short")], "doc_id int, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 0, 12, 1, 12000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 is not None
