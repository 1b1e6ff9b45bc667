"""Text rules against plain Python on many random strings, checked in one Spark job each."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kestrel.config import JUNIOR_PATTERN, SENIOR_PATTERN, SKILLS
from kestrel.functions.text import full_strip, matched_skills
from kestrel.operators.clean import seniority

RNG = random.Random(5)


def random_texts(pieces, n=3000, longest=8):
    return ["".join(RNG.choice(pieces) for _ in range(RNG.randint(0, longest))) for _ in range(n)]


def test_full_strip_equals_python_strip(spark):
    pieces = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x85", "\xa0", " ", "　",
              "​", "a", "é", "x y"]
    texts = random_texts(pieces)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", full_strip(F.col("t")).alias("s")).collect()
    for r in rows:
        assert r.s == r.t.strip(), repr(r.t)


def test_seniority_equals_python_search(spark):
    pieces = ["Senior ", "sr", "Sr. ", "SRE", "Lead", "PRINCIPAL", "junior", "Júnior", "Jr.",
              "entry-level", "Entry Level", "entry\nlevel", "intern", "International", " ",
              "Data ", "Engineer", "x"]
    texts = random_texts(pieces, longest=4) + [None]

    def python_label(title):
        t = (title or "").strip(" ")
        if re.search(SENIOR_PATTERN, t, re.I | re.S):
            return "senior"
        if re.search(JUNIOR_PATTERN, t, re.I | re.S):
            return "junior"
        return "mid"

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", seniority(F.col("t")).alias("s")).collect()
    for r in rows:
        assert r.s == python_label(r.t), repr(r.t)


def test_skill_matching_equals_python_word_search(spark):
    pieces = ["PySpark", "Spark", "spark/Scala", "SQL", "PostgreSQL", "java", "JavaScript", "java_x",
              "AWS", "aws2", "é", "dbt", "-", " ", "_", "Python3", "python", "k8s", "Kubernetes"]
    texts = random_texts(pieces, longest=5) + [None]

    def python_skills(title):
        if title is None:
            return []
        low = title.lower()
        return [s for s in SKILLS if re.search(rf"(?<![A-Za-z0-9_]){s}(?![A-Za-z0-9_])", low)]

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", matched_skills(F.col("t"), SKILLS).alias("k")).collect()
    for r in rows:
        assert list(r.k) == python_skills(r.t), repr(r.t)
