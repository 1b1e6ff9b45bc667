"""Secret scans on made-up texts and credentials; none of them is real."""

from __future__ import annotations

import base64
import random
import string

from kestrel.llm import secrets

WORDS = ("get set read write user account address order total count value item list table index name first last open close "
         "file path folder stream buffer request response handler service client server message event state update").split()


def identifier(rng) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randint(3, 5))]
    return rng.choice(["_".join(words), "_".join(words).upper(), words[0] + "".join(w.title() for w in words[1:]), "-".join(words)])


def random_string(rng) -> str:
    return rng.choice([rng.randbytes(12).hex(), base64.b64encode(rng.randbytes(18)).decode(),
                       "".join(rng.choices(string.ascii_letters + string.digits, k=20))])


def test_models_on_held_out_strings(spark):
    rng = random.Random(8)
    strings = [(identifier(rng), False) for _ in range(3000)] + [(rng.randbytes(16).hex(), True) for _ in range(300)] + [(None, True), ("x", None)]
    ratios = secrets.train(spark.createDataFrame(strings, "string string, secret boolean"))
    seen = {s for s, _ in strings}
    ordinary = [s for s in (identifier(rng) for _ in range(500)) if s not in seen and len(s) >= secrets.LEAST_RANDOM]
    assert secrets.random_strings(ordinary, ratios).mean() < 0.01
    assert secrets.random_strings([random_string(rng) for _ in range(500)], ratios).mean() > 0.99


def test_found_spans(spark):
    rng = random.Random(9)
    text = " ".join(identifier(rng) for _ in range(4000))
    hidden = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
    rows = [(2 ** 60 + 1, f"é😀 Token = 'abcdefghijkl' {text[:50]}"), (None, "password:short secret: token: abcdefghijklmnop"),
            (3, "AKIA" + "Z" * 13 + " AKIA" + "Z" * 14), (3, "api_key=0123456789abcdef0123"), (5, f"see {hidden}, and"), (6, text), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, secrets string")
    got = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs))).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    assert [[(s.kind, s.start, s.end) for s in r.secrets if s.kind != "random"] for r in got] == [
        [("assign", 3, 24)], [], [("access", 18, 36)], [("assign", 0, 28), ("hex", 8, 28)], [], [], [], []]
    assert [[(s.start, s.end) for s in r.secrets if s.kind == "random"] for r in got[4:]] == [[(4, 28)], [], [], []]
    empty = docs.limit(0)
    assert secrets.find_secrets(empty, secrets.train(secrets.labelled_strings(empty))).count() == 0
