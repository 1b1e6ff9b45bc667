"""Find secrets in texts: by known forms, and by character Markov models.

A long string outside the known forms is a secret if a model of random strings explains it
much better than a model of ordinary identifiers.  Both are trained on labelled strings:
the values that the known forms find are secrets, all other identifiers are ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# Known forms: kind, pattern, the group that is the secret value, and its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
ASSIGNED = ("passw", "secret", "token", "api")   # one of these is in any lower-cased text with an "assign"
RANDOM = "random"
SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789"
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
LEAST_RANDOM = 16        # characters of a string that only the models call a secret
LEAST_RATIO = 10.0       # its log-likelihood ratio
PRIOR = 5.0              # strength of shorter contexts in a model
SIZE = len(SIGNS) + 1    # the last code stands for all that parts words in an identifier
CODES = np.full(128, SIZE - 1, dtype=np.int64)
CODES[[ord(c) for c in SIGNS]] = CODES[[ord(c) for c in SIGNS.upper()]] = np.arange(len(SIGNS))


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the form, end, value) of every match of a known form, in this order."""
    found, lower = [], text.lower()
    for number, (kind, pattern, group, least) in enumerate(FORMS):
        if kind != "assign" or any(word in lower for word in ASSIGNED):
            found += [(m.start(), number, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def other_strings(text: str, known: list[tuple], least: int) -> Iterator[re.Match]:
    """Identifiers of at least ``least`` characters that touch no known secret."""
    at, end = 0, 0
    for m in IDENTIFIER.finditer(text):
        if m.end() - m.start() < least:
            continue
        while at < len(known) and known[at][0] < m.end():
            end = max(end, known[at][2])
            at += 1
        if end <= m.start():
            yield m


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(string, secret): the distinct identifiers of all ``docs`` (text), labelled by the known forms."""
    def run(batches):
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                known = known_secrets(text or "")
                found.update((value, True) for *_, value in known)
                found.update((m[0], False) for m in other_strings(text or "", known, 0))
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.string()), pa.array([x for _, x in found], pa.bool_())],
                                             ["string", "secret"])

    return docs.select("text").mapInArrow(run, "string string, secret boolean").distinct()


def triples(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each letter or digit with the two signs before it, and the string it is in; case is ignored."""
    code = CODES[np.frombuffer("  ".join(["", *strings]).encode("ascii", "replace"), dtype=np.uint8)]
    number = (code[:-2] * SIZE + code[1:-1]) * SIZE + code[2:]
    owner = np.repeat(np.arange(len(strings)), np.array([len(s) + 2 for s in strings], dtype=np.int64))
    counted = code[2:] < SIZE - 1
    return number[counted], owner[:len(number)][counted]


def log_likelihoods(counts: np.ndarray, even_share: float) -> np.ndarray:
    """Log-probability of every sign after every two, from the counts of triples.

    Shorter contexts back up longer ones, and ``even_share`` of the probability is spread
    evenly over all signs.
    """
    model = np.full(SIZE, 1 / SIZE)
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        model = (seen + PRIOR * model) / (seen.sum(axis=-1, keepdims=True) + PRIOR)
    return np.log((1 - even_share) * model + even_share / SIZE)


def train(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of every letter or digit after every two signs.

    ``strings`` has columns string and secret; rows with a null in either count for nothing.
    The table has SIZE ** 3 entries however many strings there are.  Half of the random
    model is even, since secrets are also written in other signs than the labelled ones.
    Signs that followed two others only once among ordinary strings count for nothing: that
    string may itself be a secret of no known form.
    Without any strings all ratios are 0 and nothing is found.
    """
    def run(batches):
        total = np.zeros(2 * SIZE ** 3, dtype=np.int64)
        for batch in batches:
            numbers, owner = triples(batch.column("string").to_pylist())
            secret = np.array(batch.column("secret").to_pylist(), dtype=np.int64)
            total += np.bincount(numbers + secret[owner] * SIZE ** 3, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    rows = (strings.select("string", "secret").dropna().mapInArrow(run, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(2 * SIZE ** 3)
    counts[rows["triple"].to_numpy(dtype=np.int64)] = rows["n"]
    ordinary, random = counts.reshape(2, SIZE, SIZE, SIZE)
    if not counts.any():
        return np.zeros(SIZE ** 3, dtype=np.float32)
    return (log_likelihoods(random, 0.5) - log_likelihoods(np.maximum(ordinary - 1, 0), 0.0)).astype(np.float32).ravel()


def random_strings(strings: list[str], ratios: np.ndarray) -> np.ndarray:
    """Whether the random model explains each string better by at least LEAST_RATIO."""
    numbers, owner = triples(strings)
    return np.bincount(owner, ratios[numbers], minlength=len(strings)) >= LEAST_RATIO


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, secrets) of each row of ``docs`` (doc_id, text), by known forms and a trained table.

    ``secrets`` lists kind, start and end, in code points with the end left out, by start and
    then by kind in the order of FORMS, with kind RANDOM last.  Matches of one form never overlap;
    strings found by the models touch no match.  Null and empty texts have none.  Rows are judged
    one by one, so repeated and null ids come back as given; other columns are ignored.
    """
    kinds = [kind for kind, *_ in FORMS] + [RANDOM]

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [known_secrets(t) for t in texts]
            others = [(i, m) for i, t in enumerate(texts) for m in other_strings(t, known[i], LEAST_RANDOM)]
            for (i, m), found in zip(others, random_strings([m[0] for _, m in others], ratios)):
                if found:
                    known[i].append((m.start(), len(FORMS), m.end(), m[0]))
            spans = [[{"kind": kinds[k], "start": start, "end": end} for start, k, end, _ in sorted(found)] for found in known]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "secrets"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, secrets array<struct<kind: string, start: long, end: long>>")


def listed(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with models trained on the identifiers of all documents."""
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs, train(labelled_strings(docs)))
    counts = [F.size(F.filter(F.col("secrets.kind"), F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s.kind != RANDOM)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
