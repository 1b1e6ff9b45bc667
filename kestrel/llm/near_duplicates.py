"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has 66 slots of 16 bits.  Two texts of similarity s agree in a slot with
probability s.  The slots form 11 chunks of 6.  By the pigeonhole principle two
signatures that differ in at most 21 slots have a chunk with at most one difference, so
each chunk is indexed once for every slot left out (6 keys), and all such pairs share
a key.  At a similarity of 0.8 a pair shares none with probability 8e-6.

A parity sketch is compared before whole sets: every shingle flips one of 1024 bits, so the
sketches of two sets never differ in more bits than the sets do in shingles, and no similar
pair is lost.

Texts with equal shingle sets are one node.  Within a key every text is first compared
with one centre; only texts of different components are compared with each other after
that, so a large group of copies costs one comparison per copy.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.runtime import by_size, limit_batches, written
from kestrel.llm.words import mix, shingles, split_words
from kestrel.operators.graph import connected_components
from kestrel.sources.tables import read_table

CHUNKS, SLOTS = 11, 6
CHUNK_BYTES = 500_000
SKETCH = "doc_id string, n_shingles long, set_a long, set_b long, keys array<long>, bits array<long>"
PARITY_BITS = 1024


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; A-Z are lower-cased."""
    hashes, first = shingles(split_words([t.lower() for t in texts]), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of CHUNKS * SLOTS 16-bit MinHash values for each non-empty set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets)])[:-1]
    factors = mix(np.arange(1, CHUNKS * SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(values * f, first) for f in factors], axis=1)
    return mix(least) & np.uint64(0xFFFF)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature the hash of every chunk with each one of its slots left out."""
    chunks = signature.reshape(len(signature), CHUNKS, SLOTS)
    keys = []
    for left_out in range(SLOTS):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SLOTS) + np.uint64(left_out + 1)
        key = np.broadcast_to(mix(key), chunks.shape[:2])
        for slot in range(SLOTS):
            if slot != left_out:
                key = mix(key + chunks[:, :, slot])
        keys.append(key)
    return np.concatenate(keys, axis=1)


def parity_sketch(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which of PARITY_BITS bits its shingles flip an odd number of times, in 16 integers."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bit = (mix(np.concatenate(sets)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(owner * PARITY_BITS + bit, minlength=len(sets) * PARITY_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sets), PARITY_BITS), axis=1).view(np.uint64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of rows ``a`` and ``b`` (n_shingles, bits) allow a similarity of ``percent`` / 100."""
    n, m, x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"), F.col(f"{a}.bits"), F.col(f"{b}.bits")
    differing = reduce(add, [F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(PARITY_BITS // 64)])
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """SKETCH rows of ``docs`` (doc_id, text); without words the set is empty and has no keys."""
    def run(batches):
        for frame in batches:
            texts = [t.encode("utf-8", "replace") for t in frame["text"].fillna("")]
            for group in by_size(range(len(texts)), lambda i: len(texts[i]) + 1000, CHUNK_BYTES):
                sets = shingle_sets([texts[i] for i in group], size)
                out = pd.DataFrame({"doc_id": frame["doc_id"].iloc[group].to_numpy(), "n_shingles": [len(s) for s in sets]})
                for name, salt in (("set_a", 1), ("set_b", 2)):
                    out[name] = np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                filled = [s for s in sets if len(s)]
                signature = signatures(filled) if filled else np.zeros((0, CHUNKS * SLOTS), dtype=np.uint64)
                bits = parity_sketch(filled) if filled else np.zeros((0, PARITY_BITS // 64), dtype=np.uint64)
                for name, values in (("keys", index_keys(signature)), ("bits", bits)):
                    rows = iter(values.view(np.int64))
                    out[name] = [next(rows) if len(s) else [] for s in sets]
                yield out

    rows = docs.select(F.col("doc_id").cast("string"), "text")   # pandas would round long numbers beside a null
    return rows.mapInPandas(run, SKETCH).withColumn("doc_id", F.col("doc_id").cast("long"))


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) with the whole shingle set of each text."""
    def run(batches):
        for frame in batches:
            texts = [t.encode("utf-8", "replace") for t in frame["text"].fillna("")]
            for group in by_size(range(len(texts)), lambda i: len(texts[i]) + 1000, CHUNK_BYTES):
                sets = shingle_sets([texts[i] for i in group], size)
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[group].to_numpy(), "shingles": [s.view(np.int64) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have a similarity of at least ``percent`` / 100."""
    pairs = written(pairs, "pairs")
    # Written first, so that Spark knows how few they are and need not shuffle all texts.
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = written(full_sets(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), size), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``size``-word shingles have a similarity of
    at least ``percent`` / 100, checked on the whole sets.  A component is named after its
    smallest doc_id, which alone is kept.  Texts without words are linked with nothing.
    Rows that share an id are one document.  Rows with a null id are kept and unlinked.
    """
    limit_batches(docs.sparkSession)
    sketches = written(sketch(docs, size), "sketches")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    nodes = linked.groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = written(linked.select("doc_id", *same).join(nodes, same).select("doc_id", "node"), "members")
    chosen = (linked.join(nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
              .withColumnRenamed("doc_id", "node"))
    chosen = written(chosen.select("node", "n_shingles", "keys", "bits"), "nodes")
    sketched = chosen.select("node", "n_shingles", "bits")
    index = chosen.select("node", F.explode("keys").alias("key"))
    centres = index.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    index = written(index.join(centres.drop("n"), "key"), "index")
    tested = index.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    near = (tested.join(sketched.alias("y"), F.col("b") == F.col("y.node")).join(sketched.alias("x"), F.col("a") == F.col("x.node"))
            .where(may_be_similar("x", "y", percent)).select("a", "b"))
    first = written(similar(near, docs, size, percent), "links")
    labels = connected_components(first)

    labelled = index.join(labels, "node", "left").select("key", "node", "centre", F.coalesce("component", "node").alias("component"))
    main = labelled.where("node = centre").select("key", F.col("component").alias("main"))
    labelled = labelled.join(main, "key")
    mixed = labelled.where("component != main").select("key").distinct()
    labelled = written(labelled.join(mixed, "key", "left_semi").join(sketched, "node"), "mixed")
    rest = (labelled.where("component != main").alias("x").join(labelled.alias("y"), "key")
            .where((F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
                   & may_be_similar("x", "y", percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    second = similar(rest.join(tested, ["a", "b"], "left_anti"), docs, size, percent)
    labels = connected_components(written(first.union(second).union(
        members.where("doc_id != node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))), "links"))
    return (sketches.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller id."""
    repeated = group_near_duplicates(docs, **options).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by sets of four-word shingles."""
    return group_near_duplicates(read_table(spark, root, "documents"), size=4)
