"""Near-duplicate detection over posting embeddings.

Exact mode compares every pair of vectors of a batch date, block by block (see
``vector_blocks``).  Memory is bounded however large a date is; the work is still
quadratic per date, which the nearest-neighbour score requires.

Approximate mode (random-hyperplane LSH) only compares vectors sharing a band
bucket, then confirms every candidate with the exact cosine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import CAP_RECORDS, EMBEDDING_TEXT_CHARS, SIMILARITY_THRESHOLD
from kestrel.functions.numeric import SCORE_TYPE, avg_score, dec
from kestrel.functions.text import full_strip
from kestrel.llm.runtime import written
from kestrel.operators.graph import connected_components
from kestrel.operators.vector_blocks import all_nearest, all_pairs
from kestrel.sources.bronze import only_dates

KEY = ("record_id", "country")
BLOCK_SIZE = 2048


# --- inputs ------------------------------------------------------------------------------

def latest_vectors(vectors: DataFrame, dates=None) -> DataFrame:
    """One vector per (batch_date, record_id, country): the latest embedded_at.

    Rows with a NULL embedding are left out.  Ties on embedded_at are broken
    by a hash of the vector so the choice is repeatable.
    """
    df = only_dates(vectors, dates).where(F.col("embedding").isNotNull())
    order = F.struct(F.col("embedded_at").alias("t"), F.xxhash64("embedding").alias("h"))
    return (df.groupBy("batch_date", *KEY)
            .agg(F.max_by("embedding", order).alias("embedding")))


def embedding_text(silver: DataFrame, chars: int = EMBEDDING_TEXT_CHARS) -> DataFrame:
    """strip(strip(title) + ". " + first ``chars`` characters of strip(description))."""
    title = full_strip(F.coalesce(F.col("title"), F.lit("")))
    desc = full_strip(F.coalesce(F.col("description"), F.lit("")))
    text = full_strip(F.concat(title, F.lit(". "), F.substring(desc, 1, chars)))
    return silver.select("batch_date", "id", "country", text.alias("text"))


def exact_text_duplicates(texts: DataFrame) -> DataFrame:
    """Texts shared by two or more rows of a date, with their sorted ids (NULL ids left out)."""
    return (texts.groupBy("batch_date", "text")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sort_array(F.collect_list("id")).alias("record_ids"))
            .where(F.col("members") >= 2))


# --- block pairs ---------------------------------------------------------------------------

def _key_order(pdf: pd.DataFrame) -> np.ndarray:
    """Rank of each row's (record_id, country) key, NULL first."""
    order = np.lexsort([x for c in ("country", "record_id") for x in (pdf[c].fillna("").to_numpy(), pdf[c].notna().to_numpy())])
    rank = np.empty(len(pdf), dtype=np.int64)
    rank[order] = np.arange(len(pdf))
    return rank


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a.b / (|a||b|), 0 with a zero vector, capped at 1, rounded to 6 dp."""
    if a.size == 0 or b.size == 0:
        return np.zeros((a.shape[0], b.shape[0]))
    na = np.sqrt((a * a).sum(axis=1))
    nb = np.sqrt((b * b).sum(axis=1))
    denom = np.outer(na, nb)
    with np.errstate(divide="ignore", invalid="ignore"):
        c = np.where(denom > 0, (a @ b.T) / denom, 0.0)
    return np.round(np.minimum(c, 1.0), 6)


def _stack(col: pd.Series) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(x, dtype=np.float64) for x in col.to_numpy()])


class _Task:
    """One comparison task: a left block and a right block (the same block when
    the right side is empty), with every cross-group pair masked out."""

    def __init__(self, pdf: pd.DataFrame, group_cols: Sequence[str]):
        self.left = pdf[pdf["_side"] == 0].reset_index(drop=True)
        right = pdf[pdf["_side"] == 1].reset_index(drop=True)
        self.same = len(right) == 0
        self.right = self.left if self.same else right
        both = self.left if self.same else pd.concat([self.left, right], ignore_index=True)
        rank = _key_order(both)
        codes = both.groupby(list(group_cols), sort=False, dropna=False).ngroup().to_numpy()
        n = len(self.left)
        self.lrank, self.rrank = rank[:n], (rank[:n] if self.same else rank[n:])
        lg, rg = codes[:n], (codes[:n] if self.same else codes[n:])
        c = _cosines(_stack(self.left["embedding"]), _stack(self.right["embedding"]))
        self.valid = lg[:, None] == rg[None, :]
        if self.same:
            np.fill_diagonal(self.valid, False)
        self.cos = c


def _pairs_task(threshold: float, group_cols: Sequence[str]):
    g = list(group_cols)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = _Task(pdf, g)
        hit = (t.cos >= threshold) & t.valid
        if t.same:
            hit = np.triu(hit, k=1)
        i, j = np.nonzero(hit)
        a_first = t.lrank[i] < t.rrank[j]
        lid, lc = t.left["record_id"].to_numpy(), t.left["country"].to_numpy()
        rid, rc = t.right["record_id"].to_numpy(), t.right["country"].to_numpy()
        out = pd.DataFrame({
            "record_id_a": np.where(a_first, lid[i], rid[j]),
            "country_a": np.where(a_first, lc[i], rc[j]),
            "record_id_b": np.where(a_first, rid[j], lid[i]),
            "country_b": np.where(a_first, rc[j], lc[i]),
            "cosine": t.cos[i, j].astype(np.float64)})
        for c in g:
            out[c] = t.left[c].to_numpy()[i]
        return out
    return run


def _block_pairs(members: DataFrame, group_cols: Sequence[str], block_size: int) -> DataFrame:
    """Rows of ``members`` (groups and keys, no vectors) with the comparison tasks they take part in.

    Groups of at most an eighth of ``block_size`` rows are packed together into tasks of
    about half of it (comparisons stay within a group), so that a pack hardly ever
    exceeds a block.  A larger group is split into ceil(n / block_size) blocks and every
    block pair (i <= j) is its own task, a row being copied into the pairs of its block.
    """
    g = list(group_cols)
    sizes = members.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    packed = F.col("_n") <= block_size // 8
    small = sizes.where(packed).agg(F.sum("_n")).first()[0] or 0
    packs = max(1, -(-2 * int(small) // block_size))
    sizes = sizes.select(
        *g, F.ceil(F.col("_n") / F.lit(block_size)).cast("int").alias("_nb"),
        F.when(packed, F.pmod(F.xxhash64(*g), F.lit(packs)))
        .otherwise(F.lit(packs) + F.pmod(F.xxhash64(*g), F.lit(1 << 40))).alias("_task"))
    block = F.pmod(F.xxhash64("record_id", "country"), F.col("_nb")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    return (members.join(sizes, g).withColumn("_blk", block).withColumn("_other", other)
            .select(*g, *KEY, "_task", F.least("_blk", "_other").alias("_bi"), F.greatest("_blk", "_other").alias("_bj"),
                    (F.col("_blk") > F.col("_other")).cast("int").alias("_side")))


def _schema_of(vec: DataFrame, cols: Sequence[str]) -> str:
    return ", ".join(f"{c} {vec.schema[c].dataType.simpleString()}" for c in cols)


def similar_pairs(members: DataFrame, vec: DataFrame, threshold: float, group_cols: Sequence[str],
                  block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every unordered pair within a group of ``members`` whose cosine reaches the threshold.

    ``vec`` has the vectors of the members' keys; they join last, so each copy of a
    vector is shuffled once.  The pair is listed once for each group with the smaller
    (record_id, country) first, NULL country first.  Only qualifying pairs leave the tasks.
    """
    g = list(group_cols)
    t, v = _block_pairs(members, g, block_size).alias("t"), vec.alias("v")
    tagged = t.join(v, (F.col("t.batch_date") == F.col("v.batch_date")) & (F.col("t.record_id") == F.col("v.record_id"))
                    & F.col("t.country").eqNullSafe(F.col("v.country"))).select("t.*", "v.embedding")
    schema = ("record_id_a string, country_a string, record_id_b string, country_b string, "
              "cosine double, " + _schema_of(members, g))
    return (tagged.groupBy("_task", "_bi", "_bj")
            .applyInPandas(_pairs_task(threshold, g), schema)
            .select(*g, "record_id_a", "country_a", "record_id_b", "country_b", "cosine"))


def cosine_pairs(vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD, dates=None,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """All same-date pairs of postings whose vectors reach the cosine threshold (exact)."""
    return all_pairs(latest_vectors(vectors, dates), threshold, block_size)


def nearest_from_latest(vec: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    return all_nearest(vec, block_size).select(
        "record_id", "country", "batch_date", F.col("sim").alias("max_sim"),
        F.col("nb_id").alias("neighbor_id"), F.col("nb_country").alias("neighbor_country"))


def nearest_neighbor(vectors: DataFrame, dates=None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each posting's most similar other posting on its date (exact; ties: smallest key)."""
    return nearest_from_latest(latest_vectors(vectors, dates), block_size)


def similarity_score(nearest: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Duplicate flag (max_sim >= threshold) and score (1 - max_sim) * 100 when flagged, else 100."""
    flagged = F.col("max_sim") >= threshold
    score = F.round((dec(1) - F.col("max_sim").cast("decimal(10,6)")) * dec(100), 2)
    return nearest.select(
        "record_id", "country", "batch_date", "max_sim", "neighbor_id", "neighbor_country",
        flagged.alias("is_duplicate"),
        F.when(flagged, score).otherwise(dec(100)).cast(SCORE_TYPE).alias("similarity_score"))


def similarity_summary(scores: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    return scores.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if("is_duplicate").alias("flagged"),
        avg_score("similarity_score").alias("avg_score"),
        F.lit(float(threshold)).alias("threshold"))


def cap_records(vectors: DataFrame, n: int = CAP_RECORDS, threshold: float = SIMILARITY_THRESHOLD,
                dates=None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Similarity over only the first n keys of each date (by record_id, then country)."""
    vec = latest_vectors(vectors, dates)
    w = Window.partitionBy("batch_date").orderBy(F.asc("record_id"), F.asc_nulls_first("country"))
    kept = vec.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    scores = similarity_score(nearest_from_latest(kept, block_size), threshold)
    return scores.select("record_id", "country", "batch_date", "is_duplicate", "similarity_score")


# --- approximate pairs (LSH) ---------------------------------------------------------------

def lsh_buckets(vec: DataFrame, bands: int = 64, rows: int = 20, seed: int = 42) -> DataFrame:
    """(batch_date, band, bucket, record_id, country) of every vector and band.

    Random-hyperplane signatures: ``rows`` sign bits per band, from seeded
    Gaussian hyperplanes; two vectors agree on a bit with probability
    1 - angle / pi.
    """
    def sign(batches):
        planes = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _stack(pdf["embedding"])
            if planes is None:
                rng = np.random.default_rng(seed)
                planes = rng.standard_normal((x.shape[1], bands * rows))
            bits = (x @ planes) > 0
            weights = (1 << np.arange(rows, dtype=np.int64))
            codes = (bits.reshape(len(pdf), bands, rows) * weights).sum(axis=2)
            out = pd.DataFrame({
                "batch_date": np.repeat(pdf["batch_date"].to_numpy(), bands),
                "record_id": np.repeat(pdf["record_id"].to_numpy(), bands),
                "country": np.repeat(pdf["country"].to_numpy(), bands),
                "band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                "bucket": codes.reshape(-1).astype(np.int64)})
            yield out

    schema = "batch_date date, record_id string, country string, band int, bucket bigint"
    return vec.mapInPandas(sign, schema)


def approx_similar_pairs(vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD, dates=None,
                         bands: int = 64, rows: int = 20, seed: int = 42,
                         block_size: int = BLOCK_SIZE) -> DataFrame:
    """Near-duplicate pairs among vectors sharing an LSH bucket, each confirmed exactly.

    Singleton buckets are dropped before any vector is copied, so only
    candidates travel with their embeddings; large buckets (such as many
    identical vectors) are split into blocks.
    """
    vec = written(latest_vectors(vectors, dates), "vectors")
    keys = written(lsh_buckets(vec, bands, rows, seed), "buckets")
    grp = ["batch_date", "band", "bucket"]
    shared = keys.groupBy(*grp).agg(F.count(F.lit(1)).alias("_m")).where("_m > 1").drop("_m")
    pairs = similar_pairs(written(keys.join(shared, grp, "left_semi"), "candidates"), vec, threshold, grp, block_size)
    return pairs.drop("band", "bucket").dropDuplicates(
        ["batch_date", "record_id_a", "country_a", "record_id_b", "country_b"])


# --- clusters ------------------------------------------------------------------------------

def _node(rid: str, cty: str):
    return F.struct("batch_date", F.col(rid).alias("record_id"), F.col(cty).isNotNull().alias("has_country"),
                    F.col(cty).alias("country"))


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """Connected components of the near-duplicate pairs, per date.

    One row per key in a component of two or more keys, with the component's
    smallest key as its id and the component size.
    """
    edges = pairs.select(_node("record_id_a", "country_a").alias("a"), _node("record_id_b", "country_b").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.hint("merge"), "component").select(
        "node.batch_date", "node.record_id", "node.country", F.col("component.record_id").alias("cluster_id"),
        F.col("component.country").alias("cluster_country"), "size")
