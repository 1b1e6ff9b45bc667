"""A text encoder learned from the texts themselves, without model files.

Learning gives every word a weight: the rarer among texts, the more it tells.  A text's
vector is the weighted sum of its words' directions, scaled to length 1.  Directions come from
hashes and are almost at right angles to each other, so the cosine of two texts follows the
weight of the words they share.  The learned table of weights encodes later texts alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.embed import DIMENSIONS

ANY_WORD = ""            # its weight is that of words no text had
WORDS_AT_ONCE = 20_000   # whose directions are held in memory


def distinct_words(text: Column | str) -> Column:
    """Lower-cased runs of Unicode letters and digits, each once."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))


def learn_weights(texts: DataFrame) -> DataFrame:
    """(word, weight) from distinct ``texts`` (text): the logarithm of all texts to those with the word.

    Its root is taken, since otherwise a few rare words outweigh all that two texts share.
    """
    counted = texts.select(F.explode(F.concat(F.array(F.lit(ANY_WORD)), distinct_words("text"))).alias("word")).groupBy("word").count()
    n = counted.where(F.col("word") == ANY_WORD).select(F.col("count").alias("n"))
    share = F.when(F.col("word") == ANY_WORD, F.lit(1)).otherwise(F.col("count"))
    return counted.join(F.broadcast(n)).select("word", F.sqrt(F.log((F.col("n") + 1) / share)).alias("weight"))   # ``n`` is one row


def word_directions(hashes: np.ndarray) -> np.ndarray:
    """A row of DIMENSIONS signs for each 64-bit hash."""
    x = hashes.view(np.uint64)[:, None] + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.unpackbits(np.ascontiguousarray(x).view(np.uint8), axis=1).astype(np.float32) * 2 - 1


@F.pandas_udf(T.ArrayType(T.FloatType()))
def weighted_sum(hashes: pd.Series, weights: pd.Series) -> pd.Series:
    """The unit vector of words given by hash and weight."""
    out = []
    for h, w in zip(hashes, weights):
        total = np.zeros(DIMENSIONS)
        for a in range(0, len(h), WORDS_AT_ONCE):
            total += w[a:a + WORDS_AT_ONCE] @ word_directions(h[a:a + WORDS_AT_ONCE])
        out.append((total / (np.linalg.norm(total) or 1)).astype(np.float32))
    return pd.Series(out)


def encode(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``texts`` (text, distinct) with ``embedding``; texts without words, null ones too, get zeros."""
    keyed = texts.withColumn("_key", F.md5("text"))
    words = keyed.select("_key", F.explode(distinct_words("text")).alias("word"))
    unseen = weights.where(F.col("word") == ANY_WORD).select(F.col("weight").alias("unseen"))
    found = (words.join(weights, "word", "left").join(F.broadcast(unseen), how="left")
             .select("_key", F.xxhash64("word").alias("hash"), F.coalesce("weight", "unseen", F.lit(1.0)).alias("weight")))
    # In the order of the hashes, so that sums are the same in every run.
    vectors = (found.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("hash", "weight"))).alias("words"))
               .select("_key", weighted_sum("words.hash", "words.weight").alias("embedding")))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), DIMENSIONS)
    return keyed.join(vectors, "_key", "left").select(*texts.columns, F.coalesce("embedding", zeros).alias("embedding"))
