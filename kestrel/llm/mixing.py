"""Mix sources to target weights by repeating documents.

Each source gets a share of the wanted mix by its weight, but never more than a
given number of repetitions of what it has.  A document of a source with
repetition rate r is emitted floor(r) times, and once more with probability
r - floor(r), drawn from a seeded hash of its id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, max_repeats: float) -> DataFrame:
    """Target size of each source from (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn.  The mix
    holds ``volume`` times all sizes.  A source's target ends at ``max_repeats``
    times its size, and the others share the excess by weight.  That is one level
    L for which the sum of min(cap, L * weight) is the mix: sources fill up in
    ascending order of cap / weight, so running sums in this order give L.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shares = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    shares = shares.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    wanted = F.least(F.sum("source_size").over(everything) * F.lit(float(volume)), F.sum("cap").over(everything))
    # L if exactly the sources before this one are full; the first that holds is the level.
    level = (wanted - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(rest)
    shares = shares.withColumn("level", level)
    level = F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12), F.col("turn"))).over(everything)
    return (shares.withColumn("turn", F.row_number().over(filling)).withColumn("level", level)
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5,
                max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target and how many copies the mix takes.

    Null sources form one source.  Texts without words have size 0 and are taken
    as their source's rate says.  Rows with the same id share one draw.  A column of
    ``docs`` with one of the new names is replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count("text"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, volume, max_repeats).withColumnRenamed("source", "_source_name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(float(volume)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source_name")))
            .drop("_source_name").withColumn("copies", copies))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as its plan says, with the columns of ``docs``."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))   # whatever else its columns are called
    plan = mixing_plan(rows, **options).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing_plan(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
