"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round a node takes the smallest label among itself and its neighbours, then
    that label's own label, which halves long chains.  Rounds go on until no label
    changes.  Lineage is cut with ``checkpoint()``, whose files outlive executors.

    Spark judges edges that Python found by the size of what it read; the merge hints
    keep it from collecting nodes on the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component"))
    while True:
        labels = labels.checkpoint()
        near = (both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        step = labels.join(near.hint("merge"), "node").select("node", F.least("component", "near").alias("next"), "component")
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = step.join(target.hint("merge"), "next").select("node", F.least("next", "beyond").alias("next"), "component").checkpoint()
        if moved.where("next != component").isEmpty():
            return labels
        labels = moved.select("node", F.col("next").alias("component"))
