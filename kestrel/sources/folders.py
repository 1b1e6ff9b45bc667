"""Partition folders of text and JSON tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def clear_stale_folders(stored: DataFrame, fresh: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Empty the partition folders of a text or JSON table that a rerun left without rows.

    ``stored`` reads the table at ``path`` for what the rerun covers, ``fresh`` is what it wrote;
    both have the partition columns ``keys``.  Returns how many folders were emptied.
    """
    spark = stored.sparkSession
    left = stored.select(*keys).distinct().join(fresh.select(*keys).distinct(), list(keys), "left_anti").collect()
    for row in left:
        folder = "/".join(f"{k}={row[k]}" for k in keys)
        (spark.createDataFrame([], "value string").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").text(f"{path}/{folder}"))
    return len(left)
