"""Shared storage and per-process state of the training-data operators."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name, as a URI, under the folder that all executors share.

    It lies in the session's checkpoint folder, whose file system Spark has resolved;
    every call gives another name, so runs never meet each other's files.
    """
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    if base.startswith("file:/") and not base.startswith("file://"):
        base = "file://" + base.removeprefix("file:")
    return f"{base.rstrip('/')}/kestrel-{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared folder and read back.

    Unlike cached blocks, the files survive a lost executor.  Spark drops what it shuffled for
    them at once, not whenever the driver next collects garbage.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, most: int = 4_000_000) -> None:
    """Let Spark hand rows to Python workers in batches of about ``most`` bytes, unless the session sets a limit itself.

    Otherwise 10,000 texts come at once, and a worker keeps memory for the largest batch it met.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, most)


def open_for_reading(uri: str):
    """A seekable binary stream of a file that any executor can reach by its URI."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def open_for_writing(uri: str):
    """A binary stream to a new file at ``uri``; its folder is made if needed."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def task_for_each(df: DataFrame, *keys: str, most: int = 20_000) -> DataFrame:
    """A small table of files or ranges dealt to one task per row, or evenly to ``most`` tasks.

    The number is given outright, since adaptive execution would merge such small partitions.
    """
    return df.repartitionByRange(max(1, min(df.count(), most)), *keys)


def process_state(purpose: str) -> dict:
    """What a Python worker keeps from task to task for ``purpose``.

    A worker serves one purpose at a time: what it kept for another is freed.
    """
    state = sys.modules.setdefault("_kestrel_process_state", types.ModuleType("_kestrel_process_state"))
    if getattr(state, "purpose", None) != purpose:
        state.purpose, state.kept = purpose, {}
    return state.kept


def by_size(items: Iterable, size, most: int) -> Iterator[list]:
    """Successive lists of items of at most ``most`` in total; a larger item stands alone."""
    group, total = [], 0
    for item in items:
        n = size(item)
        if group and total + n > most:
            yield group
            group, total = [], 0
        group.append(item)
        total += n
    if group:
        yield group
