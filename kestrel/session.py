"""Session settings and the storage locations the jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Session conf naming the root under which the platform keeps its tables.
WAREHOUSE_CONF = "spark.kestrel.warehouse"


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    The session time zone is UTC because every stored instant is UTC and
    dates are UTC days.  AQE re-plans joins and coalesces shuffle output at
    runtime, and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as given.  Only a local-mode session without one gets a fresh folder of
    its own, since there every task sees the same disk.
    """
    ckpt = checkpoint_dir(spark)
    if ckpt:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(ckpt)
        return ckpt
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    ckpt = tempfile.mkdtemp(prefix="kestrel-checkpoint-")
    spark.sparkContext.setCheckpointDir(ckpt)
    return spark.sparkContext.getCheckpointDir() or ckpt


def warehouse_dir(spark: SparkSession, source_root: str) -> str:
    """Root of the platform's tables for the data found under ``source_root``.

    Taken from ``spark.kestrel.warehouse`` when set, else a folder in the one
    that ``spark.checkpoint.dir`` names, so every session finds the same tables.
    The folder name carries a digest of the source root so two data sets never
    share tables.
    """
    ckpt = ensure_checkpoint_dir(spark)
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = (spark.conf.get("spark.checkpoint.dir", None) or ckpt).rstrip("/") + "/kestrel-warehouse"
    digest = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"
