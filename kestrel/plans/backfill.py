"""Completion of the evaluation table without touching evaluations that still hold."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.evaluation import EVAL_COLUMNS, current_evaluations
from kestrel.plans.scoring import EVAL_SCHEMA, evaluation_path, evaluation_rows
from kestrel.plans.silver import run_silver
from kestrel.plans.storage import as_dates, distinct_dates, replace_dates
from kestrel.session import warehouse_dir
from kestrel.sources import tables
from kestrel.sources.bronze import only_dates

KEY = ("batch_date", "record_id", "country")


def evaluation_state(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """KEY and ``action`` of every record that has an evaluation, a posting or both.

    ``new``: not evaluated yet; ``stale``: its posting was ingested after the evaluation; ``kept``: the rest.
    """
    s = stored.select(*KEY, "evaluated_at", F.lit(True).alias("evaluated")).alias("s")
    p = silver.select("batch_date", F.col("id").alias("record_id"), "country", "ingested_at").alias("p")
    action = (F.when(F.col("evaluated").isNull(), "new").when(F.col("ingested_at") > F.col("evaluated_at"), "stale")
              .otherwise("kept"))
    found = F.col("evaluated").isNotNull()
    return s.join(p, _same_key("s", "p"), "full").select(
        *[F.when(found, F.col(f"s.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in KEY], action.alias("action"))


def _same_key(a: str, b: str):
    first, second, third = (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in KEY)
    return first & second & third


def _with_action(rows: DataFrame, state: DataFrame) -> DataFrame:
    return rows.alias("r").join(state.alias("a"), _same_key("r", "a")).select("r.*", "a.action")


def evaluation_backfill(spark: SparkSession, root: str, dates=None, clock=None) -> DataFrame:
    """Score postings whose evaluation is missing or older than their data, and keep all other evaluations.

    Only dates with such postings are scored.  The completed dates replace those of the
    evaluation table; kept rows keep their time of evaluation, so a second backfill of
    the completed table finds nothing to do.
    """
    bronze, history = tables.bronze(spark, root), tables.evaluation_history(spark, root)
    landed = distinct_dates(only_dates(bronze, as_dates(dates)))
    dates = sorted({*landed, *distinct_dates(history)}) if dates is None else as_dates(dates)
    return complete_evaluations(spark, root, only_dates(history, dates), dates, landed, clock)


def complete_evaluations(spark: SparkSession, root: str, history: DataFrame, dates, landed, clock=None) -> DataFrame:
    """Complete ``history`` for ``dates``, of which ``landed`` have Bronze rows."""
    warehouse = warehouse_dir(spark, root)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stored = current_evaluations(history.select(*EVAL_COLUMNS, "evaluated_at"))
    silver = run_silver(tables.bronze(spark, root), warehouse, landed, clock, fail_on_empty=False).silver
    state = evaluation_state(stored, silver).checkpoint()
    due = state.where("action != 'kept'")
    due_dates = distinct_dates(due)
    fresh = evaluation_rows(only_dates(silver, due_dates), tables.posting_vectors(spark, root),
                            tables.judge_replies(spark, root), due_dates)
    fresh = fresh.select(*EVAL_COLUMNS, F.lit(clock).cast("timestamp").alias("evaluated_at"))
    completed = _with_action(stored, state.where("action = 'kept'")).unionByName(_with_action(fresh, due)).checkpoint()
    replace_dates(completed.select(*EVAL_SCHEMA.fieldNames()), evaluation_path(warehouse), dates)
    return completed.select(*KEY, *[c for c in EVAL_COLUMNS if c not in KEY], "action")
