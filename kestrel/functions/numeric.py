"""Exact decimal arithmetic for scores.

Scores are DECIMAL(5,2).  Means and blends are computed on decimals and
rounded half up, so results do not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(5,2)"


def dec(value) -> Column:
    """An exact decimal literal."""
    return F.expr(f"CAST('{value}' AS DECIMAL(10,4))")


def as_score(c: Column) -> Column:
    """Round half up to 2 dp and store as DECIMAL(5,2)."""
    return F.round(c, 2).cast(SCORE_TYPE)


def avg_score(c: Column | str) -> Column:
    """Mean of a decimal score column, rounded half up to 2 dp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(c.cast(SCORE_TYPE)), 2).cast(SCORE_TYPE)


def round_half_up(c: Column, digits: int) -> Column:
    """Half-up rounding of a double."""
    return F.round(c, digits)
