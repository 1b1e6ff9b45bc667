"""String expressions used by the cleaning and scoring operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.config import UNICODE_SPACES

TAG_PATTERN = r"<[^>]*>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing spaces only (not tabs or other white space)."""
    return F.trim(col_(c))


def full_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip``."""
    return F.btrim(col_(c), F.lit(UNICODE_SPACES))


def strip_tags(c: Column | str) -> Column:
    """Delete every ``<...>`` tag; no space is inserted and entities stay."""
    return F.regexp_replace(col_(c), TAG_PATTERN, "")


def nan_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_blank(c: Column | str) -> Column:
    """NULL or empty once fully stripped."""
    c = col_(c)
    return c.isNull() | (full_strip(c) == "")


def skill_pattern(skill: str) -> str:
    """Whole-word pattern: bounded by a non-word character or the text end.

    Word characters are ASCII letters, digits and underscore, so accented
    letters count as boundaries.
    """
    return rf"(?<![A-Za-z0-9_]){skill}(?![A-Za-z0-9_])"


def matched_skills(title: Column | str, skills) -> Column:
    """Array of the skills the lower-cased title mentions, each at most once."""
    lowered = F.lower(col_(title))
    return F.filter(
        F.array(*[F.when(lowered.rlike(skill_pattern(s)), F.lit(s)) for s in skills]),
        lambda x: x.isNotNull())
