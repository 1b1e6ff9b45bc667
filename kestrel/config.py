"""Default parameters of the platform.

Rules, weights, keyword lists and thresholds are parameters of the operators;
the values here are their defaults.
"""

from __future__ import annotations

import datetime as _dt

# Bronze's business fields, in landing order.
BRONZE_FIELDS = (
    "id", "title", "company", "description", "location", "city",
    "salary_min", "salary_max", "redirect_url",
    "_country", "_source", "_ingested_at",
)
BRONZE_DOUBLE_FIELDS = ("salary_min", "salary_max")

# The nine business fields an API result maps to.
PAYLOAD_FIELDS = (
    "id", "title", "company", "description", "location", "city",
    "salary_min", "salary_max", "redirect_url",
)

SILVER_COLUMNS = (
    "id", "country", "batch_date", "title", "company", "description", "location", "city",
    "salary_min", "salary_max", "redirect_url", "_source", "ingested_at", "processed_at",
    "seniority", "is_remote",
)

# Seniority patterns, matched case-insensitively anywhere in the title; the first match wins.
SENIOR_PATTERN = r"senior|sr\.?|lead|principal"
JUNIOR_PATTERN = r"junior|jr\.?|entry.level|intern"

# Tracked skills for title mention counts.
SKILLS = (
    "python", "sql", "spark", "airflow", "kafka", "docker", "kubernetes", "aws", "azure", "gcp",
    "dbt", "snowflake", "databricks", "pandas", "scala", "java", "terraform", "postgresql",
    "mongodb", "redis",
)

# Validation: salary_max above this is an outlier (equal passes).
MAX_SALARY = 500000

# Completeness points per field, in issue order.
COMPLETENESS_POINTS = (
    ("title", 30), ("company", 20), ("description", 25), ("location", 15), ("country", 10),
)
# Stripped values that count as missing.
MISSING_TOKENS = ("", "nan", "None")
# Country codes the consistency rule accepts.
KNOWN_COUNTRIES = ("US", "GB", "BR", "AT", "REMOTE", "XX")
# Rule-score blend.
HEURISTIC_WEIGHTS = {"completeness": 0.5, "consistency": 0.3, "uniqueness": 0.2}
# Composite blend for judged rows.
COMPOSITE_WEIGHTS = {"heuristic": 0.40, "similarity": 0.25, "llm": 0.35}

SCORE_THRESHOLD = 60
SIMILARITY_THRESHOLD = 0.92
JUDGE_SAMPLE_SIZE = 50
JUDGE_SEED = 42
EMBEDDING_TEXT_CHARS = 200
CAP_RECORDS = 500

# Search-API ingestion.
INGEST_COUNTRIES = ("us", "gb", "br", "at")
MAX_PAGES = 4
API_SOURCE = "jobs_api"

# Dashboard defaults.
DEFAULT_AS_OF = _dt.date(2026, 6, 9)
PERIOD_DAYS = 7
FRESHNESS_DAYS = 21
RECENT_FEEDBACK = 5
SKILL_RANKING_K = 10
TOP_COMPANIES_K = 10
BROWSE_LIMIT = 100
BROWSE_DAYS = 4              # newest dates read at first
FAILURE_RATE_LIMIT = 0.5

# White space removed by a full strip: the characters Python's str.strip() removes.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
