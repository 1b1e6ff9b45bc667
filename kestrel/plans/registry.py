"""Registry of vacancies over the whole history of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import clean
from kestrel.sources import tables
from kestrel.sources.bronze import bronze_scan
