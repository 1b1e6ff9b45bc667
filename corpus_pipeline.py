"""Prepare a corpus for training: from documents to token files in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, language, mixing, near_duplicates, token_files
from kestrel.llm.runtime import shared_folder
from kestrel.sources.tables import read_table

END_OF_TEXT = 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text no language model accepts; without any labelled text all pass."""
    models = language.train(docs)
    if models is None:
        return docs
    rows = docs.select("text", F.struct("*").alias("row"))   # whatever else its columns are called
    return language.identify_languages(rows, models).where("language.accepted").select("row.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a re-parameterised one."""
    return decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the sources have their target shares."""
    return mixing.mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and describe each document in them."""
    manifest = token_files.write_tokens(docs, token_files.tokenizer_path(), END_OF_TEXT, shared_folder(spark, "tokens"))
    return token_files.read_tokens(manifest)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        path = f"{folder}/{number}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
