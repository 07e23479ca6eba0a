"""From raw documents to a training mix: the corpus preparation steps in order.

Each stage reads what the one before wrote and works on all of it.  All but the
last return the columns of ``documents``, with fewer rows:

1. Documents with a toxic text go.
2. Of documents with equal texts, one stays.
3. Of each group of near copies, one stays.
4. Documents that contain an item of the benchmark go.
5. What is left is mixed: every document gets the number of its words that the
   mix takes, so that the sources reach their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import decontamination, exact_dedup, mixing, near_dedup, share_package, toxicity
from cadence.sources.snapshots import fresh_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text isn't toxic by the labels table's standard."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_per_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the training mix takes from each document."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark items", remove_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; results between stages go to the shared folder."""
    share_package(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        written = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return STAGES[-1][1](spark, docs, folder)
