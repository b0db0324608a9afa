"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before kept and ``folder`` holds the tables with
labels and benchmark items, and returns a DataFrame. All but the last return
the columns of ``documents``. ``run`` applies them in turn and stores each
result, so a lost executor or a stopped step never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeam.llm import queries
from logbeam.session import fresh_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return queries.keep_good_quality(docs, folder)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return queries.keep_one_of_each_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that were nothing else go."""
    return queries.drop_repeated_passages(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    return queries.drop_contaminated(docs, folder)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences, as pieces that hold the token ids; ``packing.training_sequences`` joins them."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
