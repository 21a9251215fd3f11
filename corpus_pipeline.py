"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those that
it keeps, with all their columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propflow.llm import decontamination, exact_dedup, near_dedup, packing, quality
from propflow.llm.components import stored
from propflow.llm.queries import GOOD_FROM, table, train_quality


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on ``labels``, does not reject."""
    return quality.keep_good(docs, train_quality(spark, docs, data_dir), GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item, nor a whole item of three to nine words."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 4096 words, as pieces of documents with their place."""
    return packing.pack_documents(docs, with_text=True)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; every stage's result is a stored table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
