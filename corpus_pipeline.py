"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder), where ``docs`` are the
documents that the stages before it kept, as read from Parquet files, and
``folder`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, packing, quality, simhash, toxicity
from tessera.llm.queries import toxicity_model
from tessera.session import persist_cut
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity_model(docs, read_table(spark, folder, "labels")))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, stored=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"), stored=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is a written table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = persist_cut(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
