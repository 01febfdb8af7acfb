"""The jobs of this subpackage as functions of (spark, folder), over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, exact_copies, fill_in_middle, language, packing, quality, simhash, toxicity, warc
from tessera.llm import token_counts as counting
from tessera.session import work_path
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the line-first quality verdict of every document."""
    return quality.assess(read_table(spark, folder, "documents")).drop("clean_text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def _held_out(parts: int, held: int):
    """Whether a document is kept out of training: its id's CRC-32 leaves remainder ``held``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == held


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    dictionaries = language.learn(docs.where(~_held_out(4, 2)))
    return language.identify(docs, dictionaries).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), F.col("margin").alias("score"), "accepted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels").where(~_held_out(5, 0)))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier fitted to the documents that ``labels`` (doc_id, toxic) covers."""
    return toxicity.train(toxicity.labelled_texts(docs, labels.select("doc_id", F.col("toxic").alias("label"))))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with other names and numbers."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, read back from the web archive they were written to."""
    path = work_path(spark, "warc")
    warc.archive_pages(read_table(spark, folder, "pages"), path)
    return warc.read(spark, path).select(
        F.col("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return counting.count_tokens(read_table(spark, folder, "documents"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example, and of the text restored from it."""
    made = fill_in_middle.transform(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with exactly the same text."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"))
