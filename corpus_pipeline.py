"""Prepares a text corpus for training: from raw documents to how often each is taken.

Each stage gets the documents that the one before kept, as stored Parquet, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.decontamination import find_contaminated
from reelmetrics.llm.mixing import mix_sources
from reelmetrics.llm.near_duplicates import drop_near_duplicates
from reelmetrics.llm.pii import redact_documents, train_field
from reelmetrics.llm.quality_rules import keep_good
from reelmetrics.session import shared_dir


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps what the quality rules keep."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item; they are known by their text, as an id may be missing."""
    keyed = docs.withColumn("_digest", F.md5(F.col("text").cast("binary")))
    leaks = find_contaminated(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column="_digest")
    return keyed.join(leaks.select("_digest").distinct(), "_digest", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact_documents(docs, train_field(docs), "text", "n_chars")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How often training takes each document; those not taken at all are left out."""
    return mix_sources(docs).where(F.col("copies") > 0)


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn; each result is written to the shared folder and read again by the next stage."""
    folder = shared_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
