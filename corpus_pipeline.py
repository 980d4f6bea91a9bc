"""From raw documents to packed training sequences.

STAGES holds the steps in order. Each takes (spark, docs, data_dir), with docs as
the step before left them, and returns a DataFrame; all but the last keep the
columns of documents. run() writes every step's result to the session's shared
checkpoint folder and reads it again, so a lost executor never repeats earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.contamination import without_contaminated
from feedpulse.llm.near_duplicates import one_of_each
from feedpulse.llm.packing import packed
from feedpulse.llm.quality import fit_quality
from feedpulse.llm.secrets import redacted
from feedpulse.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than 0.3; it learns from the labels of these documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = fit_quality(docs, labels)
    return docs.where(score(F.col("text")) >= 0.3)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts, and bring their lengths up to date."""
    return redacted(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packed(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("contamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
