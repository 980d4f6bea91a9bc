"""Ready-to-run corpus jobs of (spark, data_dir) over the tables in a folder.

Each reads whole tables, applies one operator with production settings, and
returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (
    contamination,
    licences,
    mixture,
    near_duplicates,
    neighbours,
    packing,
    pages,
    phrases,
    quality,
    repeats,
    secrets,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows of ten words, and the items these come from."""
    found = contamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold sentences of known licences, with the licences recognised."""
    return licences.licences(_table(spark, data_dir, "documents")).drop("text_hash")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, and the spans of all its secrets."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def _scored(spark: SparkSession, data_dir: str, label: str, fit, folds: int, fold: int) -> DataFrame:
    """Scores of all documents by a model that learned no label of one fold of document ids."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    score = fit(documents, labels.where(~held_out).select("doc_id", F.col(label).alias("label")))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that saw the labels of four ids in five."""
    return _scored(spark, data_dir, "quality", quality.fit_quality, 5, 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw the labels of three ids in four."""
    return _scored(spark, data_dir, "toxic", toxicity.fit_toxicity, 4, 2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.packed(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the first document with the same text."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "embedding"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents, by their place in each document."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    main_text = pages.fit_extractor(spark)
    found = _table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of every document."""
    mixed = mixture.mixture(_table(spark, data_dir, "documents"), (5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words keep together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
