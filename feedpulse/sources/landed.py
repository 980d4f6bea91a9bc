"""Landed input tables, read as Parquet with declared schemas.

A folder holds one ``<name>.parquet`` per table (a file or a folder of files).
Declared schemas mean no inference pass and typed columns even when a table is
empty; column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    if "://" in folder:
        return folder.rstrip("/") + f"/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_post_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post captures: one row per post per capture."""
    return _read(spark, folder, "post_captures", schemas.POST_CAPTURES)


def read_listing_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed listing responses, one row per landed file."""
    return _read(spark, folder, "listing_payloads", schemas.LISTING_PAYLOADS)


def read_page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Landed news front pages, one row per landed page."""
    return _read(spark, folder, "page_captures", schemas.PAGE_CAPTURES)


def read_site_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per-site headline rules as JSON text, with the site list order."""
    return _read(spark, folder, "site_rules", schemas.SITE_RULES)


def read_watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Watch lists of communities to ingest."""
    return _read(spark, folder, "watch_lists", schemas.WATCH_LISTS)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text documents (``doc_id``, ``text``); used to exercise title cleaning."""
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
