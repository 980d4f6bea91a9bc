"""Stored tables: Parquet folders under one root, with declared schemas.

A table is created if absent by writing an empty typed frame (``mode("ignore")``
leaves an existing table alone) and is always read with its declared schema, so
a first run over an empty table works. Writes are appends; a job makes them
idempotent by anti-joining what the table already holds.

Whole dates of the facts and metrics can be replaced. Their new rows go to a folder
of their own, and one append to the table of corrections then makes readers use them.
So a run that stops half-way changes nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse import schemas
from feedpulse.session import checkpoint_dir

# Table name -> (schema, partition columns).
TABLES: dict[str, tuple[StructType, list[str]]] = {
    "raw_posts": (schemas.RAW_POSTS, ["apicall_date"]),
    "rejected_posts": (schemas.REJECTED_POSTS, ["fetched_on"]),
    "rejected_payloads": (schemas.REJECTED_PAYLOADS, ["fetched_on"]),
    "ingested_listings": (schemas.INGESTED, ["fetched_on"]),
    "ingested_pages": (schemas.INGESTED, ["fetched_on"]),
    "headlines": (schemas.HEADLINES, ["scrape_date"]),
    "invalid_rules": (schemas.INVALID_RULES, []),
    "facts": (schemas.FACTS, ["snapshotted_on"]),
    "metrics": (schemas.METRICS, []),
    "late_listings": (schemas.LATE_LISTINGS, ["fetched_on"]),
    "closed_hours": (schemas.CLOSED_HOURS, []),
    "corrections": (schemas.CORRECTIONS, []),
    "author_summaries": (schemas.AUTHOR_SUMMARIES, ["active_on"]),
}

# Tables whose dates can be replaced.
CORRECTABLE = ("facts", "metrics")


# Row order within written files: slot-first, so row-group statistics let a read
# of a few hours skip the rest of a date.
WRITE_ORDER: dict[str, list[str]] = {
    "facts": ["snapshotted_on", "snapshotted_hour", "post_id"],
    "metrics": ["subreddit", "snapshotted_on", "snapshotted_hour"],
    "raw_posts": ["apicall_date", "apicall_time"],
}


class TableStore:
    """The job tables under ``root``; ``prefix`` (such as ``test_``) renames every table."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        # Jobs writing these tables checkpoint intermediate results there.
        checkpoint_dir(spark)

    def name(self, table: str) -> str:
        return self.prefix + table

    def path(self, table: str) -> str:
        if "://" in self.root:
            return self.root.rstrip("/") + "/" + self.name(table)
        return os.path.join(self.root, self.name(table))

    def schema(self, table: str) -> StructType:
        return TABLES[table][0]

    def ensure(self, *tables: str) -> None:
        """Create each table if it does not exist yet."""
        for table in tables:
            if self._exists(self.path(table)):
                continue
            schema, partitions = TABLES[table]
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("ignore")
            if partitions:
                writer = writer.partitionBy(*partitions)
            writer.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The table with its declared columns, in declared order."""
        schema = self.schema(table)
        df = self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
        if table not in CORRECTABLE or not self._exists(self._corrected_path(table)):
            return df
        replaced = self.spark.read.schema(self._corrected_schema(table)).parquet(self._corrected_path(table))
        latest = (self.read("corrections").filter(F.col("table_name") == table).groupBy("snapshotted_on")
                  .agg(F.max_by("folder", "revision").alias("folder")))
        current = replaced.join(latest, ["snapshotted_on", "folder"], "left_semi")
        kept = df.join(latest, "snapshotted_on", "left_anti")
        return kept.unionByName(current.drop("folder")).select(*schema.fieldNames())

    def _exists(self, path: str) -> bool:
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(location)

    def _corrected_path(self, table: str) -> str:
        return self.path(table) + "_corrected"

    def _corrected_schema(self, table: str) -> StructType:
        return StructType([*self.schema(table).fields]).add("folder", "string")

    def replace(self, df: DataFrame, table: str, dates: DataFrame) -> None:
        """Make ``df`` the rows of ``table`` for the ``dates`` (one ``snapshotted_on`` column).

        A date without rows in ``df`` becomes empty. ``df`` may read the table itself.
        One run at a time may replace dates of a store.
        """
        folder = uuid.uuid4().hex
        self.ensure("corrections")
        last = self.read("corrections").agg(F.max("revision").alias("r")).first()["r"] or 0
        rows = df.select(*self.schema(table).fieldNames()).withColumn("folder", F.lit(folder))
        if table in WRITE_ORDER:
            rows = rows.sortWithinPartitions(*WRITE_ORDER[table])
        rows.write.mode("append").partitionBy("folder", "snapshotted_on").parquet(self._corrected_path(table))
        self.append(dates.select(
            F.lit(table).alias("table_name"), "snapshotted_on", F.lit(last + 1).alias("revision"),
            F.lit(folder).alias("folder")).distinct().coalesce(1), "corrections")

    def append(self, df: DataFrame, table: str) -> int:
        """Append ``df`` to ``table`` in one job; returns the number of rows written."""
        schema, partitions = TABLES[table]
        written = Observation(f"append-{uuid.uuid4().hex[:8]}")
        rows = df.select(*schema.fieldNames()).observe(written, F.count(F.lit(1)).alias("rows"))
        if table in WRITE_ORDER:
            rows = rows.sortWithinPartitions(*WRITE_ORDER[table])
        writer = rows.write.mode("append")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(self.path(table))
        return int(written.get["rows"])

    def append_missing(self, df: DataFrame, table: str, key: list[str],
                       date_col: str | None = None, bounds: tuple | None = None) -> int:
        """Append the rows of ``df`` whose ``key`` the table does not hold yet; returns their number.

        So a run that repeats one that stopped half-way adds just what is missing. With
        ``bounds`` only those dates of ``date_col``, which ``df`` spans, are searched.
        """
        held = self.read(table)
        if bounds is not None:
            held = held.filter(F.col(date_col).between(*bounds))
        held = held.select(*[F.col(c).alias("held_" + c) for c in key])
        same = [df[c].eqNullSafe(held["held_" + c]) for c in key]
        return self.append(df.join(held, same, "left_anti"), table)
