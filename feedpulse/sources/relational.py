"""Fact rows to and from a relational database over JDBC.

The database table should carry the fact key as its primary key, so exporting the
same rows twice fails on the key instead of adding duplicates; ``FACTS_TABLE_DDL``
is a portable statement of it. Rows are written in batches by Spark's JDBC writer
and read back with one predicate per date, so each date is one read task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.snapshots import FACT_COLUMNS

FACTS_TABLE_DDL = """CREATE TABLE {table} (
    snapshotted_on DATE NOT NULL,
    snapshotted_hour INTEGER NOT NULL,
    post_id VARCHAR(64) NOT NULL,
    snapshotted_at VARCHAR(8),
    subreddit VARCHAR(256),
    upvote_count INTEGER,
    downvote_count INTEGER,
    upvote_ratio DOUBLE PRECISION,
    comment_count INTEGER,
    award_count INTEGER,
    post_created_at VARCHAR(19),
    PRIMARY KEY (snapshotted_on, snapshotted_hour, post_id)
)"""


def date_predicates(dates: Iterable[dt.date], column: str = "snapshotted_on") -> list[str]:
    """One ``column = DATE 'yyyy-mm-dd'`` predicate per distinct date, oldest first."""
    return [f"{column} = DATE '{d.isoformat()}'" for d in sorted(set(dates))]


def export_facts(facts: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000) -> None:
    """Append fact rows to ``table``; a repeated key fails the write in the database."""
    options = {**properties, "batchsize": str(batch_size)}
    facts.select(*FACT_COLUMNS).write.jdbc(url, table, mode="append", properties=options)


def read_facts(spark: SparkSession, url: str, table: str, dates: Iterable[dt.date],
               properties: dict[str, str]) -> DataFrame:
    """Read the fact rows of ``dates`` back, one read task per date.

    A capture time stored as a SQL TIME comes back as ``HH:mm:ss`` text.
    """
    df = spark.read.jdbc(url, table, predicates=date_predicates(dates), properties=properties)
    at = F.col("snapshotted_at")
    text = at if dict(df.dtypes)["snapshotted_at"] == "string" else F.date_format(at, "HH:mm:ss")
    return df.select(
        F.col("snapshotted_on").cast("date"), F.col("snapshotted_hour").cast("int"),
        "post_id", text.alias("snapshotted_at"), "subreddit",
        *[F.col(c).cast("int") for c in ("upvote_count", "downvote_count")],
        F.col("upvote_ratio").cast("double"),
        *[F.col(c).cast("int") for c in ("comment_count", "award_count")],
        "post_created_at")
