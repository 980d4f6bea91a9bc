"""Hourly facts: the latest capture of each post in every capture hour.

A *slot* is a ``(date, hour)`` pair. Facts are keyed by
``(snapshotted_on, snapshotted_hour, post_id)``; the key leaves the community
out, so a post seen under two spellings in one hour still gives one fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.counters import hour_of_time
from feedpulse.operators.positions import ordered_positions

FACT_KEY = ["snapshotted_on", "snapshotted_hour", "post_id"]
FACT_COLUMNS = [
    "snapshotted_on", "snapshotted_hour", "post_id", "snapshotted_at", "subreddit",
    "upvote_count", "downvote_count", "upvote_ratio", "comment_count", "award_count",
    "post_created_at",
]
# After the greatest capture time, ties go to the smallest of these, in order.
TIE_BREAK = ["subreddit", "upvote_count", "downvote_count", "upvote_ratio",
             "comment_count", "award_count", "post_created_at"]


def stage_captures(raw: DataFrame) -> DataFrame:
    """Raw post captures under fact column names, with the capture hour added.

    One row per raw row; ``created_utc`` and ``post_rank`` are dropped and no
    value is trimmed or re-cased.
    """
    return raw.select(
        F.col("apicall_date").alias("snapshotted_on"),
        hour_of_time(F.col("apicall_time")).alias("snapshotted_hour"),
        F.col("name").alias("post_id"),
        F.col("apicall_time").alias("snapshotted_at"),
        F.col("subreddit"),
        F.col("ups").alias("upvote_count"),
        F.col("downs").alias("downvote_count"),
        F.col("upvote_ratio"),
        F.col("num_comments").alias("comment_count"),
        F.col("total_awards_received").alias("award_count"),
        F.col("created_at").alias("post_created_at"),
    )


def latest_snapshots(staged: DataFrame) -> DataFrame:
    """Keep the whole staged row with the greatest capture time per fact key.

    Rows without a post id are left out. The top-1-per-key window is planned as
    a group limit, so each map task already keeps one row per key before the
    shuffle on the key.
    """
    order = [F.col("snapshotted_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in TIE_BREAK]
    latest = Window.partitionBy(*FACT_KEY).orderBy(*order)
    return (staged.filter(F.col("post_id").isNotNull())
            .withColumn("_rn", F.row_number().over(latest))
            .filter(F.col("_rn") == 1)
            .select(*FACT_COLUMNS))


def snapshot_key_violations(staged: DataFrame) -> DataFrame:
    """Fact keys shared by several raw rows, and each slot's rows lacking a post id."""
    counts = staged.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("post_id").isNull() | (F.col("rows") > 1))


def observed_slots(staged: DataFrame) -> DataFrame:
    """Distinct capture slots, numbered oldest first; no calendar is filled in."""
    slots = staged.select("snapshotted_on", "snapshotted_hour").distinct()
    return ordered_positions(slots, F.col("snapshotted_on"),
                             ["snapshotted_on", "snapshotted_hour"]).select(
        "snapshotted_on", "snapshotted_hour", "position")


# DuckDB statements of the same results, used as independent checks. ``{raw}`` is
# the raw capture relation: a table name or a parenthesised query.
STAGED_CTE_TEMPLATE = """
staged AS (
    SELECT apicall_date AS snapshotted_on,
           TRY_CAST(substr(apicall_time, 1, 2) AS INTEGER) AS snapshotted_hour,
           name AS post_id, apicall_time AS snapshotted_at, subreddit,
           ups AS upvote_count, downs AS downvote_count, upvote_ratio,
           num_comments AS comment_count, total_awards_received AS award_count,
           created_at AS post_created_at
    FROM {raw} AS raw_rows
)"""

FACTS_CTE = """
facts AS (
    SELECT snapshotted_on, snapshotted_hour, post_id, snapshotted_at, subreddit,
           upvote_count, downvote_count, upvote_ratio, comment_count, award_count,
           post_created_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY snapshotted_on, snapshotted_hour, post_id
            ORDER BY snapshotted_at DESC NULLS LAST, subreddit ASC NULLS FIRST,
                     upvote_count ASC NULLS FIRST, downvote_count ASC NULLS FIRST,
                     upvote_ratio ASC NULLS FIRST, comment_count ASC NULLS FIRST,
                     award_count ASC NULLS FIRST, post_created_at ASC NULLS FIRST) AS rn
        FROM staged WHERE post_id IS NOT NULL
    ) WHERE rn = 1
)"""

STAGED_CAPTURES_SQL_TEMPLATE = "WITH" + STAGED_CTE_TEMPLATE + "\nSELECT * FROM staged"
LATEST_SNAPSHOTS_SQL_TEMPLATE = "WITH" + STAGED_CTE_TEMPLATE + "," + FACTS_CTE + "\nSELECT * FROM facts"
SNAPSHOT_KEY_VIOLATIONS_SQL_TEMPLATE = "WITH" + STAGED_CTE_TEMPLATE + """
SELECT snapshotted_on, snapshotted_hour, post_id, count(*)::BIGINT AS rows
FROM staged GROUP BY ALL
HAVING post_id IS NULL OR count(*) > 1"""
OBSERVED_SLOTS_SQL_TEMPLATE = "WITH" + STAGED_CTE_TEMPLATE + """
SELECT snapshotted_on, snapshotted_hour,
       CAST(row_number() OVER (ORDER BY snapshotted_on, snapshotted_hour) AS INTEGER) AS position
FROM (SELECT DISTINCT snapshotted_on, snapshotted_hour FROM staged)"""

STAGED_CAPTURES_SQL = STAGED_CAPTURES_SQL_TEMPLATE.format(raw="post_captures")
LATEST_SNAPSHOTS_SQL = LATEST_SNAPSHOTS_SQL_TEMPLATE.format(raw="post_captures")
SNAPSHOT_KEY_VIOLATIONS_SQL = SNAPSHOT_KEY_VIOLATIONS_SQL_TEMPLATE.format(raw="post_captures")
OBSERVED_SLOTS_SQL = OBSERVED_SLOTS_SQL_TEMPLATE.format(raw="post_captures")
