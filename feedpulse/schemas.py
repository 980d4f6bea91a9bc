"""Declared schemas of the landed inputs and of the tables the jobs write.

Every read uses one of these, so a first run over an empty or missing folder
still has typed columns, and no job depends on schema inference.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "smallint": ShortType(), "double": DoubleType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
    "binary": BinaryType(),
}


def _columns(spec: str) -> StructType:
    """A schema from ``"name type, name type"`` with the flat types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


POST_CAPTURES = _columns(
    "apicall_date date, apicall_time string, subreddit string, name string, ups int, "
    "downs int, created_utc double, upvote_ratio double, num_comments int, "
    "total_awards_received int, post_rank smallint, created_at string")

LISTING_PAYLOADS = _columns(
    "capture_id bigint, feed string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "body string")

PAGE_CAPTURES = _columns(
    "capture_id bigint, site string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "http_status int, html string")

SITE_RULES = _columns(
    "site string, link string, rules string, list_position int")

WATCH_LISTS = _columns(
    "list_id bigint, list_name string, feeds string, updated_at timestamp_ntz")

FACTS = _columns(
    "snapshotted_on date, snapshotted_hour int, post_id string, snapshotted_at string, "
    "subreddit string, upvote_count int, downvote_count int, upvote_ratio double, "
    "comment_count int, award_count int, post_created_at string")

METRICS = _columns(
    "subreddit string, snapshotted_on date, snapshotted_hour int, "
    "overlapping_posts_between_snapshots bigint, upvotes bigint, downvotes bigint, "
    "comments bigint, awards bigint")

SLOTS = _columns("dt date, hr int, position int")

# Stored tables carry the capture id they came from, so a replayed capture is
# recognised and skipped.
RAW_POSTS = _columns(
    "apicall_date date, apicall_time string, subreddit string, name string, ups int, "
    "downs int, created_utc double, upvote_ratio double, num_comments int, "
    "total_awards_received int, post_rank smallint, created_at string, capture_id bigint")

HEADLINES = _columns(
    "scrape_date date, scrape_time string, site string, title string, capture_id bigint")

REJECTED_POSTS = _columns(
    "capture_id bigint, feed string, post_rank smallint, name string, reason string, "
    "fetched_on date")

REJECTED_PAYLOADS = _columns(
    "capture_id bigint, feed string, fetched_at timestamp_ntz, reason string, fetched_on date")

INGESTED = _columns(
    "capture_id bigint, fetched_on date")

INVALID_RULES = _columns(
    "site string, rule_index int, reason string")

LATE_LISTINGS = _columns(
    "capture_id bigint, feed string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "fetched_on date")

# How far into the landing order the hours were closed, one row per step.
CLOSED_HOURS = _columns(
    "landed_until timestamp_ntz")

# Which dates of a table were replaced, and the folder that holds their rows since.
CORRECTIONS = _columns(
    "table_name string, snapshotted_on date, revision int, folder string")

AUTHOR_SUMMARIES = _columns(
    "subreddit string, active_on date, authors binary")
