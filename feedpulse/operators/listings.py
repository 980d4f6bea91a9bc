"""Landed listing JSON to one row per post, with quarantine of what cannot be used.

Bodies are parsed once into Spark's VARIANT type. A field is taken only when the
JSON value has the right type: a whole number in int range for the counters, any
number for the creation time and ratio, a string for the names. A string
``"12"`` for upvotes is therefore null, as is an unknown or missing key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.counters import (
    capture_date,
    capture_time,
    epoch_seconds_text,
    estimate_downvotes,
)
from feedpulse.operators.deltas import HOURLY_METRICS_SQL_TEMPLATE as _HOURLY_METRICS_SQL_TEMPLATE
from feedpulse.operators.positions import ordered_positions
from feedpulse.operators.sizing import broadcast_if_small

# A listing request returns at most this many posts.
MAX_LISTING_POSTS = 100
_INT_RANGE = (-2147483648, 2147483647)
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]

POST_COLUMNS = ["capture_id", "feed", "fetched_at", "post_rank", "subreddit", "name", "ups",
                "created_utc", "upvote_ratio", "num_comments", "total_awards_received"]
RAW_COLUMNS = ["apicall_date", "apicall_time", "subreddit", "name", "ups", "downs",
               "created_utc", "upvote_ratio", "num_comments", "total_awards_received",
               "post_rank", "created_at"]


def watch_entries(watch_lists: DataFrame, list_name: str = "main") -> DataFrame:
    """Distinct feeds of the named list (one ``feed`` column), unnumbered.

    Entries are kept exactly as written (no trimming, case kept); empty entries
    are dropped.
    """
    return (watch_lists.filter(F.col("list_name") == list_name)
            .select(F.explode(F.split("feeds", ",", -1)).alias("feed"))
            .filter(F.col("feed") != "")
            .distinct())


def watch_list(watch_lists: DataFrame, list_name: str = "main") -> DataFrame:
    """Distinct feeds of the named list, numbered in code-point order (see ``watch_entries``)."""
    entries = watch_entries(watch_lists, list_name)
    # Prefixes sort like the entries they start, so they can bucket the numbering.
    numbered = ordered_positions(entries, F.substring("feed", 1, 4), ["feed"])
    return numbered.select("position", "feed")


def _children(payloads: DataFrame) -> tuple[Column, Column]:
    """The parsed body, null unless it is exactly one JSON value, and its listing's children.

    The parser stops after the first value it meets, so the body is parsed as the
    first entry of a list that ends with the body's own hash. Only a body that is one
    whole value leaves that hash in second place.
    """
    seal = F.xxhash64("body")
    sealed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), seal.cast("string"), F.lit("]")))
    single = F.try_variant_get(sealed, "$[1]", "bigint") == seal
    parsed = F.when(single, F.try_variant_get(sealed, "$[0]", "variant"))
    return parsed, F.try_variant_get(parsed, "$.data.children", "array<variant>")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Landed files whose body gives no listing, once per capture id, with the reason."""
    parsed, children = _children(payloads)
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(parsed.isNull(), "malformed")
              .when(children.isNull(), "no_children"))
    return (payloads.select("capture_id", "feed", "fetched_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .distinct())


def _json_type(child: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(child, path, "variant"))


def _json_int(child: Column, path: str) -> Column:
    kind = _json_type(child, path)
    number = F.try_variant_get(child, path, "double")
    numeric = kind.isin(_INTEGER_TYPES) | kind.isin(_FLOAT_TYPES) | kind.startswith("DECIMAL")
    whole = numeric & (number == F.floor(number)) & number.between(*_INT_RANGE)
    return F.when(whole, number.cast("int"))


def _json_double(child: Column, path: str) -> Column:
    kind = _json_type(child, path)
    numeric = kind.isin(_INTEGER_TYPES) | kind.isin(_FLOAT_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(child, path, "double"))


def _json_string(child: Column, path: str) -> Column:
    return F.when(_json_type(child, path) == "STRING", F.try_variant_get(child, path, "string"))


def parse_listings(payloads: DataFrame, limit: int = MAX_LISTING_POSTS,
                   texts: Sequence[str] = ()) -> DataFrame:
    """Parse each landed body once into narrow rows.

    A body that gives posts yields one row per post among its first ``limit``
    (at most 100) children, with ``post_rank`` its 1-based position; a body that
    gives no listing yields one row with its ``payload_reason`` and no post. An
    empty listing yields one row with neither. Copies of a landed file give
    identical rows, which are dropped. ``texts`` names further string fields of a
    post to keep, such as its author.
    """
    take = max(0, min(int(limit), MAX_LISTING_POSTS))
    parsed, children = _children(payloads)
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(parsed.isNull(), "malformed")
              .when(children.isNull(), "no_children"))
    kept = F.slice(children, 1, max(take, 1)) if take else F.array().cast("array<variant>")
    # Parse in a projection below the explode, so each body is parsed once rather
    # than once per exploded post.
    listings = payloads.select(
        "capture_id", "feed", "fetched_at", reason.alias("payload_reason"), kept.alias("kept"))
    exploded = listings.select(
        "capture_id", "feed", "fetched_at", "payload_reason",
        F.posexplode_outer("kept").alias("pos", "child"))
    child = F.col("child")
    rows = exploded.select(
        "capture_id", "feed", "fetched_at", "payload_reason",
        (F.col("pos") + 1).cast("smallint").alias("post_rank"),
        _json_string(child, "$.data.subreddit").alias("subreddit"),
        _json_string(child, "$.data.name").alias("name"),
        _json_int(child, "$.data.ups").alias("ups"),
        _json_double(child, "$.data.created_utc").alias("created_utc"),
        _json_double(child, "$.data.upvote_ratio").alias("upvote_ratio"),
        _json_int(child, "$.data.num_comments").alias("num_comments"),
        _json_int(child, "$.data.total_awards_received").alias("total_awards_received"),
        *[_json_string(child, f"$.data.{name}").alias(name) for name in texts],
    )
    return rows.distinct()


def posts_of(parsed: DataFrame) -> DataFrame:
    """The post rows of ``parse_listings`` output."""
    return parsed.filter(F.col("post_rank").isNotNull()).select(*POST_COLUMNS)


def payload_rejections_of(parsed: DataFrame) -> DataFrame:
    """The rejected-payload rows of ``parse_listings`` output."""
    return (parsed.filter(F.col("payload_reason").isNotNull())
            .select("capture_id", "feed", "fetched_at", F.col("payload_reason").alias("reason")))


def post_titles(payloads: DataFrame) -> DataFrame:
    """``(fetched_at, subreddit, name, title)`` of each landed post that has a name and a title."""
    _, children = _children(payloads)
    kept = payloads.select("fetched_at", F.slice(children, 1, MAX_LISTING_POSTS).alias("kept"))
    posts = kept.select("fetched_at", F.explode("kept").alias("child"))
    fields = [_json_string(F.col("child"), f"$.data.{c}").alias(c) for c in ("subreddit", "name", "title")]
    return posts.select("fetched_at", *fields).filter("name IS NOT NULL AND title IS NOT NULL")


def listing_posts(payloads: DataFrame, limit: int = MAX_LISTING_POSTS) -> DataFrame:
    """One row per post among the first ``limit`` (at most 100) children of each listing.

    ``post_rank`` is the 1-based position in the listing. Copies of one landed
    file give one set of rows. No watch-list or validity filter applies.
    """
    return posts_of(parse_listings(payloads, limit))


def post_rejection(posts: DataFrame) -> Column:
    """Why a post cannot be stored, or null: the first missing input of the estimates."""
    return (F.when(F.col("ups").isNull(), "missing_ups")
            .when(F.col("created_utc").isNull(), "missing_created_utc")
            .when(F.col("upvote_ratio").isNull(), "missing_ratio")
            .when(F.col("upvote_ratio") == 0, "zero_ratio"))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts lacking upvotes, creation time or a non-zero ratio, with the reason."""
    return (posts.select("capture_id", "feed", "post_rank", "name",
                         post_rejection(posts).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def valid_posts(posts: DataFrame) -> DataFrame:
    """Posts that ``rejected_posts`` does not reject; they keep their listing ranks."""
    return posts.filter(post_rejection(posts).isNull())


def with_estimates(posts: DataFrame) -> DataFrame:
    """Add the downvote estimate, the capture date and time, and the creation time text."""
    return posts.select(
        "*",
        estimate_downvotes(F.col("ups"), F.col("upvote_ratio")).alias("downs"),
        capture_date(F.col("fetched_at")).alias("apicall_date"),
        capture_time(F.col("fetched_at")).alias("apicall_time"),
        epoch_seconds_text(F.col("created_utc")).alias("created_at"),
    )


def raw_post_rows(posts: DataFrame) -> DataFrame:
    """Valid posts as raw post rows, keeping the capture id they came from."""
    return with_estimates(valid_posts(posts)).select(*RAW_COLUMNS, "capture_id")


def watched_payloads(payloads: DataFrame, watched: DataFrame) -> DataFrame:
    """Payloads whose feed equals a watched entry exactly.

    The watch list is broadcast when its size allows, so payload bodies are not
    shuffled for the filter.
    """
    return payloads.join(broadcast_if_small(watched.select("feed")), "feed", "left_semi")


# DuckDB statements of the same results, used as independent checks.
def _sql_int(path: str) -> str:
    text = f"json_extract_string(child, '{path}')"
    return (f"CASE WHEN json_type(child, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND TRY_CAST({text} AS DOUBLE) = floor(TRY_CAST({text} AS DOUBLE)) "
            f"AND TRY_CAST({text} AS DOUBLE) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(TRY_CAST({text} AS DOUBLE) AS INTEGER) END")


def _sql_double(path: str) -> str:
    return (f"CASE WHEN json_type(child, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(child, '{path}') AS DOUBLE) END")


def _sql_string(path: str) -> str:
    return (f"CASE WHEN json_type(child, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(child, '{path}') END")


LISTING_POSTS_CTE_TEMPLATE = f"""
listing_rows AS (
    SELECT DISTINCT capture_id, feed, fetched_at, body FROM listing_payloads
    WHERE {{feed_filter}}
),
listings AS (
    SELECT capture_id, feed, fetched_at, json_extract(body, '$.data.children[*]') AS children
    FROM listing_rows
    WHERE body IS NOT NULL AND json_valid(body)
      AND json_type(body, '$.data.children') = 'ARRAY'
),
children AS (
    SELECT capture_id, feed, fetched_at, unnest(children) AS child,
           generate_subscripts(children, 1) AS pos
    FROM listings
),
posts AS (
    SELECT capture_id, feed, fetched_at, CAST(pos AS SMALLINT) AS post_rank,
           {_sql_string('$.data.subreddit')} AS subreddit,
           {_sql_string('$.data.name')} AS name,
           {_sql_int('$.data.ups')} AS ups,
           {_sql_double('$.data.created_utc')} AS created_utc,
           {_sql_double('$.data.upvote_ratio')} AS upvote_ratio,
           {_sql_int('$.data.num_comments')} AS num_comments,
           {_sql_int('$.data.total_awards_received')} AS total_awards_received
    FROM children WHERE pos <= {{limit}}
),
rejections AS (
    SELECT *, CASE WHEN ups IS NULL THEN 'missing_ups'
                   WHEN created_utc IS NULL THEN 'missing_created_utc'
                   WHEN upvote_ratio IS NULL THEN 'missing_ratio'
                   WHEN upvote_ratio = 0 THEN 'zero_ratio' END AS reason
    FROM posts
),
valid AS (
    SELECT *, CAST(trunc((ups - ups * upvote_ratio) / upvote_ratio) AS INTEGER) AS downs,
           CAST(fetched_at AS DATE) AS apicall_date,
           strftime(fetched_at, '%H:%M:%S') AS apicall_time,
           strftime(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000),
                    '%Y-%m-%d %H:%M:%S') AS created_at
    FROM rejections WHERE reason IS NULL
)"""

_WATCHED = """
watched AS (
    SELECT DISTINCT unnest(string_split(feeds, ',')) AS feed
    FROM watch_lists WHERE list_name = 'main'
)"""

_ALL = LISTING_POSTS_CTE_TEMPLATE.format(feed_filter="TRUE", limit=MAX_LISTING_POSTS)
_WATCHED_ONLY = LISTING_POSTS_CTE_TEMPLATE.format(
    feed_filter="feed IN (SELECT feed FROM watched WHERE feed <> '')", limit=MAX_LISTING_POSTS)

WATCH_LIST_SQL = "WITH" + _WATCHED + """
SELECT CAST(row_number() OVER (ORDER BY feed) AS INTEGER) AS position, feed
FROM watched WHERE feed <> ''"""

LISTING_POSTS_SQL = "WITH" + _ALL + """
SELECT capture_id, feed, fetched_at, post_rank, subreddit, name, ups, created_utc,
       upvote_ratio, num_comments, total_awards_received
FROM posts"""

REJECTED_POSTS_SQL = "WITH" + _ALL + """
SELECT capture_id, feed, post_rank, name, reason FROM rejections WHERE reason IS NOT NULL"""

REJECTED_PAYLOADS_SQL = """
SELECT DISTINCT capture_id, feed, fetched_at, reason FROM (
    SELECT capture_id, feed, fetched_at,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN coalesce(json_type(body, '$.data.children'), '') <> 'ARRAY'
                THEN 'no_children' END AS reason
    FROM listing_payloads
) WHERE reason IS NOT NULL"""

ESTIMATE_DOWNVOTES_SQL = "WITH" + _ALL + """
SELECT capture_id, post_rank, ups, upvote_ratio, downs FROM valid"""

CAPTURE_TIMES_SQL = "WITH" + _ALL + """
SELECT capture_id, post_rank, apicall_date, apicall_time, created_at FROM valid"""

INGEST_POSTS_SQL = "WITH" + _WATCHED + "," + _WATCHED_ONLY + """
SELECT apicall_date, apicall_time, subreddit, name, ups, downs, created_utc, upvote_ratio,
       num_comments, total_awards_received, post_rank, created_at
FROM valid"""

# Hourly metrics straight from the watched, valid listing posts that have a name.
LISTING_METRICS_SQL = _HOURLY_METRICS_SQL_TEMPLATE.format(
    raw="(SELECT * FROM (" + INGEST_POSTS_SQL + "\n) WHERE name IS NOT NULL)")
