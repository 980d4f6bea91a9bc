"""Reports on communities, posts and headlines, built on the hourly tables and landed pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.deltas import HOURLY_METRICS_SQL_TEMPLATE, SNAPSHOT_DELTAS_SQL_TEMPLATE
from feedpulse.operators.headlines import with_title_firsts
from feedpulse.operators.snapshots import LATEST_SNAPSHOTS_SQL, STAGED_CTE_TEMPLATE

# A word of a title: letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def daily_community_metrics(hourly: DataFrame) -> DataFrame:
    """Per community and date: hours with pairs, pairs, and the day's summed changes.

    Sums skip nulls and are null when every hour's sum is null.
    """
    return (hourly.groupBy("subreddit", "snapshotted_on")
            .agg(F.count(F.lit(1)).alias("paired_hours"),
                 F.sum("overlapping_posts_between_snapshots").cast("bigint")
                 .alias("overlapping_posts_between_snapshots"),
                 *[F.sum(c).cast("bigint").alias(c)
                   for c in ("upvotes", "downvotes", "comments", "awards")]))


def capture_coverage(staged: DataFrame) -> DataFrame:
    """Per community and capture date: hours captured, first and last hour, and raw rows.

    Gaps in extraction show as days with fewer than 24 hours; the aggregate
    combines map-side, so a busy community is no straggler.
    """
    return (staged.groupBy("subreddit", "snapshotted_on")
            .agg(F.count_distinct("snapshotted_hour").alias("hours_captured"),
                 F.min("snapshotted_hour").alias("first_hour"),
                 F.max("snapshotted_hour").alias("last_hour"),
                 F.count(F.lit(1)).alias("rows")))


def rising_posts(deltas: DataFrame, top: int = 5) -> DataFrame:
    """Per community and hour, the ``top`` posts by upvote gain since the previous hour.

    Ties go to the smaller post id; a post without a gain ranks last. Only the
    kept rows leave each map task (a group limit before the shuffle).
    """
    order = Window.partitionBy("subreddit", "snapshotted_on", "snapshotted_hour").orderBy(
        F.col("new_upvotes").desc_nulls_last(), F.col("post_id"),
        F.col("prev_snapshotted_on"), F.col("prev_snapshotted_hour"))
    ranked = deltas.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(
        "subreddit", "snapshotted_on", "snapshotted_hour", "rank", "post_id",
        "new_upvotes", "new_comments")


def headline_lifetimes(titles: DataFrame) -> DataFrame:
    """Per site and title: first and last capture showing it, and how many captures did.

    ``titles`` holds one row per kept title of each capture (``page_titles``).
    """
    return (titles.groupBy("site", "title")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("captures"))
            .withColumn("hours_shown",
                        (F.timestamp_diff("SECOND", "first_seen", "last_seen") / 3600.0)))


def post_histories(facts: DataFrame) -> DataFrame:
    """One row per post over all its hourly facts: when it was seen, its peak and last counters.

    ``largest_gain`` is the greatest rise of upvotes from one fact to the next,
    negative if they only fell and null for a post seen once. The last fact's nulls
    stay null. Windows and aggregate share one shuffle on the post id.
    """
    seen_at = F.concat_ws(" ", "snapshotted_on", "snapshotted_at").try_cast("timestamp_ntz")
    post = Window.partitionBy("post_id")
    before = F.lag("upvote_count").over(post.orderBy("snapshotted_on", "snapshotted_hour"))
    seen = (facts.withColumn("seen_at", seen_at)
            .withColumn("gain", F.try_subtract("upvote_count", before))
            .withColumn("peak", F.max("upvote_count").over(post)))
    last = {"subreddit": "subreddit", "post_created_at": "post_created_at",
            "last_upvotes": "upvote_count", "last_downvotes": "downvote_count",
            "last_comments": "comment_count", "last_awards": "award_count"}
    histories = seen.groupBy("post_id").agg(
        F.min("seen_at").alias("first_seen_at"), F.max("seen_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("hours_observed"), F.max("peak").alias("peak_upvotes"),
        F.min(F.when(F.col("upvote_count") == F.col("peak"), F.col("seen_at"))).alias("peak_at"),
        F.max("gain").alias("largest_gain"),
        F.max(F.struct("snapshotted_on", "snapshotted_hour", *last.values())).alias("last"))
    return histories.select(
        "post_id", "last.subreddit", "last.post_created_at", "first_seen_at", "last_seen_at",
        "hours_observed", "peak_upvotes", "peak_at", "largest_gain",
        *[F.col(f"last.{c}").alias(name) for name, c in last.items() if name.startswith("last_")])


def posting_hours(histories: DataFrame) -> DataFrame:
    """Per community, weekday (1 is Monday) and hour of creation: posts and their median peak upvotes.

    ``position`` ranks a community's hours by that median; equal ones share a place.
    Posts without a valid creation time are left out.
    """
    written = F.col("post_created_at").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    created = F.when(written, F.col("post_created_at")).try_cast("timestamp_ntz")
    by_hour = (histories.withColumn("created", created).filter("created IS NOT NULL")
               .groupBy("subreddit", (F.weekday("created") + 1).alias("weekday"),
                        F.hour("created").alias("hour"))
               .agg(F.count(F.lit(1)).alias("posts"),
                    F.median("peak_upvotes").alias("median_peak_upvotes")))
    best = Window.partitionBy("subreddit").orderBy(F.col("median_peak_upvotes").desc())
    return by_hour.withColumn("position", F.rank().over(best))


def rule_health(pages: DataFrame, rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Per site, date with pages and headline rule: pages, pages matched, matches, and titles it gave first.

    Takes landed pages, ``parse_site_rules`` rows and ``page_rule_matches`` rows. A
    rule that matched nothing has zeros; a site without rules has one row per date,
    with a null ``rule_index``. Empty titles do not count.
    """
    capture_date = F.to_date("fetched_at").alias("capture_date")
    landed = (pages.select("capture_id", "site", capture_date, "http_status").distinct()
              .groupBy("site", "capture_date")
              .agg(F.count(F.lit(1)).alias("pages"),
                   F.count_if(F.col("http_status") >= 400).alias("error_pages")))
    gives_title = F.col("is_first") & (F.col("title") != "")
    matched = (with_title_firsts(matches)
               .groupBy("capture_id", "site", capture_date, "rule_index")
               .agg(F.count(F.lit(1)).alias("matches"), F.count_if(gives_title).alias("titles"))
               .groupBy("site", "capture_date", "rule_index")
               .agg(F.count(F.lit(1)).alias("matched_pages"), F.sum("matches").alias("matches"),
                    F.sum("titles").alias("titles")))
    expected = landed.join(rules.select("site", "rule_index"), "site", "left")
    found = expected.join(matched, ["site", "capture_date", "rule_index"], "left")
    return found.select("site", "capture_date", "rule_index", "pages", "error_pages",
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched_pages", "matches", "titles")])


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))


def title_words(titles: DataFrame) -> DataFrame:
    """The rows once for each distinct word of their ``title``, in lower case."""
    return titles.withColumn("word", F.explode(words_of(F.col("title"))))


def shared_topics(headlines: DataFrame, posts: DataFrame) -> DataFrame:
    """Per date, the words that headlines and post titles share, how widely, and since when.

    Takes ``page_titles`` and ``post_titles`` rows. Repeated captures of a title are
    merged before it is cut into words, so a front page that stays up all day
    costs no more than one capture.
    """
    date, first = F.to_date("fetched_at").alias("date"), F.min("fetched_at").alias("first_at")
    in_news = (title_words(headlines.groupBy(date, "site", "title").agg(first))
               .groupBy("date", "word", "site")
               .agg(F.count(F.lit(1)).alias("headlines"), F.min("first_at").alias("first_at"))
               .groupBy("date", "word")
               .agg(F.sum("headlines").alias("headlines"), F.count("site").alias("sites"),
                    F.min("first_at").alias("first_headline_at")))
    in_posts = (title_words(posts.groupBy(date, "subreddit", "name", "title").agg(first))
                .groupBy("date", "word")
                .agg(F.count_distinct("name").alias("posts"),
                     F.count_distinct("subreddit").alias("communities"),
                     F.min("first_at").alias("first_post_at")))
    return in_news.join(in_posts, ["date", "word"]).select(
        "date", "word", "headlines", "sites", "posts", "communities", "first_headline_at", "first_post_at")


def unusual_hours(hourly: DataFrame, lookback_days: int = 28, min_values: int = 5, factor: float = 5) -> DataFrame:
    """Hours in which a community gained far more or less than is usual at that hour of the day.

    Each measure of ``hourly_metrics`` is held against the same hour on the dates
    before: ``usual`` is their median and ``spread`` the median distance from it. Both
    ignore a few extreme days, and later dates never change a row.
    """
    measures = ["upvotes", "downvotes", "comments", "awards"]
    values = hourly.unpivot(["subreddit", "snapshotted_on", "snapshotted_hour"], measures, "measure", "value").filter("value IS NOT NULL")
    before = (Window.partitionBy("subreddit", "snapshotted_hour", "measure").orderBy(F.unix_date("snapshotted_on"))
              .rangeBetween(-lookback_days, -1))

    def median(numbers: Column) -> Column:
        ordered, half = F.array_sort(numbers), F.size(numbers) / 2
        return (F.get(ordered, F.ceil(half).cast("int") - 1) + F.get(ordered, F.floor(half).cast("int"))) / 2

    known = values.withColumn("known", F.collect_list("value").over(before)).filter(F.size("known") >= min_values)
    known = known.withColumn("usual", median(F.col("known")).cast("double"))
    known = known.withColumn("spread", median(F.transform("known", lambda v: F.abs(v - F.col("usual")))))
    unusual = F.abs(F.col("value") - F.col("usual")) > factor * F.greatest(F.col("spread"), F.lit(1.0))
    return known.filter(unusual).select("subreddit", "snapshotted_on", "snapshotted_hour", "measure", "value", "usual", "spread")


# DuckDB statements of the same results over the raw captures, as independent checks.
DAILY_COMMUNITY_METRICS_SQL = ("SELECT subreddit, snapshotted_on, count(*)::BIGINT AS paired_hours, "
                               "sum(overlapping_posts_between_snapshots)::BIGINT AS "
                               "overlapping_posts_between_snapshots, sum(upvotes)::BIGINT AS upvotes, "
                               "sum(downvotes)::BIGINT AS downvotes, sum(comments)::BIGINT AS comments, "
                               "sum(awards)::BIGINT AS awards FROM ("
                               + HOURLY_METRICS_SQL_TEMPLATE.format(raw="post_captures")
                               + ") GROUP BY subreddit, snapshotted_on")

RISING_POSTS_SQL = ("SELECT subreddit, snapshotted_on, snapshotted_hour, CAST(rank AS INTEGER) AS rank, "
                    "post_id, new_upvotes, new_comments FROM (SELECT *, row_number() OVER ("
                    "PARTITION BY subreddit, snapshotted_on, snapshotted_hour ORDER BY new_upvotes "
                    "DESC NULLS LAST, post_id, prev_snapshotted_on, prev_snapshotted_hour) AS rank FROM ("
                    + SNAPSHOT_DELTAS_SQL_TEMPLATE.format(raw="post_captures")
                    + ")) WHERE rank <= 5")

CAPTURE_COVERAGE_SQL = ("WITH" + STAGED_CTE_TEMPLATE.format(raw="post_captures") + """
SELECT subreddit, snapshotted_on, count(DISTINCT snapshotted_hour)::BIGINT AS hours_captured,
       min(snapshotted_hour) AS first_hour, max(snapshotted_hour) AS last_hour,
       count(*)::BIGINT AS rows
FROM staged GROUP BY subreddit, snapshotted_on""")


_HISTORIES_CTE = f"""
WITH facts AS (SELECT *, snapshotted_on + CAST(snapshotted_at AS TIME) AS seen_at FROM ({LATEST_SNAPSHOTS_SQL})),
gains AS (SELECT *, upvote_count - lag(upvote_count) OVER (PARTITION BY post_id ORDER BY seen_at) AS gain,
                 row_number() OVER (PARTITION BY post_id ORDER BY seen_at DESC) AS back FROM facts),
histories AS (
  SELECT post_id, max(subreddit) FILTER (back = 1) AS subreddit,
         max(post_created_at) FILTER (back = 1) AS post_created_at,
         min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, count(*) AS hours_observed,
         max(upvote_count) AS peak_upvotes, arg_max(seen_at, (upvote_count, -epoch_us(seen_at))) AS peak_at,
         max(gain) AS largest_gain, max(upvote_count) FILTER (back = 1) AS last_upvotes,
         max(downvote_count) FILTER (back = 1) AS last_downvotes,
         max(comment_count) FILTER (back = 1) AS last_comments,
         max(award_count) FILTER (back = 1) AS last_awards
  FROM gains GROUP BY post_id)"""

POST_HISTORIES_SQL = _HISTORIES_CTE + " SELECT * FROM histories"

POSTING_HOURS_SQL = _HISTORIES_CTE + """
SELECT *, CAST(rank() OVER (PARTITION BY subreddit ORDER BY median_peak_upvotes DESC) AS INTEGER) AS position
FROM (SELECT subreddit, CAST(isodow(created) AS INTEGER) AS weekday, CAST(hour(created) AS INTEGER) AS hour,
             count(*) AS posts, CAST(median(peak_upvotes) AS DOUBLE) AS median_peak_upvotes
      FROM (SELECT *, try_strptime(post_created_at, '%Y-%m-%d %H:%M:%S') AS created FROM histories)
      WHERE created IS NOT NULL GROUP BY ALL)"""
