"""What happened to posts: which were taken down, and how they fared around the news."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.reports import title_words


def removed_posts(posts: DataFrame) -> DataFrame:
    """Posts that left their feed's listing while older ones still showed (``listing_posts`` rows).

    Listings run from newest to oldest, so a post that is missing although an older
    one stands there was removed. Each post is judged by the last capture that holds
    it: the first later capture of its feed with an earlier creation time proves the
    removal. That capture is found by day and then within the day, through one short
    list of days per feed and one of captures per day.
    """
    capture = F.struct("fetched_at", "capture_id")
    feed_day = ["feed", "day"]
    rows = posts.withColumn("day", F.to_date("fetched_at"))
    oldest = rows.groupBy(*feed_day, capture.alias("capture")).agg(F.min("created_utc").alias("oldest")).filter("oldest IS NOT NULL")
    by_day = oldest.groupBy(*feed_day).agg(
        F.array_sort(F.collect_list(F.struct("capture", "oldest"))).alias("captures"), F.min("oldest").alias("oldest"))
    days = by_day.groupBy("feed").agg(F.array_sort(F.collect_list(F.struct("day", "oldest"))).alias("days"))
    captures = by_day.select("feed", F.col("day").alias("proof_day"), "captures")

    values = F.struct("subreddit", F.col("ups").alias("last_upvotes"), F.col("num_comments").alias("last_comments"), "created_utc")
    place = F.struct(capture.alias("capture"), (-F.col("post_rank")).alias("place"))
    last = (rows.filter("name IS NOT NULL").groupBy("feed", F.col("name").alias("post_id"))
            .agg(F.max_by(values, place).alias("v"), F.max(capture).alias("last"))
            .filter("v.created_utc IS NOT NULL").withColumn("day", F.to_date("last.fetched_at")))

    def first_proof(df: DataFrame, day: str) -> DataFrame:
        found = F.filter("captures", lambda c: (c["capture"] > F.col("last")) & (c["oldest"] < F.col("v.created_utc")))
        joined = df.join(captures, (df["feed"].eqNullSafe(captures["feed"])) & (df[day] == captures["proof_day"]))
        return joined.select(df["feed"], "post_id", "v", "last", F.get(found, F.lit(0))["capture"]["fetched_at"].alias("missed_at"))

    later = F.filter("days", lambda d: (d["day"] > F.col("day")) & (d["oldest"] < F.col("v.created_utc")))
    on_later_day = last.join(days, last["feed"].eqNullSafe(days["feed"])).select(
        last["feed"], "post_id", "v", "last", F.get(later, F.lit(0))["day"].alias("next_day")).filter("next_day IS NOT NULL")
    proofs = first_proof(last, "day").unionByName(first_proof(on_later_day, "next_day")).filter("missed_at IS NOT NULL")
    return (proofs.groupBy("feed", "post_id").agg(
        F.any_value("v").alias("v"), F.any_value("last").alias("last"), F.min("missed_at").alias("missed_at"))
        .select("feed", "post_id", "v.subreddit", F.col("last.fetched_at").alias("last_seen_at"), "missed_at",
                "v.last_upvotes", "v.last_comments"))


def news_reactions(topics: DataFrame, posts: DataFrame, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each post's upvotes when its topic first made headlines that day, and ``window`` later.

    Takes ``shared_topics`` rows, and ``parse_listings`` posts with their ``title``. Each
    post of a topic is one row, sorted in among the post's snapshots by the time of the
    first headline; one pass over them finds the last snapshot up to both moments.
    """
    on_date = F.to_date("fetched_at").alias("date")
    titled = posts.filter("name IS NOT NULL AND title IS NOT NULL").select(on_date, "name", "title").distinct()
    held = title_words(titled).select("date", "word", "name").distinct()
    asked = held.join(topics.select("date", "word", F.col("first_headline_at").alias("at")), ["date", "word"])

    snapshot = F.struct(F.col("fetched_at").alias("at"), "capture_id", (-F.col("post_rank")).alias("place"), "ups")
    seen = posts.filter("name IS NOT NULL AND ups IS NOT NULL").select("name", F.col("fetched_at").alias("at"), snapshot.alias("snapshot"))
    line = seen.unionByName(asked, allowMissingColumns=True)

    def latest(until: str) -> Column:
        return F.expr(f"max(snapshot) OVER (PARTITION BY name ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND {until})")

    later = f"INTERVAL '{window.total_seconds():.6f}' SECOND FOLLOWING"
    found = line.select("date", "word", "name", "at", latest("CURRENT ROW").alias("b"), latest(later).alias("a")).filter("word IS NOT NULL")
    after = F.when(F.col("a.at") > F.col("at"), F.col("a"))
    return found.select(
        "date", "word", F.col("name").alias("post_id"), F.col("at").alias("first_headline_at"),
        F.col("b.at").alias("before_at"), F.col("b.ups").alias("upvotes_before"),
        after["at"].alias("after_at"), after["ups"].alias("upvotes_after"))
