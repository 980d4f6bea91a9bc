"""Active authors per community, from small mergeable summaries of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A summary holds 2^14 counters at most (about 16 KB) whatever it covers; its estimates
# are off by 0.8 % on average.
SUMMARY_BITS = 14


def daily_author_summaries(posts: DataFrame) -> DataFrame:
    """One summary of the distinct authors per community and UTC date of posting.

    Takes ``parse_listings`` posts with their ``author``; posts without author or
    creation time do not count, and repeated captures of a post add nothing.
    """
    epoch = F.lit("1970-01-01").cast("date")
    active_on = F.date_add(epoch, F.floor(F.col("created_utc") / 86400).try_cast("int"))
    active = posts.filter("author IS NOT NULL AND created_utc IS NOT NULL").select("subreddit", active_on.alias("active_on"), "author")
    return (active.filter("active_on IS NOT NULL").groupBy("subreddit", "active_on")
            .agg(F.hll_sketch_agg("author", F.lit(SUMMARY_BITS)).alias("authors")))


def _merged(summaries: Column) -> Column:
    first = F.element_at(summaries, 1)
    rest = F.slice(summaries, 2, F.greatest(F.size(summaries) - 1, F.lit(1)))
    return F.hll_sketch_estimate(F.aggregate(rest, first, lambda a, b: F.hll_union(a, b))).cast("double")


def active_authors(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct authors of the last 1, 7 and 28 dates per community and date, from daily summaries alone.

    Summaries of one community and date that were stored at different times are merged.
    """
    daily = summaries.groupBy("subreddit", "active_on").agg(F.hll_union_agg("authors").alias("authors"))
    number = F.unix_date("active_on")

    def last(count: int) -> Column:
        dates = Window.partitionBy("subreddit").orderBy(number).rangeBetween(1 - count, 0)
        return _merged(F.collect_list("authors").over(dates)).alias(f"authors_{count}d")

    return daily.select("subreddit", "active_on", *map(last, days))
