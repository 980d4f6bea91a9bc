"""Forecast a post's upvotes at its community's next observed hour.

Votes grow by a share of what a post already has, and that share depends on how old
the post is and how long the next capture takes to come. The model is the median
growth of earlier pairs for each such age and wait. Medians keep the few posts that
take off from spoiling the forecast of all others. Where too few pairs are known, the
age alone decides, and after that all pairs together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators import deltas

# What the forecast knows of a fact.
FACT_COLUMNS = ["upvote_count", "post_created_at"]
# Pairs from which a group's median is trusted.
MIN_PAIRS = 20
# Waits from this many hours on are one group, and so are ages from this step on, so
# the model has one fixed greatest size.
_LONGEST_WAIT = 48
_OLDEST_STEP = 30


def _instant(day: str, hour: str) -> Column:
    return F.timestamp_add("HOUR", F.col(hour), F.col(day).cast("timestamp_ntz"))


def _growth_pairs(facts: DataFrame) -> DataFrame:
    """Pairs of consecutive facts with the ``age`` step of the previous one and the ``wait`` until the current.

    Ages go up in steps of half a doubling. Nothing of the current fact but its date
    and hour is used.
    """
    pairs = deltas.snapshot_pairs(facts, FACT_COLUMNS)
    current = _instant("snapshotted_on", "snapshotted_hour")
    previous = _instant("prev_snapshotted_on", "prev_snapshotted_hour")
    created = F.col("prev_post_created_at").try_cast("timestamp_ntz")
    hours = F.greatest(F.timestamp_diff("SECOND", created, previous) / 3600, F.lit(0.0))
    age = F.least(F.floor(F.log2(hours + 1) * 2), F.lit(_OLDEST_STEP)).cast("int")
    wait = F.least(F.timestamp_diff("HOUR", previous, current), F.lit(_LONGEST_WAIT)).cast("int")
    return pairs.withColumn("age", age).withColumn("wait", wait)


def fit_growth(pairs: DataFrame) -> DataFrame:
    """Median growth per age and wait, per age (null wait) and overall (both null), with the pairs behind each.

    Growth is the gain per upvote held, counting one more so that posts without
    votes can grow. The medians are approximate, with bounded memory.
    """
    held = F.greatest(F.col("prev_upvote_count"), F.lit(0)) + 1
    growth = (F.col("upvote_count") - F.col("prev_upvote_count")) / held
    known = pairs.select("age", "wait", growth.alias("growth")).filter("growth IS NOT NULL")
    grouped = known.rollup("age", "wait").agg(
        F.percentile_approx("growth", 0.5, 10000).alias("growth"), F.count(F.lit(1)).alias("pairs"),
        F.grouping_id().alias("level"))
    return grouped.filter((F.col("pairs") >= MIN_PAIRS) | (F.col("level") == 3))


def upvote_forecast(facts: DataFrame, split: dt.date) -> DataFrame:
    """One row per pair of consecutive facts from ``split`` on: previous, actual and predicted upvotes.

    Learns from all pairs before ``split``. The forecast is never negative. Without
    anything to learn from it is the previous count; a missing previous count is 0.
    """
    pairs = _growth_pairs(facts)
    model = F.broadcast(fit_growth(pairs.filter(F.col("snapshotted_on") < F.lit(split))))
    wanted = pairs.filter(F.col("snapshotted_on") >= F.lit(split))

    def level(number: int, name: str, *keys: str) -> DataFrame:
        part = model.filter(F.col("level") == number)
        return part.select(*[F.col(key).alias(f"{name}_{key}") for key in keys], F.col("growth").alias(name))

    both, age, every = level(0, "both", "age", "wait"), level(1, "alone", "age"), level(3, "overall")
    known = (wanted.join(F.broadcast(both), F.expr("age <=> both_age AND wait <=> both_wait"), "left")
             .join(F.broadcast(age), F.expr("age <=> alone_age"), "left")
             .join(F.broadcast(every), F.lit(True), "left"))
    growth = F.coalesce("both", "alone", "overall", F.lit(0.0))
    before = F.greatest(F.coalesce("prev_upvote_count", F.lit(0)), F.lit(0)).cast("double")
    return known.select(
        "subreddit", "snapshotted_on", "snapshotted_hour", "post_id", "prev_snapshotted_on",
        "prev_snapshotted_hour", F.col("prev_upvote_count").alias("previous_upvotes"),
        F.col("upvote_count").alias("actual_upvotes"),
        F.greatest(before + F.when(growth != 0, growth * (before + 1)).otherwise(0.0), F.lit(0.0)).alias("predicted_upvotes"))
