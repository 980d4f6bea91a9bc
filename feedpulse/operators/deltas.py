"""Counter changes between a community's consecutive observed hours.

For a target date ``D`` the facts dated ``D-2`` to ``D`` are ranked: the
distinct slots of each community get a dense rank by date and hour. A current
fact of ``D`` pairs with every fact of the same post whose slot, ranked in that
fact's own community, is one lower. Hours a community was not captured are
bridged, and nothing pairs across more than two calendar dates.

All target dates are served by one plan. Only the distinct
``(subreddit, date, hour)`` slots are ranked, each copied to the (at most three)
target dates it can serve, and the ranks are joined back to the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.snapshots import FACTS_CTE, STAGED_CTE_TEMPLATE

SLOT = ["snapshotted_on", "snapshotted_hour"]
COUNTERS = [("upvote_count", "new_upvotes"), ("downvote_count", "new_downvotes"),
            ("comment_count", "new_comments"), ("award_count", "new_awards")]

PAIRING_COLUMNS = ["subreddit", *SLOT, "post_id", *[counter for counter, _ in COUNTERS]]


def snapshot_ranks(facts: DataFrame, target_dates: DataFrame | None = None,
                   context_days: int = 2, only_fact_dates: bool = True) -> DataFrame:
    """Dense rank of each community's slots within every target date's context.

    ``target_dates`` (one ``target_date`` column) limits the target dates; by
    default every date holding facts is one. With ``only_fact_dates`` off, dates
    holding no facts are ranked too; pairing does not need them excluded, since
    such a date has no current facts.
    """
    slots = facts.select("subreddit", *SLOT).distinct()
    served = slots.withColumn(
        "target_date",
        F.explode(F.sequence(F.col("snapshotted_on"),
                             F.date_add(F.col("snapshotted_on"), context_days))))
    if target_dates is None and only_fact_dates:
        target_dates = slots.select(F.col("snapshotted_on").alias("target_date")).distinct()
    if target_dates is not None:
        served = served.join(target_dates, "target_date", "left_semi")
    per_target = Window.partitionBy("target_date", "subreddit").orderBy(*SLOT)
    return served.select(
        "target_date", "subreddit", *SLOT,
        F.dense_rank().over(per_target).cast("int").alias("slot_rank"))


def snapshot_pairs(facts: DataFrame, columns: list[str], slots: DataFrame | None = None,
                   context_days: int = 2) -> DataFrame:
    """One row per (current, previous) fact pair, with the ``columns`` of both facts.

    Those of the previous fact are named ``prev_<column>``. ``slots`` (columns
    ``dt``, ``hr``) limits the current facts to those slots; ``facts`` must then still
    hold the ``context_days`` dates before each slot.
    """
    facts = facts.filter(F.col("snapshotted_on").isNotNull()
                         & F.col("snapshotted_hour").isNotNull())
    target_dates = None
    if slots is not None:
        wanted = slots.select(F.col("dt").alias("snapshotted_on"),
                              F.col("hr").alias("snapshotted_hour"))
        target_dates = wanted.select(F.col("snapshotted_on").alias("target_date")).distinct()
    ranks = snapshot_ranks(facts, target_dates, context_days, only_fact_dates=False)

    slot_ranks = ranks.select(
        "target_date", "slot_rank", F.col("subreddit").alias("_r_subreddit"),
        F.col("snapshotted_on").alias("_r_on"), F.col("snapshotted_hour").alias("_r_hour"))

    def ranked(df: DataFrame) -> DataFrame:
        keys = (F.col("subreddit").eqNullSafe(F.col("_r_subreddit"))
                & (F.col("snapshotted_on") == F.col("_r_on"))
                & (F.col("snapshotted_hour") == F.col("_r_hour")))
        return df.join(slot_ranks, keys).select(
            "target_date", "slot_rank", "subreddit", "post_id",
            "snapshotted_on", "snapshotted_hour", *columns)

    # Each fact's candidates for "previous" are the same post's facts ranked one
    # lower under the same target date: a RANGE frame of exactly -1 on the rank.
    # Partitions hold one post's facts of three dates, so a busy community does
    # not make a large partition.
    previous = F.struct(
        F.col("snapshotted_on").alias("prev_snapshotted_on"),
        F.col("snapshotted_hour").alias("prev_snapshotted_hour"),
        *[F.col(c).alias("prev_" + c) for c in columns])
    one_lower = (Window.partitionBy("target_date", "post_id").orderBy("slot_rank")
                 .rangeBetween(-1, -1))
    with_previous = ranked(facts).withColumn("_previous", F.collect_list(previous).over(one_lower))
    current = with_previous.filter(F.col("snapshotted_on") == F.col("target_date"))
    if slots is not None:
        current = current.join(wanted, SLOT, "left_semi")
    return current.select("subreddit", *SLOT, "post_id", *columns,
                          F.explode("_previous").alias("_p")).select("*", "_p.*").drop("_p")


def snapshot_deltas(facts: DataFrame, slots: DataFrame | None = None,
                    context_days: int = 2) -> DataFrame:
    """One row per ``snapshot_pairs`` pair, with the four counter changes."""
    pairs = snapshot_pairs(facts, [c for c, _ in COUNTERS], slots, context_days)
    return pairs.select(
        "subreddit", "snapshotted_on", "snapshotted_hour", "post_id",
        "prev_snapshotted_on", "prev_snapshotted_hour",
        *[F.try_subtract(F.col(c), F.col("prev_" + c)).alias(new) for c, new in COUNTERS])


def hourly_metrics(deltas: DataFrame) -> DataFrame:
    """Pair count and summed changes per current community and slot.

    Groups without pairs have no row; a sum over only nulls is null.
    """
    return (deltas.groupBy("subreddit", *SLOT)
            .agg(F.count(F.lit(1)).alias("overlapping_posts_between_snapshots"),
                 *[F.sum(new).cast("bigint").alias(new.removeprefix("new_"))
                   for _, new in COUNTERS])
            .select("subreddit", *SLOT, "overlapping_posts_between_snapshots",
                    "upvotes", "downvotes", "comments", "awards"))


# DuckDB statements of the same results, used as independent checks. They rank
# the fact rows of each target date's context directly, rather than distinct slots.
_RANKED_CTE = """
target_dates AS (SELECT DISTINCT snapshotted_on AS target_date FROM facts),
ranked AS (
    SELECT t.target_date, f.*,
           dense_rank() OVER (PARTITION BY t.target_date, f.subreddit
                              ORDER BY f.snapshotted_on, f.snapshotted_hour) AS slot_rank
    FROM target_dates t
    JOIN facts f ON f.snapshotted_on BETWEEN CAST(t.target_date - INTERVAL 2 DAY AS DATE)
                                         AND t.target_date
)"""

_DELTAS_CTE = """
deltas AS (
    SELECT c.subreddit, c.snapshotted_on, c.snapshotted_hour, c.post_id,
           p.snapshotted_on AS prev_snapshotted_on, p.snapshotted_hour AS prev_snapshotted_hour,
           c.upvote_count - p.upvote_count AS new_upvotes,
           c.downvote_count - p.downvote_count AS new_downvotes,
           c.comment_count - p.comment_count AS new_comments,
           c.award_count - p.award_count AS new_awards
    FROM ranked c
    JOIN ranked p ON p.target_date = c.target_date AND p.post_id = c.post_id
                 AND p.slot_rank = c.slot_rank - 1
    WHERE c.snapshotted_on = c.target_date
)"""

SNAPSHOT_RANKS_SQL_TEMPLATE = ("WITH" + STAGED_CTE_TEMPLATE + "," + FACTS_CTE + "," + _RANKED_CTE + """
SELECT DISTINCT target_date, subreddit, snapshotted_on, snapshotted_hour,
       CAST(slot_rank AS INTEGER) AS slot_rank
FROM ranked""")
SNAPSHOT_DELTAS_SQL_TEMPLATE = ("WITH" + STAGED_CTE_TEMPLATE + "," + FACTS_CTE + "," + _RANKED_CTE
                                + "," + _DELTAS_CTE + "\nSELECT * FROM deltas")
HOURLY_METRICS_SQL_TEMPLATE = ("WITH" + STAGED_CTE_TEMPLATE + "," + FACTS_CTE + "," + _RANKED_CTE
                               + "," + _DELTAS_CTE + """
SELECT subreddit, snapshotted_on, snapshotted_hour,
       count(*)::BIGINT AS overlapping_posts_between_snapshots,
       sum(new_upvotes)::BIGINT AS upvotes, sum(new_downvotes)::BIGINT AS downvotes,
       sum(new_comments)::BIGINT AS comments, sum(new_awards)::BIGINT AS awards
FROM deltas GROUP BY subreddit, snapshotted_on, snapshotted_hour""")

SNAPSHOT_RANKS_SQL = SNAPSHOT_RANKS_SQL_TEMPLATE.format(raw="post_captures")
SNAPSHOT_DELTAS_SQL = SNAPSHOT_DELTAS_SQL_TEMPLATE.format(raw="post_captures")
HOURLY_METRICS_SQL = HOURLY_METRICS_SQL_TEMPLATE.format(raw="post_captures")
