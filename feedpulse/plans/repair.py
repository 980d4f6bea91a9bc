"""Mend stored hours whose captures landed after the hours were loaded.

Backfills never revisit an hour. This job finds the hours that late captures belong
to, rebuilds their facts, and replaces the dates whose facts really change. A changed
hour can also change later ones, as it alters which observed hour is the previous
one, so the metrics of these dates and of those that pair with them are rebuilt too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.counters import capture_date
from feedpulse.operators import deltas, listings, snapshots
from feedpulse.operators.sizing import broadcast_if_small
from feedpulse.plans.storage import TableStore
from feedpulse.session import materialised

METRIC_KEY = ["subreddit", *deltas.SLOT]
MEASURES = ["overlapping_posts_between_snapshots", "upvotes", "downvotes", "comments", "awards"]


def is_late(max_delay: dt.timedelta) -> Column:
    """Whether a landed row arrived more than ``max_delay`` after it was fetched."""
    return F.col("landed_at") - F.col("fetched_at") > F.lit(max_delay)


def listing_facts(payloads: DataFrame) -> DataFrame:
    """Hourly facts of landed listings; posts without an id have none."""
    raw = listings.raw_post_rows(listings.listing_posts(payloads)).filter(F.col("name").isNotNull())
    return snapshots.latest_snapshots(snapshots.stage_captures(raw))


def _days(dates: DataFrame) -> list[dt.date]:
    return sorted(row[0] for row in dates.distinct().collect())


def _repair_facts(store: TableStore, mine: DataFrame, late: DataFrame) -> list[dt.date]:
    """Rebuild the facts of the hours with late captures; returns the dates that changed."""
    day, hour = capture_date(F.col("fetched_at")), F.hour("fetched_at")
    keys = [day.alias("snapshotted_on"), hour.alias("snapshotted_hour")]
    slots = materialised(late.select(*keys).distinct())
    touched = _days(slots.select("snapshotted_on"))
    if not touched:
        return []
    small = broadcast_if_small(slots)
    within = mine.filter(day.isin(touched)).select("*", *keys).join(small, deltas.SLOT, "left_semi")
    rebuilt = materialised(listing_facts(within))
    stored = store.read("facts").filter(F.col("snapshotted_on").isin(touched))
    before = stored.join(small, deltas.SLOT, "left_semi")
    differing = rebuilt.exceptAll(before).unionByName(before.exceptAll(rebuilt))
    changed = _days(differing.select("snapshotted_on"))
    if changed:
        kept = stored.join(small, deltas.SLOT, "left_anti")
        rows = kept.unionByName(rebuilt).filter(F.col("snapshotted_on").isin(changed))
        store.replace(rows, "facts", differing.select("snapshotted_on").distinct())
    return changed


def _changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Metrics rows that only one side has or whose measures differ, with the new measures."""
    old = stored.select(*METRIC_KEY, *MEASURES, F.lit(True).alias("held")).alias("old")
    new = rebuilt.select(*METRIC_KEY, *MEASURES, F.lit(True).alias("held")).alias("new")
    pairs = old.join(new, F.expr(" AND ".join(f"old.{c} <=> new.{c}" for c in METRIC_KEY)), "full")
    differs = F.expr(" OR ".join(f"NOT (old.{c} <=> new.{c})" for c in MEASURES))
    change = (F.when(F.col("old.held").isNull(), "added").when(F.col("new.held").isNull(), "removed")
              .when(differs, "changed"))
    key = [F.when(F.col("new.held"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in METRIC_KEY]
    return (pairs.select(*key, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in MEASURES])
            .filter(F.col("change").isNotNull()))


def repair_late_captures(store: TableStore, payloads: DataFrame, watched: DataFrame,
                         max_delay: dt.timedelta, context_days: int = 2) -> DataFrame:
    """Make ``facts`` and ``metrics`` what they would be had every capture landed in time.

    ``payloads`` holds all landed listings, late ones included; those that landed
    within ``max_delay`` are taken to be loaded. Returns the metrics rows that were
    ``added``, ``removed`` or ``changed``, with their new measures. A second run finds
    nothing to change.
    """
    store.ensure("facts", "metrics")
    mine = listings.watched_payloads(payloads, watched)
    changed = _repair_facts(store, mine, mine.filter(is_late(max_delay)))
    reach = sorted({day + dt.timedelta(days=k) for day in changed for k in range(context_days + 1)})
    context = sorted({day - dt.timedelta(days=k) for day in reach for k in range(context_days + 1)})
    facts = store.read("facts").select(*deltas.PAIRING_COLUMNS)
    facts = materialised(facts.filter(F.col("snapshotted_on").isin(context)))
    rebuilt = deltas.hourly_metrics(deltas.snapshot_deltas(facts, context_days=context_days))
    rebuilt = materialised(rebuilt.filter(F.col("snapshotted_on").isin(reach)))
    stored = store.read("metrics").filter(F.col("snapshotted_on").isin(reach))
    changes = materialised(_changes(stored, rebuilt))
    dates = changes.select("snapshotted_on").distinct()
    days = _days(dates)
    if days:
        store.replace(rebuilt.filter(F.col("snapshotted_on").isin(days)), "metrics", dates)
    return changes
