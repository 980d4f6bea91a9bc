"""Hourly metrics from landing listings, published once when each hour closes.

An hour closes some time after it ends. A listing that landed before that counts; one
that landed later is set aside and never counts. Which of the two applies follows
from the row alone, and every write adds only rows that are missing. So neither the
cut of the stream into batches nor a restart in the middle of one changes a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse import schemas
from feedpulse.functions.counters import capture_date, hour_of_time
from feedpulse.operators import deltas, listings, snapshots
from feedpulse.plans import ingest
from feedpulse.plans.storage import TableStore
from feedpulse.session import materialised
from feedpulse.streaming.landing import _landing_stream, _run

TABLES = ("raw_posts", "facts", "metrics", "late_listings", "closed_hours")
_HOUR = dt.timedelta(hours=1)


def _hour_start(day: Column, hour: Column) -> Column:
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def in_time(grace: dt.timedelta) -> Column:
    """Whether a landed row arrived before the hour of its capture closed."""
    start = _hour_start(capture_date(F.col("fetched_at")), F.hour("fetched_at"))
    return F.col("landed_at") < start + F.lit(_HOUR + grace)


def close_hours(store: TableStore, landed_until: dt.datetime | None, grace: dt.timedelta) -> None:
    """Publish the facts and metrics of every stored hour that closes by ``landed_until``; None closes all."""
    closed = store.read("closed_hours").agg(F.max("landed_until").alias("t")).first()["t"]
    start = _hour_start(F.col("apicall_date"), hour_of_time(F.col("apicall_time")))
    raw = store.read("raw_posts").filter("name IS NOT NULL")
    if closed is not None:
        after = closed - grace - _HOUR
        raw = raw.filter((F.col("apicall_date") >= F.lit(after.date())) & (start > F.lit(after)))
    if landed_until is not None:
        last = landed_until - grace - _HOUR
        raw = raw.filter((F.col("apicall_date") <= F.lit(last.date())) & (start <= F.lit(last)))
    facts = materialised(snapshots.latest_snapshots(snapshots.stage_captures(raw)))
    slots = facts.select(F.col("snapshotted_on").alias("dt"), F.col("snapshotted_hour").alias("hr")).distinct()
    span = slots.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if span["lo"] is not None:
        dates = (span["lo"], span["hi"])
        store.append_missing(facts, "facts", snapshots.FACT_KEY, "snapshotted_on", dates)
        context = F.col("snapshotted_on").between(span["lo"] - dt.timedelta(days=2), span["hi"])
        pairs = deltas.snapshot_deltas(store.read("facts").filter(context).select(*deltas.PAIRING_COLUMNS), slots)
        store.append_missing(deltas.hourly_metrics(pairs), "metrics", ["subreddit", *deltas.SLOT], "snapshotted_on", dates)
    if landed_until is not None:
        store.append(store.spark.createDataFrame([(landed_until,)], schemas.CLOSED_HOURS), "closed_hours")


def take_listings(store: TableStore, landed: DataFrame, watched: DataFrame, grace: dt.timedelta) -> None:
    """Store landed listings that are in time, set late ones aside, and publish the hours that now close."""
    ingest.ingest_posts(store, landed.filter(in_time(grace)), watched)
    late = listings.watched_payloads(landed.filter(~in_time(grace)), watched).select(
        "capture_id", "feed", "fetched_at", "landed_at", capture_date(F.col("fetched_at")).alias("fetched_on")).distinct()
    store.append_missing(late, "late_listings", ["capture_id"])
    landed_until = landed.agg(F.max("landed_at").alias("t")).first()["t"]
    if landed_until is not None:
        close_hours(store, landed_until, grace)


def hourly_metrics_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                          watched: DataFrame, grace: dt.timedelta = _HOUR,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Publish each hour's metrics to ``metrics`` from listing files that land in order in ``landing_dir``.

    Late listings go to ``late_listings``. Hours still open when the source ends are
    published by ``close_hours(store, None, grace)``.
    """
    store.ensure(*TABLES)
    stream = _landing_stream(spark, landing_dir, schemas.LISTING_PAYLOADS, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        take_listings(store, batch, watched, grace)

    return _run(stream, each_batch, checkpoint, "hourly_metrics", available_now, processing_time)
