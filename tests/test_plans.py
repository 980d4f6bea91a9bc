"""Plan shape: the properties the jobs rely on to scale, checked on executed plans."""

from __future__ import annotations

import datetime as dt
import os

from feedpulse import entrypoints
from feedpulse.operators import listings, posts
from feedpulse.sources import read_listing_payloads, read_watch_lists


def _executed(df) -> str:
    """The plan that ran, after adaptive execution; the plan it started from is left out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.partition("== Initial Plan ==")[0]


def test_latest_capture_is_a_partial_group_limit_before_one_shuffle(spark, data_root):
    plan = _executed(entrypoints.latest_snapshots(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_metrics_pair_by_window_not_by_joining_facts_to_facts(spark, data_root):
    plan = _executed(entrypoints.hourly_metrics(spark, os.path.join(data_root, "sf0.01")))
    # Facts are materialised once; ranks and pairing both read that copy.
    assert plan.count("FileScan parquet") == 0
    assert "SortMergeJoin" not in plan
    assert "RangeFrame, -1, -1" in plan


def test_watch_list_filter_is_broadcast_and_pushes_no_body_shuffle(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    watched = listings.watch_entries(read_watch_lists(spark, path))
    kept = listings.watched_payloads(read_listing_payloads(spark, path), watched)
    plan = _executed(kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_window_filter_reaches_the_scan(spark, data_root):
    plan = _executed(entrypoints.missing_fact_slots(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(apicall_date), GreaterThan(apicall_date,2025-03-03)" in plan
    assert "ReadSchema: struct<apicall_date:date,apicall_time:string>" in plan


def test_news_reactions_put_a_post_in_order_once(spark):
    at = dt.datetime(2025, 3, 1, 10)
    topics = spark.createDataFrame([(at.date(), "storm", at)], "date date, word string, first_headline_at timestamp_ntz")
    seen = spark.createDataFrame([(1, at, 1, "p1", 5, "Storm")],
                                 "capture_id long, fetched_at timestamp_ntz, post_rank int, name string, ups int, title string")
    plan = _executed(posts.news_reactions(topics, seen))
    assert plan.count("Window") == 1 and "SortAggregate" not in plan
