"""Hourly facts, slot ranks, deltas and metrics on hand-derived rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import deltas, positions, snapshots

D1, D2, D3, D6 = (dt.date(2024, 1, d) for d in (1, 2, 3, 6))


def _raw(spark, rows):
    full = [(d, t, s, n, u, dn, 0.0, 0.5, c, a, 1, "2024-01-01 00:00:00")
            for d, t, s, n, u, dn, c, a in rows]
    return spark.createDataFrame(full, schemas.POST_CAPTURES)


# (date, time, subreddit, name, ups, downs, comments, awards)
ROWS = [
    (D1, "10:08:00", "a", "p1", 10, 2, 1, 0),
    (D1, "10:40:00", "a", "p1", 12, 3, 2, 0),
    (D1, "10:08:00", "a", "p2", 5, 0, 0, None),
    (D1, "10:08:00", "a", "p3", 7, 1, 1, 0),
    (D1, "11:08:00", "a", "p1", 20, 5, 4, 1),
    (D1, "11:08:00", "a", "p2", 4, 1, 3, None),
    (D1, "14:08:00", "a", "p1", 26, 5, 4, 1),
    (D1, "14:08:00", "a", "p3", 30, 2, 5, 0),
    (D1, "14:08:00", "a", "p4", 1, 0, 0, 0),
    (D1, "00:08:00", "b", "q1", 100, 10, 5, None),
    (D3, "23:08:00", "b", "q1", 90, 12, 6, None),
    (D6, "00:08:00", "b", "q1", 95, 12, 7, 0),
    (D1, "23:08:00", None, "n1", 1, 0, 0, 0),
    (D2, "00:08:00", None, "n1", 3, 0, 1, 0),
]


def _facts(spark, rows=ROWS):
    return snapshots.latest_snapshots(snapshots.stage_captures(_raw(spark, rows)))


def test_latest_snapshot_per_post_and_hour(spark):
    facts = _facts(spark)
    assert facts.count() == 13
    assert facts.select("snapshotted_on", "snapshotted_hour").distinct().count() == 8
    p1 = facts.filter((F.col("post_id") == "p1") & (F.col("snapshotted_hour") == 10)).first()
    assert (p1["snapshotted_at"], p1["upvote_count"]) == ("10:40:00", 12)


def test_hourly_metrics_bridge_hours_and_dates(spark):
    metrics = deltas.hourly_metrics(deltas.snapshot_deltas(_facts(spark)))
    got = sorted((tuple(r) for r in metrics.collect()), key=repr)
    want = sorted([
        ("a", D1, 11, 2, 7, 3, 5, 1),
        ("a", D1, 14, 1, 6, 0, 0, 0),
        ("b", D3, 23, 1, -10, 2, 1, None),
        (None, D2, 0, 1, 2, 0, 1, 0),
    ], key=repr)
    assert got == want


def test_post_that_changes_community_pairs_by_rank(spark):
    rows = [(D1, "10:08:00", "c", "x", 5, 0, 0, 0),
            (D1, "10:08:00", "d", "y", 1, 0, 0, 0),
            (D1, "11:08:00", "d", "x", 8, 0, 0, 0)]
    metrics = deltas.hourly_metrics(deltas.snapshot_deltas(_facts(spark, rows)))
    assert [tuple(r) for r in metrics.collect()] == [("d", D1, 11, 1, 3, 0, 0, 0)]


def test_deltas_for_selected_slots_equal_the_full_run(spark):
    facts = _facts(spark)
    every = deltas.snapshot_deltas(facts)
    slots = spark.createDataFrame([(D1, 14), (D2, 0)], "dt date, hr int")
    some = deltas.snapshot_deltas(facts, slots)
    want = every.join(slots.withColumnRenamed("dt", "snapshotted_on")
                      .withColumnRenamed("hr", "snapshotted_hour"),
                      ["snapshotted_on", "snapshotted_hour"], "left_semi")
    assert sorted(map(tuple, some.collect()), key=repr) == sorted(
        map(tuple, want.select(*some.columns).collect()), key=repr)


def test_ties_on_capture_time_take_the_smallest_remaining_columns(spark):
    rows = [(D1, "10:08:00", "b", "p", 5, 0, 0, 0),
            (D1, "10:08:00", "a", "p", 9, 0, 0, 0),
            (D1, "10:08:00", None, "p", 7, 0, 0, 0),
            (D1, "10:08:00", "a", "p", 3, 0, 0, 0)]
    fact = _facts(spark, rows).first()
    assert (fact["subreddit"], fact["upvote_count"]) == (None, 7)
    fact = _facts(spark, rows[:2] + rows[3:]).first()
    assert (fact["subreddit"], fact["upvote_count"]) == ("a", 3)


def test_key_violations_count_repeats_and_missing_ids(spark):
    rows = ROWS + [ROWS[0], (D1, "10:50:00", "a", None, 1, 0, 0, 0),
                   (D1, "10:55:00", "a", None, 1, 0, 0, 0)]
    staged = snapshots.stage_captures(_raw(spark, rows))
    got = {(r["snapshotted_hour"], r["post_id"]): r["rows"]
           for r in snapshots.snapshot_key_violations(staged).collect()}
    assert got == {(10, "p1"): 3, (10, None): 2}


def test_slot_ranks_restart_per_target_date(spark):
    ranks = deltas.snapshot_ranks(_facts(spark)).filter(F.col("subreddit") == "b")
    got = sorted((r["target_date"], r["snapshotted_on"], r["slot_rank"]) for r in ranks.collect())
    # 2024-01-02 holds facts (post n1), so it is a target date for b's first slot too.
    assert got == [(D1, D1, 1), (D2, D1, 1), (D3, D1, 1), (D3, D3, 2), (D6, D6, 1)]


def test_positions_equal_a_global_sort(spark):
    values = [(d, h) for d in (D6, D1, D3, None) for h in (5, 0, 23)]
    df = spark.createDataFrame(values, "d date, h int")
    got = positions.ordered_positions(df, F.col("d"), ["d", "h"]).collect()
    ordered = sorted(values, key=lambda v: (v[0] is not None, v[0] or D1, v[1]))
    assert sorted((r["position"], r["d"], r["h"]) for r in got) == [
        (i + 1, d, h) for i, (d, h) in enumerate(ordered)]


def test_observed_slots_are_numbered_oldest_first(spark):
    staged = snapshots.stage_captures(_raw(spark, ROWS))
    got = [(r["snapshotted_on"], r["snapshotted_hour"], r["position"])
           for r in snapshots.observed_slots(staged).orderBy("position").collect()]
    assert got[0] == (D1, 0, 1) and got[-1] == (D6, 0, len(got))
    assert len(got) == 8


def test_reports_roll_up_and_rank(spark):
    from feedpulse.operators import reports
    facts = _facts(spark)
    daily = reports.daily_community_metrics(deltas.hourly_metrics(deltas.snapshot_deltas(facts)))
    got = {(r["subreddit"], r["snapshotted_on"]): (r["paired_hours"], r["upvotes"], r["awards"])
           for r in daily.collect()}
    assert got == {("a", D1): (2, 13, 1), ("b", D3): (1, -10, None), (None, D2): (1, 2, 0)}
    rising = reports.rising_posts(deltas.snapshot_deltas(facts), top=1)
    top_11 = rising.filter((F.col("snapshotted_hour") == 11)).collect()
    assert [(r["post_id"], r["new_upvotes"], r["rank"]) for r in top_11] == [("p1", 8, 1)]


def test_headline_lifetimes(spark):
    import datetime as _dt
    from feedpulse.operators import reports
    t0 = _dt.datetime(2024, 1, 1, 8, 0)
    titles = spark.createDataFrame(
        [(1, "s", t0, 1, "A"), (2, "s", t0 + _dt.timedelta(hours=3), 1, "A"),
         (2, "s", t0 + _dt.timedelta(hours=3), 2, "B"), (3, "t", t0, 1, "A")],
        "capture_id bigint, site string, fetched_at timestamp_ntz, position int, title string")
    got = {(r["site"], r["title"]): (r["captures"], r["hours_shown"])
           for r in reports.headline_lifetimes(titles).collect()}
    assert got == {("s", "A"): (2, 3.0), ("s", "B"): (1, 0.0), ("t", "A"): (1, 0.0)}
