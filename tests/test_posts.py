"""Removed posts, reactions to the news, unusual hours, authors and forecasts, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

from feedpulse import schemas
from feedpulse.operators import audience, forecast, posts, reports

T0 = dt.datetime(2025, 3, 1, 10, 8, 0)
POSTS = ("capture_id long, feed string, fetched_at timestamp_ntz, post_rank smallint, subreddit string, name string, "
         "ups int, created_utc double, num_comments int, title string, author string")


def _listings(seed, captures=60):
    """Made up for the test: listings of two feeds over some days, with removed, late and nameless posts."""
    pick = random.Random(seed)
    rows = []
    for k in range(captures):
        feed = pick.choice(["a", "b", None])
        fetched = T0 + dt.timedelta(hours=pick.choice([k, k, k + 30]))
        shown = [i for i in range(k + 5, max(k - 12, 0), -1) if pick.random() < 0.8]
        for rank, i in enumerate(shown, 1):
            name = None if i % 11 == 0 else f"p{i}"
            created = None if i % 13 == 0 else 1000.0 * i
            rows.append((k, feed, fetched, rank, feed, name, i + k if i % 7 else None, created, k, f"Word{i % 5} word{i % 3}!", f"u{i % 9}"))
    return rows


def test_removed_posts(spark):
    rows = _listings(3)
    captures, last = defaultdict(list), {}
    for row in rows:
        place, created = (row[2], row[0]), row[7]
        captures[row[1]].append((place, created))
        if row[5] is not None:
            best = last.get((row[1], row[5]))
            if best is None or (place, -row[3]) > best[0]:
                last[row[1], row[5]] = ((place, -row[3]), row)
    want = []
    for (feed, name), ((place, _), row) in last.items():
        proofs = [p for p, created in captures[feed] if p > place and created is not None and row[7] is not None and created < row[7]]
        if proofs:
            want.append((feed, name, row[4], place[0], min(proofs)[0], row[6], row[8]))
    got = posts.removed_posts(spark.createDataFrame(rows, POSTS))
    assert want and sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_news_reactions(spark):
    rows = _listings(4)
    topics = [(T0.date() + dt.timedelta(days=k), f"word{k}", T0 + dt.timedelta(days=k, hours=3 * k)) for k in range(4)]
    want = []
    for day, word, first in topics:
        held = {r[5] for r in rows if r[5] and r[2].date() == day and word in r[9].lower().strip("!").split()}
        for name in held:
            seen = sorted((r[2], r[0], -r[3], r[6]) for r in rows if r[5] == name and r[6] is not None)
            before = [s for s in seen if s[0] <= first]
            after = [s for s in seen if first < s[0] <= first + dt.timedelta(hours=24)]
            want.append((day, word, name, first, *((before[-1][0], before[-1][3]) if before else (None, None)),
                         *((after[-1][0], after[-1][3]) if after else (None, None))))
    got = posts.news_reactions(spark.createDataFrame(topics, "date date, word string, first_headline_at timestamp_ntz"),
                               spark.createDataFrame(rows, POSTS))
    assert want and sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_unusual_hours(spark):
    pick = random.Random(5)
    rows = [(feed, T0.date() + dt.timedelta(days=day), 7, 3, pick.choice([10, 11, 12, None]) if day % 17 != 9 else 90, day, 1 if feed else None, 0)
            for feed in ("a", None) for day in range(50) if day % 6]
    want = []
    for row in rows:
        for name, column in (("upvotes", 4), ("downvotes", 5), ("comments", 6), ("awards", 7)):
            known = [r[column] for r in rows if r[0] == row[0] and 1 <= (row[1] - r[1]).days <= 28 and r[column] is not None]
            if row[column] is None or len(known) < 5:
                continue
            usual = statistics.median(known)
            spread = statistics.median(abs(v - usual) for v in known)
            if abs(row[column] - usual) > 5 * max(spread, 1):
                want.append((row[0], row[1], 7, name, row[column], usual, spread))
    got = reports.unusual_hours(spark.createDataFrame(rows, schemas.METRICS))
    assert want and sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_active_authors(spark):
    pick = random.Random(6)
    day = 86400.0
    rows = [(k, "f", T0, 1, pick.choice(["a", "a", "A", None]), "p", 1, pick.choice([None, pick.randrange(60) * day + 5]), 0, "", author)
            for k in range(3000) for author in [pick.choice([None, f"u{pick.randrange(400)}"])]]
    active = defaultdict(set)
    for row in rows:
        if row[7] is not None and row[10] is not None:
            active[row[4], int(row[7] // day)].add(row[10])
    summaries = audience.daily_author_summaries(spark.createDataFrame(rows + rows[:500], POSTS))
    # Summaries stored by two runs are merged.
    got = audience.active_authors(summaries.unionByName(summaries.limit(20))).collect()
    assert len(got) == len(active)
    for row in got:
        for days in (1, 7, 28):
            last = (row["active_on"] - dt.date(1970, 1, 1)).days
            exact = len(set().union(*[active.get((row["subreddit"], last - k), set()) for k in range(days)]))
            assert abs(row[f"authors_{days}d"] - exact) <= 0.05 * exact


def _facts(ups_of, created=True):
    """Made up for the test: thirty posts on each of three days, captured every hour of their day."""
    return [(dt.date(2025, 3, day), hour, f"p{post}-{day}", f"{hour:02}:08:00", "a", ups_of(post, hour), 0, 1.0, 0, 0,
             f"2025-03-0{day} 00:00:00" if created else None)
            for day in (1, 2, 3) for post in range(30) for hour in range(24)]


def test_forecasts_learn_growth_and_ignore_the_current_fact(spark):
    split = dt.date(2025, 3, 3)
    rows = _facts(lambda post, hour: (post + 1) * (hour + 1) * 3)
    got = {(r["post_id"], r["snapshotted_hour"]): r for r in forecast.upvote_forecast(spark.createDataFrame(rows, schemas.FACTS), split).collect()}
    assert len(got) == 30 * 23
    error = sum(abs(r["predicted_upvotes"] - r["actual_upvotes"]) for r in got.values())
    assert error < 0.5 * sum(abs(r["previous_upvotes"] - r["actual_upvotes"]) for r in got.values())
    # Other counts in the current fact leave its forecast as it is.
    last = (dt.date(2025, 3, 3), 23)
    altered = [(*r[:5], None, 9, 0.1, 9, 9, None) if r[:2] == last else r for r in rows]
    again = forecast.upvote_forecast(spark.createDataFrame(altered, schemas.FACTS), split).filter("snapshotted_hour = 23").collect()
    assert len(again) == 30 and all(r["actual_upvotes"] is None for r in again)
    assert all(r["predicted_upvotes"] == got[r["post_id"], 23]["predicted_upvotes"] for r in again)


def test_forecast_without_anything_to_learn(spark):
    rows = _facts(lambda post, hour: None if post == 0 else post - 9, created=False)
    got = forecast.upvote_forecast(spark.createDataFrame(rows, schemas.FACTS), dt.date(2025, 3, 1)).collect()
    assert len(got) == 30 * 69
    assert all(r["predicted_upvotes"] == max(r["previous_upvotes"] or 0, 0) for r in got)
