"""Listing JSON to posts: field typing, caps, quarantine and the watch list."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import listings

FETCHED = dt.datetime(2024, 1, 1, 10, 8, 0, 500000)


def _payloads(spark, bodies):
    rows = [(i + 1, "a", FETCHED, FETCHED, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LISTING_PAYLOADS)


# Listing bodies below are made up for the tests, in the shape of landed responses.
def _listing(children):
    return json.dumps({"kind": "Listing", "data": {"after": None, "children": [
        {"kind": "t3", "data": c} for c in children]}})


SAMPLE_LISTING = _listing([
    {"subreddit": "a", "name": "p1", "ups": 100, "created_utc": 1704103200, "upvote_ratio": 0.8,
     "num_comments": 3, "total_awards_received": 1, "downs": 999},
    {"subreddit": "a", "name": "p2", "ups": 0, "created_utc": 1704103200, "upvote_ratio": 0.0},
    {"subreddit": "a", "name": "p3", "ups": 4, "created_utc": 1704067199, "upvote_ratio": 0.8},
    {"subreddit": "a", "name": "p4", "created_utc": 1704103200, "upvote_ratio": 1.0},
])


def test_valid_posts_keep_ranks_and_estimates(spark):
    posts = listings.listing_posts(_payloads(spark, [SAMPLE_LISTING]))
    raw = listings.raw_post_rows(posts)
    got = {r["name"]: r for r in raw.collect()}
    assert set(got) == {"p1", "p3"}
    p1, p3 = got["p1"], got["p3"]
    assert (p1["post_rank"], p1["ups"], p1["downs"], p1["num_comments"],
            p1["total_awards_received"], p1["created_at"]) == (1, 100, 25, 3, 1,
                                                                "2024-01-01 10:00:00")
    assert (p3["post_rank"], p3["downs"], p3["num_comments"], p3["created_at"]) == (
        3, 0, None, "2023-12-31 23:59:59")
    assert (p1["apicall_date"], p1["apicall_time"]) == (dt.date(2024, 1, 1), "10:08:00")
    rejected = {r["name"]: r["reason"] for r in listings.rejected_posts(posts).collect()}
    assert rejected == {"p2": "zero_ratio", "p4": "missing_ups"}


def test_fields_need_their_json_type(spark):
    body = _listing([
        {"name": "s", "ups": "12", "created_utc": 1.5, "upvote_ratio": 0.5},
        {"name": 7, "subreddit": ["x"], "ups": 12.0, "created_utc": "1", "upvote_ratio": 1},
        {"name": "big", "ups": 3000000000, "num_comments": 2.5, "created_utc": 1,
         "upvote_ratio": 0.5, "extra": {"nested": True}},
    ])
    rows = sorted(listings.listing_posts(_payloads(spark, [body])).collect(),
                  key=lambda r: r["post_rank"])
    assert [(r["name"], r["ups"]) for r in rows] == [("s", None), (None, 12), ("big", None)]
    assert rows[1]["subreddit"] is None and rows[1]["created_utc"] is None
    assert rows[1]["upvote_ratio"] == 1.0
    assert rows[2]["num_comments"] is None


def test_cap_and_copies(spark):
    children = [{"name": f"p{i}", "ups": i, "created_utc": 1, "upvote_ratio": 0.5}
                for i in range(101)]
    body = _listing(children)
    copies = spark.createDataFrame([(9, "a", FETCHED, FETCHED, body)] * 2,
                                   schemas.LISTING_PAYLOADS)
    assert listings.listing_posts(copies).count() == 100
    assert listings.listing_posts(copies, limit=2).count() == 2
    assert listings.listing_posts(copies, limit=500).count() == 100


def test_rejected_payload_reasons(spark):
    # Made up for the test: a cut-off body, an error body and other unusable shapes.
    bodies = [None, '{"data": {"children": [', '{"message": "Too Many Requests", "error": 429}',
              '{"data": {"children": []}}', "null", '{"data": {"children": {}}}']
    got = {r["capture_id"]: r["reason"]
           for r in listings.rejected_payloads(_payloads(spark, bodies)).collect()}
    assert got == {1: "null_body", 2: "malformed", 3: "no_children", 5: "no_children",
                   6: "no_children"}
    assert listings.listing_posts(_payloads(spark, bodies)).count() == 0


def test_watch_list_entries_are_exact_and_code_point_ordered(spark):
    rows = [(1, "main", "b,WORLD,world,pixel ,,world,", dt.datetime(2025, 1, 1)),
            (2, "main", "Zed,a", dt.datetime(2025, 1, 1)),
            (3, "other", "nope", dt.datetime(2025, 1, 1))]
    lists = spark.createDataFrame(rows, schemas.WATCH_LISTS)
    got = [(r["position"], r["feed"]) for r in
           listings.watch_list(lists).orderBy("position").collect()]
    assert got == [(1, "WORLD"), (2, "Zed"), (3, "a"), (4, "b"), (5, "pixel "), (6, "world")]
    assert listings.watch_list(lists, "other").select("feed").first()[0] == "nope"


def test_watched_payloads_match_feed_exactly(spark):
    payloads = spark.createDataFrame(
        [(1, "World", FETCHED, FETCHED, SAMPLE_LISTING), (2, "world", FETCHED, FETCHED, SAMPLE_LISTING)],
        schemas.LISTING_PAYLOADS)
    watched = spark.createDataFrame([("world",)], "feed string")
    kept = listings.watched_payloads(payloads, watched)
    assert [r["capture_id"] for r in kept.collect()] == [2]
    assert kept.filter(F.col("feed") == "World").count() == 0


def test_a_body_is_one_json_value_and_may_repeat_keys(spark):
    post = '{"data":{"name":"p","name":"q","ups":1,"created_utc":1,"upvote_ratio":1.0}}'
    good = '{"data":{"children":[' + post + "]}}"
    bodies = [good, f"  {good}\n", good + good, good + " junk", good + "]", good + "]}", good + ",", f"{good},{good}", "", "null", "[1]", good[:-1], '1],"x":[2', f"{good},1],[{good}"]
    payloads = _payloads(spark, bodies)
    assert [(r["capture_id"], r["name"]) for r in listings.listing_posts(payloads).orderBy("capture_id").collect()] == [(1, "q"), (2, "q")]
    reasons = {r["capture_id"]: r["reason"] for r in listings.rejected_payloads(payloads).collect()}
    assert reasons == {k: "malformed" for k in (3, 4, 5, 6, 7, 8, 9, 12, 13, 14)} | {10: "no_children", 11: "no_children"}
