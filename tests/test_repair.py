"""Repair of stored hours after captures that landed late."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import deltas, listings
from feedpulse.plans import repair
from feedpulse.plans.storage import TableStore
from feedpulse.session import materialised

T0 = dt.datetime(2024, 1, 1, 10, 8, 0)
DELAY = dt.timedelta(minutes=2)


def _payloads(seed=2):
    """Made up for the test: two feeds over three days, a fifth of the captures late by hours."""
    pick = random.Random(seed)
    rows = []
    for k in range(80):
        feed = pick.choice(["a", "b", "unwatched"])
        fetched = T0 + dt.timedelta(hours=k)
        children = [{"data": {"subreddit": feed if i % 9 else None, "name": f"{feed}{i}", "ups": i * k, "created_utc": 1704103200 + i,
                              "upvote_ratio": 0.5, "num_comments": k}} for i in range(k // 4, k // 4 + 3)]
        late = dt.timedelta(hours=5) if pick.random() < 0.2 else dt.timedelta(seconds=100)
        rows.append((k, feed, fetched, fetched + late, json.dumps({"data": {"children": children}})))
    return rows + rows[:5]


def _metrics(payloads, watched):
    facts = materialised(repair.listing_facts(listings.watched_payloads(payloads, watched)))
    return facts, deltas.hourly_metrics(deltas.snapshot_deltas(facts))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_captures_are_repaired_once(spark, tmp_path):
    payloads = spark.createDataFrame(_payloads(), schemas.LISTING_PAYLOADS)
    watched = spark.createDataFrame([("a",), ("b",)], "feed string")
    store = TableStore(spark, str(tmp_path / "tables"))
    store.ensure("facts", "metrics")
    facts, metrics = _metrics(payloads.filter(~repair.is_late(DELAY)), watched)
    store.append(facts, "facts")
    store.append(metrics, "metrics")
    old = {r[:3]: r[3:] for r in _rows(metrics)}
    facts, metrics = _metrics(payloads, watched)
    new = {r[:3]: r[3:] for r in _rows(metrics)}
    want = [(*key, "added" if key not in old else "removed" if key not in new else "changed", *new.get(key, (None,) * 5))
            for key in {**old, **new} if old.get(key) != new.get(key)]
    assert {row[3] for row in want} == {"added", "removed", "changed"}

    assert _rows(repair.repair_late_captures(store, payloads, watched, DELAY)) == sorted(want, key=repr)
    assert _rows(store.read("facts")) == _rows(facts.select(*schemas.FACTS.fieldNames()))
    assert _rows(store.read("metrics")) == _rows(metrics)
    corrections = store.read("corrections").count()
    assert repair.repair_late_captures(store, payloads, watched, DELAY).count() == 0
    assert store.read("corrections").count() == corrections > 0


def test_a_replaced_date_may_become_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.ensure("metrics")
    days = [dt.date(2024, 1, day) for day in (1, 2)]
    store.append(spark.createDataFrame([("a", day, 1, 1, 1, 1, 1, 1) for day in days], schemas.METRICS), "metrics")
    first = spark.createDataFrame([(days[0],)], "snapshotted_on date")
    store.replace(store.read("metrics").withColumn("upvotes", F.lit(9)), "metrics", spark.createDataFrame([(d,) for d in days], "snapshotted_on date"))
    assert [r["upvotes"] for r in store.read("metrics").collect()] == [9, 9]
    store.replace(store.read("metrics").limit(0), "metrics", first)
    assert [r["snapshotted_on"] for r in store.read("metrics").collect()] == days[1:]
