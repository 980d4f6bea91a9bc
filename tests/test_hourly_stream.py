"""Hourly metrics from a stream, however it is cut and restarted."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import deltas, listings
from feedpulse.plans import repair
from feedpulse.plans.storage import TableStore
from feedpulse.session import materialised
from feedpulse.streaming import hourly

T0 = dt.datetime(2024, 1, 1, 10, 8, 0)
GRACE = dt.timedelta(hours=1)
ARROW = pa.schema([("capture_id", pa.int64()), ("feed", pa.string()), ("fetched_at", pa.timestamp("us")),
                   ("landed_at", pa.timestamp("us")), ("body", pa.string())])


def _rows():
    """Made up for the test: listings in landing order, some of them hours late."""
    pick = random.Random(8)
    rows = []
    for k in range(60):
        feed, fetched = pick.choice(["a", "b", "zz"]), T0 + dt.timedelta(minutes=40 * k)
        posts = [{"data": {"subreddit": feed, "name": f"{feed}{i}" if i % 5 else None, "ups": i * k, "created_utc": 1, "upvote_ratio": 0.5}}
                 for i in range(k // 5, k // 5 + 4)]
        rows.append((k, feed, fetched, fetched + pick.choice([1, 1, 1, 80, 600]) * dt.timedelta(minutes=1), json.dumps({"data": {"children": posts}})))
    return sorted(rows + rows[:4], key=lambda r: r[3])


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_published_hours_equal_the_metrics_of_listings_in_time(spark, tmp_path, monkeypatch):
    rows = _rows()
    payloads = spark.createDataFrame(rows, schemas.LISTING_PAYLOADS)
    watched = spark.createDataFrame([("a",), ("b",)], "feed string")
    in_time = listings.watched_payloads(payloads.filter(hourly.in_time(GRACE)), watched)
    want = _sorted(deltas.hourly_metrics(deltas.snapshot_deltas(materialised(repair.listing_facts(in_time)))))
    late = {r[0] for r in rows if r[1] != "zz" and r[3] >= r[2].replace(minute=0) + 2 * GRACE}
    assert want and late
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "tables"))
    published = []
    for step, start in enumerate(range(0, len(rows), 22)):
        table = pa.Table.from_pylist([dict(zip(ARROW.names, r)) for r in rows[start : start + 22]], schema=ARROW)
        (tmp_path / "landing").mkdir(exist_ok=True)
        pq.write_table(table, f"{landing}/part-{step}.parquet")
        if step == 1:
            # The run stops after the facts are stored; the next one repeats the batch.
            with monkeypatch.context() as patch:
                patch.setattr(hourly.deltas, "hourly_metrics", lambda pairs: 1 / 0)
                try:
                    hourly.hourly_metrics_stream(spark, landing, store, checkpoint, watched, GRACE)
                except Exception as stopped:
                    assert "ZeroDivisionError" in str(stopped)
        hourly.hourly_metrics_stream(spark, landing, store, checkpoint, watched, GRACE)
        now = _sorted(store.read("metrics"))
        assert set(published) <= set(now)
        until = rows[min(start + 22, len(rows)) - 1][3]
        assert now == [r for r in want if dt.datetime.combine(r[1], dt.time(r[2])) + 2 * GRACE <= until]
        published = now
    hourly.close_hours(store, None, GRACE)
    assert _sorted(store.read("metrics")) == want
    assert sorted(r["capture_id"] for r in store.read("late_listings").collect()) == sorted(late)
    assert store.read("late_listings").filter(F.col("feed") == "zz").count() == 0
