"""Ingestion into stored tables, batch and streaming, with exactly-once captures."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import listings
from feedpulse.plans import ingest, runs
from feedpulse.plans.storage import TableStore
from feedpulse.streaming import ingest_headlines_stream, ingest_posts_stream

T0 = dt.datetime(2024, 1, 1, 10, 8, 0)


def _body(feed, n, start=0):
    children = [{"kind": "t3", "data": {
        "subreddit": feed, "name": f"{feed}{i}", "ups": i, "created_utc": 1704103200 + i,
        "upvote_ratio": 0.5 if i % 4 else 0.0, "num_comments": i}} for i in range(start, start + n)]
    return json.dumps({"kind": "Listing", "data": {"children": children}})


def _payload_rows():
    """Made up for the tests: twelve captures of three feeds, one cut off, one landed twice."""
    rows = []
    for k in range(12):
        feed = ["a", "b", "zz"][k % 3]
        fetched = T0 + dt.timedelta(hours=k)
        body = _body(feed, 5, k) if k != 4 else '{"data": {"child'
        rows.append((100 + k, feed, fetched, fetched + dt.timedelta(minutes=30 + 90 * (k % 2)), body))
    rows.append(rows[3])
    return rows


def _watched(spark):
    return spark.createDataFrame([("a",), ("b",)], "feed string")


def _write_files(folder, rows, schema, names):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
    for i in range(0, len(rows), 3):
        path = os.path.join(folder, f"part-{len(os.listdir(folder)):05d}.parquet")
        pq.write_table(table.slice(i, 3), path)


PAYLOAD_ARROW = pa.schema([("capture_id", pa.int64()), ("feed", pa.string()),
                           ("fetched_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                           ("body", pa.string())])


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batch_ingest_is_idempotent_per_capture(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    payloads = spark.createDataFrame(_payload_rows(), schemas.LISTING_PAYLOADS)
    first = ingest.ingest_posts(store, payloads, _watched(spark))
    expected_raw = listings.raw_post_rows(
        listings.listing_posts(listings.watched_payloads(payloads, _watched(spark))))
    assert first.appended["raw_posts"] == expected_raw.count() > 0
    assert first.appended["rejected_payloads"] == 1
    assert first.appended["rejected_posts"] > 0
    again = ingest.ingest_posts(store, payloads, _watched(spark))
    assert set(again.appended.values()) == {0}
    assert _sorted(store.read("raw_posts")) == _sorted(expected_raw)


def test_stream_equals_batch_across_restarts_and_repeated_files(spark, tmp_path):
    rows = _payload_rows()
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "stream"))
    checkpoint = str(tmp_path / "checkpoint")
    _write_files(landing, rows[:6], PAYLOAD_ARROW, PAYLOAD_ARROW.names)
    ingest_posts_stream(spark, landing, store, checkpoint, _watched(spark), max_files_per_trigger=1)
    partial = store.read("raw_posts").count()
    _write_files(landing, rows[6:] + rows[:3], PAYLOAD_ARROW, PAYLOAD_ARROW.names)
    ingest_posts_stream(spark, landing, store, checkpoint, _watched(spark), max_files_per_trigger=1)
    ingest_posts_stream(spark, landing, store, checkpoint, _watched(spark))
    batch = TableStore(spark, str(tmp_path / "batch"))
    ingest.ingest_posts(batch, spark.createDataFrame(rows, schemas.LISTING_PAYLOADS), _watched(spark))
    for table in ("raw_posts", "rejected_posts", "rejected_payloads"):
        assert _sorted(store.read(table)) == _sorted(batch.read(table))
    assert 0 < partial < store.read("raw_posts").count()


def test_headline_stream_equals_batch(spark, tmp_path):
    page = "<h2>One</h2><div class='headline'>Two</div><h2> One </h2>"
    pages = [(i, "s1" if i % 2 else "s2", T0, T0, 200, page if i != 3 else None) for i in range(6)]
    pages.append(pages[1])
    rules = spark.createDataFrame(
        [("s1", "l", '[["h2", 0], [0, {"class": "headline"}]]', 1),
         ("s2", "l", '[[0, 0], ["h2", 0]]', 2)], schemas.SITE_RULES)
    arrow = pa.schema([("capture_id", pa.int64()), ("site", pa.string()),
                       ("fetched_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                       ("http_status", pa.int32()), ("html", pa.string())])
    landing = str(tmp_path / "landing")
    _write_files(landing, pages, arrow, arrow.names)
    store = TableStore(spark, str(tmp_path / "stream"))
    ingest_headlines_stream(spark, landing, store, str(tmp_path / "ck"), rules,
                            max_files_per_trigger=1)
    batch = TableStore(spark, str(tmp_path / "batch"))
    result = ingest.ingest_headlines(batch, spark.createDataFrame(pages, schemas.PAGE_CAPTURES), rules)
    assert result.appended["invalid_rules"] == 1
    assert _sorted(store.read("headlines")) == _sorted(batch.read("headlines"))
    titles = store.read("headlines").filter(F.col("capture_id") == 1)
    assert sorted(r["title"] for r in titles.collect()) == ["One", "Two"]


def test_trial_run_writes_only_prefixed_tables(spark, tmp_path):
    payloads = spark.createDataFrame(_payload_rows(), schemas.LISTING_PAYLOADS)
    lists = spark.createDataFrame([(1, "main", "b,a", T0)], schemas.WATCH_LISTS)
    pages = spark.createDataFrame([(1, "s1", T0, T0, 200, "<h2>x</h2>")], schemas.PAGE_CAPTURES)
    rules = spark.createDataFrame([("s2", "l", '[["h2", 0]]', 2), ("s1", "l", '[["h2", 0]]', 1)],
                                  schemas.SITE_RULES)
    root = str(tmp_path / "trial")
    report = runs.trial_run(spark, root, payloads, lists, pages, rules, "2024-01-06")
    assert list(report.rows) == ["test_raw_posts", "test_headlines", "test_facts", "test_metrics"]
    assert sorted(os.listdir(root)) == sorted(
        ["test_raw_posts", "test_headlines", "test_facts", "test_metrics", "test_rejected_posts",
         "test_rejected_payloads", "test_invalid_rules", "test_ingested_listings", "test_ingested_pages"])
    raw = TableStore(spark, root, "test_").read("raw_posts")
    assert {r["subreddit"] for r in raw.collect()} == {"a"}
    assert report.rows["test_headlines"] == 1


def test_command_line_runs_extract_then_transform(spark, tmp_path, capsys):
    from feedpulse.__main__ import main
    landed = tmp_path / "landed"
    spark.createDataFrame(_payload_rows(), schemas.LISTING_PAYLOADS).write.parquet(
        str(landed / "listing_payloads.parquet"))
    spark.createDataFrame([(1, "main", "a,b", T0)], schemas.WATCH_LISTS).write.parquet(
        str(landed / "watch_lists.parquet"))
    spark.createDataFrame([(1, "s1", T0, T0, 200, "<h2>x</h2>")], schemas.PAGE_CAPTURES).write.parquet(
        str(landed / "page_captures.parquet"))
    spark.createDataFrame([("s1", "l", '[["h2", 0]]', 1)], schemas.SITE_RULES).write.parquet(
        str(landed / "site_rules.parquet"))
    tables = str(tmp_path / "tables")
    assert main(["extract", "--landed", str(landed), "--tables", tables]) == 0
    assert main(["transform", "--tables", tables, "--as-of", "2024-01-06"]) == 0
    assert main(["transform", "--tables", tables, "--as-of", "2024-01-06"]) == 0
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert reports[0]["rows"]["headlines"] == 1 and reports[0]["rows"]["raw_posts"] > 0
    assert reports[1]["rows"]["facts"] == reports[0]["rows"]["raw_posts"]
    assert reports[2]["rows"] == {"facts": 0, "metrics": 0}


def test_a_half_finished_commit_is_completed(spark, tmp_path):
    payloads = spark.createDataFrame(_payload_rows(), schemas.LISTING_PAYLOADS)
    whole, stopped = (TableStore(spark, str(tmp_path / name)) for name in ("whole", "stopped"))
    ingest.ingest_posts(whole, payloads, _watched(spark))
    # Some rows of each capture were in place when the run stopped, and no capture was recorded.
    stopped.append(whole.read("raw_posts").filter("post_rank % 2 = 0"), "raw_posts")
    stopped.append(whole.read("rejected_posts").filter("post_rank % 2 = 1"), "rejected_posts")
    ingest.ingest_posts(stopped, payloads, _watched(spark))
    for table in ("raw_posts", "rejected_posts", "rejected_payloads", "ingested_listings"):
        assert _sorted(stopped.read(table)) == _sorted(whole.read(table))
