"""What repeated, interrupted and stopped runs read, add and say."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from feedpulse import entrypoints
from feedpulse.operators import listings
from feedpulse.plans import backfill, ingest
from feedpulse.plans.storage import TableStore
from feedpulse.sources import read_listing_payloads, read_post_captures, read_watch_lists


def test_a_stopped_run_is_completed_and_a_second_parses_nothing(spark, tmp_path, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    payloads = read_listing_payloads(spark, path)
    watched = listings.watch_entries(read_watch_lists(spark, path))
    whole = TableStore(spark, str(tmp_path / "whole"))
    ingest.ingest_posts(whole, payloads, watched)

    store = TableStore(spark, str(tmp_path / "stopped"))
    append = store.append

    def stops(df, table):
        if table == "rejected_posts":
            raise OSError("made up for the test")
        return append(df, table)

    monkeypatch.setattr(store, "append", stops)
    with pytest.raises(OSError):
        ingest.ingest_posts(store, payloads, watched)
    monkeypatch.setattr(store, "append", append)
    ingest.ingest_posts(store, payloads, watched)
    for table in ("raw_posts", "rejected_posts", "rejected_payloads", "ingested_listings"):
        assert sorted(map(str, store.read(table).collect())) == sorted(map(str, whole.read(table).collect())), table

    mine = listings.watched_payloads(payloads, watched)
    assert ingest.new_captures(store, mine, "ingested_listings").isEmpty()
    assert not any(ingest.ingest_posts(store, payloads, watched).appended.values())


def test_one_missing_hour_reads_only_its_dates(spark, tmp_path, data_root, monkeypatch):
    raw = read_post_captures(spark, f"{data_root}/sf0.001")
    as_of = dt.date(2025, 3, 31)
    store = TableStore(spark, str(tmp_path))
    backfill.backfill_facts(store, raw.where("name IS NOT NULL"), as_of)
    facts = store.read("facts").checkpoint()
    backfill.backfill_metrics(store, facts, as_of)
    metrics = store.read("metrics")
    slot = metrics.orderBy(F.desc("snapshotted_on"), "snapshotted_hour").first()
    keys = (F.col("snapshotted_on") == slot["snapshotted_on"]) & (F.col("snapshotted_hour") == slot["snapshotted_hour"])
    missing = metrics.where(keys).select(F.col("snapshotted_on").alias("dt")).distinct()
    assert backfill._dates(missing, 2) == [slot["snapshotted_on"] - dt.timedelta(days=k) for k in (2, 1, 0)]
    again = TableStore(spark, str(tmp_path / "again"))
    again.ensure("metrics")
    again.append(metrics.where(~keys), "metrics")
    seen = []
    pair = backfill.deltas.snapshot_deltas
    monkeypatch.setattr(backfill.deltas, "snapshot_deltas", lambda facts, *rest: (seen.append(facts), pair(facts, *rest))[1])
    result = backfill.backfill_metrics(again, facts, as_of)
    dates = {r[0] for r in seen[0].select("snapshotted_on").distinct().collect()}
    assert dates <= set(backfill._dates(result.slots, 2))
    assert sorted(map(str, again.read("metrics").collect())) == sorted(map(str, metrics.collect()))


def test_stops_and_invalid_rules_are_logged(spark, data_root, caplog):
    with caplog.at_level(logging.WARNING):
        assert entrypoints.backfill_facts(spark, f"{data_root}/odd").count() > 0
        assert "lack a post id" in caplog.text
        caplog.clear()
        entrypoints.transform_run(spark, f"{data_root}/odd")
        assert "lack a post id" in caplog.text
        entrypoints.site_rules(spark, f"{data_root}/odd")
        assert "any_element_without_attributes" in caplog.text
