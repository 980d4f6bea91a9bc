"""Backfills: missing slots, frozen slots, reruns and key violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import deltas, snapshots
from feedpulse.plans import backfill, runs
from feedpulse.plans.storage import TableStore
from tests.test_snapshots import D1, D2, D3, D6, ROWS, _raw


def _store(spark, tmp_path, prefix=""):
    return TableStore(spark, str(tmp_path / "tables"), prefix)


def _slots(df):
    return sorted((r["snapshotted_on"], r["snapshotted_hour"])
                  for r in df.select("snapshotted_on", "snapshotted_hour").distinct().collect())


def test_first_run_loads_every_slot_in_the_window(spark, tmp_path):
    raw = _raw(spark, ROWS)
    result = backfill.backfill_facts(_store(spark, tmp_path), raw, "2024-01-28")
    assert result.rows == 13 and result.error is None
    assert len(_slots(result.appended)) == 8
    later = backfill.backfill_facts(_store(spark, tmp_path / "b"), raw, "2024-01-29")
    assert _slots(later.appended) == [(D2, 0), (D3, 23), (D6, 0)]


def test_rerun_and_late_rows_never_touch_loaded_slots(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = _raw(spark, ROWS)
    backfill.backfill_facts(store, raw, "2024-01-06")
    assert backfill.backfill_facts(store, raw, "2024-01-06").rows == 0
    late_same_hour = _raw(spark, ROWS + [(D1, "11:50:00", "a", "p1", 99, 0, 0, 0)])
    assert backfill.backfill_facts(store, late_same_hour, "2024-01-06").rows == 0
    stored = store.read("facts").filter((F.col("post_id") == "p1") & (F.col("snapshotted_hour") == 11))
    assert stored.first()["upvote_count"] == 20
    metrics = backfill.backfill_metrics(store, store.read("facts"), "2024-01-06")
    before = {(r["snapshotted_on"], r["snapshotted_hour"]): tuple(r) for r in metrics.appended.collect()}
    new_hour = _raw(spark, ROWS + [(D1, "12:08:00", "a", "p1", 22, 5, 4, 1)])
    added = backfill.backfill_facts(store, new_hour, "2024-01-06")
    assert _slots(added.appended) == [(D1, 12)]
    again = backfill.backfill_metrics(store, store.read("facts"), "2024-01-06")
    assert _slots(again.appended) == [(D1, 12)]
    stored_14 = store.read("metrics").filter(F.col("snapshotted_hour") == 14).collect()
    assert [tuple(r) for r in stored_14] == [before[(D1, 14)]]


def test_metric_slots_without_pairs_stay_missing(spark, tmp_path):
    store = _store(spark, tmp_path)
    backfill.backfill_facts(store, _raw(spark, ROWS), "2024-01-06")
    first = backfill.backfill_metrics(store, store.read("facts"), "2024-01-06")
    assert first.rows == 4
    second = backfill.backfill_metrics(store, store.read("facts"), "2024-01-06")
    assert second.rows == 0
    assert sorted((r["dt"], r["hr"]) for r in second.slots.collect()) == [
        (D1, 0), (D1, 10), (D1, 23), (D6, 0)]


def test_pairing_context_reaches_before_the_window(spark, tmp_path):
    store = _store(spark, tmp_path)
    facts = snapshots.latest_snapshots(snapshots.stage_captures(_raw(spark, ROWS)))
    result = backfill.backfill_metrics(store, facts, "2024-01-29")
    got = sorted((r["snapshotted_on"], r["snapshotted_hour"]) for r in result.appended.collect())
    assert got == [(D2, 0), (D3, 23)]
    full = deltas.hourly_metrics(deltas.snapshot_deltas(facts)).filter(
        F.col("snapshotted_on") > dt.date(2024, 1, 1))
    assert sorted(map(tuple, result.appended.collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr)


def test_key_violation_stops_at_its_slot(spark, tmp_path):
    store = _store(spark, tmp_path)
    rows = ROWS + [(D2, "00:30:00", "a", None, 1, 0, 0, 0)]
    result = backfill.backfill_facts(store, _raw(spark, rows), "2024-01-06")
    assert isinstance(result.error, backfill.KeyViolation)
    assert _slots(result.appended) == [(D1, 0), (D1, 10), (D1, 11), (D1, 14), (D1, 23)]
    report = runs.transform_run(_store(spark, tmp_path / "run"), _raw(spark, rows), "2024-01-06")
    assert report.error is not None and list(report.rows) == ["facts"]


def test_transform_run_reports_rows_and_second_run_adds_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = _raw(spark, ROWS)
    first = runs.transform_run(store, raw, "2024-01-06")
    assert first.rows == {"facts": 13, "metrics": 4}
    assert runs.transform_run(store, raw, "2024-01-06").rows == {"facts": 0, "metrics": 0}
