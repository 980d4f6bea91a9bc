"""Queries over the shared test tables against independent DuckDB statements.

Each query's rows must equal the statement's rows exactly (order aside), with
the same column names. Runs on sf0.01 and on the small set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedpulse import entrypoints
from feedpulse.functions.text import CLEAN_TITLES_SQL
from feedpulse.operators import deltas, listings, reports, slots, snapshots

CASES = {
    "staged_captures": snapshots.STAGED_CAPTURES_SQL,
    "latest_snapshots": snapshots.LATEST_SNAPSHOTS_SQL,
    "snapshot_key_violations": snapshots.SNAPSHOT_KEY_VIOLATIONS_SQL,
    "observed_slots": snapshots.OBSERVED_SLOTS_SQL,
    "snapshot_ranks": deltas.SNAPSHOT_RANKS_SQL,
    "snapshot_deltas": deltas.SNAPSHOT_DELTAS_SQL,
    "hourly_metrics": deltas.HOURLY_METRICS_SQL,
    "missing_fact_slots": slots.MISSING_FACT_SLOTS_SQL,
    "missing_metric_slots": slots.MISSING_METRIC_SLOTS_SQL,
    "watch_list": listings.WATCH_LIST_SQL,
    "listing_posts": listings.LISTING_POSTS_SQL,
    "rejected_payloads": listings.REJECTED_PAYLOADS_SQL,
    "rejected_posts": listings.REJECTED_POSTS_SQL,
    "estimate_downvotes": listings.ESTIMATE_DOWNVOTES_SQL,
    "capture_times": listings.CAPTURE_TIMES_SQL,
    "ingest_posts": listings.INGEST_POSTS_SQL,
    "clean_titles": CLEAN_TITLES_SQL,
    "daily_community_metrics": reports.DAILY_COMMUNITY_METRICS_SQL,
    "rising_posts": reports.RISING_POSTS_SQL,
    "listing_metrics": listings.LISTING_METRICS_SQL,
    "capture_coverage": reports.CAPTURE_COVERAGE_SQL,
    "post_histories": reports.POST_HISTORIES_SQL,
    "posting_hours": reports.POSTING_HOURS_SQL,
}
FOLDERS = ["sf0.01", "odd"]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        path = os.path.join(data_root, folder)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}/{name}')")
        connections[folder] = con
    return connections


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, duck, data_root, folder, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root, folder))
    result = duck[folder].execute(CASES[name])
    assert df.columns == [c[0] for c in result.description]
    assert _rows(df.collect()) == _rows(result.fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfills_on_empty_tables_equal_the_windowed_queries(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    after = dt.date(2025, 3, 3)
    facts = entrypoints.backfill_facts(spark, path)
    latest = entrypoints.latest_snapshots(spark, path).filter(F.col("snapshotted_on") > after)
    staged = entrypoints.staged_captures(spark, path)
    bad = staged.filter((F.col("snapshotted_on") > after) & F.col("post_id").isNull())
    if bad.count() == 0:
        assert _rows(facts.collect()) == _rows(latest.collect())
    else:
        first = bad.orderBy("snapshotted_on", "snapshotted_hour").first()
        cut = (first["snapshotted_on"], first["snapshotted_hour"])
        kept = [r for r in latest.collect() if (r[0], r[1]) < cut]
        assert _rows(facts.collect()) == _rows(kept)
    metrics = entrypoints.backfill_metrics(spark, path)
    want = entrypoints.hourly_metrics(spark, path).filter(F.col("snapshotted_on") > after)
    assert _rows(metrics.collect()) == _rows(want.collect())


def test_extract_run_counts_equal_the_ingest_outputs(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    counts = {r["table"]: r["rows"] for r in entrypoints.extract_run(spark, path).collect()}
    assert counts == {"raw_posts": entrypoints.ingest_posts(spark, path).count(),
                      "headlines": entrypoints.ingest_headlines(spark, path).count()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_rules_equal_a_plain_json_reading(spark, data_root, folder):
    import json
    path = os.path.join(data_root, folder)
    want = []
    for row in spark.read.parquet(os.path.join(path, "site_rules.parquet")).collect():
        for index, (tag, attrs) in enumerate(json.loads(row["rules"]), start=1):
            if tag == 0 and attrs == 0:
                continue
            want.append((row["site"], index, None if tag == 0 else tag,
                         None if attrs == 0 else tuple(sorted(attrs.items()))))
    got = [(r["site"], r["rule_index"], r["tag"],
            None if r["attrs"] is None else tuple(sorted(r["attrs"].items())))
           for r in entrypoints.site_rules(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_elements_equal_a_plain_python_run(spark, data_root, folder):
    from feedpulse.operators.headlines import DEFAULT_RULES, normalise_rules
    from feedpulse.operators.html_match import match_rules
    path = os.path.join(data_root, folder)
    want, seen = set(), set()
    for page in spark.read.parquet(os.path.join(path, "page_captures.parquet")).collect():
        if page["capture_id"] in seen or page["html"] is None:
            continue
        seen.add(page["capture_id"])
        for rule_index, match_index, text in match_rules(page["html"], normalise_rules(DEFAULT_RULES)):
            want.add((page["capture_id"], rule_index, match_index, text))
    got = entrypoints.select_elements(spark, path).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
