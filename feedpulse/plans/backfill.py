"""Backfills: load every slot the fact or metrics table lacks, in one plan per run.

A slot already present in the target is never reloaded, even when raw rows for it
arrive later; only the missing-slot anti join protects the tables from repeats.
All missing slots are computed and written by one Spark job rather than one
statement per slot, so the number of jobs does not grow with the gap.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators import deltas, slots, snapshots
from feedpulse.operators.sizing import broadcast_if_small
from feedpulse.plans.storage import TableStore


class KeyViolation(RuntimeError):
    """Raw rows of a slot to load lack a post id, so the slot has no valid fact key."""


@dataclass
class BackfillResult:
    """What a backfill appended: the rows, their slots and count, and a stop reason."""

    appended: DataFrame
    slots: DataFrame
    rows: int
    error: KeyViolation | None = None


def _slot_keys(loaded: DataFrame) -> DataFrame:
    """The slots of ``loaded`` under fact column names, broadcast when small."""
    return broadcast_if_small(
        loaded.select(F.col("dt").alias("snapshotted_on"), F.col("hr").alias("snapshotted_hour")))


def with_context(facts: DataFrame, as_of: dt.date | str, lookback_days: int = 28,
                 context_days: int = 2) -> DataFrame:
    """The facts a metrics backfill can use: those of the window and the dates before it that pairing reaches."""
    after = slots.window_start(as_of, lookback_days) - dt.timedelta(days=context_days)
    return facts.filter(F.col("snapshotted_on") > F.lit(after))


def _dates(missing: DataFrame, context_days: int = 0) -> list[dt.date]:
    """The dates of the slots to load and ``context_days`` before each, so that scans read no others."""
    found = {row["dt"] for row in missing.select("dt").distinct().collect()}
    return sorted({day - dt.timedelta(days=back) for day in found for back in range(context_days + 1)})


def _slot_filter(df: DataFrame, keys: DataFrame, after: dt.date) -> DataFrame:
    return (df.filter(F.col("snapshotted_on") > F.lit(after))
            .join(keys, ["snapshotted_on", "snapshotted_hour"], "left_semi"))


def backfill_facts(store: TableStore, raw: DataFrame, as_of: dt.date | str,
                   lookback_days: int = 28) -> BackfillResult:
    """Append the latest snapshots of every raw slot in the window that ``facts`` lacks.

    Slots load oldest first. If a slot's raw rows include one without a post id,
    loading stops there: earlier slots are appended, that slot and later ones are
    not, and the result carries a ``KeyViolation``.
    """
    store.ensure("facts")
    after = slots.window_start(as_of, lookback_days)
    stored = store.read("facts")
    staged = snapshots.stage_captures(raw.filter(F.col("apicall_date") > F.lit(after)))
    missing = slots.missing_slots(
        staged, F.col("snapshotted_on"), F.col("snapshotted_hour"),
        stored, F.col("snapshotted_on"), F.col("snapshotted_hour"), as_of, lookback_days,
        flag=F.col("post_id").isNull(),
    ).checkpoint(eager=True)
    first_bad = missing.filter("flagged").agg(F.min("position").alias("p")).first()["p"]
    missing = missing.drop("flagged")
    error = None
    loadable = missing
    if first_bad is not None:
        loadable = missing.filter(F.col("position") < first_bad)
        bad = missing.filter(F.col("position") == first_bad).first()
        error = KeyViolation(
            f"raw rows of slot {bad['dt']} hour {bad['hr']} lack a post id; "
            f"{first_bad - 1} earlier slot(s) loaded, the rest not")
    # One write for all loadable slots, counted as it is written.
    keys = _slot_keys(loadable)
    wanted = snapshots.stage_captures(raw.filter(F.col("apicall_date").isin(_dates(loadable))))
    rows = store.append(snapshots.latest_snapshots(_slot_filter(wanted, keys, after)), "facts")
    appended = _slot_filter(store.read("facts"), keys, after).select(
        *store.schema("facts").fieldNames())
    return BackfillResult(appended, loadable, rows, error)


def backfill_metrics(store: TableStore, facts: DataFrame, as_of: dt.date | str,
                     lookback_days: int = 28, context_days: int = 2) -> BackfillResult:
    """Append hourly metrics for every fact slot in the window that ``metrics`` lacks.

    Pairing reaches ``context_days`` dates before each slot, even before the
    window. A slot whose facts form no pairs appends nothing and stays missing.
    Columns bind by position: the summed new upvotes are stored as ``upvotes``.
    """
    store.ensure("metrics")
    after = slots.window_start(as_of, lookback_days)
    stored = store.read("metrics")
    missing = slots.missing_slots(
        facts, F.col("snapshotted_on"), F.col("snapshotted_hour"),
        stored, F.col("snapshotted_on"), F.col("snapshotted_hour"), as_of, lookback_days,
    ).checkpoint(eager=True)
    context = facts.filter(F.col("snapshotted_on").isin(_dates(missing, context_days)))
    metrics = deltas.hourly_metrics(deltas.snapshot_deltas(context, missing, context_days))
    rows = store.append(metrics, "metrics")
    appended = _slot_filter(store.read("metrics"), _slot_keys(missing), after).select(
        *store.schema("metrics").fieldNames())
    return BackfillResult(appended, missing, rows)
