"""Slots a target table still lacks: the incremental unit of the backfills.

A slot present in the target with any row, of any community, is done and is
never revisited. The look-back bound is strict and has no upper end, so dates
after ``as_of`` count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.positions import ordered_positions


def window_start(as_of: dt.date | str, lookback_days: int) -> dt.date:
    """The last date *outside* the look-back window: slots must be dated after it."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=lookback_days)


def distinct_slots(df: DataFrame, date_col: Column, hour_col: Column,
                   after: dt.date, flag: Column | None = None) -> DataFrame:
    """Distinct ``(dt, hr)`` of ``df`` dated after ``after``.

    With ``flag``, a ``flagged`` column tells whether any row of the slot has it set.
    """
    rows = df.filter(date_col > F.lit(after))
    if flag is None:
        return rows.select(date_col.alias("dt"), hour_col.cast("int").alias("hr")).distinct()
    return (rows.groupBy(date_col.alias("dt"), hour_col.cast("int").alias("hr"))
            .agg(F.coalesce(F.bool_or(flag), F.lit(False)).alias("flagged")))


def missing_slots(source: DataFrame, source_date: Column, source_hour: Column,
                  target: DataFrame, target_date: Column, target_hour: Column,
                  as_of: dt.date | str, lookback_days: int = 28,
                  flag: Column | None = None) -> DataFrame:
    """Source slots in the window that the target lacks, with 1-based ``position``.

    ``flag`` (a condition on source rows) adds ``flagged``: whether any source
    row of the slot meets it.
    """
    after = window_start(as_of, lookback_days)
    src = distinct_slots(source, source_date, source_hour, after, flag)
    tgt = distinct_slots(target, target_date, target_hour, after)
    missing = src.join(tgt, ["dt", "hr"], "left_anti")
    extra = [] if flag is None else ["flagged"]
    return ordered_positions(missing, F.col("dt"), ["dt", "hr"]).select(
        "dt", "hr", "position", *extra)


# DuckDB statements of the same results with the default parameters (as of
# 2025-03-31, 28 days back, empty target tables), used as independent checks.
MISSING_FACT_SLOTS_SQL = """
SELECT dt, hr, CAST(row_number() OVER (ORDER BY dt, hr) AS INTEGER) AS position
FROM (
    SELECT DISTINCT apicall_date AS dt, TRY_CAST(substr(apicall_time, 1, 2) AS INTEGER) AS hr
    FROM post_captures
    WHERE apicall_date > DATE '2025-03-31' - INTERVAL 28 DAY
)"""

MISSING_METRIC_SLOTS_SQL = """
SELECT dt, hr, CAST(row_number() OVER (ORDER BY dt, hr) AS INTEGER) AS position
FROM (
    SELECT DISTINCT apicall_date AS dt, TRY_CAST(substr(apicall_time, 1, 2) AS INTEGER) AS hr
    FROM post_captures
    WHERE apicall_date > DATE '2025-03-31' - INTERVAL 28 DAY AND name IS NOT NULL
)"""
