"""Column expressions: downvote estimate, time text, title cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.functions import clean_title, epoch_seconds_text, estimate_downvotes, hour_of_time


def test_downvote_estimate_keeps_double_rounding(spark):
    rows = [(100, 0.8, 25), (90, 0.9, 10), (4, 0.8, 0), (19, 0.95, 0), (10, 0.75, 3),
            (1, 1.0, 0), (0, 0.4, 0), (5, 0.0, None), (None, 0.5, None), (7, None, None)]
    df = spark.createDataFrame(rows, "ups int, ratio double, want int")
    got = df.select(estimate_downvotes(F.col("ups"), F.col("ratio")).alias("downs"), "want")
    for row in got.collect():
        assert row["downs"] == row["want"]


def test_downvote_estimate_matches_python_truncation(spark):
    pairs = [(u, r / 100) for u in range(0, 1001, 37) for r in range(1, 101, 3)]
    df = spark.createDataFrame(pairs, "ups int, ratio double")
    got = {(r["ups"], r["ratio"]): r["downs"] for r in
           df.select("ups", "ratio", estimate_downvotes(F.col("ups"), F.col("ratio"))
                     .alias("downs")).collect()}
    for ups, ratio in pairs:
        assert got[(ups, ratio)] == int((ups - ups * ratio) / ratio)


def test_epoch_text_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704103200.0,), (1704067199.0,), (1704067199.9,),
                                    (None,), (1e20,)], "t double")
        got = [r[0] for r in df.select(epoch_seconds_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2024-01-01 10:00:00", "2023-12-31 23:59:59", "2023-12-31 23:59:59",
                   None, None]


def test_capture_times_ignore_the_session_zone_even_in_a_dst_gap(spark):
    from feedpulse.functions import capture_date, capture_time
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:15.9",), (None,)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t"))
        got = [tuple(r) for r in df.select(capture_date(F.col("t")), capture_time(F.col("t")),
                                           epoch_seconds_text(F.lit(1741487415.0))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.date(2025, 3, 9), "02:30:15", "2025-03-09 02:30:15"),
                   (None, None, "2025-03-09 02:30:15")]


def test_hour_of_time(spark):
    df = spark.createDataFrame([("00:08:00",), ("23:59:59",), ("09:00:01",)], "t string")
    assert [r[0] for r in df.select(hour_of_time(F.col("t"))).collect()] == [0, 23, 9]


def test_clean_title_strips_python_whitespace_only(spark):
    cases = ["\xa0 A\n\nb\r\nc\td \n", "　 x　", "   ", "", None, "é ",
             "\x1c\x1f tab\tinside ​", " line "]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(clean_title(F.col("t"))).collect()]
    want = [None if c is None else c.strip().replace("\n", " ") for c in cases]
    assert got == want
    assert got[0] == "A  b\r c\td"


def test_relational_reads_one_predicate_per_date():
    from feedpulse.sources.relational import date_predicates
    days = [dt.date(2025, 3, 2), dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert date_predicates(days) == ["snapshotted_on = DATE '2025-03-01'",
                                     "snapshotted_on = DATE '2025-03-02'"]
