"""1-based positions in a total order, computed without a single-task global window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
partition. Here rows are first numbered inside coarse buckets (a date, a first
character) by a window partitioned on the bucket; a running total over the
per-bucket counts, one row per bucket, then offsets each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, bucket: Column, order_cols: list[str],
                      name: str = "position") -> DataFrame:
    """Add ``name``: each row's 1-based rank in ascending ``order_cols`` order.

    ``bucket`` must be monotone in that order: every row of a lower bucket sorts
    before every row of a higher one. Rows should be distinct on ``order_cols``.
    """
    keyed = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    ranked = keyed.withColumn("_in_bucket", F.row_number().over(within))
    before = Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(F.col("_bucket").alias("_obucket"), "_offset"))
    joined = ranked.join(offsets, ranked["_bucket"].eqNullSafe(offsets["_obucket"]))
    return (joined.withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("int"))
            .drop("_bucket", "_obucket", "_offset", "_in_bucket", "_n"))
