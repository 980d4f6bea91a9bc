"""Expressions for post counters and capture times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from 1970-01-01 to 0001-01-01 and to 9999-12-31 23:59:59: the range a
# creation time can be written in.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def estimate_downvotes(ups: Column, ratio: Column) -> Column:
    """Downvotes implied by upvotes and the upvote ratio.

    ``(ups - ups * ratio) / ratio`` in doubles, in exactly that order, then
    truncated toward zero; the rounding error is part of the result (4 upvotes at
    0.8 give 0). Null when either input is missing, the ratio is zero, or the
    estimate does not fit an int.
    """
    ups_d = ups.cast("double")
    ratio_d = ratio.cast("double")
    estimate = (ups_d - ups_d * ratio_d) / ratio_d
    usable = ups.isNotNull() & ratio_d.isNotNull() & (ratio_d != 0)
    return F.when(usable, estimate.try_cast("int"))


def _clock_text(stamp: Column) -> Column:
    # Built from the fields of a zone-less timestamp: formatting would first cast
    # it to the session zone, which shifts wall clocks that fall in a DST gap.
    return F.format_string("%02d:%02d:%02d", F.hour(stamp), F.minute(stamp), F.second(stamp))


def epoch_seconds_text(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, any fraction dropped.

    Built on a zone-less timestamp, so the session time zone changes nothing.
    """
    whole = F.floor(seconds.cast("double"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    in_range = whole.between(_MIN_EPOCH, _MAX_EPOCH)
    stamp = F.timestamp_add("SECOND", F.when(in_range, whole), epoch)
    day = F.format_string("%04d-%02d-%02d", F.year(stamp), F.month(stamp), F.dayofmonth(stamp))
    return F.when(stamp.isNotNull(), F.concat_ws(" ", day, _clock_text(stamp)))


def capture_date(fetched_at: Column) -> Column:
    """Date part of a zone-less capture timestamp."""
    return F.to_date(fetched_at)


def capture_time(fetched_at: Column) -> Column:
    """Time of day of a zone-less capture timestamp as ``HH:mm:ss``, fractions dropped."""
    return F.when(fetched_at.isNotNull(), _clock_text(fetched_at))


def hour_of_time(time_text: Column) -> Column:
    """Hour of an ``HH:mm:ss`` time: its first two digits as an int."""
    return F.substring(time_text, 1, 2).try_cast("int")
