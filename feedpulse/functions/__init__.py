"""Column expressions shared by the jobs; all are built-in Spark functions."""

from feedpulse.functions.counters import (
    capture_date,
    capture_time,
    epoch_seconds_text,
    estimate_downvotes,
    hour_of_time,
)
from feedpulse.functions.text import WHITESPACE, clean_title

__all__ = [
    "WHITESPACE",
    "capture_date",
    "capture_time",
    "clean_title",
    "epoch_seconds_text",
    "estimate_downvotes",
    "hour_of_time",
]
