"""Continuous jobs over landed listing files and news pages."""

from feedpulse.streaming.hourly import hourly_metrics_stream
from feedpulse.streaming.landing import ingest_headlines_stream, ingest_posts_stream

__all__ = ["hourly_metrics_stream", "ingest_headlines_stream", "ingest_posts_stream"]
