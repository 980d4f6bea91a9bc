"""Readers of the landed inputs, each with its declared schema."""

from feedpulse.sources.landed import (
    read_documents,
    read_listing_payloads,
    read_page_captures,
    read_post_captures,
    read_site_rules,
    read_watch_lists,
    table_path,
)

__all__ = [
    "read_documents",
    "read_listing_payloads",
    "read_page_captures",
    "read_post_captures",
    "read_site_rules",
    "read_watch_lists",
    "table_path",
]
