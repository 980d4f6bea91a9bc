"""Ingestion jobs: landed listings into raw posts, landed pages into headlines.

Each landed capture is ingested once. A run drops the captures that earlier runs
recorded as ingested before it parses anything, and records its own last. A run
that stopped in between is completed by the next: every target table takes only the
rows it does not hold, even if a part of a capture's rows was already stored. The
parsed rows are checkpointed once, so the body JSON or HTML is parsed once per
run however many tables are written from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.counters import capture_date, capture_time
from feedpulse.operators import headlines as hl
from feedpulse.operators import listings
from feedpulse.operators.sizing import broadcast_if_small
from feedpulse.plans.storage import TableStore


@dataclass
class IngestResult:
    """Rows appended per table by one ingestion run."""

    appended: dict[str, int]


def date_bounds(captures: DataFrame) -> tuple | None:
    """First and last capture date of landed rows, or None without any."""
    day = capture_date(F.col("fetched_at"))
    bounds = captures.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return None if bounds["lo"] is None else (bounds["lo"], bounds["hi"])


def new_captures(store: TableStore, captures: DataFrame, table: str, bounds: tuple | None = None) -> DataFrame:
    """The landed rows whose capture id ``table`` does not record as ingested.

    Only the record's dates that the captures span are read, and no body or page
    is shuffled while the ids of those dates are few enough to be broadcast. The
    dates are found here unless the caller has them as ``bounds``.
    """
    bounds = bounds or date_bounds(captures)
    if bounds is None:
        return captures
    known = store.read(table).filter(F.col("fetched_on").between(*bounds)).select("capture_id")
    return captures.join(broadcast_if_small(known), "capture_id", "left_anti")


def record_ingested(store: TableStore, captures: DataFrame, table: str) -> None:
    """Record captures as ingested, those that gave no rows too."""
    store.append(captures.select(
        "capture_id", capture_date(F.col("fetched_at")).alias("fetched_on")).distinct(), table)


def ingest_posts(store: TableStore, payloads: DataFrame, watched: DataFrame) -> IngestResult:
    """Append the valid posts of watched feeds to ``raw_posts``; quarantine the rest.

    ``watched`` has a ``feed`` column (see ``listings.watch_list``). Rejected posts
    go to ``rejected_posts`` and unusable bodies to ``rejected_payloads``, each
    with its reason; neither stops the run.
    """
    tables = ("raw_posts", "rejected_posts", "rejected_payloads")
    store.ensure(*tables, "ingested_listings")
    bounds = date_bounds(payloads)
    if bounds is None:
        return IngestResult({store.name(table): 0 for table in tables})
    mine = new_captures(store, listings.watched_payloads(payloads, watched), "ingested_listings", bounds)
    # Every capture has a row here, with or without posts.
    parsed = listings.parse_listings(mine).checkpoint(eager=True)
    posts = listings.posts_of(parsed)
    fetched_on = capture_date(F.col("fetched_at")).alias("fetched_on")
    reason = listings.post_rejection(posts).alias("reason")
    bad_posts = posts.select("capture_id", "feed", "post_rank", "name", reason, fetched_on)
    rows = {
        "raw_posts": (listings.raw_post_rows(posts), ["capture_id", "post_rank"], "apicall_date"),
        "rejected_posts": (bad_posts.filter(F.col("reason").isNotNull()), ["capture_id", "post_rank"], "fetched_on"),
        "rejected_payloads": (listings.payload_rejections_of(parsed).select("*", fetched_on), ["capture_id"], "fetched_on"),
    }
    appended = {store.name(table): store.append_missing(df, table, key, date_col, bounds)
                for table, (df, key, date_col) in rows.items()}
    record_ingested(store, parsed, "ingested_listings")
    return IngestResult(appended)


def ingest_headlines(store: TableStore, pages: DataFrame, site_rules: DataFrame) -> IngestResult:
    """Append each page capture's cleaned, de-duplicated titles to ``headlines``.

    Invalid ``[0, 0]`` rules are reported in ``invalid_rules``; the site's other
    rules still apply.
    """
    store.ensure("headlines", "invalid_rules", "ingested_pages")
    bounds = date_bounds(pages)
    appended = {store.name("headlines"): 0}
    if bounds is not None:
        rules = hl.parse_site_rules(site_rules)
        pages = new_captures(store, pages, "ingested_pages", bounds)
        titles = hl.page_titles(hl.landed_rule_matches(pages, rules))
        rows = titles.select(
            capture_date(F.col("fetched_at")).alias("scrape_date"),
            capture_time(F.col("fetched_at")).alias("scrape_time"),
            "site", "title", "capture_id")
        appended[store.name("headlines")] = store.append_missing(
            rows, "headlines", ["capture_id", "title"], "scrape_date", bounds)
        record_ingested(store, pages, "ingested_pages")
    invalid = hl.invalid_site_rules(site_rules)
    known = store.read("invalid_rules").select("site", "rule_index")
    new_invalid = invalid.join(known, ["site", "rule_index"], "left_anti")
    appended[store.name("invalid_rules")] = store.append(new_invalid, "invalid_rules")
    return IngestResult(appended)
