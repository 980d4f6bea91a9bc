"""Ready-to-run jobs over a folder of landed tables.

Each function takes ``(spark, data_dir)``, reads what it needs from ``data_dir``
(one ``<table>.parquet`` per table) and returns a DataFrame. Jobs that write
tables put them in a new folder under the session's ``spark.checkpoint.dir`` and
return what the run appended.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.text import clean_title
from feedpulse.operators import audience, deltas, forecast, headline_changes, headlines, listings, posts, reports, slots, snapshots
from feedpulse.plans import backfill, ingest, repair, runs
from feedpulse.plans.storage import TableStore
from feedpulse.session import materialised, scratch_dir
from feedpulse.sources import (
    read_documents,
    read_listing_payloads,
    read_page_captures,
    read_post_captures,
    read_site_rules,
    read_watch_lists,
)

log = logging.getLogger(__name__)

# The raw tables span March 2025; "today" for the backfills defaults to its last day.
DEFAULT_AS_OF = dt.date(2025, 3, 31)
DEFAULT_LOOKBACK_DAYS = 28


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.stage_captures(read_post_captures(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshots(_staged(spark, data_dir))


def _paired_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pairing reads the facts twice (slot ranks and the pairing window), so they
    # are computed once, with the columns it uses.
    return materialised(_facts(spark, data_dir).select(*deltas.PAIRING_COLUMNS))


def staged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw captures under fact column names, with the capture hour."""
    return _staged(spark, data_dir)


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's latest capture in every capture hour, over all raw rows."""
    return _facts(spark, data_dir)


def snapshot_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys repeated in the raw rows, and rows without a post id."""
    return snapshots.snapshot_key_violations(_staged(spark, data_dir))


def observed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct capture hours of the raw table, oldest first."""
    return snapshots.observed_slots(_staged(spark, data_dir))


def snapshot_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target date, each community's observed hours of that date and the two before, ranked."""
    slots_only = _facts(spark, data_dir).select("subreddit", *deltas.SLOT).distinct()
    return deltas.snapshot_ranks(materialised(slots_only))


def snapshot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post counter changes between a community's consecutive observed hours."""
    return deltas.snapshot_deltas(_paired_facts(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and hour: pairs with the previous observed hour, and summed changes."""
    return deltas.hourly_metrics(deltas.snapshot_deltas(_paired_facts(spark, data_dir)))


def missing_fact_slots(spark: SparkSession, data_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF,
                       lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                       facts: DataFrame | None = None) -> DataFrame:
    """Raw capture hours in the look-back window that the fact table lacks (empty by default)."""
    raw = read_post_captures(spark, data_dir)
    if facts is None:
        facts = spark.createDataFrame([], schemas.FACTS)
    return slots.missing_slots(
        raw, F.col("apicall_date"), F.substring("apicall_time", 1, 2).try_cast("int"),
        facts, F.col("snapshotted_on"), F.col("snapshotted_hour"), as_of, lookback_days)


def missing_metric_slots(spark: SparkSession, data_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF,
                         lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                         metrics: DataFrame | None = None) -> DataFrame:
    """Fact hours in the look-back window that the metrics table lacks (empty by default)."""
    facts = _facts(spark, data_dir)
    if metrics is None:
        metrics = spark.createDataFrame([], schemas.METRICS)
    return slots.missing_slots(
        facts, F.col("snapshotted_on"), F.col("snapshotted_hour"),
        metrics, F.col("snapshotted_on"), F.col("snapshotted_hour"), as_of, lookback_days)


# Listings ------------------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_payloads(spark, data_dir)


def _valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    found = listings.listing_posts(_payloads(spark, data_dir))
    return listings.with_estimates(listings.valid_posts(found))


def watch_list(spark: SparkSession, data_dir: str, list_name: str = "main") -> DataFrame:
    """Distinct entries of the named watch list in code-point order."""
    return listings.watch_list(read_watch_lists(spark, data_dir), list_name)


def listing_posts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """One row per post of each landed listing, up to ``limit`` posts."""
    return listings.listing_posts(_payloads(spark, data_dir), limit)


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing files whose body gives no listing, with the reason."""
    return listings.rejected_payloads(_payloads(spark, data_dir))


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing posts lacking a field the estimates need, with the reason."""
    return listings.rejected_posts(listings.listing_posts(_payloads(spark, data_dir)))


def estimate_downvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downvote estimate of each valid listing post."""
    return _valid_posts(spark, data_dir).select(
        "capture_id", "post_rank", "ups", "upvote_ratio", "downs")


def capture_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture date, capture time and creation time text of each valid listing post."""
    return _valid_posts(spark, data_dir).select(
        "capture_id", "post_rank", "apicall_date", "apicall_time", "created_at")


def listing_metrics(spark: SparkSession, data_dir: str, list_name: str = "main") -> DataFrame:
    """Hourly metrics straight from watched, valid listing posts, writing nothing."""
    watched = listings.watch_entries(read_watch_lists(spark, data_dir), list_name)
    facts = materialised(repair.listing_facts(listings.watched_payloads(_payloads(spark, data_dir), watched)))
    return deltas.hourly_metrics(deltas.snapshot_deltas(facts))


# Headlines -----------------------------------------------------------------

def site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid headline rule of each site, in rule order; invalid rules are logged."""
    rules = read_site_rules(spark, data_dir)
    for bad in headlines.invalid_site_rules(rules).toLocalIterator():
        log.warning("rule %s of site %s is left out: %s", bad["rule_index"], bad["site"], bad["reason"])
    return headlines.parse_site_rules(rules)


def select_elements(spark: SparkSession, data_dir: str, rules: list | None = None) -> DataFrame:
    """Text of every element of the landed pages matching a rule list, in rule then document order."""
    matches = headlines.match_pages(read_page_captures(spark, data_dir), rules)
    return matches.select("capture_id", "rule_index", "match_index", "text")


def page_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of each element matching its page's site rules."""
    rules = headlines.parse_site_rules(read_site_rules(spark, data_dir))
    return headlines.page_rule_matches(read_page_captures(spark, data_dir), rules)


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, de-duplicated titles of each landed page."""
    rules = headlines.parse_site_rules(read_site_rules(spark, data_dir))
    return headlines.page_titles(
        headlines.landed_rule_matches(read_page_captures(spark, data_dir), rules))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document text cleaned as headline titles are cleaned."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", clean_title(F.col("text")).alias("title"))


# Writing jobs --------------------------------------------------------------

def _store(spark: SparkSession, label: str, prefix: str = "") -> TableStore:
    return TableStore(spark, scratch_dir(spark, label), prefix)


def _watched(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return listings.watch_entries(read_watch_lists(spark, data_dir), list_name)


def ingest_posts(spark: SparkSession, data_dir: str, list_name: str = "main") -> DataFrame:
    """Ingest watched listings into a new raw post table; return the table's rows."""
    store = _store(spark, "ingest-posts")
    ingest.ingest_posts(store, _payloads(spark, data_dir), _watched(spark, data_dir, list_name))
    return store.read("raw_posts").select(*listings.RAW_COLUMNS)


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed pages into a new headline table; return the table's rows."""
    store = _store(spark, "ingest-headlines")
    ingest.ingest_headlines(store, read_page_captures(spark, data_dir),
                            read_site_rules(spark, data_dir))
    return store.read("headlines").select("scrape_date", "scrape_time", "site", "title")


def backfill_facts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Backfill a new fact table from the raw captures; return the rows appended."""
    store = _store(spark, "backfill-facts")
    result = backfill.backfill_facts(store, read_post_captures(spark, data_dir), as_of,
                                     lookback_days)
    if result.error is not None:
        log.error("fact backfill stopped: %s", result.error)
    return result.appended.select(*snapshots.FACT_COLUMNS)


def backfill_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Backfill a new metrics table from the facts of all raw captures; return the rows appended."""
    store = _store(spark, "backfill-metrics")
    facts = _facts(spark, data_dir).select(*deltas.PAIRING_COLUMNS)
    facts = backfill.with_context(facts, as_of, lookback_days)
    result = backfill.backfill_metrics(store, materialised(facts), as_of, lookback_days)
    return result.appended.select(*schemas.METRICS.fieldNames())


def extract_run(spark: SparkSession, data_dir: str, list_name: str = "main") -> DataFrame:
    """Run post then headline ingestion into new tables; rows appended per table."""
    store = _store(spark, "extract")
    report = runs.extract_run(store, _payloads(spark, data_dir),
                              _watched(spark, data_dir, list_name),
                              read_page_captures(spark, data_dir), read_site_rules(spark, data_dir))
    return report.to_frame(spark)


def transform_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Backfill facts then metrics into new tables; rows appended per table."""
    store = _store(spark, "transform")
    report = runs.transform_run(store, read_post_captures(spark, data_dir), as_of, lookback_days)
    return report.to_frame(spark)


def trial_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
              lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Trial mode of both entry points into new ``test_`` tables; rows appended per table."""
    report = runs.trial_run(
        spark, scratch_dir(spark, "trial"), _payloads(spark, data_dir),
        read_watch_lists(spark, data_dir), read_page_captures(spark, data_dir),
        read_site_rules(spark, data_dir), as_of, lookback_days)
    return report.to_frame(spark)


def late_data_repair(spark: SparkSession, data_dir: str, max_delay: dt.timedelta = dt.timedelta(minutes=2),
                     list_name: str = "main") -> DataFrame:
    """Load new tables from the listings that landed in time, mend them with the late ones, and return the metrics rows that change."""
    store = _store(spark, "late-data")
    store.ensure("facts", "metrics")
    payloads, watched = _payloads(spark, data_dir), _watched(spark, data_dir, list_name)
    in_time = listings.watched_payloads(payloads, watched).filter(~repair.is_late(max_delay))
    store.append(repair.listing_facts(in_time), "facts")
    store.append(deltas.hourly_metrics(deltas.snapshot_deltas(store.read("facts"))), "metrics")
    return repair.repair_late_captures(store, payloads, watched, max_delay)


# Reports ---------------------------------------------------------------------

def daily_community_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and date: hours with pairs, pairs and summed changes of the day."""
    return reports.daily_community_metrics(hourly_metrics(spark, data_dir))


def rising_posts(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per community and hour, the posts that gained the most upvotes since the previous hour."""
    return reports.rising_posts(snapshot_deltas(spark, data_dir), top)


def headline_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and headline: first and last capture showing it, and how many did."""
    return reports.headline_lifetimes(page_titles(spark, data_dir))


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and date: hours captured, first and last hour, raw rows."""
    return reports.capture_coverage(_staged(spark, data_dir))


def post_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: when it was seen, its peak, its largest gain and its last counters."""
    return reports.post_histories(_facts(spark, data_dir))


def posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, weekday and hour of creation: posts and the upvotes they typically reached."""
    return reports.posting_hours(post_histories(spark, data_dir))


def rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, date and headline rule: what the rule matched and which titles it gave first."""
    pages = read_page_captures(spark, data_dir)
    rules = headlines.parse_site_rules(read_site_rules(spark, data_dir))
    return reports.rule_health(pages, rules, headlines.page_rule_matches(pages, rules))


def shared_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: words that headlines and post titles share, and which side had them first."""
    return reports.shared_topics(page_titles(spark, data_dir), listings.post_titles(_payloads(spark, data_dir)))


def upvote_forecast(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2025, 3, 22)) -> DataFrame:
    """Upvotes of each post at its community's next observed hour, as learned from the dates before ``split``."""
    facts = _facts(spark, data_dir).select("subreddit", *deltas.SLOT, "post_id", *forecast.FACT_COLUMNS)
    return forecast.upvote_forecast(materialised(facts), split)


def unusual_hours(spark: SparkSession, data_dir: str, lookback_days: int = 28, min_values: int = 5,
                  factor: float = 5) -> DataFrame:
    """Hours in which a community gained far more or less than is usual at that hour of the day."""
    return reports.unusual_hours(hourly_metrics(spark, data_dir), lookback_days, min_values, factor)


def removed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that vanished from their listing while older posts still showed."""
    return posts.removed_posts(materialised(listing_posts(spark, data_dir)))


def news_reactions(spark: SparkSession, data_dir: str, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each post's upvotes when its topic first made headlines that day, and a day later."""
    parsed = materialised(listings.parse_listings(_payloads(spark, data_dir), texts=("title",)).filter("post_rank IS NOT NULL"))
    titled = parsed.filter("name IS NOT NULL AND title IS NOT NULL")
    topics = reports.shared_topics(page_titles(spark, data_dir), titled)
    return posts.news_reactions(topics, parsed, window)


def active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per community over the last 1, 7 and 28 days, from stored daily summaries."""
    store = _store(spark, "authors")
    store.ensure("author_summaries")
    parsed = listings.parse_listings(_payloads(spark, data_dir), texts=("author",)).filter("post_rank IS NOT NULL")
    store.append(audience.daily_author_summaries(parsed), "author_summaries")
    return audience.active_authors(store.read("author_summaries"))


def headline_revisions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Headlines that left a front page, linked to their new wording on the site's next capture."""
    titles = materialised(page_titles(spark, data_dir))
    return headline_changes.headline_revisions(titles, read_page_captures(spark, data_dir), threshold)


def replacement_rules(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2025, 3, 1), limit: int = 10) -> DataFrame:
    """The headline rules that best select each site's known headlines on its pages since a date."""
    titles = page_titles(spark, data_dir).select("site", "title").distinct()
    return headline_changes.replacement_rules(materialised(titles), read_page_captures(spark, data_dir), since, limit)
