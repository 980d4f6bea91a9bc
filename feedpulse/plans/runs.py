"""The two hourly entry points, and their trial mode.

* extract: ingest posts, then headlines only if post ingestion succeeded;
* transform: backfill facts, then metrics only if the fact backfill ended
  without a key violation, reading the fact table as it now stands.

Trial mode writes ``test_``-prefixed tables only, from the first watched
community and the first site of the list, and transforms those tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import listings
from feedpulse.plans import backfill, ingest
from feedpulse.plans.storage import TableStore

log = logging.getLogger(__name__)

TRIAL_PREFIX = "test_"


@dataclass
class RunReport:
    """Rows appended per table, in the order written, and an error that stopped the run."""

    rows: dict[str, int] = field(default_factory=dict)
    error: Exception | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per table written; an error that stopped the run is logged."""
        if self.error is not None:
            log.error("the run stopped: %s", self.error)
        return spark.createDataFrame(list(self.rows.items()), "table string, rows bigint")


def extract_run(store: TableStore, payloads: DataFrame, watched: DataFrame,
                pages: DataFrame, site_rules: DataFrame) -> RunReport:
    """Ingest posts, then headlines; a failure of the posts stops the run before headlines."""
    report = RunReport()
    posts = ingest.ingest_posts(store, payloads, watched)
    report.rows[store.name("raw_posts")] = posts.appended[store.name("raw_posts")]
    heads = ingest.ingest_headlines(store, pages, site_rules)
    report.rows[store.name("headlines")] = heads.appended[store.name("headlines")]
    return report


def transform_run(store: TableStore, raw: DataFrame, as_of: dt.date | str,
                  lookback_days: int = 28) -> RunReport:
    """Backfill facts from ``raw``, then metrics from the stored fact table."""
    report = RunReport()
    facts = backfill.backfill_facts(store, raw, as_of, lookback_days)
    report.rows[store.name("facts")] = facts.rows
    if facts.error is not None:
        report.error = facts.error
        return report
    metrics = backfill.backfill_metrics(store, store.read("facts"), as_of, lookback_days)
    report.rows[store.name("metrics")] = metrics.rows
    return report


def first_site(site_rules: DataFrame) -> DataFrame:
    """The site rule row with the smallest list position."""
    return site_rules.orderBy(F.col("list_position").asc_nulls_last()).limit(1)


def trial_run(spark: SparkSession, root: str, payloads: DataFrame, watch_lists: DataFrame,
              pages: DataFrame, site_rules: DataFrame, as_of: dt.date | str,
              lookback_days: int = 28, list_name: str = "main") -> RunReport:
    """Extract then transform into ``test_`` tables with one community and one site."""
    store = TableStore(spark, root, prefix=TRIAL_PREFIX)
    watched = listings.watch_list(watch_lists, list_name).filter(F.col("position") == 1)
    report = extract_run(store, payloads, watched, pages, first_site(site_rules))
    transformed = transform_run(store, store.read("raw_posts"), as_of, lookback_days)
    report.rows.update(transformed.rows)
    report.error = transformed.error
    return report
