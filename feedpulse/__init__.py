"""Hourly analytics over community post listings and news front pages, on Spark.

The package turns landed listing JSON and landed HTML pages into four tables:

* raw posts: one row per post per capture, with a downvote estimate;
* headlines: cleaned, de-duplicated headline titles per page capture;
* facts: each post's latest capture in every capture hour;
* metrics: per community and hour, the summed counter changes of the posts
  seen in both that hour and the community's previous observed hour.

Every transform is a ``DataFrame -> DataFrame`` function; reading and writing
stay at the edges (``feedpulse.sources`` and ``feedpulse.plans.storage``).
"""

__version__ = "0.1.0"
