"""Follow how sites change: reworded headlines, and rules that fit a changed page layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.headlines import spread_pages
from feedpulse.operators.html_match import candidates_of_batches
from feedpulse.operators.reports import words_of


def _similarity(a: Column, b: Column) -> Column:
    shared, either = F.size(F.array_intersect(a["words"], b["words"])), F.size(F.array_union(a["words"], b["words"]))
    return F.when(either > 0, shared / either).otherwise(F.lit(0.0))


def _linked(old: Column, new: Column, threshold: float) -> Column:
    """One-to-one links of old and new titles, the most similar first; ties go by position."""
    def pair(o: Column, n: Column) -> Column:
        return F.struct((-_similarity(o, n)).alias("order"), o["position"].alias("old"), n["position"].alias("new"),
                        o["title"].alias("old_title"), n["title"].alias("new_title"))

    pairs = F.flatten(F.transform(old, lambda o: F.transform(new, lambda n: pair(o, n))))
    similar = F.array_sort(F.filter(pairs, lambda p: -p["order"] >= threshold))
    return F.aggregate(
        similar, F.filter(similar, lambda p: F.lit(False)),
        lambda links, p: F.when(F.exists(links, lambda x: (x["old"] == p["old"]) | (x["new"] == p["new"])), links)
        .otherwise(F.array_append(links, p)))


def headline_revisions(titles: DataFrame, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Headlines that left a front page, each linked to its new wording on the site's next capture.

    Takes ``page_titles`` rows and landed pages; error pages are passed over. Titles
    that both captures show take no part. ``similarity`` is the share of distinct words
    that two titles have in common.
    """
    good = pages.filter(F.col("http_status") < 400).select("capture_id").distinct()
    title = F.struct("position", "title", words_of(F.col("title")).alias("words"))
    shown = (titles.filter("title != ''").join(good, "capture_id", "left_semi")
             .groupBy("site", "fetched_at", "capture_id").agg(F.collect_list(title).alias("titles")))
    following = Window.partitionBy("site").orderBy("fetched_at", "capture_id")
    # Only ids are put in order per site; the titles then meet by capture.
    steps = (titles.filter("title != ''").join(good, "capture_id", "left_semi").select("site", "fetched_at", "capture_id").distinct()
             .withColumn("next_id", F.lead("capture_id").over(following)).filter("next_id IS NOT NULL"))
    old = shown.select(F.col("capture_id").alias("old_capture_id"), F.col("titles").alias("old"))
    new = shown.select(F.col("capture_id").alias("new_capture_id"), "site", F.col("fetched_at").alias("revised_at"), F.col("titles").alias("new"))
    pairs = (steps.select(F.col("capture_id").alias("old_capture_id"), F.col("next_id").alias("new_capture_id"))
             .join(old, "old_capture_id").join(new, "new_capture_id"))

    def missing(ours: str, theirs: str) -> Column:
        return F.filter(ours, lambda t: ~F.array_contains(F.col(theirs)["title"], t["title"]))

    links = pairs.withColumn("link", F.explode(_linked(missing("old", "new"), missing("new", "old"), threshold)))
    return links.select("site", "old_capture_id", "new_capture_id", "revised_at", "link.old_title", "link.new_title",
                        (-F.col("link.order")).alias("similarity"))


def replacement_rules(titles: DataFrame, pages: DataFrame, since: dt.date, limit: int = 10) -> DataFrame:
    """The ``limit`` rules per site that best select its known headlines on the pages since a date.

    Takes ``page_titles`` rows of any date and landed pages. Every tag, attribute value
    and pair of both on these pages is a candidate. ``texts`` counts the distinct texts
    it selects, ``known_titles`` those that are known headlines, and ``score`` weighs
    both (twice the shared ones over the sum of both sets). Texts travel as digests.
    """
    known = titles.filter("title != ''").select("site", F.unhex(F.md5(F.col("title").cast("binary"))).alias("digest")).distinct()
    totals = known.groupBy("site").agg(F.count(F.lit(1)).alias("headlines"))
    recent = pages.filter(F.to_date("fetched_at") >= F.lit(since)).select("site", "html")
    found = spread_pages(recent).mapInArrow(
        candidates_of_batches, "site string, tag string, attribute string, value string, digest binary").distinct()
    hits = found.join(known.withColumn("known", F.lit(True)), ["site", "digest"], "left")
    rules = (hits.groupBy("site", "tag", "attribute", "value")
             .agg(F.count("known").alias("known_titles"), F.count(F.lit(1)).alias("texts"))
             .filter("known_titles > 0").join(totals, "site"))
    score = 2 * F.col("known_titles") / (F.col("texts") + F.col("headlines"))
    best = Window.partitionBy("site").orderBy(
        F.desc("score"), F.asc_nulls_first("tag"), F.asc_nulls_first("attribute"), F.asc_nulls_first("value"))
    ranked = rules.withColumn("score", score).withColumn("position", F.row_number().over(best))
    return ranked.filter(F.col("position") <= limit).select(
        "site", "position", "tag", "attribute", "value", "known_titles", "texts", "score")
