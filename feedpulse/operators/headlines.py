"""Headline titles from landed pages, by per-site element rules.

Site rules are JSON text: an ordered list of ``[tag, attrs]`` pairs where ``0``
means any element (tag) or no attribute condition (attrs). Rules are parsed in
Spark, grouped into one small list per site and joined to the pages; one Arrow
batch pass then parses each page once and applies all of its rules. Cleaning,
copy removal and de-duplication of titles are Spark expressions and windows that
share a single shuffle on the capture id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.functions.text import clean_title
from feedpulse.operators.html_match import matches_of_batches
from feedpulse.operators.sizing import broadcast_if_small

# Rules used when no site list is given: any h2, anything of class "headline",
# and story links.
DEFAULT_RULES = [["h2", 0], [0, {"class": "headline"}], ["a", {"data-track": "story"}]]

_MATCH_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "capture_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "site", "type": "string", "nullable": True, "metadata": {}},
    {"name": "fetched_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "rule_index", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "match_index", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "text", "type": "string", "nullable": True, "metadata": {}},
]})
# So many bytes of pages are dealt to one task.
TASK_BYTES = 16 << 20
_NUMERIC = ["TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT"]


def _is_zero(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    numeric = kind.isin(_NUMERIC) | kind.startswith("DECIMAL")
    return numeric & (F.try_variant_get(value, "$", "double") == 0)


def _rule_rows(site_rules: DataFrame) -> DataFrame:
    rules = F.try_variant_get(F.try_parse_json("rules"), "$", "array<variant>")
    exploded = site_rules.select(
        "site", "link", "list_position", F.posexplode(rules).alias("pos", "rule"))
    tag_v = F.variant_get(F.col("rule"), "$[0]", "variant")
    attrs_v = F.variant_get(F.col("rule"), "$[1]", "variant")
    tag = F.when(F.schema_of_variant(tag_v) == "STRING", F.try_variant_get(tag_v, "$", "string"))
    attrs = F.when(F.schema_of_variant(attrs_v).startswith("OBJECT"),
                   F.try_variant_get(attrs_v, "$", "map<string,string>"))
    any_tag, no_attrs = _is_zero(tag_v), _is_zero(attrs_v)
    reason = (F.when(any_tag & no_attrs, "any_element_without_attributes")
              .when((tag.isNull() & ~any_tag) | (attrs.isNull() & ~no_attrs), "malformed_rule"))
    return exploded.select(
        "site", "link", "list_position", (F.col("pos") + 1).cast("int").alias("rule_index"),
        tag.alias("tag"), attrs.alias("attrs"), reason.alias("reason"))


def parse_site_rules(site_rules: DataFrame) -> DataFrame:
    """One row per valid rule: ``tag`` null means any element, ``attrs`` null no condition.

    ``rule_index`` is the 1-based position in the site's list; an invalid rule gets
    no row and the other rules keep their indexes.
    """
    return (_rule_rows(site_rules).filter(F.col("reason").isNull())
            .select("site", "link", "list_position", "rule_index", "tag", "attrs"))


def invalid_site_rules(site_rules: DataFrame) -> DataFrame:
    """Rules that cannot select anything, such as ``[0, 0]``, with the reason."""
    return (_rule_rows(site_rules).filter(F.col("reason").isNotNull())
            .select("site", "rule_index", "reason"))


def normalise_rules(rules: Sequence) -> list[tuple[int, str | None, dict[str, str] | None]]:
    """A rule list as written (``[[tag or 0, attrs or 0], ...]``) as indexed rules."""
    out = []
    for index, (tag, attrs) in enumerate(rules, start=1):
        out.append((index, None if tag == 0 else tag,
                    None if attrs == 0 else {str(k): str(v) for k, v in attrs.items()}))
    return out


def _without_copies(matches: DataFrame) -> DataFrame:
    """Keep one of each match row: copies of a landed page match alike.

    A hash aggregate drops copies inside each map task before the shuffle, so a
    capture landed many times does not load one task.
    """
    return matches.distinct()


def spread_pages(pages: DataFrame) -> DataFrame:
    """Spread pages round-robin, over all cores and so that no task gets much more than ``TASK_BYTES`` of ``html``.

    A Python worker receives its pages in batches of thousands of rows, so the share
    of a task bounds its memory, however large the table or its files are.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(max(cores, -(-size // TASK_BYTES)))


def match_pages(pages: DataFrame, rules: Sequence | None = None) -> DataFrame:
    """Apply one rule list (as written) to every page: ``(capture_id, site, fetched_at,
    rule_index, match_index, text)``, text uncleaned. Every landed row is parsed;
    copies of a capture are removed afterwards, which shuffles match rows instead
    of whole pages."""
    fixed = normalise_rules(DEFAULT_RULES if rules is None else rules)
    cols = spread_pages(pages.select("capture_id", "site", "fetched_at", "html"))
    matches = cols.mapInArrow(lambda it: matches_of_batches(it, fixed), _MATCH_SCHEMA)
    return _without_copies(matches)


def page_rule_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each page against its own site's rules (``parse_site_rules`` rows).

    Sites are matched exactly; pages of sites without rules give nothing.
    """
    return _without_copies(landed_rule_matches(pages, rules))


def landed_rule_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_rule_matches`` of every landed row: a page landed twice gives its matches twice.

    ``page_titles`` keeps one of each title anyway, so it needs no copies removed.
    """
    per_site = rules.groupBy("site").agg(
        F.collect_list(F.struct("rule_index", "tag", "attrs")).alias("rules"))
    joined = spread_pages(pages.select("capture_id", "site", "fetched_at", "html")).join(
        broadcast_if_small(per_site), "site")
    cols = joined.select("capture_id", "site", "fetched_at", "html", "rules")
    return cols.mapInArrow(lambda it: matches_of_batches(it, None), _MATCH_SCHEMA)


def with_title_firsts(matches: DataFrame) -> DataFrame:
    """Each match with its cleaned ``title``, and whether it is the page's first match to give it.

    Windows over it that are partitioned by (a superset of) the capture id share
    its one shuffle; a partition holds the matches of whole pages.
    """
    cleaned = matches.repartition("capture_id").withColumn("title", clean_title(F.col("text")))
    same = Window.partitionBy("capture_id", "title").orderBy("rule_index", "match_index")
    return cleaned.withColumn("is_first", F.row_number().over(same) == 1)


def page_titles(matches: DataFrame) -> DataFrame:
    """Cleaned titles, first occurrence kept per capture, numbered in rule then document order."""
    kept = with_title_firsts(matches).filter("is_first")
    on_page = Window.partitionBy("capture_id").orderBy("rule_index", "match_index")
    numbered = kept.withColumn("position", F.row_number().over(on_page))
    return numbered.select("capture_id", "site", "fetched_at",
                           F.col("position").cast("int").alias("position"), "title")
