"""Command line for the hourly runs against long-lived tables.

    python -m feedpulse extract   --landed DIR --tables DIR [--list main]
    python -m feedpulse transform --tables DIR [--as-of YYYY-MM-DD] [--lookback-days 28]
    python -m feedpulse trial     --landed DIR --tables DIR [--as-of ...]

``--landed`` holds the landed tables (``<table>.parquet``); ``--tables`` is the
root of the stored tables. Each run prints the rows appended per table and exits
non-zero when a run stopped on an error (such as a fact key violation).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from feedpulse import sources
from feedpulse.operators import listings
from feedpulse.plans import runs
from feedpulse.plans.storage import TableStore
from feedpulse.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m feedpulse", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "transform", "trial"):
        command = commands.add_parser(name)
        command.add_argument("--tables", required=True, help="root folder of the stored tables")
        if name != "transform":
            command.add_argument("--landed", required=True, help="folder of landed tables")
            command.add_argument("--list", default="main", help="watch list name")
        if name != "extract":
            command.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
            command.add_argument("--lookback-days", type=int, default=28)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"feedpulse-{args.command}")
    if args.command == "transform":
        store = TableStore(spark, args.tables)
        store.ensure("raw_posts")
        report = runs.transform_run(store, store.read("raw_posts"), args.as_of, args.lookback_days)
    else:
        payloads = sources.read_listing_payloads(spark, args.landed)
        watch_lists = sources.read_watch_lists(spark, args.landed)
        pages = sources.read_page_captures(spark, args.landed)
        rules = sources.read_site_rules(spark, args.landed)
        if args.command == "extract":
            report = runs.extract_run(TableStore(spark, args.tables), payloads,
                                      listings.watch_entries(watch_lists, args.list), pages, rules)
        else:
            report = runs.trial_run(spark, args.tables, payloads, watch_lists, pages, rules,
                                    args.as_of, args.lookback_days, args.list)
    print(json.dumps({"rows": report.rows, "error": None if report.error is None
                      else str(report.error)}))
    return 1 if report.error is not None else 0


if __name__ == "__main__":
    sys.exit(main())
