"""Command line: run one query or job and show or save its result.

    python -m martlake QUERY --tables DIR [--day YYYY-MM-DD] [--warehouse DIR]
                             [--output DIR] [--show N] [--master URL]

QUERY is the name of any runnable function in ``martlake.plans`` (for
example ``active_devices``, ``device_activity_daily`` or
``province_top_ads``); ``python -m martlake --list`` prints them.

    python -m martlake watch_ad_clicks --tables DIR --warehouse DIR

counts the ad clicks of the Parquet files that arrive in the first folder,
and prints them, until it is stopped; the second folder keeps its state.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martlake.plans import (
    activity_jobs, activity_queries, catalogue_queries, click_queries, customer_queries, log_jobs, log_queries, nightly_jobs,
    report_queries, shop_jobs, shop_queries, stream_queries,
)
from martlake.session import build_session
from martlake.streaming.clicks import watch_ad_clicks

MODULES = [log_queries, activity_queries, shop_queries, click_queries, log_jobs, activity_jobs, shop_jobs,
           nightly_jobs, report_queries, customer_queries, catalogue_queries, stream_queries]


def runnable() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (not name.startswith("_") and names[:2] == ["spark", "tables_dir"] and optional_rest
                    and fn.__module__ == mod.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="martlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("query", nargs="?")
    ap.add_argument("--list", action="store_true", help="print the runnable queries and jobs")
    ap.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    ap.add_argument("--day", help="run day (daily queries and jobs)")
    ap.add_argument("--warehouse", help="warehouse folder (jobs)")
    ap.add_argument("--output", help="write the result here as Parquet instead of showing it")
    ap.add_argument("--show", type=int, default=20, help="rows to show")
    ap.add_argument("--master", help="Spark master, e.g. local[8]")
    args = ap.parse_args(argv)
    queries = runnable()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query == "watch_ad_clicks" and args.tables and args.warehouse:
        spark = build_session("martlake-watch_ad_clicks", args.master)
        watch_ad_clicks(spark, args.tables, args.warehouse)
        spark.streams.awaitAnyTermination()
        return 0
    if args.query not in queries or not args.tables:
        ap.error("name a runnable query and --tables")
    fn = queries[args.query]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.day and "day" in params:
        kwargs["day"] = args.day
    if args.warehouse and "warehouse" in params:
        kwargs["warehouse"] = args.warehouse
    spark = build_session(f"martlake-{args.query}", args.master)
    df = fn(spark, args.tables, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
