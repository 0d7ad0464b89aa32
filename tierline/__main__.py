"""Command line: run a day, replay it, check a table or print a mart.

    python -m tierline daily  --input DIR [--run-id RUN] [--as-of TS]
    python -m tierline backfill --input DIR
    python -m tierline replay --input DIR --run-id RUN [--as-of TS]
    python -m tierline check  --input DIR --table silver_products [--run-id RUN] [--enforce]
    python -m tierline gold   --input DIR [--top N]
    python -m tierline stream --input DIR --table bronze_products|bronze_carts|cart_items|run_volumes

``--input`` is a folder with one ``<table>.parquet`` per input table.  Under
``spark-submit`` the cluster's session is used; alone, a local one.  Tables
are written under ``spark.tierline.warehouse`` or ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierline.plans import gold, pipeline, rules
from tierline.streaming import landing
from tierline.plans.model import DEFAULT_AS_OF, DEFAULT_RUN_ID
from tierline.session import configure


# Streams that process every landed file available now, then stop.
STREAMS = {
    "bronze_products": landing.stream_bronze_products,
    "bronze_carts": landing.stream_bronze_carts,
    "cart_items": landing.stream_cart_items,
    "run_volumes": landing.stream_run_volumes,
}


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tierline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "replay", "check", "gold", "stream"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="folder of input tables")
        if name != "backfill":  # which runs each day as of its scheduled instant
            s.add_argument("--as-of", default=DEFAULT_AS_OF, help="instant the run is evaluated at (UTC)")
        if name in ("daily", "replay", "check"):
            s.add_argument("--run-id", default=DEFAULT_RUN_ID if name == "check" else None)
        if name in ("daily", "replay"):
            s.add_argument("--previous-run-id", help="run whose tables this one starts from, instead of those in the input folder")
        if name == "check":
            s.add_argument("--table", required=True, choices=rules.TARGETS)
            s.add_argument("--enforce", action="store_true", help="fail when the gate fails")
        if name == "gold":
            s.add_argument("--top", type=int, default=20)
        if name == "stream":
            s.add_argument("--table", required=True, choices=sorted(STREAMS))
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = configure(SparkSession.builder.appName(f"tierline-{args.command}").getOrCreate())
    if args.command == "daily":
        out = pipeline.daily_run(spark, args.input, args.run_id, args.as_of, args.previous_run_id)
    elif args.command == "backfill":
        out = pipeline.backfill_runs(spark, args.input).orderBy("run_id", "target_table")
    elif args.command == "replay":
        out = pipeline.replay_run(spark, args.input, args.run_id, args.as_of, args.previous_run_id)
    elif args.command == "check":
        out = rules.run_table_check(spark, args.input, args.table, args.run_id, args.as_of, args.enforce)
        out = out.groupBy("rule_name", "severity").count()
    elif args.command == "stream":
        job = STREAMS[args.table]
        out = job(spark, args.input) if args.table == "run_volumes" else job(spark, args.input, args.as_of)
        out = out.groupBy().count()
    else:
        gold.gold_sales_by_category(spark, args.input, args.as_of).show(truncate=False)
        out = gold.gold_top_products(spark, args.input, args.as_of, args.top)
    out.show(500 if args.command == "backfill" else 50, truncate=False)
    if args.command in ("daily", "replay"):
        return 0 if all(r["passed"] for r in out.select("passed").collect()) else 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
