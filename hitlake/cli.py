"""Command line for the jobs a team runs in production.

Run as ``python -m hitlake ...`` or ``spark-submit hitlake/__main__.py ...``:

    ingest   --topic-format kafka --option kafka.bootstrap.servers=host:9092
             --lake s3a://b/lake --checkpoint s3a://b/ck/ingest --remap s3a://b/remap --dedup
    backfill --csv s3a://b/exports --lake s3a://b/lake --remap s3a://b/remap
    report   top_products_by_views --lake s3a://b/lake [--out s3a://b/reports/top]
    live     --lake s3a://b/lake --root s3a://b/live --trigger-seconds 60 --echo

Streaming commands run until stopped, or until the input is drained with
``--once``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hitlake.plans import reports
from hitlake.plans.exports import backfill_lake
from hitlake.sources.lake import read_lake
from hitlake.streaming import live
from hitlake.streaming.jobs import start_ingest, start_quarantine
from hitlake.streaming.runner import await_all, print_rows, start_reports

# Batch reports by name: each is a function of the lake DataFrame.
REPORTS = {
    "traffic_totals": reports.traffic_totals,
    "visitors_by_channel": reports.visitors_by_channel,
    "top_products_by_views": reports.top_products_by_views,
    "top_products_by_visitors": reports.top_products_by_visitors,
    "hits_by_channel": reports.hits_by_channel,
    "hits_by_group": reports.hits_by_group,
    "unique_visitors_by_country": reports.unique_visitors_by_country,
    "top_countries_by_hits": reports.top_countries_by_hits,
    "top_cities_by_visitors": reports.top_cities_by_visitors,
    "top_pages_by_hits": reports.top_pages_by_hits,
    "top_categories_by_views": reports.top_categories_by_views,
    "page_views_by_product": reports.page_views_by_product,
    "unique_viewers_by_product": reports.unique_viewers_by_product,
    "unique_transactions_by_channel": reports.unique_transactions_by_channel,
    "visitors_per_product_category": reports.visitors_per_product_category,
    "hits_per_visitor": reports.hits_per_visitor,
    "visits_per_visitor": reports.visits_per_visitor,
    "daily_traffic": reports.daily_traffic,
    "ecommerce_funnel": reports.ecommerce_funnel,
    "repeat_counts": reports.repeat_counts,
}


def _options(pairs: Sequence[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        key, sep, value = p.partition("=")
        if not sep:
            raise SystemExit(f"--option needs key=value, got {p!r}")
        out[key] = value
    return out


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hitlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="stream topic messages into the lake")
    ing.add_argument("--topic-format", default="kafka")
    ing.add_argument("--topic-path", help="folder of a file-backed topic")
    ing.add_argument("--option", action="append", default=[], help="source option key=value")
    ing.add_argument("--lake", required=True)
    ing.add_argument("--lake-format", default="parquet")
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--remap", help="country_remap table (Parquet)")
    ing.add_argument("--dedup", action="store_true", help="process each resent payload once")
    ing.add_argument("--quarantine", help="folder for corrupt messages, with its own checkpoint beside --checkpoint")
    ing.add_argument("--trigger-seconds", type=int, default=30)
    ing.add_argument("--once", action="store_true", help="drain the available input, then stop")

    bf = sub.add_parser("backfill", help="load CSV exports into the lake in one batch")
    bf.add_argument("--csv", required=True)
    bf.add_argument("--lake", required=True)
    bf.add_argument("--lake-format", default="parquet")
    bf.add_argument("--remap")

    rep = sub.add_parser("report", help="run one batch report over the lake")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--lake", required=True)
    rep.add_argument("--lake-format", default="parquet")
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")

    lv = sub.add_parser("live", help="run the four live reports over the lake stream")
    lv.add_argument("--lake", required=True)
    lv.add_argument("--lake-format", default="parquet")
    lv.add_argument("--option", action="append", default=[],
                    help="source option key=value, such as maxFilesPerTrigger=1000 to catch up in bounded steps")
    lv.add_argument("--root", required=True, help="folder for the reports' checkpoints and snapshots")
    lv.add_argument("--trigger-seconds", type=int, default=60)
    lv.add_argument("--once", action="store_true")
    lv.add_argument("--echo", action="store_true", help="print each report after every batch")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"hitlake-{args.command}").getOrCreate()
    remap = spark.read.parquet(args.remap) if getattr(args, "remap", None) else None
    if args.command == "ingest":
        options = _options(args.option)
        queries = [start_ingest(spark, args.topic_path, remap, args.lake, args.checkpoint, args.dedup,
                                args.topic_format, args.lake_format, _trigger(args), **options)]
        if args.quarantine:
            queries.append(start_quarantine(spark, args.topic_path, args.quarantine,
                                            args.checkpoint.rstrip("/") + "-quarantine", args.topic_format,
                                            _trigger(args), **options))
        await_all(queries)
    elif args.command == "backfill":
        backfill_lake(spark, args.csv, remap, args.lake, args.lake_format)
    elif args.command == "report":
        result = REPORTS[args.name](read_lake(spark, args.lake, args.lake_format))
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            print_rows(result)
    elif args.command == "live":
        stream = read_lake(spark, args.lake, args.lake_format, streaming=True, **_options(args.option))
        made = [make(stream) for make in live.LIVE_REPORTS.values()]
        await_all(start_reports(made, args.root, _trigger(args), args.echo).values())
