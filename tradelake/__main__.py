"""Run the lake's jobs from the command line (``python -m tradelake`` or ``spark-submit``).

    python -m tradelake full-load   --tables /data/shop --lake /lake/shop
    python -m tradelake ingest      --topic-folder /data/topic --lake /lake/shop [--every "2 seconds"]
    python -m tradelake incremental --tables /data/shop --lake /lake/shop
    python -m tradelake silver      --lake /lake/shop
    python -m tradelake gold        --lake /lake/shop [--database gold]
    python -m tradelake nightly     --tables /data/shop --lake /lake/shop

``--tables`` is a folder of ``<name>.parquet`` source tables; the incremental
steps read the feeds ``customer_feed``, ``product_feed`` and ``seller_feed`` from it and the
order items the stream ingest committed to the lake's landing folder.
"""

from __future__ import annotations

import argparse

from tradelake.plans import jobs
from tradelake.plans.lake import SILVER_ENTITIES, SOURCE_ENTITIES, Lake
from tradelake.session import build_session
from tradelake.sinks.topic import TopicFolder
from tradelake.sources.files import read_table
from tradelake.streaming.ingest import ingest_order_stream, run_until_done
from tradelake.streaming.jobs import landed_items


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradelake", description="Marketplace data lake jobs")
    parser.add_argument("job", choices=["full-load", "ingest", "incremental", "silver", "gold", "nightly"])
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--tables", help="folder of <name>.parquet source tables")
    parser.add_argument("--topic-folder", help="folder of message files in the Kafka record layout")
    parser.add_argument("--every", help="poll interval for a continuous ingest, e.g. '2 seconds'")
    parser.add_argument("--database", default="gold", help="catalog database of the reports")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    return parser


def _incoming(spark, args, lake):
    feeds = [read_table(spark, args.tables, n) for n in ("customer_feed", "product_feed")]
    return *feeds, landed_items(spark, lake.landing())


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(cluster=args.cluster)
    lake = Lake(args.lake)
    targets = jobs.ReportTargets(database=args.database, database_location=f"{lake.root}/warehouse/{args.database}.db")
    if args.job == "full-load":
        jobs.full_load(spark, {e: read_table(spark, args.tables, e) for e in SOURCE_ENTITIES}, lake).show(truncate=False)
    elif args.job == "ingest":
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        query = ingest_order_stream(spark, TopicFolder(args.topic_folder), lake.landing(), lake.checkpoint("ingest"), trigger)
        run_until_done(query)
    elif args.job == "incremental":
        sellers = read_table(spark, args.tables, "seller_feed")
        jobs.incremental_load(spark, lake, *_incoming(spark, args, lake), sellers).show(truncate=False)
    elif args.job == "silver":
        jobs.build_silver(spark, lake, SILVER_ENTITIES).show(truncate=False)
    elif args.job == "gold":
        jobs.publish_gold(spark, lake, targets).show(truncate=False)
    else:
        sellers = read_table(spark, args.tables, "seller_feed")
        jobs.nightly_refresh(spark, lake, *_incoming(spark, args, lake), targets, sellers).show(truncate=False)


if __name__ == "__main__":
    main()
