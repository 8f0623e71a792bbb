"""Run the configured metrics (or the weekly backfill) against a report store.

    python -m promoledger.plans.run_metrics --sources DIR --store PATH [--init-from DIR]
    python -m promoledger.plans.run_metrics --sources DIR --store PATH --backfill-from 2024-01-01 --weeks 26 --progress PATH

``--sources`` is the folder of source tables (including the metrics to run and
their category rules and grouping keys), ``--store`` the Parquet cell table to update.  With
``--init-from`` a new store is first created from the ``report_cells``
table of that folder.  The run prints one line per metric with its outcome.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from promoledger.plans.metric_runs import backfill_point_spend, run_tracked_metrics, settings_of_metrics
from promoledger.session import path_exists
from promoledger.sinks.report_cells import ReportStore
from promoledger.sources.tables import Sources


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="promoledger.plans.run_metrics")
    parser.add_argument("--sources", required=True, help="folder of source tables")
    parser.add_argument("--store", required=True, help="Parquet cell table to update")
    parser.add_argument("--init-from", help="folder whose report_cells table seeds a new store")
    parser.add_argument("--backfill-from", help="first day of a weekly campaign spend backfill")
    parser.add_argument("--weeks", type=int, default=26, help="weeks to backfill")
    parser.add_argument("--progress", help="folder recording finished backfill weeks")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("promoledger-metrics").getOrCreate()
    src = Sources(spark, args.sources)
    if args.init_from and not path_exists(spark, args.store):
        store = ReportStore.create(spark, args.store, Sources(spark, args.init_from).report_cells)
    else:
        store = ReportStore(spark, args.store)
    if args.backfill_from:
        if not args.progress:
            raise SystemExit("--backfill-from needs --progress")
        weeks = backfill_point_spend(spark, src, store, args.progress, args.backfill_from, args.weeks)
        print(f"backfilled weeks: {weeks}")
        return 0
    settings = settings_of_metrics(src.coupon_metric_settings)
    outcomes = run_tracked_metrics(spark, src, store, src.tracked_metrics, *settings).collect()
    for row in outcomes:
        print(f"{row['run_order']:>3} {row['metric_name']}: {row['outcome']}")
    return 0 if all(r["outcome"] == "ok" for r in outcomes) else 1


if __name__ == "__main__":
    raise SystemExit(main())
