"""Run one job from the command line.

    python -m marketlake run_all s3a://bucket/landing
    spark-submit --py-files marketlake.zip marketlake/__main__.py review_means_from_raw /data/landing \\
        --output /data/reports/review_means

The session comes from ``SparkSession.builder.getOrCreate()``, so every
Spark setting (master, ``spark.checkpoint.dir``, ``spark.marketlake.lakeRoot``)
is given the usual way, with ``--conf`` or ``spark-defaults.conf``.  The
job's result is written as Parquet to ``--output`` or printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import full_run, jobs
from marketlake.sources.files import write_parquet
from marketlake.streaming import stream_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in (
        (jobs, (
            "convert_customers", "convert_orders", "convert_order_items", "convert_payments",
            "convert_reviews", "clean_customers", "clean_orders", "clean_order_items",
            "clean_payments", "clean_reviews", "clean_row_counts", "review_score_cast", "price_band",
            "profile_tables", "order_facts", "interactions", "schema_report", "preview_order_facts",
            "report_all", "report_counts", "report_counts_approx", "report_review_means",
            "review_means_from_raw", "csv_export_order_facts", "category_revenue",
            "delivery_delay_by_state", "delivery_delay_median", "seller_scorecard", "monthly_metrics",
            "reconcile_payments", "customer_index", "model_input_sample", "ratings",
            "ratings_capped", "train_test_split", "als_fit", "als_holdout_predictions", "als_rmse",
            "als_predictions", "recommend_top_bands", "als_tuning_cv",
        )),
        (stream_jobs, (
            "stream_ingest_orders", "stream_ingest_order_items", "stream_ingest_reviews",
            "stream_clean_reviews", "stream_order_facts", "stream_review_means", "stream_report_counts",
        )),
    )
    for name in names
}
JOBS["run_all"] = full_run.run_all_job
JOBS["register_tables"] = full_run.register_tables_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake", description="Run one marketplace job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("landing", help="folder holding the exports, one file per entity")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlake {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.landing)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
