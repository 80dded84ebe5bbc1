"""Command-line entry point of the daily run.

    spark-submit tasteprint/cli.py --as-of 2026-12-31 --out s3://bucket/topic_profiles \
        --history s3://bucket/watch_history --movies s3://bucket/catalog/2026-12-31/movies \
        --tv s3://bucket/catalog/2026-12-31/tv --topics s3://bucket/topics --idf s3://bucket/idf/2026-12-31

or ``--tables <folder>`` when the five tables sit in one folder.  The day is
always an argument, never the clock, and each model replaces only its own
``day=/model=`` partition, so a rerun is safe.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from tasteprint.config import MODEL_ALS, MODEL_RECENCY, MODEL_TFIDF
from tasteprint.plans.daily import daily_topics_run
from tasteprint.plans.models import ProfileJob, TablePaths
from tasteprint.session import large_run_conf

MODELS = {"tfidf": MODEL_TFIDF, "recency": MODEL_RECENCY, "als": MODEL_ALS}


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Publish per-user topic profiles for one day.")
    p.add_argument("--as-of", required=True, help="last viewing day of the run, YYYY-MM-DD")
    p.add_argument("--out", required=True, help="root of the published topic table")
    p.add_argument("--tables", help="folder holding all five input tables as <name>.parquet")
    p.add_argument("--history")
    p.add_argument("--movies")
    p.add_argument("--tv")
    p.add_argument("--topics")
    p.add_argument(
        "--topics-format",
        default="table",
        help="'table' (default), 'documents' for the topic database's JSON export, or a Spark data source",
    )
    p.add_argument("--topics-option", action="append", default=[], metavar="KEY=VALUE", help="option of that data source")
    p.add_argument("--idf", help="day's IDF weights; learnt from the catalog when omitted")
    p.add_argument("--idf-format", default="table", choices=["table", "vector"], help="'vector': a NumPy file, one weight a tag")
    p.add_argument("--models", default="tfidf,recency,als", help="comma-separated subset of tfidf,recency,als")
    args = p.parse_args(argv)
    if not args.tables and not all([args.history, args.movies, args.tv, args.topics]):
        p.error("give --tables, or --history, --movies, --tv and --topics")
    unknown = set(args.models.split(",")) - set(MODELS)
    if unknown:
        p.error(f"unknown models: {sorted(unknown)}")
    return args


def paths_of(args: argparse.Namespace) -> TablePaths:
    forms = {
        "topics_format": args.topics_format,
        "topics_options": dict(option.split("=", 1) for option in args.topics_option),
        "idf_format": args.idf_format,
    }
    if args.tables:
        paths = TablePaths.in_folder(args.tables)
        return replace(paths, topics=args.topics or paths.topics, idf=args.idf or paths.idf, **forms)
    return TablePaths(args.history, args.movies, args.tv, args.topics, args.idf, **forms)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ProfileJob(spark, paths_of(args), args.as_of)
    daily_topics_run(job, args.out, tuple(MODELS[m] for m in args.models.split(",")))


def session(app_name: str) -> SparkSession:
    """A session with the large-run settings for every key the submitter left unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in large_run_conf().items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    run(session(f"topic-profiles-{args.as_of}"), args)


if __name__ == "__main__":
    main()
