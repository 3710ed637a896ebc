"""CLI entry point: run ``python -m trendlift <command>`` or pass the same args to spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlift import plans
from trendlift.jobs import ingest, trends, upserts
from trendlift.jobs.prepare import prepare_tables
from trendlift.jobs.refresh import IncrementalFacts
from trendlift.jobs.study import STAGES, StageInputError, Study
from trendlift.plans.panel import Panel
from trendlift.session import build_session
from trendlift.settings import BASELINE, STUDY_SEASONS, STUDY_YEAR, SeasonComparison
from trendlift.skew import hot_keys, find_hot_join_keys
from trendlift.sources import files, schemas
from trendlift.sources.tables import MissingTableError, write_table
from trendlift.sources.taxonomy import Taxonomy
from trendlift.sources.warehouse import URL_ENV_VAR, WarehouseError, open_warehouse
from trendlift.streaming import cohorts, engagement, facts, history, seasonal

_USER_ERRORS = (
    MissingTableError,
    schemas.MissingColumnError,
    StageInputError,
    WarehouseError,
)
_STREAMS = ("facts", "seasonal", "cohorts", "engagement", "lift", "history")

# Argument help text shared across subcommands.
_HELP = {
    "--warehouse": f"JDBC URL or folder of Parquet exports (default: ${URL_ENV_VAR})",
    "raw": "folder of the raw tables",
    "data": "folder of input tables",
    "taxonomy": "label taxonomy, as a JSON document or a Parquet table",
    "prepared": "folder of the prepared tables",
    "store": "folder of stored trends, with a subfolder per label type",
    "trends": "folder of one set of trends, such as STORE/pattern",
    "target": "folder in which the job keeps its tables",
    "landing": "folder with a subfolder per input table, in which new files land",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendlift").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in plans.get_query_catalog().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        result = args.run(spark or build_session(f"trendlift {args.command}"), args)
    except _USER_ERRORS as error:
        print(f"trendlift: {error}", file=sys.stderr)
        return 1
    if result is not None:
        if args.save:
            result = write_table(
                result, args.save, getattr(args, "query", args.command)
            )
        result.show(args.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendlift", description="Trends and segments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for argument in arguments:
            sub.add_argument(argument, help=_HELP.get(argument))
        sub.add_argument(
            "--save", metavar="FOLDER", help="also store the result in this folder"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        return sub

    add_command("snapshot", _snapshot, "raw", "--warehouse")
    add_command(
        "extract", _extract, "statement", "target", "name", "--warehouse", "--split-by"
    )
    sub = add_command("prepare", _prepare, "raw", "taxonomy", "prepared")
    sub.add_argument(
        "--strict-sport", action="store_true", help="flag real sport equipment only"
    )
    sub = add_command("detect-seasonal", _detect_seasonal, "prepared", "store")
    sub.add_argument("--type", default="pattern")
    sub.add_argument("--year", type=int, default=STUDY_YEAR)
    sub.add_argument("--threshold", type=float, default=STUDY_SEASONS.threshold)
    sub = add_command("detect-cohorts", _detect_cohorts, "prepared", "store")
    sub.add_argument("--type", default="shoe_brand")
    sub = add_command("evaluate", _evaluate, "trends")
    sub.add_argument("--prepared", help="prepared folder whose authors to use")
    sub.add_argument(
        "--authors", help="your own Parquet table (default: the prepared authors)"
    )
    sub.add_argument("--segment-column", default=BASELINE)
    sub = add_command("study", _study, "target", "taxonomy", "--warehouse")
    sub.add_argument(
        "--stage", choices=STAGES, help="run this stage alone, even if it has finished"
    )
    add_command("upsert-posts", _upsert_posts, "data", "target")
    add_command("upsert-followers", _upsert_followers, "data", "target")
    sub = add_command("refresh", _refresh, "data", "taxonomy", "target")
    sub.add_argument("load", type=int, help="number of this load, counting from 0")
    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=_STREAMS)
    for argument in ("landing", "data", "target"):
        sub.add_argument(argument, help=_HELP[argument])
    sub.add_argument(
        "--interval", help="keep running with this trigger, such as '5 minutes'"
    )
    sub.add_argument(
        "--lateness",
        default=facts.WATERMARK_DELAY,
        help="how far out of load order the facts job pairs rows; later ones are stored unpaired",
    )
    sub = add_command("query", _query)
    sub.add_argument(
        "query",
        choices=plans.get_query_catalog(),
        metavar="query",
        help="see the list command",
    )
    sub.add_argument("data", help=_HELP["data"])
    sub.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as target=/tables or seed=7",
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the four warehouse tables into a raw data directory."""
    return ingest.snapshot_tables(spark, open_warehouse(args.warehouse), args.raw)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SELECT on the warehouse and write the result to a named table."""
    warehouse = open_warehouse(args.warehouse)
    return ingest.extract_query(
        spark, warehouse, args.statement, args.target, args.name, args.split_by
    )


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transform the raw tables into the six prepared tables."""
    taxonomy = Taxonomy.read(spark, args.taxonomy)
    return prepare_tables(spark, args.raw, taxonomy, args.prepared, args.strict_sport)


def _detect_seasonal(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect seasonal (summer vs. winter) labels of the given type and store them as trends."""
    comparison = SeasonComparison.for_year(args.year, args.threshold)
    return _count_trend_members(
        trends.detect_seasonal(spark, args.prepared, args.store, args.type, comparison)
    )


def _detect_cohorts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store every label of the given type as a trend."""
    return _count_trend_members(
        trends.detect_cohorts(spark, args.prepared, args.store, args.type)
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank stored trends by their lift under one segmentation."""
    authors = spark.read.parquet(args.authors) if args.authors else None
    return trends.evaluate(
        spark, args.trends, authors, args.segment_column, prepared=args.prepared
    )


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all incomplete study stages, or only the specified stage."""
    warehouse = open_warehouse(args.warehouse) if args.warehouse else None
    study = Study(spark, args.target, Taxonomy.read(spark, args.taxonomy), warehouse)
    if args.stage:
        study.run_stage(args.stage)
    else:
        study.run()
    return study.inventory()


def _upsert_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert post updates into the post table, seeding it on the first run."""
    panel = Panel(spark, args.data)
    if not upserts.post_table(spark, args.target).next_version():
        upserts.seed_posts(panel.posts, args.target)
    return upserts.upsert_post_updates(panel.table(schemas.POST_UPDATES), args.target)


def _upsert_followers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert follower readings into the follower table, seeding it on the first run."""
    panel = Panel(spark, args.data)
    if not upserts.follower_table(spark, args.target).next_version():
        upserts.seed_followers(panel.authors, args.target)
    return upserts.upsert_follower_readings(
        panel.table(schemas.FOLLOWER_UPDATES), args.target
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply an incremental load of posts and labels to the stored facts and content shares."""
    panel = Panel(spark, args.data)
    store = IncrementalFacts(spark, args.target, Taxonomy.read(spark, args.taxonomy))
    store.apply(args.load, panel.posts, panel.labels)
    return store.shares.read()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on landing files. DATA provides the static tables and hot image keys."""
    static = Panel(spark, args.data)
    posts, labels, readings = (
        files.join_path(args.landing, name)
        for name in (schemas.POSTS, schemas.LABELS, schemas.FOLLOWER_UPDATES)
    )
    sink_args = (args.target, args.interval)
    match args.job:
        case "facts":
            hot_images = find_hot_join_keys(static.posts, static.labels, "image_id")
            query = facts.start_fact_stream(
                spark,
                posts,
                labels,
                *sink_args,
                lateness=args.lateness,
                hot_images=hot_images,
            )
        case "seasonal":
            hot_images = hot_keys(static.labels, "image_id")
            query = seasonal.start_seasonal_stream(
                spark, labels, static.posts, *sink_args, hot_images=hot_images
            )
        case "cohorts":
            query = cohorts.start_cohort_stream(
                spark, posts, static.labels, static.taxonomy, *sink_args
            )
        case "engagement":
            query = engagement.start_engagement_stream(spark, posts, *sink_args)
        case "lift":
            query = cohorts.start_lift_stream(
                spark, labels, static.posts, static.authors, *sink_args
            )
        case _:
            query = history.start_history_stream(spark, readings, *sink_args)
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return plans.get_query_catalog()[args.query](spark, args.data, **dict(args.set))


def _count_trend_members(members: DataFrame) -> DataFrame:
    return members.groupBy("trend_name").count().orderBy("trend_name")
