"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import get_queries
from tablewright.plans.dating import jobs as dating
from tablewright.plans.destinations import jobs as destinations
from tablewright.plans.destinations import streams as destination_streams
from tablewright.plans.music import jobs as music
from tablewright.plans.posts import jobs as posts
from tablewright.plans.pricing import jobs as pricing
from tablewright.plans.pricing import streams as pricing_streams
from tablewright.plans.rentals import jobs as rentals
from tablewright.plans.rentals import streams as rental_streams
from tablewright.plans.stores import jobs as stores
from tablewright.session import build_session
from tablewright.sources.database import Database
from tablewright.sources.exports import ColumnMapping
from tablewright.sources.tables import write_table
from tablewright.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a directory of Parquet tables, optionally writing the result to ``<output>/<name>``."""
    queries = get_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}; the subcommand 'queries' lists them."
        )
    result_df = queries[name](spark, data_dir)
    return write_table(result_df, f"{output}/{name}") if output else result_df


JOBS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "destinations-weather": destinations.build_city_weather,
    "destinations-feed": destinations.build_feed,
    "destinations-ingest": destinations.ingest_array_feed,
    "destinations-publish": destinations.publish_destinations,
    "destinations-warehouse": destinations.load_warehouse,
    "destinations-recommend": destinations.recommend,
    "destinations-weather-stream": destination_streams.track_weather,
    "destinations-feed-stream": destination_streams.track_hotel_feed,
    "dating-ingest": dating.ingest_export,
    "dating-report": dating.report_matches,
    "stores-ingest": stores.ingest_export,
    "stores-features": stores.build_features,
    "stores-tune": stores.tune_penalty,
    "stores-compare": stores.compare_models,
    "posts-ingest": posts.ingest_export,
    "posts-word-lengths": posts.chart_word_lengths,
    "posts-vocabulary": posts.build_vocabulary,
    "posts-sequences": posts.build_sequences,
    "posts-batches": posts.build_batches,
    "posts-train": posts.compare_classifiers,
    "posts-fit": posts.fit_classifier,
    "posts-classify": posts.classify_posts,
    "rentals-ingest": rentals.ingest_workbooks,
    "rentals-report": rentals.report_delays,
    "rentals-threshold": rentals.assess_threshold,
    "rentals-figures-stream": rental_streams.track_figures,
    "rentals-cancellations-stream": rental_streams.report_late_cancellations,
    "pricing-ingest": pricing.ingest_export,
    "pricing-features": pricing.build_features,
    "pricing-train": pricing.train_and_register,
    "pricing-runs": pricing.list_runs,
    "pricing-fleet": pricing.price_fleet,
    "pricing-validate": pricing.validate_requests,
    "pricing-score": pricing.score_requests,
    "pricing-answers-stream": pricing_streams.answer_requests,
    "pricing-daily-stream": pricing_streams.track_daily_requests,
    "music-scan": music.scan_library,
    "music-decode": music.decode_library,
    "music-rolls": music.build_piano_rolls,
    "music-segments": music.build_segments,
    "music-pairs": music.draw_segment_pairs,
    "music-export": music.export_songs,
    "music-generate": music.generate_music,
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run a job or a named query on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    if "query" in jobs:
        subparsers.add_parser("queries", help="List the named queries.")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job).replace("%", "%%"),
            description=description,
        )
        _add_options(subparser, list(inspect.signature(job).parameters.values())[1:])
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    if options["command"] == "queries":
        for name, query in get_queries().items():
            print(f"{name:38} {_get_docstring_summary(query)}")
        return
    job = jobs[options["command"]]
    parameters = list(inspect.signature(job).parameters.values())[1:]
    spark = build_session(options["master"])
    job(
        spark,
        **{
            parameter.name: _get_option_value(parameter, options)
            for parameter in parameters
        },
    ).show(truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_options(
    parser: argparse.ArgumentParser, parameters: Sequence[inspect.Parameter]
) -> None:
    for parameter in parameters:
        if parameter.annotation is TriggerConfig:
            _add_options(
                parser, list(inspect.signature(TriggerConfig).parameters.values())
            )
        elif parameter.annotation is Database:
            parser.add_argument("--jdbc-url", required=True)
            parser.add_argument(
                "--jdbc-properties",
                type=Path,
                help="JSON file with the user, password and the like",
            )
        else:
            option_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            option_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if option_type is bool
                else {"type": option_type}
            )
            if option_type == ColumnMapping:
                option_kwargs = {"type": json.loads, "metavar": "JSON_OBJECT"}
            if parameter.default is parameter.empty:
                option_kwargs["required"] = True
            else:
                option_kwargs |= {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"), **option_kwargs
            )


def _get_option_value(parameter: inspect.Parameter, options: dict) -> object:
    if parameter.annotation is TriggerConfig:
        return TriggerConfig(
            **{
                name: options[name]
                for name in inspect.signature(TriggerConfig).parameters
            }
        )
    if parameter.annotation is Database:
        properties_path = options["jdbc_properties"]
        return Database(
            options["jdbc_url"],
            json.loads(properties_path.read_text()) if properties_path else {},
        )
    return options[parameter.name]
