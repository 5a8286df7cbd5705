"""Command-line interface."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lexmill import storage
from lexmill.functions.text import (
    ASCII_ALPHABET,
    DEFAULT_RULES,
    UNICODE_ALPHABET,
    TermRules,
)
from lexmill.jobs.experiments import (
    run_inverted_index_experiment,
    word_count_experiment,
)
from lexmill.jobs.reports import write_resource_report
from lexmill.jobs.text import build_index, clean_corpus, count_words
from lexmill.jobs.tiers import copy_tiers
from lexmill.layout import TIER_COLLECTIONS
from lexmill.queries.catalog import QUERIES
from lexmill.session import get_or_create_session
from lexmill.sources.tables import SCHEMAS, load
from lexmill.trips.loading import load_trips
from lexmill.trips.report import write_trip_report

_OUTPUT_HELP = "folder to write; it must not exist yet"
_EXPERIMENT_HELP = "folder of the experiment; tiers that are finished there are kept"
_TABLES_HELP = "folder of the Parquet tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(get_or_create_session(f"lexmill {args.command}"), args)


def _word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the terms of text files."""
    count_words(spark, args.input, args.output, _build_term_rules(args))


def _inverted_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the documents that hold each term."""
    build_index(spark, args.input, args.output, _build_term_rules(args))


def _prepare_tiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a store's collections and CSV shards into nested tiers."""
    tiers = args.tier or TIER_COLLECTIONS.items()
    members = [
        (tier, collection) for tier, collections in tiers for collection in collections
    ]
    copy_tiers(spark.createDataFrame(members, SCHEMAS["tier_members"]), args.root)


def _clean_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the corpus into id,text shards for the index."""
    clean_corpus(load(spark, args.tables, "corpus_lines"), args.output, args.shards)


def _word_count_experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the raw-text tiers and count each one."""
    lines = load(spark, args.tables, "corpus_lines")
    word_count_experiment(lines, load(spark, args.tables, "tier_members"), args.root)


def _index_experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the shard tiers and index each one."""
    run_inverted_index_experiment(load(spark, args.tables, "doc_records"), args.root)


def _resource_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report each run's duration, vcore-seconds and MB-seconds as text."""
    runs, samples = (
        load(spark, args.tables, name) for name in ("job_runs", "metric_samples")
    )
    write_resource_report(runs, samples, args.output)


def _trip_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarize taxi trips."""
    write_trip_report(spark, args.input, args.output)


def _load_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the taxi trips by pickup month, and quarantine the unusable ones."""
    load_trips(load(spark, args.tables, "taxi_trips"), args.root)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    storage.require_absent(spark, args.output)
    storage.write_table(QUERIES[args.name](spark, args.tables), args.output)


def _build_term_rules(args: argparse.Namespace) -> TermRules:
    alphabet = UNICODE_ALPHABET if args.unicode else ASCII_ALPHABET
    return TermRules(args.stop_words, args.min_length, alphabet)


def _parse_tier(text: str) -> tuple[int, list[str]]:
    tier, collections = text.split("=", 1)
    return int(tier), collections.split(",")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexmill")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    for text_parser in (
        add_command(
            "word-count",
            _word_count,
            input="text file, folder or glob",
            output=_OUTPUT_HELP,
        ),
        add_command(
            "inverted-index",
            _inverted_index,
            input="folder of id,text CSV",
            output=_OUTPUT_HELP,
        ),
    ):
        text_parser.add_argument(
            "--min-length", type=int, default=DEFAULT_RULES.min_length
        )
        text_parser.add_argument(
            "--stop-words", nargs="*", default=DEFAULT_RULES.stop_words
        )
        text_parser.add_argument(
            "--unicode", action="store_true", help="keep non-ASCII words whole"
        )

    tiers_parser = add_command(
        "prepare-tiers", _prepare_tiers, root="root folder of the store"
    )
    tiers_parser.add_argument(
        "--tier", type=_parse_tier, action="append", metavar="NUMBER=COLLECTION,..."
    )

    clean_parser = add_command(
        "clean-corpus", _clean_corpus, tables=_TABLES_HELP, output=_OUTPUT_HELP
    )
    clean_parser.add_argument("--shards", type=int, help="number of files to write")

    add_command(
        "word-count-experiment",
        _word_count_experiment,
        tables=_TABLES_HELP,
        root=_EXPERIMENT_HELP,
    )
    add_command(
        "index-experiment",
        _index_experiment,
        tables=_TABLES_HELP,
        root=_EXPERIMENT_HELP,
    )
    add_command(
        "resource-report", _resource_report, tables=_TABLES_HELP, output=_OUTPUT_HELP
    )
    add_command(
        "trip-report",
        _trip_report,
        input="folder of Parquet trips",
        output=_OUTPUT_HELP,
    )
    add_command(
        "load-trips",
        _load_trips,
        tables=_TABLES_HELP,
        root="folder of the table and quarantine",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("tables", help=_TABLES_HELP)
    query_parser.add_argument("output", help=_OUTPUT_HELP)
    return parser
