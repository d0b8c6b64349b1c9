"""Join forum comments to stock quotes: run a built-in job or a component of the streaming pipeline.

Topics are directories or URIs like kafka://host:9092/name. Times are New York wall-clock times.
"""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tickerpulse.functions.clock import MARKET_ZONE
from tickerpulse.operators.facts import score_matches
from tickerpulse.plans.catalog import JOBS
from tickerpulse.plans.inputs import Inputs
from tickerpulse.session import build_session
from tickerpulse.sources import layouts, sinks
from tickerpulse.sources.quote_csv import QuoteFolder
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import open_topic
from tickerpulse.streaming import monitors, publishers
from tickerpulse.streaming.early_matches import SALT_BUCKETS, early_match_stream
from tickerpulse.streaming.facts import main_job
from tickerpulse.streaming.market_day import Locations, MarketDayRunner
from tickerpulse.streaming.provisional import PROVISIONAL_DELIVERY
from tickerpulse.streaming.quote_feed import PollingConfig, QuoteFeed
from tickerpulse.streaming.runner import run_for
from tickerpulse.workspace import make_unique_path

# Options of `run` that are forwarded to the job, keyed by job parameter name.
_JOB_OPTIONS = {
    "work_dir": {"help": "where the job keeps its tables and progress"},
    "input_ended": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to store results that are not final",
    },
    "stop_at_close": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether a day's polls end at the close",
    },
    "seconds": {"type": float, "help": "how long a monitor follows its topic"},
    "start": {
        "type": dt.datetime.fromisoformat,
        "help": "the earliest comment to publish",
    },
    "days": {
        "type": dt.date.fromisoformat,
        "nargs": "+",
        "help": "the days to backfill anew",
    },
    "lanes": {
        "type": int,
        "help": "over how many tasks an immediate match spreads one ticker's minute",
    },
    "make_scorer": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "makes your own scorer",
    },
    "test_from": {
        "type": dt.date.fromisoformat,
        "help": "the first day that a model is not trained on",
    },
}

_WORDS_HELP = (
    "folder with the tables stop_words, sentiment_lexicon and sentiment_modifiers"
)
_SECONDS_HELP = (
    "keep following new input for so long; by default, stop at its present end"
)
_LIVE_HELP = "keep polling for downloads until the close"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:30} {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in JOBS.items()
            )
        )
        return
    if args.command == "run":
        for name in (
            _get_job_options(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"the job {args.job} does not take {_to_cli_flag(name)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerpulse").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(args.master), args)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result_df = JOBS[args.job](spark, args.data, **_get_job_options(args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def market_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each trading day's quote downloads and API comments through both topics into the hourly fact table."""
    lookups = Inputs(spark, args.words)
    overrides = {
        name: getattr(args, name)
        for name in ("downloads", "api_comments", "comment_topic", "quote_topic")
    }
    locations = Locations.below(args.work_dir, **overrides)
    scoring = args.make_scorer or lookups.rules
    runner = MarketDayRunner(
        spark, locations, lookups.stop_words, scoring, args.stop_at_close
    )
    runner.run(args.dates or [_now().date()], _get_polling_config(args))


def publish_comments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish API comment records to the comment topic."""
    records_df = publishers.api_comment_stream(spark, args.api_comments)
    topic = open_topic(spark, args.topic).create()
    run_for(
        args.seconds,
        publishers.comment_publisher(
            records_df, topic, args.work_dir, args.start or _now()
        ),
    )


def publish_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage quote downloads as CSV files and publish them to the quote topic."""
    quote_folder = QuoteFolder(spark, f"{args.work_dir}/quote_files")
    feed = QuoteFeed(
        lambda: spark.read.parquet(args.downloads), quote_folder, args.stop_at_close
    )
    feed.publish(
        open_topic(spark, args.topic).create(),
        f"{args.work_dir}/progress",
        _get_polling_config(args),
    )


def match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the comment and quote topics and write the matches to the fact table or an external sink."""
    if args.format:
        sink = sinks.connector_sink(
            args.format, **dict(option.split("=", 1) for option in args.option)
        )
    else:
        fact_log = Table(spark, f"{args.work_dir}/facts", layouts.FACT_LOG).create()
        fact_log.withdraw(PROVISIONAL_DELIVERY)
        sink = fact_log.append
    lookups = Inputs(spark, args.words)
    topics = [
        open_topic(spark, address) for address in (args.comment_topic, args.quote_topic)
    ]
    scoring = args.make_scorer or lookups.rules
    if args.at_once:
        scoring_sink = sinks.after(
            lambda matches_df: score_matches(matches_df, scoring), sink
        )
        stream = early_match_stream(
            *topics,
            lookups.stop_words,
            scoring_sink,
            f"{args.work_dir}/at_once",
            lanes=args.lanes,
        )
    else:
        stream = main_job(*topics, lookups.stop_words, scoring, sink, args.work_dir)
    run_for(args.seconds, stream)
    if stream.settler and args.complete_through:
        stream.settler.close_through(args.complete_through)


def watch_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the raw fields of the quote topic's messages."""
    topic = open_topic(spark, args.topic)
    checkpoint_dir = make_unique_path(spark, "watch")
    run_for(
        args.seconds,
        monitors.quote_monitor(topic, sinks.console_sink(spark), checkpoint_dir),
    )


def watch_mentions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print mentions of listed symbols from the comment topic."""
    topic = open_topic(spark, args.topic)
    checkpoint_dir = make_unique_path(spark, "watch")
    lookups = Inputs(spark, args.words)
    sink = sinks.console_sink(spark)
    scoring = args.make_scorer or lookups.rules
    run_for(
        args.seconds,
        monitors.mention_monitor(
            topic, args.symbols, lookups.stop_words, scoring, sink, checkpoint_dir
        ),
    )


def create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the hourly fact table if it does not exist, and print its catalog name."""
    print(Table(spark, args.folder, layouts.HOURLY_FACTS).create().name)


def drop_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the hourly fact table. Its data files are soft-deleted and remain in storage."""
    Table(spark, args.folder, layouts.HOURLY_FACTS).drop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tickerpulse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs.")

    def add_command(
        name: str, action: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for option, help_text in required_options.items():
            command_parser.add_argument(
                _to_cli_flag(option), required=True, help=help_text
            )
        return command_parser

    run_parser = add_command("run", run_job, data="folder of input tables")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'list'"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are printed",
    )
    for name, settings in _JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), **settings)

    work_dir_help = "folder for files, tables and saved progress"
    downloads_help = "Parquet folder of wide quote downloads"
    comments_help = "Parquet folder of API comment records"
    day_parser = add_command(
        "market-day",
        market_day,
        downloads=downloads_help,
        api_comments=comments_help,
        words=_WORDS_HELP,
        work_dir=work_dir_help,
    )
    day_parser.add_argument(
        "--dates", type=dt.date.fromisoformat, nargs="+", help="by default, today"
    )
    for topic_flag in ("--comment-topic", "--quote-topic"):
        day_parser.add_argument(
            topic_flag, help="by default, a folder in the work folder"
        )
    quotes_parser = add_command(
        "publish-quotes",
        publish_quotes,
        downloads=downloads_help,
        topic="the quote topic",
        work_dir=work_dir_help,
    )
    for polling_parser in (day_parser, quotes_parser):
        polling_parser.add_argument("--live", action="store_true", help=_LIVE_HELP)
        polling_parser.add_argument(
            "--idle-limit",
            type=float,
            help="give up after so many seconds without a new bar",
        )
        polling_parser.add_argument(
            "--stop-at-close", default=True, **_JOB_OPTIONS["stop_at_close"]
        )

    comments_parser = add_command(
        "publish-comments",
        publish_comments,
        api_comments=comments_help,
        topic="the topic",
        work_dir=work_dir_help,
    )
    comments_parser.add_argument(
        "--start",
        type=dt.datetime.fromisoformat,
        help="the earliest comment; by default, now",
    )
    match_parser = add_command(
        "match",
        match,
        comment_topic="a topic",
        quote_topic="a topic",
        words=_WORDS_HELP,
        work_dir=work_dir_help,
    )
    match_parser.add_argument(
        "--complete-through",
        type=dt.datetime.fromisoformat,
        help="release facts up to this time",
    )
    match_parser.add_argument(
        "--at-once",
        action="store_true",
        help="take the first quote that fits, without waiting",
    )
    match_parser.add_argument("--lanes", default=SALT_BUCKETS, **_JOB_OPTIONS["lanes"])
    match_parser.add_argument(
        "--format", help="a Spark data source to append the facts to"
    )
    match_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for that data source",
    )
    watch_parsers = [
        add_command("watch-quotes", watch_quotes, topic="the quote topic"),
        add_command(
            "watch-mentions",
            watch_mentions,
            topic="the comment topic",
            symbols="a CSV file",
            words=_WORDS_HELP,
        ),
    ]
    for streaming_parser in (comments_parser, match_parser, *watch_parsers):
        streaming_parser.add_argument("--seconds", type=float, help=_SECONDS_HELP)
    for scoring_parser in (day_parser, match_parser, watch_parsers[1]):
        scoring_parser.add_argument("--make-scorer", **_JOB_OPTIONS["make_scorer"])

    add_command("create-table", create_table, folder="the table's folder")
    add_command("drop-table", drop_table, folder="the table's folder")
    return parser


def _get_polling_config(args: argparse.Namespace) -> PollingConfig | None:
    return PollingConfig(idle_limit=args.idle_limit) if args.live else None


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _now() -> dt.datetime:
    return dt.datetime.now(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None, microsecond=0)
