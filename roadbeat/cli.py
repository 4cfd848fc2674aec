"""Command-line interface with one subcommand per job. Help comes from handler docstrings, options from ``OPTIONS``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadbeat.errors import DataError
from roadbeat.jobs import archive, feature_tables, publishing
from roadbeat.models import delay, evaluation
from roadbeat.operators.responses import summarize_responses
from roadbeat.operators.validation import valid_readings
from roadbeat.plans.catalog import all_plans
from roadbeat.session import build_session
from roadbeat.sources import schemas
from roadbeat.sources.message_log import (
    DEFAULT_TOPIC,
    FolderLog,
    KafkaLog,
    MessageLog,
    StartPosition,
)
from roadbeat.sources.sinks import ConsoleSink, FolderSink, Sink
from roadbeat.sources.tables import stream_parquet
from roadbeat.streaming import history, ingest, latest, scoring, windows
from roadbeat.streaming.ordered import OrderedQuery
from roadbeat.streaming.running import BACKLOG

logger = logging.getLogger(__name__)

KAFKA_PREFIX = "kafka://"


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Date options for plans, keyed by parameter name. Each takes ISO dates or timestamps, in UTC unless an offset is given.
PLAN_DATES = {
    "split": {"help": "a model learns from the events before this time"},
    "old_until": {"help": "the served model learns from the events before this time"},
    "new_until": {"help": "its challenger learns from the events before this time"},
    "fold_starts": {
        "nargs": "+",
        "help": "the times at which the folds of a backtest start",
    },
    "cutoffs": {
        "nargs": "+",
        "help": "the landing times at which a feed is split into deliveries",
    },
}
DATE_OPTIONS = {
    f"--{name.replace('_', '-')}": {"type": instant, "metavar": "DATE", **option}
    for name, option in PLAN_DATES.items()
}
OPTIONS = {
    **DATE_OPTIONS,
    "--log": {
        "required": True,
        "help": f"the message log: {KAFKA_PREFIX}HOST:PORT or a Parquet folder",
    },
    "--topic": {
        "help": f"its topic (default: {DEFAULT_TOPIC}; a folder is read whole)"
    },
    "--responses": {"required": True, "help": "Parquet table of landed responses"},
    "--readings": {"required": True, "help": "Parquet table of raw readings"},
    "--segments": {"required": True, "help": "Parquet register of road segments"},
    "--features": {"required": True, "help": "folder of 10-minute features"},
    "--training": {"required": True, "help": "folder of the training table"},
    "--inputs": {"required": True, "help": "folder that live-features writes"},
    "--model": {"required": True, "help": "location of the delay model"},
    "--tables": {"required": True, "help": "folder that holds the input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--quarantine": {
        "required": True,
        "help": "folder for the rows that are set aside",
    },
    "--checkpoint": {
        "help": "folder from which the job resumes; a job that only prints needs none"
    },
    "--sink": {"help": "folder to write to (default: the console)"},
    "--every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "interval between batches",
    },
    "--backlog": {"action": "store_true", "help": "take what is there now, then stop"},
    "--lateness": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "how late a row may come (default: 600)",
    },
    "--finish": {
        "action": "store_true",
        "help": "with --backlog: the stream has ended, so hold nothing back",
    },
    "--start": {
        "choices": [start.value for start in StartPosition],
        "default": "latest",
        "help": "where a first run begins",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid body under status 200",
    },
    "--zone": {"default": "UTC", "help": "time zone of the model's hour of day"},
    "--settings": {
        "help": "file of tuned model settings (default: 100 trees of depth 5)"
    },
    "--delivery": {"required": True, "type": int, "help": "number of this delivery"},
    "plan": {
        "choices": list(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
}
STREAM_OPTIONS = ("--checkpoint", "--every", "--backlog")
LOG_STREAM_OPTIONS = ("--log", "--topic", "--sink", *STREAM_OPTIONS)
ORDERED_STREAM_OPTIONS = ("--output", *STREAM_OPTIONS, "--lateness", "--finish")

# A command handler returns an exit code, the streaming queries it started, or None.
Command = Callable[
    [SparkSession, Namespace],
    int | StreamingQuery | list[StreamingQuery] | OrderedQuery | None,
]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("check", "--responses", "--quarantine")
def _check(spark, args):
    """Summarize response outcomes and quarantine failed responses. Exits with 1 if any failed."""
    responses_df = _table(spark, args.responses, schemas.RESPONSES)
    summarize_responses(responses_df).show(truncate=False)
    return int(publishing.check_responses(responses_df, args.quarantine).total > 0)


@command("publish", "--responses", "--log", "--topic", "--quarantine", "--strict")
def _publish(spark, args):
    """Publish a table of responses as messages."""
    responses_df = _table(spark, args.responses, schemas.RESPONSES)
    publishing.publish_responses(
        responses_df, _build_message_log(args), args.quarantine, args.strict
    )


@command(
    "publish-stream",
    "--responses",
    "--log",
    "--topic",
    "--quarantine",
    "--strict",
    *STREAM_OPTIONS,
)
def _publish_stream(spark, args):
    """Publish responses as they arrive."""
    responses_df = stream_parquet(spark, args.responses, schemas.RESPONSES)
    quarantine_sink = FolderSink(args.quarantine)
    return ingest.start_publishing(
        responses_df,
        _build_message_log(args),
        quarantine_sink,
        args.checkpoint,
        strict=args.strict,
        **_get_stream_options(args),
    )


@command("replay", "--readings", "--log", "--topic")
def _replay(spark, args):
    """Publish archived readings as messages."""
    publishing.replay_readings(_load_readings(spark, args), _build_message_log(args))


@command("ingest", *LOG_STREAM_OPTIONS)
def _ingest(spark, args):
    """Stream the message log from the beginning as typed readings."""
    return ingest.start_ingest(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("clean", *LOG_STREAM_OPTIONS, "--start")
def _clean(spark, args):
    """Clean, deduplicate and label the message stream."""
    return ingest.start_cleaning(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        first_start=args.start,
        **_get_stream_options(args),
    )


@command("deduplicate", *LOG_STREAM_OPTIONS, "--lateness")
def _deduplicate(spark, args):
    """Drop redelivered records, with bounded state."""
    return ingest.start_deduplication(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("quarantine", *LOG_STREAM_OPTIONS)
def _quarantine(spark, args):
    """Quarantine the messages that other jobs discard, with the rejection reason."""
    return ingest.start_quarantine(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("features", *LOG_STREAM_OPTIONS, "--lateness")
def _features(spark, args):
    """Aggregate the message stream into 10-minute features per point."""
    return windows.start_features(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command(
    "responses-to-features",
    "--responses",
    "--log",
    "--topic",
    "--output",
    "--quarantine",
    "--checkpoint",
)
def _responses_to_features(spark, args):
    """Publish new responses, then update the 10-minute features."""
    responses_df = stream_parquet(spark, args.responses, schemas.RESPONSES)
    features_sink = FolderSink(args.output)
    quarantine_sink = FolderSink(args.quarantine)
    windows.run_responses_to_features(
        responses_df,
        _build_message_log(args),
        features_sink,
        quarantine_sink,
        args.checkpoint,
    )


@command("sliding", *LOG_STREAM_OPTIONS, "--lateness")
def _sliding(spark, args):
    """Stream features per point over 30-minute windows that slide every 10 minutes."""
    return windows.start_sliding_features(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("sessions", *LOG_STREAM_OPTIONS, "--lateness")
def _sessions(spark, args):
    """Stream the completed sessions of each poller."""
    return windows.start_polling_sessions(
        spark,
        _build_message_log(args),
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("districts", *LOG_STREAM_OPTIONS, "--segments", "--lateness")
def _districts(spark, args):
    """Stream a congestion index per district."""
    segments_df = _table(spark, args.segments, schemas.SEGMENTS)
    return windows.start_district_index(
        spark,
        _build_message_log(args),
        segments_df,
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("deviations", *LOG_STREAM_OPTIONS, "--readings", "--lateness")
def _deviations(spark, args):
    """Compare live speeds with each point's historical baseline."""
    valid_df = valid_readings(_load_readings(spark, args))
    return windows.start_baseline_deviation(
        spark,
        _build_message_log(args),
        valid_df,
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("trailing", "--log", "--topic", *ORDERED_STREAM_OPTIONS)
def _trailing(spark, args):
    """Compute trailing 10-minute features for each live message."""
    return history.start_trailing_features(
        spark,
        _build_message_log(args),
        args.output,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("alerts", "--readings", *ORDERED_STREAM_OPTIONS)
def _alerts(spark, args):
    """Raise and clear standstill alerts as readings arrive."""
    return history.start_standstill_alerts(
        _stream_readings(spark, args),
        args.output,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("spillbacks", "--readings", "--segments", *ORDERED_STREAM_OPTIONS)
def _spillbacks(spark, args):
    """Detect standstills that spread to upstream road segments."""
    segments_df = _table(spark, args.segments, schemas.SEGMENTS)
    return history.start_spillback_detection(
        _stream_readings(spark, args),
        segments_df,
        args.output,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("conditions", "--readings", "--output", *STREAM_OPTIONS)
def _conditions(spark, args):
    """Maintain a table of each point's current traffic condition."""
    table = latest.LatestTable(spark, args.output)
    return latest.start_latest_conditions(
        _stream_readings(spark, args),
        table,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("load", "--readings", "--output", "--quarantine")
def _load(spark, args):
    """Load distinct valid readings into a table partitioned by date."""
    archive.load_validated(_load_readings(spark, args), args.output, args.quarantine)


@command("backfill", "--readings", "--output")
def _backfill(spark, args):
    """Rebuild the 10-minute feature table from archived readings."""
    feature_tables.backfill_features(_load_readings(spark, args), args.output)


@command("merge", "--readings", "--delivery", "--output")
def _merge(spark, args):
    """Merge one delivery of readings into a stored feature table."""
    feature_tables.MergedFeatureTable(spark, args.output).merge(
        _load_readings(spark, args), args.delivery
    )


@command("compact", "--features", "--output")
def _compact(spark, args):
    """Compact a feature table into larger files, partitioned by date."""
    feature_tables.compact_features(spark, args.features, args.output)


@command("roll-up", "--features", "--output")
def _roll_up(spark, args):
    """Write hourly and daily feature tables."""
    feature_tables.write_rollups(spark, args.features, args.output)


@command("training-table", "--readings", "--output", "--zone")
def _training_table(spark, args):
    """Write the training table for the delay model."""
    delay.write_training_table(_load_readings(spark, args), args.output, args.zone)


@command("train", "--training", "--model", "--settings")
def _train(spark, args):
    """Train the delay model and save it."""
    boosting_params = (
        evaluation.load_settings(spark, args.settings)
        if args.settings
        else delay.BoostingParams()
    )
    delay.train(spark, args.training, args.model, boosting_params)


@command("predict", "--model", "--training", "--sink", *STREAM_OPTIONS)
def _predict(spark, args):
    """Score the files of a training table as they arrive."""
    return scoring.start_feature_scoring(
        spark,
        args.model,
        args.training,
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("score-messages", "--model", "--log", "--topic", *ORDERED_STREAM_OPTIONS)
def _score_messages(spark, args):
    """Predict the traffic delay for live messages."""
    return scoring.start_message_scoring(
        spark,
        args.model,
        _build_message_log(args),
        args.output,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("live-features", "--log", "--topic", *ORDERED_STREAM_OPTIONS)
def _live_features(spark, args):
    """Write the delay model's input features for live messages to a folder."""
    return scoring.start_feature_writer(
        spark,
        _build_message_log(args),
        args.output,
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("score-folder", "--model", "--inputs", "--sink", *STREAM_OPTIONS)
def _score_folder(spark, args):
    """Stream the output of live-features and predict the traffic delay for each row."""
    return scoring.start_folder_scoring(
        spark,
        args.model,
        args.inputs,
        _build_sink(args),
        args.checkpoint,
        **_get_stream_options(args),
    )


@command("run", "plan", "--tables", "--sink", *DATE_OPTIONS)
def _run(spark, args):
    """Run a predefined report or plan over a folder of tables."""
    result_df = all_plans()[args.plan](spark, args.tables, **_get_date_options(args))
    if args.sink:
        result_df.write.parquet(args.sink)
    else:
        result_df.show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadbeat", description="Spark jobs for polled road speeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def parse(argv: Sequence[str] | None) -> Namespace:
    parser = build_parser()
    args = parser.parse_args(argv)
    uses_console_sink = "sink" in args and not args.sink
    if "checkpoint" in args and not args.checkpoint and not uses_console_sink:
        parser.error(f"{args.command} needs --checkpoint to write each row once")
    if "plan" in args and (
        unsupported := _get_date_options(args).keys()
        - inspect.signature(all_plans()[args.plan]).parameters
    ):
        parser.error(
            f"{args.plan} does not take the dates {', '.join(sorted(unsupported))}"
        )
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command to completion and return its exit code."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadbeat").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"roadbeat {args.command}")
    handler, _ = COMMANDS[args.command]
    try:
        result = handler(spark, args)
    except DataError as error:
        logger.error("%s", error)
        return 1
    match result:
        case int():
            return result
        case OrderedQuery() if args.finish:
            result.finish()
        case OrderedQuery():
            result.query.awaitTermination()
        case StreamingQuery():
            result.awaitTermination()
        case list():
            # Poll each query with a short timeout so that a failure in any of them ends the command.
            while not all([query.awaitTermination(1) for query in result]):
                pass
    return 0


def _build_message_log(args: Namespace) -> MessageLog:
    if args.log.startswith(KAFKA_PREFIX):
        return KafkaLog(
            args.log.removeprefix(KAFKA_PREFIX), args.topic or DEFAULT_TOPIC
        )
    return FolderLog(args.log, args.topic)


def _build_sink(args: Namespace) -> Sink:
    return FolderSink(args.sink) if args.sink else ConsoleSink()


def _get_stream_options(args: Namespace) -> dict[str, object]:
    """Return the trigger and lateness options, omitting unset ones so that the job's defaults apply."""
    options = {
        "trigger": BACKLOG if args.backlog else args.every,
        "lateness": getattr(args, "lateness", None),
    }
    return {name: value for name, value in options.items() if value is not None}


def _get_date_options(args: Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in PLAN_DATES if getattr(args, name)}


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return _table(spark, args.readings, schemas.READINGS)


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.readings, schemas.READINGS)
