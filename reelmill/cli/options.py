"""Shared CLI options and helpers that build configuration objects from them."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from reelmill.model import AlsSettings
from reelmill.sources.messages import KafkaBroker, MessageFolder, MessageSource
from reelmill.streaming.runner import DEFAULT_INTERVAL, StreamOutput

OptionGroup = Callable[[ArgumentParser], object]

_FIT_OPTIONS = {"rank": int, "iterations": int, "regularization": float, "alpha": float}


def option(*flags: str, **kwargs: object) -> OptionGroup:
    """Return a callable that adds an option to a parser, forwarding to ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def location(flag: str, help_text: str, required: bool = True) -> OptionGroup:
    """Define an option that takes a path or a URI."""
    return option(flag, metavar="PATH", required=required, help=help_text)


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


MODEL = location("--model", "folder of the saved model")
REGISTRY = location("--registry", "folder of numbered models")
CATALOG = location("--catalog", "movie export or catalog table", required=False)
WATCH_TABLE = location("--watches", "the stored watch table")
EVENT_TABLES = location("--tables", "folder of the three event tables")
BACKLOG = location("--messages", "folder of Parquet message files")
OUTPUT = location("--output", "folder to write the tables to")
FORMAT = option(
    "--format", default="parquet", help="format of the event tables, such as delta"
)
TOP_N = option("-n", "--top-n", type=positive, default=10, help="length of each list")


def broker_options(parser: ArgumentParser) -> None:
    """Add options that select where messages are read from or published to."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    group.add_argument(
        "--messages", metavar="PATH", help="folder of Parquet message files"
    )
    parser.add_argument(
        "--offsets",
        default="latest",
        help="where a Kafka stream without saved progress begins",
    )


def build_message_source(options: Namespace) -> MessageSource:
    """Build the message source from the parsed ``broker_options``."""
    if options.kafka:
        return KafkaBroker(options.kafka, options.offsets)
    return MessageFolder(options.messages)


def stream_options(parser: ArgumentParser) -> None:
    """Add the output, checkpoint, trigger and partitioning options for a streaming job."""
    for add_option in (
        OUTPUT,
        location("--progress", "folder of saved progress"),
        FORMAT,
    ):
        add_option(parser)
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between commits"
    )
    parser.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    parser.add_argument(
        "--partitions", type=positive, help="shuffle and state partitions"
    )


def build_stream_output(options: Namespace) -> StreamOutput:
    """Build the output configuration from the parsed ``stream_options``."""
    return StreamOutput(
        options.output,
        options.progress,
        interval=None if options.once else options.interval,
        table_format=options.format,
        partitions=options.partitions,
    )


def fit_options(parser: ArgumentParser) -> None:
    """Add the alternating least squares (ALS) hyperparameter options."""
    for name, arg_type in _FIT_OPTIONS.items():
        default = getattr(AlsSettings, name)
        parser.add_argument(
            f"--{name}", type=arg_type, default=default, help=f"default {default}"
        )


def fit_settings(options: Namespace) -> AlsSettings:
    """Build the ALS settings from the parsed ``fit_options``."""
    return AlsSettings(**{name: getattr(options, name) for name in _FIT_OPTIONS})
