"""Run jobs, single steps and streams from the command line."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from splitmart.catalog import JOBS, REPORTING_STEPS, STEPS, STREAMS
from splitmart.errors import SettingsError, SplitmartError
from splitmart.plans.shop import ShopContext
from splitmart.session import build_session, tune_shuffle_partitions
from splitmart.settings import DEFAULTS, load_settings
from splitmart.sources.files import read_with_schema_of


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("splitmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except SplitmartError as error:
        print(f"splitmart: {error}", file=sys.stderr)
        return 1
    return 0


def _list_command(_: Namespace) -> None:
    for heading, registry in (("Jobs", JOBS), ("Steps", STEPS), ("Streams", STREAMS)):
        print(heading)
        for name, item in registry.items():
            print(f"  {name}: {item.__doc__.splitlines()[0]}")


def _run_command(options: Namespace) -> None:
    shop = _build_shop(options, needs_output=False)
    result = JOBS[options.job](shop.spark, shop.data_dir, shop.settings)
    if options.save:
        result.write.parquet(options.save)
        result = read_with_schema_of(result, options.save)
    result.show(options.rows, truncate=False)


def _steps_command(options: Namespace) -> None:
    shop = _build_shop(options, needs_output=True)
    for name in options.steps:
        result = STEPS[name](shop)
        if name in REPORTING_STEPS:
            result.show(truncate=False)


def _follow_command(options: Namespace) -> None:
    table = STREAMS[options.stream](_build_shop(options, needs_output=True))
    table.following(
        options.inbox, options.every, options.max_bytes
    ).start().awaitTermination()


def _build_shop(options: Namespace, needs_output: bool) -> ShopContext:
    settings = load_settings(options.settings) if options.settings else DEFAULTS
    settings = replace(settings, output_dir=options.output or settings.output_dir)
    if needs_output and not settings.output_dir:
        raise SettingsError(
            "give --output, or set output_dir, to say where the tables are kept"
        )
    spark = build_session()
    tune_shuffle_partitions(spark, options.data)
    return ShopContext(spark, options.data, settings)


def _build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--data", required=True, help="folder of the source tables or CSV feeds"
    )
    shared.add_argument("--output", help="folder of the tables that are written")
    shared.add_argument(
        "--settings", help="TOML file that overrides the default settings"
    )

    parser = ArgumentParser(prog="splitmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="describe what can be run").set_defaults(
        command=_list_command
    )

    run = commands.add_parser(
        "run", parents=[shared], help="run a job and show its result"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--rows", type=int, default=20, help="number of rows to show")
    run.add_argument("--save", help="new folder for the whole result as Parquet")
    run.set_defaults(command=_run_command)

    steps = commands.add_parser(
        "steps", parents=[shared], help="run steps on stored tables"
    )
    steps.add_argument("steps", nargs="+", choices=STEPS, metavar="step")
    steps.set_defaults(command=_steps_command)

    follow = commands.add_parser(
        "follow", parents=[shared], help="keep a streaming table current"
    )
    follow.add_argument("stream", choices=STREAMS, metavar="stream")
    follow.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    follow.add_argument(
        "--every", help="how often to look, such as '1 minute'; by default once"
    )
    follow.add_argument("--max-bytes", type=int, help="most input for one batch")
    follow.set_defaults(command=_follow_command)
    return parser
