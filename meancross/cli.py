"""Command-line interface with one subcommand per job and one option per parameter of the job function."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from meancross.jobs import feeds, files, landing, queries, signals, stores
from meancross.session import session_builder

LIST_QUERIES = "list-queries"
JOBS: dict[str, Callable] = {
    "row-signal": signals.run_row_signal,
    "global-signal": signals.run_global_signal,
    "file-signal": signals.run_file_signal,
    "signal-log": signals.run_signal_log,
    "calendar-signal": signals.run_calendar_signal,
    "archive-signal": signals.run_archive_signal,
    "snapshot-signal": signals.run_snapshot_signal,
    "lifetime-signal": signals.run_lifetime_signal,
    "adjusted-signal": signals.run_adjusted_signal,
    "portfolio": signals.run_portfolio,
    "stream-calendar-signal": landing.stream_calendar_signal,
    "load-files": landing.load_files,
    "follow-file-signal": landing.follow_file_signal,
    "follow-lifetime-signal": landing.follow_lifetime_signal,
    "follow-row-signal": feeds.follow_row_signal,
    "follow-global-signal": feeds.follow_global_signal,
    "follow-snapshot-signal": feeds.follow_snapshot_signal,
    "follow-calendar-signal": feeds.follow_calendar_signal,
    "follow-latest-signal": feeds.follow_latest_signal,
    "follow-crossings": feeds.follow_crossings,
    "follow-in-order": feeds.follow_in_order,
    "follow-first-seen": feeds.follow_first_seen,
    "generate-bars": files.generate_bars,
    "generate-feed": files.generate_feed,
    "export-bars": files.export_bars,
    "export-archive": files.export_archive,
    "export-windows": files.export_windows,
    "sort-out-lines": files.sort_out_lines,
    "merge-bars": stores.merge_bars,
    "refresh-signals": stores.refresh_signals,
    "compact-bars": stores.compact_bars,
    "compact-signals": stores.compact_signals,
    "run-query": queries.run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    parser = argparse.ArgumentParser(
        prog="meancross", description="Moving-average signals over price bars."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        field.default,
                        field.metadata["help"],
                    )
            else:
                _add_option(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    parameter.default,
                    "default: %(default)r",
                )
    subparsers.add_parser(
        LIST_QUERIES, help="List the ready-made queries and what each of them answers."
    )
    return parser


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    arg_type: type,
    default: object,
    help_text: str,
) -> None:
    type_kwargs = {
        int: {"type": int},
        str: {"type": str},
        bool: {"action": "store_true"},
    }.get(arg_type, {"nargs": "+"})
    default_kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": help_text}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    if job_name == LIST_QUERIES:
        for query_name, query in queries.discover_queries().items():
            print(f"{query_name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meancross").setLevel(logging.INFO)
    for parameter in _parameters(JOBS[job_name]):
        if dataclasses.is_dataclass(config_cls := parameter.annotation):
            options[parameter.name] = config_cls(
                *(options.pop(field.name) for field in dataclasses.fields(config_cls))
            )
    JOBS[job_name](session_builder(f"meancross {job_name}").getOrCreate(), **options)
