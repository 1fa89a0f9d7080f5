"""Command-line interface: ``python -m dripmeter <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dripmeter import schemas
from dripmeter.operators.campaigns import daily_snapshots
from dripmeter.plans import backfill, daily, erasure, restatement
from dripmeter.plans.store import Store
from dripmeter.queries.catalog import all_queries
from dripmeter.run_dates import format_run_date, parse_run_date
from dripmeter.session import session_builder
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.watch import read_file_stream, read_table_stream
from dripmeter.streaming import totals
from dripmeter.streaming.completions import CompletionAlerts
from dripmeter.streaming.intake import EventIngestionJob, FileIngestionJob
from dripmeter.streaming.job import MicroBatchMergeJob
from dripmeter.streaming.reminders import ReminderCandidates
from dripmeter.streaming.sessions import OpenSessions

_HISTORY_TABLES = {
    "state": schemas.USER_STATE,
    "snapshots": schemas.SNAPSHOTS,
    "events": schemas.EVENTS_SCHEMA,
    "listings": schemas.CAMPAIGN_LISTINGS,
}
_EVENT_JOBS = {
    "events": EventIngestionJob,
    "user-state": totals.LiveUserState,
    "hourly-counts": totals.HourlyCounts,
    "reminders": ReminderCandidates,
    "sessions": OpenSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except StorageError as error:
        raise SystemExit(f"dripmeter: {error}") from error


def _run_daily(options: argparse.Namespace) -> None:
    """Run the daily job for one or more dates."""
    daily.run_days(
        _open_store(options), options.date, skip_resends=options.skip_resends or None
    )


def _publish_overview(options: argparse.Namespace) -> None:
    """Publish only the campaign overview for a date."""
    daily.publish_overviews(_open_store(options), options.date)


def _restate(options: argparse.Namespace) -> None:
    """Reprocess dates with late-arriving files and show the totals that changed."""
    versions = restatement.restate(_open_store(options))
    changed = versions.where("users <> users_before OR opens <> opens_before")
    _write_or_show(changed.orderBy("as_of_date", "campaign"), options)


def _show_status(options: argparse.Namespace) -> None:
    """Show the processing status of a storage root and the dates that need attention."""
    store = _open_store(options)
    last_settled_day = store.journal.last_settled_day()
    days_by_status = {
        "state as of": [last_settled_day] if last_settled_day else [],
        "unfinished runs": store.journal.unfinished_days(),
        "skipped dates": store.journal.skipped_days(),
        "dates with late files": restatement.find_days_with_late_files(store),
    }
    for label, days in days_by_status.items():
        print(f"{label}: {' '.join(map(format_run_date, days)) or 'none'}")


def _import_history(options: argparse.Namespace) -> None:
    """Initialize a new storage root from existing Parquet tables."""
    tables = {
        name: _get_spark().read.schema(schema).parquet(getattr(options, name))
        for name, schema in _HISTORY_TABLES.items()
        if getattr(options, name)
    }
    store = _open_store(options)
    backfill.import_history(
        store, options.through, skip_resends=options.skip_resends, **tables
    )


def _erase_users(options: argparse.Namespace) -> None:
    """Rebuild a storage root at a new path without the given users, and restate its reports."""
    users = _get_spark().read.schema(schemas.ERASURE_REQUESTS).parquet(options.users)
    erasure.erase_users(
        _open_store(options), users, Location(_get_spark(), options.new_root)
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived in a folder since its last run."""
    job, stream = _build_streaming_job(options)
    job.catch_up(stream)
    _write_or_show(job.read(), options)


def _build_streaming_job(
    options: argparse.Namespace,
) -> tuple[MicroBatchMergeJob, DataFrame]:
    input_dir = Location(_get_spark(), options.watch)
    job_dir = Location(_get_spark(), options.folder)
    if options.job == "files":
        return FileIngestionJob(job_dir, input_dir), read_file_stream(input_dir)
    if options.job == "catalog":
        return totals.CampaignCatalog(job_dir), read_table_stream(
            input_dir, schemas.CAMPAIGN_LISTINGS
        )

    events = read_table_stream(input_dir, schemas.EVENTS_SCHEMA, scheduled=True)
    if options.job in _EVENT_JOBS:
        return _EVENT_JOBS[options.job](job_dir), events
    if not options.listings:
        raise SystemExit(f"dripmeter: the job {options.job} needs --listings")
    listings = (
        _get_spark().read.schema(schemas.CAMPAIGN_LISTINGS).parquet(options.listings)
    )
    if options.job == "completions":
        return CompletionAlerts(job_dir, listings), events
    return totals.LiveEngagementReport(job_dir, daily_snapshots(listings)), events


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    _write_or_show(all_queries()[options.name](_get_spark(), options.data), options)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _describe_query(options: argparse.Namespace) -> None:
    """Describe the purpose and output of a built-in query."""
    print(inspect.getdoc(all_queries()[options.name]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dripmeter")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, has_root: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_root:
            storage_group = subparser.add_mutually_exclusive_group(required=True)
            storage_group.add_argument(
                "--root", help="the storage root: any path that Spark can reach"
            )
            storage_group.add_argument("--bucket", help="short for --root gs://BUCKET")
        return subparser

    date_kwargs = {"type": _parse_date_arg, "required": True, "metavar": "yyyyMMdd"}
    output_kwargs = {
        "help": "a new folder for the whole result as Parquet; by default 20 rows are shown"
    }
    skip_resends_kwargs = {
        "action": "store_true",
        "help": "for a new root, which remembers it: count an open only on its first date",
    }

    daily_parser = add_command("daily", _run_daily)
    daily_parser.add_argument("--date", nargs="+", **date_kwargs)
    daily_parser.add_argument("--skip-resends", **skip_resends_kwargs)
    add_command("overview", _publish_overview).add_argument("--date", **date_kwargs)
    add_command("status", _show_status)

    add_command("restate", _restate).add_argument("--output", **output_kwargs)

    import_parser = add_command("import-history", _import_history)
    import_parser.add_argument(
        "--through", help="the last date that the tables cover", **date_kwargs
    )
    import_parser.add_argument("--skip-resends", **skip_resends_kwargs)
    for name in _HISTORY_TABLES:
        import_parser.add_argument(f"--{name}", metavar="PATH")

    erase_parser = add_command("erase", _erase_users)
    erase_parser.add_argument(
        "--users", required=True, metavar="PATH", help="Parquet with a userId"
    )
    erase_parser.add_argument("--new-root", required=True)

    stream_parser = add_command("stream", _run_stream, has_root=False)
    stream_parser.add_argument(
        "job", choices=["files", "catalog", *_EVENT_JOBS, "completions", "report"]
    )
    stream_parser.add_argument(
        "--watch", required=True, help="the folder in which input appears"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="for the job's tables and checkpoints"
    )
    stream_parser.add_argument(
        "--listings", metavar="PATH", help="for completions and report"
    )
    stream_parser.add_argument("--output", **output_kwargs)

    query_name_kwargs = {"choices": all_queries(), "metavar": "name"}
    query_parser = add_command("query", _run_query, has_root=False)
    query_parser.add_argument("name", **query_name_kwargs)
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    query_parser.add_argument("--output", **output_kwargs)
    add_command("list", _list_queries, has_root=False)
    add_command("describe", _describe_query, has_root=False).add_argument(
        "name", **query_name_kwargs
    )
    return parser


def _parse_date_arg(text: str) -> date:
    try:
        return parse_run_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_store(options: argparse.Namespace) -> Store:
    return Store(Location(_get_spark(), options.root or f"gs://{options.bucket}"))


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
