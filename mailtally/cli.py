"""Command-line interface to refresh tables, print reports, and run streams or named queries."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailtally import catalog
from mailtally.functions.dates import ALL_DAYS, DateRange
from mailtally.operators.contacts import map_columns, require_columns
from mailtally.operators.slices import SliceFilter
from mailtally.plans.database import refresh_database
from mailtally.plans.refresh import RefreshOptions, refresh
from mailtally.plans.removal import summarise_removal, remove_addresses
from mailtally.reports.filtered import FilteredReport, read_slice
from mailtally.reports.history import HistoryReport
from mailtally.schemas import DETAIL, DIMENSIONS, HISTORY, METRIC_TABLES
from mailtally.session import build_session
from mailtally.settings import Settings, SettingsError
from mailtally.sources.csv_files import csv_table, export_csv
from mailtally.sources.detail import TARGET_FILE_BYTES, append_detail, compact_months
from mailtally.sources.jdbc import Database
from mailtally.sources.store import Snapshot, SnapshotStore
from mailtally.sources.tables import INPUT_SCHEMAS
from mailtally.streaming import aggregates
from mailtally.streaming.corrections import Corrections
from mailtally.streaming.daily import DailyMetrics
from mailtally.streaming.ingest import DetailIngest
from mailtally.streaming.runner import StateStoreConfig, read_parquet_stream

SessionFactory = Callable[[], SparkSession]

STREAM_JOBS = {
    "daily-metrics": DailyMetrics,
    "ingest-detail": DetailIngest,
    "email-history": aggregates.AddressHistory,
    "new-addresses": aggregates.NewAddresses,
    "top-domains": aggregates.TopDomains,
    "agency-windows": aggregates.AgencyWindows,
    "repeat-bursts": aggregates.RepeatBursts,
    "corrections": Corrections,
}


def main(
    argv: Sequence[str] | None = None,
    environment: Mapping[str, str] = os.environ,
    session: SessionFactory = build_session,
) -> int:
    """Run one command and return its exit code.

    Arguments and settings are validated before Spark starts and before anything is written.
    """
    args = _parser().parse_args(argv)
    try:
        args.run(args, Settings.load(environment, args.settings), session)
    except (ValueError, AnalysisException) as error:
        print(f"mailtally: error: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print(
            "mailtally: interrupted; the same command can be run again", file=sys.stderr
        )
        return 130
    return 0


def _refresh(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    source = settings.required("SOURCE")
    root = settings.required("STORE")
    is_jdbc = source.startswith("jdbc:")
    source_table = settings.required("SOURCE_TABLE") if is_jdbc else None
    date_range = ALL_DAYS if args.full_rebuild else DateRange(args.start, args.end)
    if date_range.is_reversed():
        raise SettingsError("--start is later than --end")
    if args.replace and (is_jdbc or date_range != ALL_DAYS):
        raise SettingsError("--replace needs a full rebuild from a Parquet source")
    options = RefreshOptions(
        days=date_range,
        mapping=settings.column_mapping(),
        lifetime_history=args.lifetime_history,
        replace=args.replace,
        null_is_empty=args.null_is_empty,
    )
    spark = session()
    store = SnapshotStore(spark, root, settings.optional("NAMESPACE"))
    if is_jdbc:
        database = Database(spark, source, settings.jdbc_properties())
        split_column = settings.optional("SPLIT_COLUMN")
        snapshot = refresh_database(
            database, source_table, store, options, split_column
        )
    else:
        snapshot = refresh(spark.read.parquet(source), store, options)
    print(f"Published snapshot {snapshot.version} in {store.root}", file=sys.stderr)
    print(f"Dropped {snapshot.notes['undated_rows']} rows as undated", file=sys.stderr)


def _append(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    mapping = settings.column_mapping()
    store = _open_store(settings, session)
    append_detail(map_columns(store.spark.read.parquet(args.contacts), mapping), store)


def _compact(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    compact_months(_open_store(settings, session), args.target_mib << 20)


def _remove(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    before = _load_published_snapshot(settings, session)
    store = _open_store(settings, session)
    addresses = require_columns(store.spark.read.parquet(args.addresses), ["email"])
    _print_json(
        summarise_removal(before, remove_addresses(addresses, store)).filter(
            "removed_rows > 0"
        )
    )


def _report(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    if args.detail:
        raw_df = session().read.parquet(args.detail)
        detail_df = map_columns(
            raw_df, settings.column_mapping(), carry=DETAIL.partition_by
        )
    else:
        detail_df = _load_published_snapshot(settings, session).read(DETAIL)
    slice_filter = SliceFilter(
        DateRange(args.start, args.end),
        literal=args.literal,
        **{dimension: getattr(args, dimension) for dimension in DIMENSIONS},
    )
    slice_filter.require_well_formed(detail_df.sparkSession)
    _print_json(
        FilteredReport(
            read_slice(detail_df, slice_filter), args.null_is_empty
        ).as_rows()
    )


def _history(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    report = HistoryReport.of(_load_published_snapshot(settings, session))
    _print_json(report.as_rows() if args.page is None else report.page(args.page))


def _export_csv(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    snapshot = _load_published_snapshot(settings, session)
    tables = {table: snapshot.read(table) for table in METRIC_TABLES}
    exported = export_csv(tables, SnapshotStore(snapshot.spark, args.output))
    for table in METRIC_TABLES:
        print(*exported.folders_of(csv_table(table)))


def _import(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    store, tables = _open_store(settings, session), {}
    for table in METRIC_TABLES:
        df = store.spark.read.parquet(getattr(args, table.name))
        tables[table] = require_columns(df, [*table.keys, *table.values]).to(
            table.schema
        )
    store.publish(tables)


def _stream(
    args: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    job_class = STREAM_JOBS[args.job]
    if issubclass(job_class, aggregates.HistoryStream):
        history = _load_published_snapshot(settings, session).read(HISTORY)
        job = job_class(history.sparkSession, args.folder, history)
    else:
        job = job_class(session(), args.folder)
    stream_df = read_parquet_stream(job.spark, args.inbox, INPUT_SCHEMAS[job.reads])
    state_config = StateStoreConfig(args.state_partitions)
    if args.every:
        job.start(stream_df, state_config, processingTime=args.every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df, state_config)
        _write_or_show(job.result(), args.output)


def _folders(
    _: argparse.Namespace, settings: Settings, session: SessionFactory
) -> None:
    print(json.dumps(_load_published_snapshot(settings, session).folders, indent=1))


def _unused(_: argparse.Namespace, settings: Settings, session: SessionFactory) -> None:
    root = settings.required("STORE")
    for folder in SnapshotStore(session(), root).unused_folders():
        print(folder)


def _list(*_: object) -> None:
    for name, query in catalog.all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace, _: Settings, session: SessionFactory) -> None:
    query = catalog.all_queries().get(args.name)
    if query is None:
        raise SettingsError(f"There is no query {args.name!r}; see the command 'list'")
    _write_or_show(query(session(), args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _open_store(settings: Settings, session: SessionFactory) -> SnapshotStore:
    root = settings.required("STORE")
    return SnapshotStore(session(), root, settings.optional("NAMESPACE"))


def _load_published_snapshot(settings: Settings, session: SessionFactory) -> Snapshot:
    root = settings.required("STORE")
    snapshot = SnapshotStore(session(), root).current()
    if not snapshot.version:
        raise SettingsError(
            f"Nothing has been published in {root}; run a refresh first"
        )
    return snapshot


def _print_json(report: DataFrame) -> None:
    """Collect and print a report as JSON lines. Its size is independent of the contact count."""
    for (line,) in report.selectExpr("to_json(struct(*))").collect():
        print(line)


def _parse_date_bound(text: str) -> date:
    try:
        bound = (
            datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)
        )
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date such as 2025-09-30"
        ) from None
    if isinstance(bound, datetime) and bound.tzinfo:
        raise argparse.ArgumentTypeError(
            "creation times have no zone, so a bound cannot have one"
        )
    return bound


def _parse_page_number(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a page number; the first page is 0"
        )
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--settings", metavar="FILE", help="a file of NAME=value lines"
        )
        command.set_defaults(run=handler)
        return command

    def add_flag(command: argparse.ArgumentParser, name: str, summary: str) -> None:
        command.add_argument(name, action="store_true", help=summary)

    def add_date_range(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--start", type=_parse_date_bound, help="first day, or an exact time"
        )
        command.add_argument(
            "--end",
            type=_parse_date_bound,
            help="last day, taken whole, or an exact time",
        )

    command = add_command(
        "refresh", _refresh, "recompute and publish the five derived tables"
    )
    add_date_range(command)
    add_flag(
        command, "--full-rebuild", "use all contacts, whatever --start and --end say"
    )
    add_flag(
        command, "--replace", "drop stored metric rows that the source no longer yields"
    )
    add_flag(
        command,
        "--lifetime-history",
        "count addresses over all contacts, not the range",
    )
    add_flag(
        command, "--null-is-empty", "count a null email as empty instead of invalid"
    )

    command = add_command(
        "report", _report, "print the report on a filtered slice of the detail rows"
    )
    add_date_range(command)
    for dimension in DIMENSIONS:
        command.add_argument(f"--{dimension}", metavar="PATTERN")
    add_flag(command, "--literal", "read the patterns as plain text")
    add_flag(
        command, "--null-is-empty", "count a null email as empty instead of invalid"
    )
    command.add_argument(
        "--detail", metavar="FOLDER", help="a year=/month= tree outside the store"
    )

    command = add_command(
        "history", _history, "print the historical report from the metric tables"
    )
    command.add_argument(
        "--page",
        type=_parse_page_number,
        help="print just this page of addresses, from 0",
    )

    command = add_command("export-csv", _export_csv, "export the metric tables as CSV")
    command.add_argument("output", help="the folder that receives the export")

    command = add_command(
        "import", _import, "start a store from existing Parquet metric tables"
    )
    for table in METRIC_TABLES:
        command.add_argument(table.name, help=f"the path of the {table.name} table")

    command = add_command(
        "append", _append, "add a load of contacts to the detail table"
    )
    command.add_argument("contacts", help="the Parquet path of the load")

    command = add_command(
        "compact", _compact, "merge the small files of the detail table's months"
    )
    command.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20, metavar="N"
    )

    command = add_command(
        "remove", _remove, "take withdrawn addresses out of the published tables"
    )
    command.add_argument("addresses", help="a Parquet table with the column email")

    command = add_command(
        "stream", _stream, "run a stream job on the Parquet files that land in a folder"
    )
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inbox", help="the folder in which the feed's files land")
    command.add_argument(
        "folder", help="the job's checkpoints and output; reuse it to resume"
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    mode_group.add_argument(
        "--output", help="a new folder for the result after catching up"
    )
    command.add_argument(
        "--state-partitions", type=int, metavar="N", help="for the first start"
    )

    add_command(
        "folders",
        _folders,
        "print where the current tables lie, for readers without this library",
    )
    add_command(
        "unused",
        _unused,
        "list the store's folders that the current snapshot does not use",
    )
    add_command("list", _list, "list the named queries")

    command = add_command("query", _query, "run a named query over a data folder")
    command.add_argument("name")
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.add_argument(
        "--output", help="a new folder for the result; else a preview is shown"
    )
    return parser
