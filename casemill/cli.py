"""Load, audit and analyse crime reports.

Spark's own settings, such as the master and spark.checkpoint.dir, come from spark-submit.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casemill.analytics.live_dashboard import build_dashboard_panels
from casemill.model.star import BASE_REPORTS, LINKS, REPORTS, STAR_TABLES
from casemill.plans import corrections, exports, publishing
from casemill.plans.star_load import load_batch
from casemill.queries.catalog import all_queries
from casemill.queries.data_folder import write_snapshot
from casemill.sources.csv_exports import read_export_lines
from casemill.sources.database import Database
from casemill.sources.line_stream import read_line_stream
from casemill.sources.table_store import TableStore
from casemill.sources.warehouse import Warehouse
from casemill.streaming import dashboard, feed_health, landing
from casemill.streaming.replay import StreamingJob, replay
from casemill.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER
from casemill.streaming.star_load import start_star_load


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    args.run(args)


def stream_load(args: Namespace) -> None:
    """Stream JSON reports into the warehouse."""
    quarantine = _open_quarantine(args)
    _run_stream(
        args,
        partial(start_star_load, target=_open_warehouse(args), quarantine=quarantine),
    )


def stream_archive(args: Namespace) -> None:
    """Land the stream's lines untouched, in a folder per day."""
    _run_stream(args, partial(landing.start_line_archive, path=args.output))


def stream_victims(args: Namespace) -> None:
    """Append the cleaned records of the victim feed to a Parquet table."""
    _run_stream(args, partial(landing.start_victim_records, path=args.output))


def stream_health(args: Namespace) -> None:
    """Keep hourly figures on the feed's volume and defects."""
    store = TableStore(_get_spark(), args.output)
    _run_stream(args, partial(feed_health.start_feed_health, store=store))


def stream_dashboard(args: Namespace) -> None:
    """Keep the dashboard counts current. The first run starts them from the warehouse."""
    store = TableStore(_get_spark(), args.output)
    if not store.version.number:
        star = _open_existing_warehouse(args)
        dashboard.seed_dashboard(store, star.read(REPORTS), star.read(LINKS))
    _run_stream(args, partial(dashboard.start_dashboard_refresh, store=store))


def load(args: Namespace) -> None:
    """Load a Parquet batch of parsed records into the warehouse."""
    quarantine = _open_quarantine(args)
    load_batch(_get_spark().read.parquet(args.input), _open_warehouse(args), quarantine)


def backfill(args: Namespace) -> None:
    """Load a folder of CSV exports into the warehouse, in the order of the files' names."""
    quarantine = _open_quarantine(args)
    lines = read_export_lines(_get_spark(), args.input)
    exports.backfill_star(lines, _open_warehouse(args), quarantine, args.separator)


def csv_to_parquet(args: Namespace) -> None:
    """Clean a folder of CSV exports and store it as Parquet."""
    convert = (
        exports.convert_by_header if args.by_header else exports.convert_to_parquet
    )
    print(convert(_get_spark(), args.input, args.output, separator=args.separator))


def csv_to_json(args: Namespace) -> None:
    """Turn a folder of CSV exports into JSON lines for the streaming jobs."""
    lines = read_export_lines(_get_spark(), args.input)
    exports.convert_to_json_lines(lines, args.output, args.separator)


def publish(args: Namespace) -> None:
    """Store the warehouse's reports as plain Parquet, in folders by year and month."""
    reports = _open_existing_warehouse(args).read(REPORTS)
    publishing.publish_reports(BASE_REPORTS.conform(reports), args.output)


def snapshot(args: Namespace) -> None:
    """Write the warehouse's tables into a data folder, for queries to run on."""
    write_snapshot(_open_existing_warehouse(args), args.output)


def compact(args: Namespace) -> None:
    """Rewrite a Parquet warehouse so that reading it needs no merge. Stop its loads first."""
    _open_existing_store(args.input).compact(*STAR_TABLES)


def list_unused(args: Namespace) -> None:
    """List the folders of a Parquet warehouse that its latest version no longer needs."""
    for folder in _open_existing_store(args.input).unused_folders():
        print(folder)


def replay_archive(args: Namespace) -> None:
    """Load the lines of an archive into the warehouse, in the order in which they first came."""
    job = partial(
        start_star_load, quarantine=_open_quarantine(args), target=_open_warehouse(args)
    )
    lines = landing.renumber_lines(_read_archive(args))
    replay(lines, "line_id", job, deliveries=1)


def withdraw(args: Namespace) -> None:
    """Take the lines of a period out of a Parquet warehouse again. Stop its loads first."""
    warehouse = _open_existing_store(args.input)
    lines = _read_archive(args)
    period = (args.start, args.end)
    account = corrections.roll_back_delivery(
        warehouse, lines, *period, args.before_feed
    )
    _show_or_write(account, args)


def recover(args: Namespace) -> None:
    """Load the rejected lines of a Parquet warehouse whose keys were only misspelled."""
    warehouse = _open_existing_store(args.input)
    lines = _read_archive(args)
    _show_or_write(corrections.recover_lines(warehouse, lines), args)


def panels(args: Namespace) -> None:
    """Answer the dashboard's six questions from a Parquet warehouse, even while it is loaded."""
    _show_or_write(
        build_dashboard_panels(_get_spark(), _open_existing_store(args.input).root),
        args,
    )


def query(args: Namespace) -> None:
    """Run a query on a data folder or a live Parquet warehouse."""
    function = all_queries()[args.name]
    if args.model_path:
        if "model_path" not in inspect.signature(function).parameters:
            raise SystemExit(f"{args.name} saves no model")
        function = partial(function, model_path=args.model_path)
    _show_or_write(function(_get_spark(), args.data_dir), args)


def list_queries(_args: Namespace) -> None:
    """List the queries and what they return."""
    for name, function in all_queries().items():
        print(f"{name:29}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="casemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_arguments in groups:
            add_arguments(command)

    add(stream_load, _stream_arguments, _warehouse_arguments, _quarantine_argument)
    add(stream_archive, _stream_arguments, _output_argument)
    add(stream_victims, _stream_arguments, _output_argument)
    add(stream_health, _stream_arguments, _output_argument)
    add(stream_dashboard, _stream_arguments, _warehouse_arguments, _output_argument)
    add(load, _input_argument, _warehouse_arguments, _quarantine_argument)
    add(backfill, _csv_arguments, _warehouse_arguments, _quarantine_argument)
    add(csv_to_parquet, _csv_arguments, _output_argument, _layout_argument)
    add(csv_to_json, _csv_arguments, _output_argument)
    add(publish, _warehouse_arguments, _output_argument)
    add(snapshot, _warehouse_arguments, _output_argument)
    add(compact, _input_argument)
    add(list_unused, _input_argument)
    add(replay_archive, _archive_argument, _warehouse_arguments, _quarantine_argument)
    add(
        withdraw,
        _input_argument,
        _archive_argument,
        _period_arguments,
        _result_argument,
    )
    add(recover, _input_argument, _archive_argument, _result_argument)
    add(panels, _input_argument, _result_argument)
    add(query, _query_arguments, _result_argument)
    add(list_queries)
    return parser


def _input_argument(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="the folder to read")


def _output_argument(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="the folder to write")


def _csv_arguments(parser: ArgumentParser) -> None:
    _input_argument(parser)
    parser.add_argument(
        "--separator", default=",", help="between fields (default: a comma)"
    )


def _stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", default="text", help="text (the default), socket or parquet"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="an option of the source, such as path, maxFilesPerTrigger, host or port",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for the job's progress"
    )
    parser.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"the time between batches (default: {DEFAULT_TRIGGER}), or {AVAILABLE_NOW}",
    )


def _warehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="a folder, or the JDBC URL of a database")
    parser.add_argument(
        "--jdbc-properties",
        type=_settings_file,
        metavar="FILE",
        help="a local file with lines such as user=NAME and password=SECRET",
    )


def _quarantine_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="the folder for rejects (default: the warehouse's)"
    )


def _query_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see list-queries"
    )
    parser.add_argument("data_dir", help="the folder with the query's input tables")
    parser.add_argument("--model-path", help="a new folder for the fitted model")


def _result_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )


def _layout_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="match columns by heading instead of by position",
    )


def _archive_argument(parser: ArgumentParser) -> None:
    parser.add_argument("archive", help="the folder that stream-archive wrote")


def _period_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "start", type=datetime.fromisoformat, help="the first time of arrival"
    )
    parser.add_argument(
        "end", type=datetime.fromisoformat, help="the first time to keep again"
    )
    parser.add_argument(
        "--before-feed",
        type=int,
        required=True,
        metavar="VERSION",
        help="the warehouse's version before the archived feed began, 0 if it was empty",
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _settings_file(path: str) -> dict[str, str]:
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(
        _setting(line) for line in lines if line.strip() and not line.startswith("#")
    )


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("casemill").getOrCreate()


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _open_warehouse(args: Namespace) -> Warehouse:
    """The warehouse to load into, which may be a new one."""
    if not _is_jdbc_url(args.warehouse):
        return TableStore(_get_spark(), args.warehouse)
    database = Database(_get_spark(), args.warehouse, args.jdbc_properties)
    database.create_tables(STAR_TABLES)
    return database


def _open_existing_warehouse(args: Namespace) -> Warehouse:
    if _is_jdbc_url(args.warehouse):
        return Database(_get_spark(), args.warehouse, args.jdbc_properties)
    return _open_existing_store(args.warehouse)


def _open_existing_store(folder: str) -> TableStore:
    """A mistyped folder would read as an empty warehouse, and replace good output with nothing."""
    store = TableStore(_get_spark(), folder)
    if not store.version.number:
        raise SystemExit(f"there is no warehouse in {folder}")
    return store


def _open_quarantine(args: Namespace) -> TableStore:
    folder = args.quarantine or args.warehouse
    if _is_jdbc_url(folder):
        raise SystemExit("a database warehouse needs a --quarantine folder")
    return TableStore(_get_spark(), folder)


def _read_archive(args: Namespace) -> DataFrame:
    return landing.read_line_archive(_get_spark(), args.archive)


def _show_or_write(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run_stream(args: Namespace, job: StreamingJob) -> None:
    lines = read_line_stream(_get_spark(), args.source, **dict(args.option))
    job(lines, checkpoint=args.checkpoint, trigger=args.trigger).awaitTermination()
