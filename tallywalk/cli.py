"""Command-line interface: ``python -m tallywalk <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywalk.jobs import find_jobs
from tallywalk.plans.catalog.export import Inventory
from tallywalk.plans.catalog.inventory import INVENTORY_SCHEMAS
from tallywalk.plans.catalog.relationships import (
    MIN_CONTAINMENT,
    read_catalog_tables,
    store_relationships,
)
from tallywalk.plans.landing.feeds import load_feed
from tallywalk.plans.landing.transactions import (
    publish_transactions,
    read_transaction_lines,
)
from tallywalk.plans.series.deliveries import load_lines
from tallywalk.plans.series.model import WINDOW_SIZE, read_amounts
from tallywalk.plans.series.report import PREVIEW_ROWS, run_report, series_view
from tallywalk.session import build_session
from tallywalk.sinks.csv_files import DIALECT
from tallywalk.sinks.managed import create_scratch_database
from tallywalk.sources.crawls import Crawls, TableSelection
from tallywalk.sources.delimited import FeedFormat, Quoting
from tallywalk.sources.live_catalog import crawl_catalog
from tallywalk.sources.series_files import DATE_FORMAT, read_lines


def _output_database(spark: SparkSession, args: argparse.Namespace) -> str:
    """Resolve the database for output tables.

    Without Hive the catalog is session-scoped, so the default is a scratch database in the shared workspace.
    """
    return args.into or (
        "default" if args.hive else create_scratch_database(spark, args.command)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = run_report(spark, args.files, args.show)
    if args.output:
        report_df.write.csv(args.output, dateFormat=DATE_FORMAT, **DIALECT)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in load_lines(
        read_lines(spark, args.files), _output_database(spark, args), args.folder
    ):
        print(f"{table.full_name}: {table.read().count()} rows")


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    inventory = Inventory(
        spark, args.target, _output_database(spark, args), single_file=not args.parts
    )
    selection = TableSelection(args.database, args.initials)
    if args.crawls:
        runs = inventory.publish(Crawls.read(spark, args.crawls), selection)
    else:
        runs = [inventory.publish_live(selection, args.threads)]
    for name in INVENTORY_SCHEMAS:
        print(*(inventory.folder(run_ms, name) for run_ms in runs), sep="\n")
        if args.show and runs:
            inventory.table(name).read().show(args.show)


def _run_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    selection = TableSelection(args.database, args.initials)
    crawl_catalog(spark, selection, list_columns=True, threads=args.threads).append_to(
        args.data_dir
    )


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_format = FeedFormat(
        args.schema,
        args.separator,
        args.header,
        Quoting(args.quoting),
        args.null_marker,
        args.date_format,
    )
    store = load_feed(
        spark,
        args.files,
        feed_format,
        _output_database(spark, args),
        args.name,
        args.folder,
    )
    store.report().orderBy("column_name").show(len(feed_format.fields), truncate=False)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    lines_df = read_transaction_lines(spark, args.data_dir)
    table = publish_transactions(
        lines_df, _output_database(spark, args), args.name, args.folder
    )
    print(spark.sql(f"SHOW CREATE TABLE {table.full_name}").first()[0])


def _run_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = read_catalog_tables(spark, TableSelection(args.database, args.initials))
    _write_or_show(
        store_relationships(
            spark, tables, _output_database(spark, args), args.min_share
        ).read(),
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    series_view(max_rows=args.max_rows).publish(read_amounts(spark, args.data_dir))
    _write_or_show(spark.sql(args.statement), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(find_jobs()[args.job](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywalk")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--log-level", default="WARN", choices=["ERROR", "WARN", "INFO"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no output"
    )
    output_options.add_argument(
        "--output", help="a new folder for the result as Parquet"
    )

    selection_options = argparse.ArgumentParser(add_help=False)
    selection_options.add_argument(
        "--database", help="only this database; N.A. for all"
    )
    selection_options.add_argument(
        "--initials",
        help="only tables that start with one of these, such as a,c; N.A. for all",
    )

    crawl_options = argparse.ArgumentParser(add_help=False, parents=[selection_options])
    crawl_options.add_argument(
        "--threads", type=int, default=8, help="catalog commands in flight at once"
    )

    report = subparsers.add_parser(
        "report", help="five-row trailing sums of delivered files"
    )
    report.add_argument("files", help="a file, folder or pattern")
    report.add_argument("--show", type=int, default=PREVIEW_ROWS, help="lines to print")
    report.add_argument("--output", help="a new folder for the whole report as CSV")
    report.set_defaults(action=_report)

    load = subparsers.add_parser(
        "load", help="load delivered files and quarantine their bad lines"
    )
    load.add_argument("files", help="a file, folder or pattern")
    load.add_argument("folder", help="where the two tables keep their files")
    load.add_argument("--into", help="the database of the two tables")
    load.set_defaults(action=_run_load)

    inventory = subparsers.add_parser(
        "inventory",
        parents=[crawl_options],
        help="rebuild and export the catalog inventory",
    )
    inventory.add_argument(
        "target", help="the folder under which each run's exports go"
    )
    inventory.add_argument(
        "--parts",
        action="store_true",
        help="write each export in parallel parts, not as one file",
    )
    inventory.add_argument(
        "--crawls",
        help="publish the crawls saved in this data folder, not the live catalog",
    )
    inventory.add_argument("--into", help="the database of the two inventory tables")
    inventory.add_argument(
        "--show", type=int, default=0, help="rows of each table to print"
    )
    inventory.set_defaults(action=_run_inventory)

    crawl = subparsers.add_parser(
        "crawl",
        parents=[crawl_options],
        help="add a crawl of the live catalog to a data folder",
    )
    crawl.add_argument("data_dir")
    crawl.set_defaults(action=_run_crawl)

    feed = subparsers.add_parser(
        "feed",
        help="load the new files of any delimited feed, and report on its columns",
    )
    feed.add_argument("files", help="a file, folder or pattern")
    feed.add_argument("folder", help="where the feed's tables keep their files")
    feed.add_argument(
        "--schema",
        required=True,
        help="the columns in order, such as 'day date, note varchar(9)'",
    )
    feed.add_argument("--separator", default=FeedFormat.separator)
    feed.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=FeedFormat.header
    )
    feed.add_argument(
        "--quoting",
        choices=[quoting.value for quoting in Quoting],
        default=FeedFormat.quoting.value,
    )
    feed.add_argument("--null-marker", default=FeedFormat.null_marker)
    feed.add_argument("--date-format", default=FeedFormat.date_format)
    feed.add_argument(
        "--name", default="feed", help="the table of the accepted records"
    )
    feed.add_argument("--into", help="the database of the feed's tables")
    feed.set_defaults(action=_run_feed)

    publish = subparsers.add_parser(
        "publish", help="publish the latest transactions as an external text table"
    )
    publish.add_argument("data_dir")
    publish.add_argument("folder", help="where the table keeps its versions")
    publish.add_argument("--name", default="transaction_latest")
    publish.add_argument("--into", help="the database of the table")
    publish.set_defaults(action=_run_publish)

    keys = subparsers.add_parser(
        "keys",
        parents=[selection_options, output_options],
        help="find foreign keys in the live catalog",
    )
    keys.add_argument(
        "--min-share",
        type=float,
        default=MIN_CONTAINMENT,
        help="of a column's values that a key must hold",
    )
    keys.add_argument("--into", help="the database of the table of relationships")
    keys.set_defaults(action=_run_keys)

    sql = subparsers.add_parser(
        "sql",
        parents=[output_options],
        help="query the loaded series and their trailing frames",
    )
    sql.add_argument("data_dir")
    sql.add_argument(
        "statement",
        help="over global_temp.loaded_series, loaded_series_trailing(n) or _report(n)",
    )
    sql.add_argument(
        "--max-rows", type=int, default=WINDOW_SIZE, help="the largest frame, n"
    )
    sql.set_defaults(action=_run_sql)

    run = subparsers.add_parser(
        "run", parents=[output_options], help="run any job on a data folder"
    )
    run.add_argument(
        "job", choices=sorted(find_jobs()), metavar="job", help="see the jobs command"
    )
    run.add_argument("data_dir")
    run.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session(args.master, args.hive)
    spark.sparkContext.setLogLevel(args.log_level)
    args.action(spark, args)
