"""Run the library's jobs and queries from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendboard.jobs import tables
from trendboard.jobs.deliveries import load_files, quarantine_lines
from trendboard.jobs.revisions import apply_feed, seed_store
from trendboard.jobs.top_ten import run_top_ten
from trendboard.operators.ranking import LIST_LENGTH
from trendboard.operators.trend import AVERAGE_DAYS
from trendboard.plans.catalog import QUERIES
from trendboard.plans.deliveries import republish_after_delivery
from trendboard.plans.reports import normalized_reports, rejected_row_recovery
from trendboard.schema import LINE_SCHEMA, RAW_SCHEMA, UPDATE_SCHEMA
from trendboard.session import create_session
from trendboard.sources.backlog import stream_folder
from trendboard.sources.tables import (
    read_deliveries,
    read_table,
    read_valid_rows,
    register_views,
)
from trendboard.storage.exports import FORMATS, export_result
from trendboard.storage.store import TableStore
from trendboard.streaming import feed, reports

_FEED_JOBS = {
    "reports": feed.maintain_reports,
    "top-ten": feed.maintain_revisions,
    "silences": feed.monitor_silences,
    "volume": feed.monitor_volume,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _cmd_stream
        and options.job in ("lines", "top-ten")
        and options.data_dir is None
    ):
        parser.error(f"the {options.job} stream needs --data-dir")
    options.run(create_session(options.master, dict(options.conf)), options)


def _cmd_top_ten(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the daily top ten from report CSV files, optionally with moving averages and scores."""
    run = run_top_ten(
        spark,
        options.input,
        options.output,
        options.countries,
        list_length=options.length,
        average_days=options.average_days,
        lowest_first=options.order == "lowest-first",
        with_trend=options.trend,
        date_format=options.date_format,
        multi_line=options.multi_line,
        file_format=options.format,
        replace=options.replace,
    )
    run.lists.orderBy("day").show(options.rows, truncate=False)
    print(
        f"{run.n_countries} countries, {run.dataset_size} rows, {run.n_rejected} rejected, {run.seconds:.1f} seconds"
    )


def _cmd_normalize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one report per country and day, and store invalid rows separately."""
    job = rejected_row_recovery if options.recover else normalized_reports
    job(spark, options.data_dir, options.output)


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load newly delivered files and quarantine their invalid lines."""
    store = TableStore(spark, options.store)
    files, lines = read_deliveries(spark, options.data_dir)
    quarantine_lines(store, lines)
    load_files(store, files, lines)


def _cmd_republish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the stored reports with the delivered weeks and republish the top ten."""
    republish_after_delivery(spark, options.data_dir, options.store)


def _cmd_revise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the feed into the stored figures, trend and top ten."""
    store = TableStore(spark, options.store)
    seed_store(store, read_valid_rows(spark, options.data_dir), trend=True, lists=True)
    apply_feed(store, read_table(spark, options.data_dir, "report_updates"))


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    store = TableStore(spark, options.store)
    schema = {"lines": LINE_SCHEMA, "trend": RAW_SCHEMA}.get(options.job, UPDATE_SCHEMA)
    stream = stream_folder(spark, options.source, schema, options.files_per_batch)
    if options.job == "top-ten":
        seed_store(store, read_valid_rows(spark, options.data_dir), lists=True)
    if options.job == "lines":
        files = read_table(spark, options.data_dir, "report_files")
        query = reports.ingest_lines(stream, files, store, options.interval)
    elif options.job == "trend":
        query = reports.maintain_trend(stream, store, options.interval)
    else:
        query = _FEED_JOBS[options.job](stream, store, options.interval)
    query.awaitTermination()


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    _show_or_export(QUERIES[options.name](spark, options.data_dir), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the views raw_reports, reports and trend."""
    register_views(spark, options.data_dir)
    _show_or_export(spark.sql(options.statement), options)


def _cmd_show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print or export a table from a store."""
    _show_or_export(TableStore(spark, options.store).read(options.table), options)


def _show_or_export(result: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        export_result(result, options.export, options.format, options.replace)
    else:
        result.show(options.rows, truncate=False)


def _parse_whole_number(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendboard", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[4]; by default that of spark-submit",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, **kwargs) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        command.set_defaults(run=handler)
        return command

    top_ten = add_command("top-ten", _cmd_top_ten)
    top_ten.add_argument("input", help="report CSV file, or a folder of them")
    top_ten.add_argument(
        "output", help="folder for the lists, the rejected lines and metrics.json"
    )
    top_ten.add_argument(
        "--trend",
        action="store_true",
        help="also write every day's cases, average and score",
    )
    top_ten.add_argument(
        "--order",
        choices=["highest-first", "lowest-first"],
        help="by default, highest first",
    )
    top_ten.add_argument(
        "--countries",
        type=_parse_whole_number,
        help="rank only the first so many names",
    )
    top_ten.add_argument(
        "--length", type=_parse_whole_number, default=LIST_LENGTH, help="places per day"
    )
    top_ten.add_argument(
        "--average-days",
        type=_parse_whole_number,
        default=AVERAGE_DAYS,
        help="width of the average",
    )
    top_ten.add_argument(
        "--date-format", help="Spark datetime pattern, if dates are not day/month/year"
    )
    top_ten.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted values",
    )

    normalize = add_command("normalize", _cmd_normalize)
    normalize.add_argument("data_dir", help="folder of input tables")
    normalize.add_argument(
        "output", help="folder for the reports and the unusable rows"
    )
    normalize.add_argument(
        "--recover",
        action="store_true",
        help="repair dates and names from the other columns",
    )

    for name, handler in {
        "load": _cmd_load,
        "republish": _cmd_republish,
        "revise": _cmd_revise,
    }.items():
        job = add_command(name, handler)
        job.add_argument("data_dir", help="folder of input tables")
        job.add_argument("store", help="folder in which the job keeps its tables")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=["lines", "trend", *_FEED_JOBS])
    stream.add_argument("source", help="folder in which the files arrive")
    stream.add_argument("store", help="folder for the job's tables and progress")
    stream.add_argument(
        "--data-dir",
        help="folder of input tables, for the delivery log or the starting figures",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    stream.add_argument(
        "--files-per-batch",
        type=_parse_whole_number,
        help="the most files to take in one batch",
    )

    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    epilog = "queries:\n" + query_help
    query = add_command(
        "query",
        _cmd_query,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries listed below"
    )
    query.add_argument("data_dir", help="folder of input tables")

    sql = add_command("sql", _sql)
    sql.add_argument(
        "statement", help="such as 'SELECT * FROM trend WHERE perc_increase > 1'"
    )
    sql.add_argument("data_dir", help="folder of input tables")

    show = add_command("show", _cmd_show)
    show.add_argument("store", help="folder of the store")
    show.add_argument("table", help=f"such as {tables.TOP_TEN}")

    for command in (top_ten, query, sql, show):
        command.add_argument(
            "--rows",
            type=_parse_whole_number,
            default=100,
            help="how many rows to print",
        )
        command.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="format of the written files",
        )
        command.add_argument(
            "--replace",
            action=argparse.BooleanOptionalAction,
            default=command is top_ten,
            help="whether to replace the files of an earlier run (default: %(default)s)",
        )
    for command in (query, sql, show):
        command.add_argument(
            "--export",
            metavar="FOLDER",
            help="write all rows to this folder instead of printing",
        )
    return parser
