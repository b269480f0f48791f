"""Command-line interface to build, refresh and query a warehouse, and to run streaming and predefined jobs."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.graph import lookups
from stayflow.graph.model import VERTICES
from stayflow.plans.accounting import account_for_files
from stayflow.plans.silver import ENTITIES
from stayflow.plans.warehouse import Warehouse
from stayflow.queries.catalog import discover_jobs
from stayflow.recommend.requests import RequestHandler
from stayflow.reports import olap, people, revenue, sketches
from stayflow.session import build_session
from stayflow.sources.schemas import REQUEST_SCHEMA, SOURCES, staging_schema
from stayflow.sources.staging import Staging
from stayflow.streaming.activity import DailyActivity, TrendingListings
from stayflow.streaming.answers import RequestResponseStream
from stayflow.streaming.base import StreamJob, read_parquet_stream
from stayflow.streaming.entities import (
    HostHistoryStream,
    SilverStream,
    WideTableStream,
    interleave,
)
from stayflow.streaming.ingest import CsvIngest, read_line_stream
from stayflow.streaming.totals import CoBookingCounts, ConfirmedRevenue

REPORTS = {
    "rollup": olap.olap_rollup,
    "drill-down": olap.olap_drill_down,
    "slice": olap.olap_slice,
    "dice": olap.olap_dice,
    "cube": olap.olap_cube,
    "pivot": olap.olap_pivot,
    "monthly-revenue": revenue.monthly_city_revenue,
    "cancellations": revenue.cancellations_by_segment,
    "hosts": people.host_scorecard,
    "guests": people.guest_profiles,
    "guest-cube": sketches.guest_cube,
    "rolling-guests": sketches.rolling_guests,
    "value-quantiles": sketches.booking_value_quantiles,
    "heavy-keys": sketches.heavy_keys,
}

LOOKUPS = {
    "recommend": lookups.recommend,
    "listing": lookups.listing_details,
    "city": lookups.top_listings_in_city,
    "hosts": lookups.top_hosts,
    "stats": lookups.graph_stats,
}

STREAMS = (
    "csv",
    "silver",
    "wide-table",
    "host-history",
    "activity",
    "trending",
    "revenue",
    "co-booking",
    "answers",
)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    sources = (
        warehouse.load_folders(options.files)
        if options.files
        else Staging(spark, options.staging).sources()
    )
    (warehouse.rebuild if options.rebuild else warehouse.refresh)(
        sources, options.run_date
    )
    if options.index:
        warehouse.graph.index_other_ends()
    return warehouse.status()


def _lookup_vertex(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return lookups.vertex_with_edges(
        Warehouse(spark, options.warehouse).graph, options.label, options.id
    )


def _build_stream_job(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    def read_changes(source: str = "bookings") -> DataFrame:
        return read_parquet_stream(
            spark,
            f"{options.landing}/{source}",
            staging_schema(source),
            options.max_files,
        )

    def require_warehouse() -> Warehouse:
        if options.warehouse is None:
            raise SystemExit(f"The {options.name} stream needs --warehouse")
        return Warehouse(spark, options.warehouse)

    job_dir = options.folder
    match options.name:
        case "csv":
            lines = read_line_stream(
                spark, f"{options.landing}/{options.source}", options.max_files
            )
            return CsvIngest(spark, job_dir, options.source), lines
        case "silver":
            return SilverStream(spark, job_dir, ENTITIES[options.source]), read_changes(
                options.source
            )
        case "wide-table":
            return WideTableStream(spark, job_dir), interleave(
                {source: read_changes(source) for source in SOURCES}
            )
        case "host-history":
            return HostHistoryStream(spark, job_dir), read_changes("hosts")
        case "activity":
            return DailyActivity(spark, job_dir), read_changes()
        case "trending":
            return TrendingListings(spark, job_dir), read_changes()
        case "revenue":
            return (
                ConfirmedRevenue(
                    spark, job_dir, require_warehouse().scan_model("silver_listings")
                ),
                read_changes(),
            )
        case "co-booking":
            return CoBookingCounts(spark, job_dir), read_changes()
        case _:
            requests = read_parquet_stream(
                spark, f"{options.landing}/requests", REQUEST_SCHEMA, options.max_files
            )
            return (
                RequestResponseStream(
                    spark, job_dir, RequestHandler(require_warehouse().graph.read())
                ),
                requests,
            )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job, stream = _build_stream_job(spark, options)
    job.start(stream, options.every).awaitTermination()
    return job.result()


def _add_subcommands(
    parser: argparse.ArgumentParser,
    funcs: Mapping[str, Callable],
    get_inputs: Callable[..., tuple],
    n_inputs: int = 1,
) -> None:
    """Add a subcommand per function. ``get_inputs`` supplies the leading arguments; the rest become CLI options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, func in funcs.items():
        command = subparsers.add_parser(
            name, help=func.__doc__.splitlines()[0], description=func.__doc__
        )
        params = list(inspect.signature(func).parameters.values())[n_inputs:]
        for param in params:
            arg_type = (typing.get_args(param.annotation) or [param.annotation])[0]
            type_opts = {
                bool: {"action": argparse.BooleanOptionalAction},
                date: {"type": date.fromisoformat},
            }
            opts = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                **type_opts.get(arg_type, {"type": arg_type}),
                **opts,
            )

        def run(
            spark: SparkSession, options: argparse.Namespace, func=func, params=params
        ):
            return func(
                *get_inputs(spark, options),
                **{p.name: getattr(options, p.name) for p in params},
            )

        command.set_defaults(run=run)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayflow", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="the format to save in",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_warehouse_command(name: str, help_text: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.add_argument("warehouse", help="the root folder of the warehouse")
        return command

    refresh = add_warehouse_command(
        "refresh", "build or refresh every layer and the graph"
    )
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files",
        metavar="FOLDER",
        nargs="+",
        help="hold bookings*.csv, listings*.csv and hosts*.csv",
    )
    source.add_argument(
        "--staging", metavar="FOLDER", help="holds raw_bookings.parquet and the like"
    )
    refresh.add_argument("--run-date", type=date.fromisoformat, help="today by default")
    refresh.add_argument(
        "--rebuild",
        action="store_true",
        help="start over from all rows, but keep the histories",
    )
    refresh.add_argument(
        "--index",
        action="store_true",
        help="also sort the edges for lookups of guests and hosts",
    )
    refresh.set_defaults(run=_run_refresh)

    files = add_warehouse_command("files", "account for the lines of every loaded file")
    files.set_defaults(
        run=lambda spark, options: account_for_files(
            Warehouse(spark, options.warehouse)
        )
    )

    vertex = add_warehouse_command(
        "vertex", "fetch a guest, listing or host with all its edges"
    )
    vertex.add_argument("label", choices=[element.label for element in VERTICES])
    vertex.add_argument("id")
    vertex.set_defaults(run=_lookup_vertex)

    table = add_warehouse_command("table", "read one stored table")
    table.add_argument("name", help="such as bronze_bookings, obt or dim_hosts")
    table.set_defaults(
        run=lambda spark, options: Warehouse(spark, options.warehouse).scan_model(
            options.name
        )
    )

    report = add_warehouse_command("report", "report on the stored wide table")
    _add_subcommands(
        report,
        REPORTS,
        lambda spark, options: (Warehouse(spark, options.warehouse).wide.read(),),
    )

    ask = add_warehouse_command("ask", "look something up in the stored graph")
    _add_subcommands(
        ask,
        LOOKUPS,
        lambda spark, options: (Warehouse(spark, options.warehouse).graph.read(),),
    )

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "landing",
        help="holds the folders bookings, listings, hosts and requests that files land in",
    )
    stream.add_argument("folder", help="where the job keeps its checkpoint and tables")
    stream.add_argument(
        "--source",
        choices=SOURCES,
        default="bookings",
        help="for the csv and silver streams",
    )
    stream.add_argument("--warehouse", help="for the revenue and answers streams")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; by default, catch up",
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    stream.set_defaults(run=_run_stream)

    job = subparsers.add_parser(
        "job", help="run a ready-made job straight on input tables"
    )
    job.add_argument("data_dir", help="the folder of input tables")
    _add_subcommands(
        job,
        discover_jobs(),
        lambda spark, options: (spark, options.data_dir),
        n_inputs=2,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    options = _build_parser().parse_args(argv)
    result = options.run(build_session(), options)
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.show, truncate=40)
