"""Command-line interface. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.customers import queries as customer_queries
from tallystar.mart import export, load, merge
from tallystar.mart import queries as mart_queries
from tallystar.mart.star import Mart
from tallystar.plans import end_to_end, stored
from tallystar.quality import queries as quality_queries
from tallystar.quality import reconcile, verdicts
from tallystar.quality.countries import rename_countries
from tallystar.reports import business
from tallystar.reports import queries as report_queries
from tallystar.sources import inspection, profile, sqlite
from tallystar.sources import queries as source_queries
from tallystar.sources.catalog import SourceFolder, open_sources
from tallystar.storage.database import URL_VARIABLE, Database
from tallystar.storage.store import TableStore
from tallystar.streaming import facts, monitors
from tallystar.streaming.feeds import read_source_stream

# Environment variables that provide the default for each location option.
LOCATION_ENV_VARS = {"source": "TALLYSTAR_SOURCE", "mart": "TALLYSTAR_MART"}

MAX_DISPLAY_ROWS = 100

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        source_queries,
        mart_queries,
        report_queries,
        quality_queries,
        customer_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "daily_payment_sales": facts.daily_payment_sales,
    "daily_invoice_sales": facts.daily_invoice_sales,
    "buyers_by_country": facts.buyers_by_country,
    "payments_once": monitors.payments_once,
    "revenue_gap": monitors.revenue_gap,
    "top_countries": monitors.top_countries,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tallystar {options.command}").getOrCreate()
    return options.handler(spark, options) or 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create, load, report and reconcile, resuming a run that stopped."""
    mart_run = _build_mart_run(spark, options)
    if "reconcile" in mart_run.run(options.stop_after, resume=not options.restart):
        _show(end_to_end.summarize_run(mart_run.store.latest()))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy both systems from their SQLite files into the source folder."""
    databases = {"film": options.film, "music": options.music}
    store = TableStore(spark, options.source)
    _show(
        profile.compute_control_totals(
            sqlite.import_databases(databases, store, options.optional)
        )
    )


def _inspect(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the tables, columns and values of the SQLite files that an import would refuse."""
    results = inspection.inspect_databases(
        spark, {"film": options.film, "music": options.music}
    )
    _show_or_write(results, options.output)
    return int(
        not results.filter(results.status.isin(inspection.ISSUE_TYPES)).isEmpty()
    )


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the empty star schema."""
    load.create_star_schema(TableStore(spark, options.mart), replace=options.replace)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the mart with everything that the sources hold."""
    _build_mart_run(spark, options).load()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery of payments, invoices or lines into a mart loaded with --mergeable."""
    sources = open_sources(spark, options.source)
    delivery = SourceFolder(spark, options.delivery)
    empty_tables = {
        name: sources[name].limit(0) for name in ("film_payment", "music_invoices")
    }
    if not {*empty_tables, "music_invoice_items"} & set(delivery.table_names()):
        raise SystemExit(
            f"{options.delivery} holds no payments, invoices or invoice lines"
        )
    batch = sources.replacing(
        **empty_tables | {n: delivery.read(n) for n in delivery.table_names()}
    )
    new_lines = None
    if "music_invoice_items" in delivery.table_names():
        new_lines = batch["music_invoice_items"]
        unchanged_lines = sources["music_invoice_items"].join(
            new_lines, "invoice_line_id", "left_anti"
        )
        batch = batch.replacing(
            music_invoice_items=unchanged_lines.unionByName(new_lines)
        )
    batch = rename_countries(batch, dict(options.rename))
    merge.merge_delivery(
        TableStore(spark, options.mart), batch, new_lines, options.increment
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the business report from the stored mart, and show it."""
    store = TableStore(spark, options.mart)
    report = business.write_business_report(_read_mart(spark, options), store)
    for name in sorted(report.tables):
        if name.startswith(business.PREFIX) and name != business.CELLS:
            print(name)
            _show(report.read(name))


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the stored mart against the sources, and store and show the verdicts."""
    sources = rename_countries(
        open_sources(spark, options.source), dict(options.rename)
    )
    store = TableStore(spark, options.mart)
    results = verdicts.write_check_results(sources, _read_mart(spark, options), store)
    _show(results)
    return int(
        options.strict
        and not results.filter(results.status == reconcile.FAIL).isEmpty()
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the stored mart to the database that TALLYSTAR_JDBC_URL names."""
    export.export_mart(
        Mart.read(TableStore(spark, options.mart).latest()), _get_database(spark)
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a statement over the five tables of the stored mart."""
    mart = _read_mart(spark, options)
    _show_or_write(
        mart.sql(options.statement, **dict(options.parameter)), options.output
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute one report, check or analysis, from the sources or from a stored mart."""
    if options.from_mart:
        result = stored.query_mart(
            spark, options.name, options.from_mart, options.source
        )
        return _show_or_write(result, options.output)
    if not options.source:
        raise SystemExit("give --source or --from-mart")
    query = QUERIES[options.name]
    if options.store:
        if "output_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.name} stores no tables of its own; use --output"
            )
        query = partial(query, output_dir=options.store)
    _show_or_write(query(spark, options.source), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table up to date from folders that new Parquet files arrive in."""
    streams = {
        t: read_source_stream(spark, t, folder, options.files_per_batch)
        for t, folder in options.feed
    }
    sources = open_sources(spark, options.source).replacing(**streams)
    start_job = STREAMS[options.job]
    start_job(
        sources, TableStore(spark, options.store), options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallystar", description="A sales data mart on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *locations: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for location in locations:
            env_var = LOCATION_ENV_VARS[location]
            subparser.add_argument(
                f"--{location}",
                default=os.environ.get(env_var),
                required=not os.environ.get(env_var),
                help=f"the {location} folder (default: ${env_var})",
            )
        return subparser.add_argument

    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    from_database_kwargs = {
        "action": "store_true",
        "help": f"read the mart that ${URL_VARIABLE} names",
    }

    def add_load_options(add_arg: Callable) -> None:
        add_arg(
            "--mergeable", action="store_true", help="keep the history that merges need"
        )
        add_arg("--rename", **key_value_kwargs, help="load one country name as another")
        add_arg(
            "--channel",
            action="append",
            default=[],
            choices=sorted(end_to_end.ADAPTERS),
            help="load this channel beside film and music",
        )
        add_arg(
            "--max-set-aside",
            type=float,
            default=1.0,
            metavar="SHARE",
            help="keep the old mart if more of the transactions cannot be loaded",
        )

    add_arg = add_command("run", _run, "source", "mart")
    add_load_options(add_arg)
    add_arg("--stop-after", choices=end_to_end.STAGES)
    add_arg("--restart", action="store_true", help="begin anew instead of resuming")

    add_arg = add_command("import", _import, "source")
    add_arg("--film", required=True, help="path or glob of the film system's files")
    add_arg("--music", required=True, help="path or glob of the music system's files")
    add_arg(
        "--optional",
        nargs="+",
        default=[],
        metavar="TABLE.COLUMN",
        help="null where absent",
    )

    add_arg = add_command("inspect", _inspect)
    add_arg("--film", required=True, help="path or glob of the film system's files")
    add_arg("--music", required=True, help="path or glob of the music system's files")
    add_arg("--output", help="write the result to this new Parquet folder")

    add_arg = add_command("create", _create, "mart")
    add_arg("--replace", action="store_true", help="empty an existing mart")

    add_load_options(add_command("load", _load, "source", "mart"))

    add_arg = add_command("merge", _merge, "source", "mart")
    add_arg(
        "--delivery", required=True, help="a folder laid out like the source folder"
    )
    add_arg(
        "--increment",
        metavar="NAME",
        help="add the payments even if stored, once per NAME",
    )
    add_arg(
        "--rename", **key_value_kwargs, help="the country names that the load was given"
    )

    add_arg = add_command("report", _report, "mart")
    add_arg("--from-database", **from_database_kwargs)

    add_arg = add_command("reconcile", _reconcile, "source", "mart")
    add_arg("--strict", action="store_true", help="exit with status 1 if a check fails")
    add_arg("--from-database", **from_database_kwargs)
    add_arg(
        "--rename", **key_value_kwargs, help="the country names that the load was given"
    )

    add_command("export", _export, "mart")

    add_arg = add_command("sql", _sql, "mart")
    add_arg("statement")
    add_arg("--from-database", **from_database_kwargs)
    add_arg("--parameter", **key_value_kwargs, help="the value of a :NAME marker")
    add_arg("--output", help="write the result to this new Parquet folder")

    add_arg = add_command("query", _query)
    add_arg("--source", default=os.environ.get(LOCATION_ENV_VARS["source"]))
    add_arg(
        "--from-mart", metavar="MART", help="run a report or check on this stored mart"
    )
    add_arg("name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s")
    add_arg(
        "--store",
        help="keep the tables that the query writes on its way in this folder",
    )
    add_arg("--output", help="write the result to this new Parquet folder")

    add_arg = add_command("stream", _stream, "source")
    add_arg("job", choices=sorted(STREAMS))
    add_arg(
        "--feed",
        type=_assignment,
        action="append",
        required=True,
        metavar="TABLE=FOLDER",
    )
    add_arg(
        "--store", required=True, help="the folder of the job's tables and checkpoint"
    )
    add_arg(
        "--every",
        help="a trigger interval such as '1 minute'; without it, catch up and end",
    )
    add_arg("--files-per-batch", type=int)
    return parser


def _build_mart_run(
    spark: SparkSession, options: argparse.Namespace
) -> end_to_end.MartRun:
    store = TableStore(spark, options.mart)
    return end_to_end.MartRun(
        options.source,
        store,
        dict(options.rename),
        options.max_set_aside,
        options.mergeable,
        options.channel,
    )


def _read_mart(spark: SparkSession, options: argparse.Namespace) -> Mart:
    if options.from_database:
        return export.read_mart(_get_database(spark))
    return Mart.read(TableStore(spark, options.mart).latest())


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_environment(spark)
    if database is None:
        raise SystemExit(f"{URL_VARIABLE} is not set")
    return database


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return key, value


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)
