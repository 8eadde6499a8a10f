"""Command-line interface. Run ``python -m tapstar``, or pass ``tapstar/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapstar.catalogue import discover_queries
from tapstar.functions.aliases import Alias
from tapstar.layers.model import PublishedModel
from tapstar.plans import backfill, place_traffic, redelivery, refresh, register_history
from tapstar.session import build_session
from tapstar.sources.landing_folder import LandingFolder
from tapstar.sources.manifest import ACCEPTED, DEFAULT_PARQUET_YEAR
from tapstar.sources.warehouse import Warehouse
from tapstar.streaming import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapstar").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def _set_up(args: argparse.Namespace) -> None:
    """create the namespaces and the landing folders"""
    refresh.set_up(_open_warehouse(args), args.landing)


def _refresh_register(args: argparse.Namespace) -> None:
    """daily: load the register snapshots and rebuild the dimensions"""
    refresh.refresh_register(_open_warehouse(args), args.landing, args.run_date)


def _refresh_ridership(args: argparse.Namespace) -> None:
    """quarterly: load new ridership files and rebuild the facts and views"""
    _print_rejected_files(
        refresh.refresh_ridership(
            _open_warehouse(args), args.landing, args.default_year
        )
    )


def _full_load(args: argparse.Namespace) -> None:
    """build everything: the register, then the ridership"""
    _print_rejected_files(
        refresh.full_load(
            _open_warehouse(args), args.landing, args.run_date, args.default_year
        )
    )


def _reload(args: argparse.Namespace) -> None:
    """replace the rows of loaded files by those of changed landed files of the same name, and rebuild"""
    warehouse = _open_warehouse(args)
    landing = LandingFolder.at(
        warehouse.spark, args.landing, default_year=args.default_year
    )
    if args.since:
        landing = landing.where(F.col("deposited_at") >= args.since)
    redelivery.reload_redelivered(warehouse, landing).show(truncate=False)
    refresh.rebuild_ridership(warehouse)


def _rebuild(args: argparse.Namespace) -> None:
    """derive every table again from the raw ones, as after a change of rule"""
    warehouse = _open_warehouse(args)
    refresh.rebuild_register(warehouse, args.run_date)
    refresh.rebuild_ridership(warehouse)


def _publish_places(args: argparse.Namespace) -> None:
    """publish day categories and the rail traffic of stop areas and interchange zones"""
    warehouse = _open_warehouse(args)
    place_traffic.publish_place_traffic(warehouse, PublishedModel(warehouse))


def _publish_history(args: argparse.Namespace) -> None:
    """publish the history of the four stop levels and the dated hierarchy"""
    warehouse = _open_warehouse(args)
    register_history.publish_register_history(warehouse, PublishedModel(warehouse))


def _backfill_key(args: argparse.Namespace) -> None:
    """recover the daily rail keys that came under a new column name"""
    warehouse = _open_warehouse(args)
    backfill.backfill_rail_key(
        warehouse, PublishedModel(warehouse), Alias(args.column, meaning=args.type)
    )


def _watch(args: argparse.Namespace) -> None:
    """load ridership files into the raw tables as they land"""
    warehouse = _open_warehouse(args)
    writer = jobs.watch_folder(args.landing, warehouse, args.default_year)
    jobs.start(
        writer, warehouse.progress("landing_folder"), args.interval
    ).awaitTermination()


def _list(_args: argparse.Namespace) -> None:
    """list the named queries"""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """run a named query on a warehouse or a folder of input tables"""
    _save_or_show(discover_queries()[args.query](build_session(), args.location), args)


def _sql(args: argparse.Namespace) -> None:
    """run a SQL statement on the tables and views of a warehouse"""
    warehouse = _open_warehouse(args)
    refresh.restore_catalog(warehouse)
    _save_or_show(warehouse.spark.sql(args.statement), args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts, landing_opts, year_opts, date_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_opts.add_argument(
        "--name", help="prefix of the namespaces; default: the root folder's name"
    )
    landing_opts.add_argument(
        "--landing", required=True, help="root folder of the landing zone"
    )
    year_opts.add_argument(
        "--default-year",
        type=int,
        default=DEFAULT_PARQUET_YEAR,
        help="for Parquet files that name only a quarter",
    )
    date_opts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    output_opts.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to print when not saving"
    )

    parser = argparse.ArgumentParser(
        prog="tapstar", description="Public-transport ridership on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("set-up", _set_up, warehouse_opts, landing_opts)
    add_command(
        "refresh-register", _refresh_register, warehouse_opts, landing_opts, date_opts
    )
    add_command(
        "refresh-ridership", _refresh_ridership, warehouse_opts, landing_opts, year_opts
    )
    add_command(
        "full-load", _full_load, warehouse_opts, landing_opts, year_opts, date_opts
    )
    reload_parser = add_command(
        "reload", _reload, warehouse_opts, landing_opts, year_opts
    )
    reload_parser.add_argument(
        "--since", type=date.fromisoformat, help="only files deposited from this day on"
    )
    add_command("rebuild", _rebuild, warehouse_opts, date_opts)
    add_command("publish-places", _publish_places, warehouse_opts)
    add_command("publish-history", _publish_history, warehouse_opts)
    backfill_parser = add_command("backfill-key", _backfill_key, warehouse_opts)
    backfill_parser.add_argument(
        "--column", required=True, help="the raw column, such as id_lieu"
    )
    backfill_parser.add_argument(
        "--type", required=True, help="the id_jointure_type of its keys"
    )
    watch_parser = add_command("watch", _watch, warehouse_opts, landing_opts, year_opts)
    watch_parser.add_argument(
        "--interval", help='such as "10 minutes"; without it, stop once caught up'
    )
    add_command("list", _list)
    query_parser = add_command("query", _query, output_opts)
    query_parser.add_argument("query", choices=discover_queries(), metavar="query")
    query_parser.add_argument("location")
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("statement")
    return parser


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.name)


def _print_rejected_files(files_df: DataFrame) -> None:
    for row in files_df.where(F.col("status") != ACCEPTED).toLocalIterator():
        print(f"{row.status:12}{row.file_path}")


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)
