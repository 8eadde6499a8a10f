"""End-to-end tests for the scheduled jobs and the tables and views they publish."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapstar import cli
from tapstar.catalogue import discover_queries
from tapstar.layers import dimensions, facts, views
from tapstar.layers.model import Model
from tapstar.layers.register import REGISTER_TABLES
from tapstar.plans import queries, rebuild, refresh
from tapstar.sources.warehouse import GOLD, LAYERS, MissingTableError, Warehouse
from tests import by_hand
from tests.odd_files import TEXT, parquet_bytes
from tests.small_network import write_network
from tests.support import (
    assert_defined_as,
    assert_same_rows,
    executed_plan,
    interrupted_at,
    get_data_file_mtimes,
    table,
    write_files,
)


@pytest.fixture(scope="module")
def product(spark, tmp_path_factory, given_tables):
    """Build a warehouse from landing files via the CLI and return it with the path to the expected raw tables."""
    base_dir = tmp_path_factory.mktemp("product")
    landing_rows = pq.read_table(f"{given_tables}/landing_files.parquet").to_pylist()
    files = {row["file_path"]: row["content"] for row in landing_rows}
    for register_table in REGISTER_TABLES:
        snapshots = pq.read_table(
            f"{given_tables}/{register_table.input_table}.parquet"
        )
        files[register_table.landing_file] = parquet_bytes(
            snapshots.drop_columns(["_source_file", "_ingested_at"])
        )
    landing_dir = write_files(base_dir / "landing", files)
    warehouse_root = str(base_dir / "transit")
    cli.main(
        [
            "full-load",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse_root,
            "--run-date",
            "2026-03-01",
        ]
    )
    return Warehouse(spark, warehouse_root), by_hand.write_expected_tables(
        given_tables, base_dir / "expected", from_scratch=True
    )


def test_ridership_refresh_recovers_from_interruption(
    spark, dirty_tables, output, tmp_path
):
    with interrupted_at("silver/frequentation_ferre"):
        queries.ridership_refresh(spark, dirty_tables, output)
    expected_dir = by_hand.write_expected_tables(
        dirty_tables, tmp_path / "expected", from_scratch=False
    )
    assert_defined_as(
        queries.ridership_refresh(spark, dirty_tables, output),
        "kpi_monthly_by_mode",
        expected_dir,
    )

    raw_df = Warehouse(spark, output).view("bronze", "frequentation_ferre_raw")
    assert (
        raw_df.count()
        == pq.read_metadata(f"{expected_dir}/rail_daily_raw.parquet").num_rows
    )


def test_full_load_publishes_views(product):
    warehouse, expected_dir = product
    assert_defined_as(
        warehouse.view(GOLD, views.MONTHLY_VIEW), "kpi_monthly_by_mode", expected_dir
    )
    assert_defined_as(
        warehouse.view(GOLD, views.HOURLY_PROFILE_VIEW),
        "kpi_hourly_profile",
        expected_dir,
    )
    totals = [
        row.total_validations
        for row in warehouse.view(GOLD, views.TOP_STOPS_VIEW).collect()
    ]
    assert totals and totals == sorted(totals, reverse=True)
    assert warehouse.read(GOLD, dimensions.CALENDAR_TABLE).agg(F.max("jour")).first()[
        0
    ] == date(2027, 3, 1)


@pytest.mark.parametrize("name", ["kpi_daily_totals", "silver_rail_hourly"])
def test_queries_run_against_warehouse(spark, product, name):
    warehouse, expected_dir = product
    assert_defined_as(
        discover_queries()[name](spark, warehouse.root), name, expected_dir
    )


def test_failed_replace_preserves_existing_table_and_views(spark, warehouse):
    def make_numbers_df(count, value_expr="id"):
        return spark.range(count).selectExpr(
            f"{value_expr} AS n", "if(id % 2 = 0, 'even', 'odd') AS kind"
        )

    warehouse.replace(GOLD, "numbers", make_numbers_df(4), ["kind"])
    warehouse.create_view(
        GOLD,
        "total",
        f"SELECT sum(n) AS n FROM {warehouse.identifier(GOLD, 'numbers')}",
        "",
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            GOLD, "numbers", make_numbers_df(9, "8 div (id - 8)"), ["kind"]
        )
    assert (
        warehouse.view(GOLD, "total").first().n == 6
        and warehouse.read(GOLD, "numbers").count() == 4
    )

    for committed in (True, False):
        with interrupted_at("gold/numbers", committed):
            warehouse.replace(
                GOLD, "numbers", make_numbers_df(5 if committed else 9), ["kind"]
            )
    assert warehouse.view(GOLD, "total").first().n == 10


def test_top_stops_view_reads_only_rail_partition(product):
    plan = executed_plan(product[0].view(GOLD, views.TOP_STOPS_VIEW))
    assert "PartitionFilters: [isnotnull(mode_reseau" in plan
    assert "In(id_jointure_type" in plan


def test_dropped_catalog_entries_are_restored_from_storage(spark, product, tmp_path):
    warehouse, expected_dir = product
    for layer in LAYERS:
        for entry in spark.catalog.listTables(f"transit_{layer}"):
            if not entry.isTemporary:
                spark.sql(
                    f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} transit_{layer}.{entry.name}"
                )
    statement = f"SELECT * FROM transit_gold.{views.MONTHLY_VIEW}"
    save_path = str(tmp_path / "saved")
    cli.main(["sql", "--warehouse", warehouse.root, statement, "--save", save_path])
    assert_defined_as(
        spark.read.parquet(save_path), "kpi_monthly_by_mode", expected_dir
    )
    assert (
        spark.table("transit_bronze.lignes").count()
        > spark.table("transit_silver.ligne").count()
        > 0
    )


def test_rebuild_replaces_all_tables_except_bronze(product):
    warehouse, expected_dir = product
    mtimes_before = get_data_file_mtimes(warehouse)
    cli.main(["rebuild", "--warehouse", warehouse.root, "--run-date", "2026-03-01"])
    assert not any(
        "/bronze/" in path
        for path, _ in mtimes_before.items() ^ get_data_file_mtimes(warehouse).items()
    )
    published_dfs = [
        warehouse.view(layer, name)
        for layer in ("silver", GOLD)
        for name in warehouse.tables(layer)
    ]
    referenced_files = {
        uri.removeprefix("file://") for df in published_dfs for uri in df.inputFiles()
    }
    assert (
        len(published_dfs) == 17
        and referenced_files
        == get_data_file_mtimes(warehouse).keys() - mtimes_before.keys()
    )
    assert_defined_as(
        warehouse.view(GOLD, views.MONTHLY_VIEW), "kpi_monthly_by_mode", expected_dir
    )


def test_backfilled_keys_persist_after_later_backfill_and_rebuild(
    spark, given_tables, warehouse, output, tmp_path
):
    queries.gold_dimensions_publish(
        spark, write_network(given_tables, tmp_path / "network"), output
    )
    content = b"JOUR;ID_REFA_LDA;ID_LIEU;ID_SITE;NB_VALD\n03/01/2022;10;1;;7\n03/01/2022;;88;2;2\n03/01/2022;;;99;5\n"
    refresh.refresh_ridership(
        warehouse,
        write_files(tmp_path / "landing", {TEXT + "2022S1_NB_FER.csv": content}),
    )
    for column, key_type in (
        ("id_lieu", "MISTYPED"),
        ("id_site", "SITE"),
        ("id_lieu", "LIEU"),
    ):
        cli.main(
            [
                "backfill-key",
                "--column",
                column,
                "--type",
                key_type,
                "--warehouse",
                output,
            ]
        )

    def read_backfilled_keys():
        return warehouse.read(GOLD, facts.DAILY_TABLE).where("nb_validations < 7")[
            ["id_point", "id_jointure_type"]
        ]

    assert_same_rows(read_backfilled_keys(), [("88", "LIEU"), ("99", "SITE")])
    refresh.rebuild_ridership(warehouse)
    assert_same_rows(read_backfilled_keys(), [("88", "LIEU"), ("99", "SITE")])


def test_views_reflect_replaced_fact_table(spark, given_tables, warehouse):
    queries.gold_facts_publish(spark, given_tables, warehouse.root)
    assert (
        warehouse.view(GOLD, views.MONTHLY_VIEW)
        .select("mode_reseau")
        .distinct()
        .count()
        == 2
    )
    surface_df = Model(spark, given_tables).daily().where("mode_reseau = 'SURFACE'")
    warehouse.replace(GOLD, facts.DAILY_TABLE, surface_df, facts.PARTITION_COLUMNS)
    assert_same_rows(
        warehouse.view(GOLD, views.MONTHLY_VIEW).select("mode_reseau").distinct(),
        [("SURFACE",)],
    )


def test_publish_facts_fails_before_writing_if_stop_dimension_is_missing(
    spark, given_tables, warehouse
):
    with pytest.raises(MissingTableError, match="dim_arret_ou_zone"):
        rebuild.publish_facts(warehouse, Model(spark, given_tables))
    assert warehouse.tables(GOLD) == []


def test_register_refresh_fails_after_setup_if_snapshot_is_missing(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="has not been dropped"):
        refresh.refresh_register(warehouse, str(tmp_path / "landing"))
    assert all(
        Path(tmp_path, "landing", folder).is_dir() for folder in refresh.LANDING_FOLDERS
    )
    assert all(
        warehouse.spark.catalog.databaseExists(f"{warehouse.name}_{layer}")
        for layer in LAYERS
    )
    assert warehouse.tables("silver") == []


def test_cli_lists_and_runs_queries(spark, given_tables, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    cli.main(["query", "dim_calendar", given_tables, "--rows", "1"])
    assert "Thursday" in capsys.readouterr().out
