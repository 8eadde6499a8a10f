"""Test the physical plan properties that determine performance at scale."""

import re
from unittest import mock

import pytest

from tapstar.catalogue import discover_queries
from tapstar.indicators.places import rank_places
from tapstar.layers.model import open_model
from tapstar.session import get_shared_dir
from tests.support import physical_plan, settings

QUERIES = discover_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, given_tables):
    def explain(query_name):
        with settings(spark, NO_BROADCAST_CONF):
            return physical_plan(QUERIES[query_name](spark, given_tables))

    return explain


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("silver_rail_daily", 0),
        ("silver_surface_hourly", 0),
        ("landing_manifest", 0),
        ("scan_delimited_files", 1),
        ("silver_operator_stops", 1),
        ("kpi_monthly_by_mode", 1),
        ("kpi_hourly_profile", 1),
        ("kpi_daily_totals", 1),
    ],
)
def test_shuffle_count(plan_of, name, n_shuffles):
    assert plan_of(name).count("Exchange") == n_shuffles


def test_monthly_kpi_prunes_scans_to_two_columns(plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("kpi_monthly_by_mode")
    )
    assert read_schemas == ["jour:string,nb_vald:string"] * 2


@pytest.mark.parametrize(
    "name, table",
    [
        ("kpi_top_stops", "rail_daily_raw"),
        ("kpi_zone_rollup", "rail_daily_raw"),
        ("kpi_fare_zone_as_of", "rail_daily_raw"),
        ("ridership_grid", "rail_daily_raw"),
        ("kpi_operator_monthly", "surface_daily_raw"),
        ("line_service_versus_use", "surface_daily_raw"),
    ],
)
def test_single_network_is_scanned_once_and_aggregated_before_shuffle_or_join(
    plan_of, name, table
):
    plan = plan_of(name)
    assert re.findall(r"\w+_daily_raw", plan) == [table]
    nodes_above_scan = re.findall(r"[+:]- (\w+)", plan[: plan.index(table)])
    assert [
        node
        for node in nodes_above_scan
        if node not in ("Project", "Filter", "FileScan")
    ][-1] == "HashAggregate"
    assert "Broadcast" not in plan


def test_calendar_join_does_not_parse_dates_twice(plan_of):
    assert not re.search(r"Filter .*RLIKE\(jour", plan_of("kpi_typical_day"))


def test_ranking_with_limit_avoids_global_sort(spark, given_tables):
    model = open_model(spark, given_tables)
    top_df = rank_places(model.daily(), model.places(), limit=3)
    assert "TakeOrderedAndProject" in physical_plan(top_df)
    assert top_df.collect() == rank_places(model.daily(), model.places()).collect()[:3]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
