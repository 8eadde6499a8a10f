"""Test views, KPIs, quality checks and publishing jobs against hand-computed results for the small test network.

Its rail rows with a valid date total 509 validations: 416 in 2022, 40 in 2024 and 53 in 2025.
"""

from datetime import date

import pytest

from tapstar.catalogue import discover_queries
from tapstar.layers import facts
from tapstar.layers.model import Model
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.plans import backfill, place_traffic, queries
from tapstar.sources.warehouse import GOLD, SILVER
from tapstar.vocabulary import COVERAGE_NOTICE
from tests.small_network import place, rail, raw, write_network
from tests.support import assert_same_rows, at, get_data_file_mtimes

QUERIES = discover_queries()
JANUARY_FIRST_BY_YEAR = {year: date(year, 1, 1) for year in (2022, 2024, 2025)}

EXPECTED_ROWS = {
    "kpi_monthly_by_mode": [
        (at("2022-01-01"), "FER", 416, 1),
        (at("2024-01-01"), "FER", 40, 0),
        (at("2025-01-01"), "FER", 53, 0),
        (None, "FER", 1000, 0),
        (at("2022-01-01"), "SURFACE", 40, 0),
    ],
    "kpi_top_stops": [
        ("Nord", "Ville", "ARRET", 1140),
        ("Pôle Sud", "Ville", "ZDC_A_CONFIRMER", 1140),
        ("Sud", "Ville", "ARRET", 300),
    ],
    "kpi_top_stops_strict": [
        ("10", "ARRET", "Nord", "Ville", 1100),
        ("11", "ARRET", "Sud", "Ville", 300),
        ("10", "ZDC_A_CONFIRMER", "Pôle Sud", "Ville", 40),
    ],
    "kpi_hourly_profile": [
        ("FER", "JOHV", "8H-9H", 40.0),
        ("FER", "JOHV", "17H-18H", 55.0),
    ],
    "kpi_weighted_hourly_profile": [
        ("FER", "JOHV", "8H-9H", 120.0, 2, 120 / 370),
        ("FER", "JOHV", "17H-18H", 250.0, 2, 250 / 370),
    ],
    "rail_key_resolution": [
        ("ARRET", "10", "30", "STOP", 3),
        ("ARRET", "11", "10", "STOP", 1),
        ("ARRET", "?", None, "NONE", 2),
        ("ZDC_A_CONFIRMER", "10", "10", "ZONE", 2),
        ("INCONNU_2025", "30", "30", "ZONE", 1),
    ],
    "kpi_zone_yearly": [
        (2022, "30", "Pôle Nord", 1, 100),
        (2022, "10", "Pôle Sud", 1, 300),
        (2022, None, None, 1, 16),
        (2024, "10", "Pôle Sud", 1, 40),
        (2025, "30", "Pôle Nord", 1, 50),
        (2025, None, None, 0, 3),
    ],
    "kpi_zone_hourly": [
        ("30", 2022, "JOHV", "8H-9H", 60.0),
        ("30", 2022, "JOHV", "17H-18H", 40.0),
        ("10", 2022, "JOHV", "8H-9H", 60.0),
        ("10", 2022, "JOHV", "17H-18H", 210.0),
        ("10", 2022, "JOHV", None, 30.0),
        (None, 2022, "JOHV", None, 16.0),
        ("10", 2024, "DIJFP", None, 40.0),
        ("30", 2025, "SAHV", None, 50.0),
        (None, 2025, "SAHV", None, 3.0),
    ],
    "kpi_station_yearly": [
        ("ARRET:10", 2022, 2, 100, 50.0),
        ("ARRET:10", 2025, 1, 50, 50.0),
        ("ARRET:11", 2022, 1, 300, 300.0),
        ("ARRET:11", 2024, 1, 40, 40.0),
        (None, 2022, 1, 16, 16.0),
        (None, 2025, 1, 3, 3.0),
    ],
    "qc_null_keys": [
        ("frequentation_ferre", "id_arret_jointure", 10, 1, "A INVESTIGUER"),
        ("frequentation_surface", "id_ligne_jointure", 1, 0, "OK"),
        ("profil_horaire_ferre", "id_arret_jointure", 4, 0, "OK"),
        ("profil_horaire_surface", "id_ligne_jointure", 0, 0, "OK"),
    ],
    "qc_register_freshness": [
        ("operator_stops", 1, at("2025-06-01"), 1),
        ("reference_stops", 2, at("2025-06-01"), 1),
        ("stop_areas", 2, at("2025-06-01"), 1),
        ("interchange_zones", 2, at("2025-06-01"), 1),
        ("transit_lines", 0, None, 0),
        ("transit_operators", 0, None, 0),
    ],
    "gold_place_traffic_publish": [
        (
            "AREA",
            "20",
            JANUARY_FIRST_BY_YEAR[2022],
            "JOHV",
            "Aire Nord",
            "Ville",
            2,
            100,
            1,
        ),
        (
            "AREA",
            "21",
            JANUARY_FIRST_BY_YEAR[2022],
            "JOHV",
            "Aire Sud",
            "Ville",
            1,
            300,
            0,
        ),
        ("AREA", None, JANUARY_FIRST_BY_YEAR[2022], "JOHV", None, None, 1, 16, 0),
        ("AREA", None, JANUARY_FIRST_BY_YEAR[2024], "DIJFP", None, None, 1, 40, 0),
        ("AREA", None, JANUARY_FIRST_BY_YEAR[2025], "SAHV", None, None, 1, 53, 0),
        (
            "ZONE",
            "30",
            JANUARY_FIRST_BY_YEAR[2022],
            "JOHV",
            "Pôle Nord",
            "Ville",
            2,
            100,
            1,
        ),
        (
            "ZONE",
            "10",
            JANUARY_FIRST_BY_YEAR[2022],
            "JOHV",
            "Pôle Sud",
            "Ville",
            1,
            300,
            0,
        ),
        ("ZONE", None, JANUARY_FIRST_BY_YEAR[2022], "JOHV", None, None, 1, 16, 0),
        (
            "ZONE",
            "10",
            JANUARY_FIRST_BY_YEAR[2024],
            "DIJFP",
            "Pôle Sud",
            "Ville",
            1,
            40,
            0,
        ),
        (
            "ZONE",
            "30",
            JANUARY_FIRST_BY_YEAR[2025],
            "SAHV",
            "Pôle Nord",
            "Ville",
            1,
            50,
            0,
        ),
        ("ZONE", None, JANUARY_FIRST_BY_YEAR[2025], "SAHV", None, None, 1, 3, 0),
    ],
    "backfill_new_key_alias": [
        ("2022S1", "ARRET", "10", 3, 1100, False),
        ("2022S1", "ARRET", "11", 1, 300, False),
        ("2022S1", "ARRET", "?", 2, 16, False),
        ("2024T1", "ZDC_A_CONFIRMER", "10", 2, 40, False),
        ("2025T1", "INCONNU_2025", "30", 1, 50, True),
        ("2025T1", "INCONNU_LIEU", "88", 1, 3, True),
    ],
}


@pytest.fixture
def network(given_tables, tmp_path):
    return lambda **overrides: write_network(
        given_tables, tmp_path / "network", **overrides
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, network, name):
    assert_same_rows(QUERIES[name](spark, network()), EXPECTED_ROWS[name])


def test_three_day_closure_is_one_disruption_and_long_gap_is_ignored(spark, network):
    def get_validation_count(station, day):
        if day.month == 1 and day.day in (11, 12, 13) and station < 9:
            return "10" if station < 2 else None
        return None if day.month == 2 and 5 <= day.day <= 20 and station < 9 else "100"

    days = [
        date.fromordinal(JANUARY_FIRST_BY_YEAR[2022].toordinal() + offset)
        for offset in range(59)
    ]
    counts = {
        (station, day): get_validation_count(station, day)
        for station in range(10)
        for day in days
    }
    rows = [
        rail("2022S1", str(day), "1", n, id_refa_lda=str(station))
        for (station, day), n in counts.items()
        if n
    ]
    expected = [
        (
            "FER",
            date(2022, 1, 11),
            date(2022, 1, 13),
            9,
            2,
            7,
            0.9,
            3 * (2 * 90.0 + 7 * 100),
        )
    ]
    assert_same_rows(
        QUERIES["network_disruptions"](spark, network(rail_daily_raw=rows)), expected
    )


def test_operator_stop_history_tracks_parent_changes(spark, network):
    input_dir = network(
        operator_stops=[
            place("art", "1", "Quai", "2018-01-01", arrid="unknown"),
            place("art", "1", "Quai", "2019-01-01", arrid="10"),
            place("art", "1", "Quai", "2023-01-01", arrid="11"),
        ],
        interchange_zones=[
            place("zdc", "30", "Pôle Nord"),
            place("zdc", "30", "Pôle Nord", "2021-01-01"),
            place("zdc", "30", "Grand Nord", "2022-01-01"),
            place("zdc", "30", "Too late", "2024-01-01"),
        ],
    )
    north_hierarchy = ("Quai", "10", "Nord", "20", "Aire Nord", "30")
    assert_same_rows(
        queries.register_history_publish(spark, input_dir),
        [
            ("1", at("2018-01-01"), at("2020-01-01"), False, "Quai", *[None] * 6, 0),
            (
                "1",
                at("2020-01-01"),
                at("2022-01-01"),
                False,
                *north_hierarchy,
                "Pôle Nord",
                3,
            ),
            (
                "1",
                at("2022-01-01"),
                at("2023-01-01"),
                False,
                *north_hierarchy,
                "Grand Nord",
                3,
            ),
            (
                "1",
                at("2023-01-01"),
                None,
                True,
                "Quai",
                "11",
                "Sud",
                "21",
                "Aire Sud",
                None,
                None,
                2,
            ),
        ],
    )


def test_place_traffic_publish_preserves_facts_and_view_reflects_updates(
    spark, network, warehouse
):
    model = Model(spark, network())
    warehouse.replace(GOLD, facts.DAILY_TABLE, model.daily(), facts.PARTITION_COLUMNS)
    mtimes_before = get_data_file_mtimes(warehouse)
    row_counts = place_traffic.publish_place_traffic(warehouse, model)
    assert (
        row_counts[place_traffic.KEY_TABLE] == 5
        and row_counts[place_traffic.TRAFFIC_TABLE] == 13
    )
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse).items()
    for name in (place_traffic.TRAFFIC_TABLE, place_traffic.MONTHLY_VIEW):
        assert (
            spark.catalog.getTable(warehouse.identifier(GOLD, name)).description
            == COVERAGE_NOTICE
        )

    zones_df = warehouse.read(GOLD, place_traffic.TRAFFIC_TABLE).where("level = 'ZONE'")
    warehouse.replace(GOLD, place_traffic.TRAFFIC_TABLE, zones_df, ["level"])
    totals_df = (
        warehouse.view(GOLD, place_traffic.MONTHLY_VIEW)
        .groupBy("level")
        .sum("total_validations")
    )
    assert_same_rows(totals_df, [("ZONE", 509)])


def test_backfill_rewrites_only_affected_periods_and_rail_fact_partition(
    spark, network, warehouse
):
    def get_unaffected_files():
        return {
            path
            for path in get_data_file_mtimes(warehouse)
            if "2025T1" not in path and "=FER" not in path
        }

    model = Model(spark, network())
    warehouse.replace(SILVER, RAIL_DAILY.clean_table, model.clean(RAIL_DAILY))
    warehouse.replace(GOLD, facts.DAILY_TABLE, model.daily(), facts.PARTITION_COLUMNS)
    assert backfill.backfill_rail_key(warehouse, model, queries.NEW_KEY_ALIAS) == (
        ["2025T1"],
        1,
        0,
    )
    files_before = get_unaffected_files()
    assert backfill.backfill_rail_key(warehouse, model, queries.NEW_KEY_ALIAS) == (
        ["2025T1"],
        0,
        0,
    )
    assert get_unaffected_files() == files_before

    clean_keys_df = warehouse.view(SILVER, RAIL_DAILY.clean_table).select(
        "id_arret_jointure", "id_jointure_type"
    )
    fact_keys_df = warehouse.view(GOLD, facts.DAILY_TABLE).select(
        "id_point", "id_jointure_type"
    )
    assert_same_rows(fact_keys_df, [*clean_keys_df.collect(), (None, None)])
