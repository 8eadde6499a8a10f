"""Test rail key resolution on synthetic reference data in which some IDs identify both a stop and a zone."""

from tapstar.network import rail_keys
from tests.support import assert_same_rows, table

RAIL_SCHEMA = (
    "transporteur_id string, reseau_id string, arret_code_stif string, "
    "id_jointure_type string, id_arret_jointure string"
)


def make_rail_df(spark, key_rows):
    return table(spark, RAIL_SCHEMA, [("1", "1", *row) for row in key_rows])


def test_stop_codes_resolve_ambiguous_or_unknown_keys(spark):
    zone_by_stop = {"10": "100", "200": "300", "400": "100"}
    hierarchy_rows = [(stop, "ARRET", zone) for stop, zone in zone_by_stop.items()]
    hierarchy_rows += [
        (zone, "ZDC_A_CONFIRMER", zone) for zone in ("100", "200", "300", "400")
    ]
    expected = {
        ("1", "ARRET", "10"): ("100", "STOP"),
        ("1", "ZDC_A_CONFIRMER", "100"): ("100", "ZONE"),
        ("1", "INCONNU_2025", "999"): ("100", "STOP_CODE"),
        ("2", "ARRET", "200"): ("300", "STOP"),
        ("2", "ZDC_A_CONFIRMER", "200"): ("300", "STOP"),
        ("3", "INCONNU_2025", "400"): ("400", "ZONE"),
        ("4", "INCONNU_2025", "10"): ("100", "STOP"),
        ("ND", "ARRET", "400"): ("100", "STOP"),
        ("ND", "ARRET", "100"): (None, "NONE"),
        ("1", "ARRET", "?"): (None, "NONE"),
        ("1", "ZDC_A_CONFIRMER", ""): (None, "NONE"),
        ("2", "INCONNU_2025", "-1"): (None, "NONE"),
    }
    hierarchy_df = table(
        spark,
        "id_point string, id_jointure_type string, zone_id string",
        hierarchy_rows,
    )
    resolved_df = rail_keys.resolve_rail_keys(
        make_rail_df(spark, [*expected, ("1", None, None)]), hierarchy_df
    )
    assert_same_rows(
        resolved_df,
        [(*key_row[1:], *resolution, 1) for key_row, resolution in expected.items()],
    )


def test_placeholder_values_do_not_merge_stations(spark):
    linked_rows = [
        ("1", "ARRET", "7"),
        ("1", "ZDC_A_CONFIRMER", "8"),
        ("2", "ZDC_A_CONFIRMER", "8"),
        ("2", "ARRET", "10"),
    ]
    other_rows = [
        (code, "ARRET", key)
        for code, key in [
            ("ND", "7"),
            ("ND", "8"),
            ("3", "8"),
            ("3", "-1"),
            ("1", "-1"),
        ]
    ]
    assert_same_rows(
        rail_keys.assign_station_ids(make_rail_df(spark, linked_rows + other_rows)),
        [
            ("ARRET", "7", "ARRET:10", 3, 2),
            ("ARRET", "10", "ARRET:10", 3, 2),
            ("ZDC_A_CONFIRMER", "8", "ARRET:10", 3, 2),
            ("ARRET", "8", "ARRET:8", 1, 1),
        ],
    )


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    names_df = table(
        spark, "name string", [("L'Étang-d’Œuf 2",), ("Straße",), (" - ",), (None,)]
    )
    normalized_df = names_df.select(rail_keys.normalize_name("name"))
    assert normalized_df.collect() == [("LETANGDUF2",), ("STRASSE",), (None,), (None,)]
