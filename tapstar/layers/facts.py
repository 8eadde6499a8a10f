"""The two fact tables of the star schema, each covering both networks.

Rail rows are keyed by ``id_point`` and its type, surface rows by ``id_groupe_lignes``. Rows are not
aggregated or deduplicated, so each fact table has exactly the rows of its two raw tables.
"""

from pyspark.sql import DataFrame

from tapstar.operators.frames import create_literal_df, union_all

DAILY_TABLE = "fait_validation_jour"
HOURLY_TABLE = "fait_profil_horaire"
PARTITION_COLUMNS = ("mode_reseau",)

_KEY_COLUMNS = ("id_point", "id_jointure_type", "id_groupe_lignes")


def daily_fact(rail: DataFrame, surface: DataFrame) -> DataFrame:
    """Build the daily fact table: validations by day, stop or line, and fare."""
    return _union_networks(rail, surface).select(
        "jour",
        *_KEY_COLUMNS,
        "categorie_titre",
        "nb_validations",
        "is_truncated",
        "mode_reseau"
    )


def build_rail_daily_fact(rail: DataFrame) -> DataFrame:
    """Build only the rail partition of the daily fact table."""
    return daily_fact(
        rail, create_literal_df(rail.sparkSession, [], "id_ligne_jointure string")
    )


def hourly_fact(rail: DataFrame, surface: DataFrame) -> DataFrame:
    """Build the hourly fact table: percent of daily validations by stop or line, day category, hour slot and period."""
    return _union_networks(rail, surface).select(
        *_KEY_COLUMNS,
        "cat_jour",
        "tranche_horaire",
        "pourcentage_validations",
        "mode_reseau"
    )


def _union_networks(rail: DataFrame, surface: DataFrame) -> DataFrame:
    key_renames = {
        "id_arret_jointure": "id_point",
        "id_ligne_jointure": "id_groupe_lignes",
    }
    return union_all([rail, surface]).withColumnsRenamed(key_renames)
