"""The three published KPIs. The same SQL defines both the catalog views and the DataFrames.

Validations exclude paper tickets, fare evasion and exits, so every KPI understates traffic.
"""

from pyspark.sql import DataFrame

MONTHLY_VIEW = "kpi_validations_mensuelles_par_mode"
TOP_STOPS_VIEW = "kpi_top_arrets_ferres"
HOURLY_PROFILE_VIEW = "kpi_profil_horaire_moyen"

# Each month is represented as midnight UTC on its first day, regardless of the session time zone.
_MONTHLY_SQL = """
SELECT timestamp_seconds(unix_date(trunc(jour, 'month')) * 86400L) AS mois,
       mode_reseau,
       coalesce(sum(nb_validations), 0) AS total_validations,
       count_if(is_truncated) AS nb_lignes_tronquees_moins_de_5
FROM {daily}
GROUP BY trunc(jour, 'month'), mode_reseau
"""

# Pre-aggregate the fact table by join key so that hub stations do not skew the join.
_TOP_STOPS_SQL = """
SELECT place.nom AS nom_arret, place.commune, place.granularite, sum(traffic.validations) AS total_validations
FROM (
    SELECT id_point, coalesce(sum(nb_validations), 0) AS validations
    FROM {daily}
    WHERE mode_reseau = 'FER' AND id_jointure_type IN ('ARRET', 'ZDC_A_CONFIRMER')
    GROUP BY id_point
) AS traffic
JOIN {places} AS place ON place.id = traffic.id_point
GROUP BY ALL
ORDER BY total_validations DESC
"""

_HOURLY_PROFILE_SQL = """
SELECT mode_reseau, cat_jour, tranche_horaire, avg(pourcentage_validations) AS pourcentage_validations_moyen
FROM {hourly}
GROUP BY ALL
"""

VIEWS = {
    MONTHLY_VIEW: _MONTHLY_SQL,
    TOP_STOPS_VIEW: _TOP_STOPS_SQL,
    HOURLY_PROFILE_VIEW: _HOURLY_PROFILE_SQL,
}


def aggregate_network_monthly(daily_df: DataFrame) -> DataFrame:
    """Aggregate validations and masked counts by month and network; unparseable dates fall under a null month."""
    return daily_df.sparkSession.sql(_MONTHLY_SQL, daily=daily_df)


def get_top_rail_stops(daily_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Return total rail validations by stop name, commune and granularity, in descending order.

    A zone-era join key may refer to either a stop or a zone, so each key counts towards every place with
    that ID. Keys from 2025 onwards have an unknown type and are excluded. For a ranking without double
    counting, see :func:`tapstar.indicators.places.rank_places`.
    """
    return daily_df.sparkSession.sql(_TOP_STOPS_SQL, daily=daily_df, places=places_df)


def compute_mean_hourly_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean percentage of each hourly slot, by network and day category."""
    return hourly_df.sparkSession.sql(_HOURLY_PROFILE_SQL, hourly=hourly_df)
