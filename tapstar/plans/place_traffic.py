"""Publish day categories, and rail traffic by stop area and interchange zone, for SQL users."""

from functools import partial

from tapstar.indicators.places import aggregate_place_daily
from tapstar.layers.model import Model
from tapstar.layers.register import INTERCHANGE_ZONES, REFERENCE_STOPS, STOP_AREAS
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.network.rail_keys import resolve_rail_keys
from tapstar.network.structure import build_key_ancestry
from tapstar.plans.rebuild import overwrite_tables
from tapstar.session import checkpoint
from tapstar.sources.warehouse import GOLD, Warehouse
from tapstar.vocabulary import COVERAGE_NOTICE

DAY_TABLE = "dim_categorie_jour"
AREA_TABLE = "dim_zone_arrets"
ZONE_TABLE = "dim_zone_correspondance"
KEY_TABLE = "zone_par_cle_ferree"
TRAFFIC_TABLE = "fait_trafic_lieu_jour"
MONTHLY_VIEW = "kpi_trafic_lieu_mensuel"

# Names are joined after the aggregation. Each place has one row per day, so count(*) counts days.
_MONTHLY_VIEW_SQL = """
SELECT level, place_id, month_start, cat_jour, nom, commune, n_days, total_validations, n_masked
FROM (
    SELECT level, place_id, trunc(jour, 'month') AS month_start, cat_jour,
           count(*) AS n_days, sum(total_validations) AS total_validations, sum(n_masked) AS n_masked
    FROM {traffic} LEFT JOIN {days} USING (jour)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT 'AREA' AS level, id AS place_id, nom, commune FROM {areas}
    UNION ALL
    SELECT 'ZONE', id, nom, commune FROM {zones}
) USING (level, place_id)
"""


def publish_place_traffic(warehouse: Warehouse, model: Model) -> dict[str, int]:
    """Overwrite this job's five tables and its view, and return the number of rows written to each table."""
    builders = {
        DAY_TABLE: model.day_categories,
        AREA_TABLE: partial(model.clean, STOP_AREAS),
        ZONE_TABLE: partial(model.clean, INTERCHANGE_ZONES),
    }
    row_counts = overwrite_tables(warehouse, GOLD, builders)
    read_gold = partial(warehouse.read, GOLD)
    ancestry = checkpoint(
        build_key_ancestry(
            model.clean(REFERENCE_STOPS), read_gold(AREA_TABLE), read_gold(ZONE_TABLE)
        )
    )
    row_counts[KEY_TABLE] = warehouse.replace(
        GOLD, KEY_TABLE, resolve_rail_keys(model.clean(RAIL_DAILY), ancestry)
    )
    traffic = aggregate_place_daily(model.daily(), ancestry, read_gold(KEY_TABLE))
    row_counts[TRAFFIC_TABLE] = warehouse.replace(
        GOLD, TRAFFIC_TABLE, traffic, ["level"]
    )
    publish_monthly_view(warehouse)
    return row_counts


def publish_monthly_view(warehouse: Warehouse) -> None:
    """Create or replace the traffic view by place, month and day category.

    The view references its tables by name, so it reflects later writes to them.
    """
    table_names = {
        "traffic": TRAFFIC_TABLE,
        "days": DAY_TABLE,
        "areas": AREA_TABLE,
        "zones": ZONE_TABLE,
    }
    table_refs = {
        placeholder: warehouse.attach(GOLD, table)
        for placeholder, table in table_names.items()
    }
    warehouse.describe(GOLD, TRAFFIC_TABLE, COVERAGE_NOTICE)
    warehouse.create_view(
        GOLD, MONTHLY_VIEW, _MONTHLY_VIEW_SQL.format(**table_refs), COVERAGE_NOTICE
    )
