"""Publish the history of the four stop levels and the point-in-time hierarchy of each operator stop."""

from functools import partial

from pyspark.sql import DataFrame

from tapstar.layers.model import Model
from tapstar.layers.register import (
    INTERCHANGE_ZONES,
    OPERATOR_STOPS,
    REFERENCE_STOPS,
    STOP_AREAS,
    RegisterTable,
)
from tapstar.network.history import build_hierarchy_history, build_level_history
from tapstar.plans.rebuild import overwrite_tables
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse

HISTORY_TABLES = {
    f"historique_{level.clean_table}": level
    for level in (OPERATOR_STOPS, REFERENCE_STOPS, STOP_AREAS, INTERCHANGE_ZONES)
}
HIERARCHY_TABLE = "hierarchie_arrets_datee"


def publish_register_history(warehouse: Warehouse, model: Model) -> dict[str, int]:
    """Overwrite the four history tables and the effective-dated hierarchy, and return the row count of each."""

    def build_history(level: RegisterTable) -> DataFrame:
        return build_level_history(level, model.raw(level))

    row_counts = overwrite_tables(
        warehouse,
        SILVER,
        {name: partial(build_history, level) for name, level in HISTORY_TABLES.items()},
    )
    hierarchy_df = build_hierarchy_history(
        *(warehouse.read(SILVER, name) for name in HISTORY_TABLES)
    )
    return {
        **row_counts,
        HIERARCHY_TABLE: warehouse.replace(GOLD, HIERARCHY_TABLE, hierarchy_df),
    }
