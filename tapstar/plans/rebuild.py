"""Full rebuilds of the clean tables, dimensions and facts. Each is derived entirely from the upstream layer."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation

from tapstar.layers import dimensions, facts, views
from tapstar.layers.model import Model
from tapstar.layers.register import OPERATORS, REGISTER_TABLES
from tapstar.layers.ridership import DATASETS, Dataset
from tapstar.operators.frames import create_literal_df
from tapstar.quality.ridership import null_key_aggregates
from tapstar.session import map_concurrently, tuned
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse
from tapstar.vocabulary import COVERAGE_NOTICE

# Stored ridership takes about four bytes per row, so Spark's default 128 MB splits run for minutes and leave cores idle.
SPLIT_BYTES = 32 << 20

_KEY_CHECK_SCHEMA = (
    "table_name string, key_column string, n_rows bigint, nb_null bigint, statut string"
)

log = logging.getLogger(__name__)


def rebuild_clean_ridership(warehouse: Warehouse, model: Model) -> DataFrame:
    """Overwrite the four clean ridership tables and return the null-key check results.

    Null keys suggest a source key column that no alias covers yet. They are counted during the
    write and reported without failing the run.
    """

    def overwrite_and_check(dataset: Dataset) -> list:
        observation = Observation()
        warehouse.replace(
            SILVER,
            dataset.clean_table,
            model.clean(dataset).observe(observation, *null_key_aggregates(dataset)),
        )
        metrics = observation.get
        if metrics["nb_null"]:
            log.warning(
                "%(table_name)s: %(nb_null)d of %(n_rows)d rows have no %(key_column)s",
                metrics,
            )
        return list(metrics.values())

    warehouse.create_namespace(SILVER)
    with _small_input_splits(warehouse):
        return create_literal_df(
            warehouse.spark,
            map_concurrently(warehouse.spark, overwrite_and_check, DATASETS),
            _KEY_CHECK_SCHEMA,
        )


def rebuild_clean_register(warehouse: Warehouse, model: Model) -> dict[str, int]:
    """Overwrite the six clean register tables and return the row count of each."""
    builders = {
        table.clean_table: partial(model.clean, table) for table in REGISTER_TABLES
    }
    return overwrite_tables(warehouse, SILVER, builders)


def publish_dimensions(
    warehouse: Warehouse, model: Model, run_date: date | None
) -> dict[str, int]:
    """Overwrite the five dimension tables and return the row count of each."""
    builders = {
        dimensions.CALENDAR_TABLE: partial(
            dimensions.calendar, warehouse.spark, run_date
        ),
        dimensions.PLACE_TABLE: model.places,
        dimensions.LINE_TABLE: model.administrative_lines,
        dimensions.OPERATOR_TABLE: partial(model.clean, OPERATORS),
        dimensions.FARE_TABLE: partial(dimensions.fares, warehouse.spark),
    }
    return overwrite_tables(warehouse, GOLD, builders)


def publish_facts(warehouse: Warehouse, model: Model) -> dict[str, int]:
    """Overwrite the two fact tables, recreate their three views and return the row count of each fact table.

    One view reads the stop dimension, which the register job publishes. If that table is missing,
    this fails before any fact table is written.
    """
    warehouse.attach(GOLD, dimensions.PLACE_TABLE)
    builders = {facts.DAILY_TABLE: model.daily, facts.HOURLY_TABLE: model.hourly}
    with _small_input_splits(warehouse):
        row_counts = overwrite_tables(
            warehouse, GOLD, builders, facts.PARTITION_COLUMNS
        )
    publish_views(warehouse)
    return row_counts


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the indicator views. They reference tables by name, so they reflect every rebuild."""
    tables = {
        "daily": warehouse.attach(GOLD, facts.DAILY_TABLE),
        "hourly": warehouse.attach(GOLD, facts.HOURLY_TABLE),
        "places": warehouse.attach(GOLD, dimensions.PLACE_TABLE),
    }
    for view, query in views.VIEWS.items():
        warehouse.create_view(GOLD, view, query.format(**tables), COVERAGE_NOTICE)


def overwrite_tables(
    warehouse: Warehouse,
    layer: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    partition_by: Sequence[str] = (),
) -> dict[str, int]:
    """Overwrite the given tables of a layer concurrently and return the row count of each."""

    def overwrite_table(table: str) -> tuple[str, int]:
        return table, warehouse.replace(layer, table, builders[table](), partition_by)

    warehouse.create_namespace(layer)
    return dict(map_concurrently(warehouse.spark, overwrite_table, builders))


def _small_input_splits(warehouse: Warehouse) -> AbstractContextManager:
    return tuned(warehouse.spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
