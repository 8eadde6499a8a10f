"""Key column aliases registered in a warehouse, in addition to those built into the cleaning rules.

They are persisted in the bronze layer, one row per alias, so that later rebuilds also apply them.
"""

from dataclasses import replace

from pyspark.sql import functions as F

from tapstar.functions.aliases import Alias
from tapstar.layers.ridership import Dataset
from tapstar.operators.frames import create_literal_df
from tapstar.sources.warehouse import BRONZE, Warehouse

ALIAS_TABLE = "key_aliases"
_SCHEMA = "number int, dataset string, raw_column string, meaning string"


def add_alias(warehouse: Warehouse, dataset: Dataset, alias: Alias) -> Dataset:
    """Register an alias if it is new and return the updated dataset. Re-adding a column overrides its key type."""
    if alias != Alias(alias.column, meaning=alias.meaning):
        raise ValueError(
            f"{alias.column} is not read as plain text, so it must be added to the cleaning rules."
        )
    if alias not in with_added_aliases(warehouse, dataset).key.aliases:
        alias_table = warehouse.appended(BRONZE, ALIAS_TABLE)
        batch_id = alias_table.next_batch()
        row = (batch_id, dataset.name, alias.column, alias.meaning)
        alias_table.write(batch_id, create_literal_df(warehouse.spark, [row], _SCHEMA))
    return with_added_aliases(warehouse, dataset)


def with_added_aliases(warehouse: Warehouse, dataset: Dataset) -> Dataset:
    """Return the dataset with its registered key aliases appended at the lowest priority, in insertion order."""
    alias_table = warehouse.appended(BRONZE, ALIAS_TABLE)
    if not alias_table.batches():
        return dataset
    rows = sorted(
        alias_table.read(_SCHEMA).where(F.col("dataset") == dataset.name).collect()
    )
    added_aliases = {
        row.raw_column: Alias(row.raw_column, meaning=row.meaning) for row in rows
    }
    return replace(
        dataset,
        key=replace(
            dataset.key, aliases=(*dataset.key.aliases, *added_aliases.values())
        ),
    )
