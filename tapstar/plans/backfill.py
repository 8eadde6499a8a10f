"""Backfill rail keys left null because the publisher used a column name that no alias covered."""

import logging
from typing import NamedTuple

from pyspark.sql import functions as F

from tapstar.functions.aliases import Alias
from tapstar.layers import facts
from tapstar.layers.added_aliases import add_alias
from tapstar.layers.model import Model
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.sources.warehouse import GOLD, SILVER, Warehouse
from tapstar.vocabulary import PERIOD

log = logging.getLogger(__name__)


class BackfillResult(NamedTuple):
    """The reprocessed periods, and the clean table's null key counts before and after the backfill."""

    periods: list[str]
    null_keys_before: int
    null_keys_after: int


def backfill_rail_key(
    warehouse: Warehouse, model: Model, alias: Alias
) -> BackfillResult:
    """Reprocess the periods in which ``alias`` supplies a daily rail key, and rebuild the rail fact.

    The alias is added with the lowest precedence. No file is reloaded, and the other clean periods and
    the surface fact are unchanged. The affected periods are derived from the raw table, so the job is
    safe to rerun after an interruption. The alias is persisted in the warehouse, so later refreshes
    and backfills preserve the recovered keys.
    """
    raw_df = model.raw(RAIL_DAILY)
    table = RAIL_DAILY.clean_table
    rules = add_alias(warehouse, RAIL_DAILY, alias)
    uses_alias = rules.key.within(raw_df.columns).supplier() == alias.column
    periods = sorted(
        period
        for (period,) in raw_df.where(uses_alias).select(PERIOD).distinct().collect()
    )

    def count_null_keys() -> int:
        return (
            warehouse.read(SILVER, table).where(F.col(rules.key.name).isNull()).count()
        )

    null_keys_before = count_null_keys()
    if periods:
        cleaned_df = rules.clean(raw_df.where(F.col(PERIOD).isin(periods)))
        warehouse.replace_partitions(SILVER, table, cleaned_df, PERIOD)
        rail_fact = facts.build_rail_daily_fact(warehouse.read(SILVER, table))
        warehouse.replace_partitions(
            GOLD, facts.DAILY_TABLE, rail_fact, *facts.PARTITION_COLUMNS
        )
    result = BackfillResult(periods, null_keys_before, count_null_keys())
    log.info("%s in periods %s: %d null keys before, %d after", alias.column, *result)
    return result
