"""Tests for detecting duplicate grain keys in the daily fact table while bounding per-task memory."""

import re
from datetime import date

import pytest

from tapstar.quality.ridership import find_grain_duplicates
from tests.support import assert_same_rows, physical_plan, table

FACT_SCHEMA = (
    "mode_reseau string, jour date, id_point string, id_groupe_lignes string, "
    "categorie_titre string, nb_validations bigint"
)
DAY = date(2024, 1, 2)


def get_plan_for_row_count(spark, n_rows):
    stops_df = spark.range(n_rows).selectExpr(
        "string(id) AS id_point", "id % 7 AS nb_validations"
    )
    constants_df = table(
        spark, FACT_SCHEMA, [{"mode_reseau": "FER", "jour": DAY}]
    ).drop(*stops_df.columns)
    return physical_plan(find_grain_duplicates(stops_df.crossJoin(constants_df)))


def test_handles_nulls_exact_duplicates_and_conflicting_counts(spark):
    counts_by_grain = {
        ("FER", DAY, "1", None, "NAVIGO"): [7, 7, 9, None, None],
        ("FER", DAY, "1", None, None): [None, None],
        ("FER", DAY, "1", None, ""): [0, 0, -3],
        ("FER", DAY, "", None, "NAVIGO"): [1, 2],
        ("FER", DAY, "2", None, "NAVIGO"): [7],
        ("FER", DAY, None, "1", "NAVIGO"): [7, 7],
        ("FER", None, "1", None, "NAVIGO"): [7, 7],
        ("SURFACE", DAY, None, "1", "NAVIGO"): [7] * 1000,
        (None, DAY, None, "1", "NAVIGO"): [7, 7],
    }
    daily_df = table(
        spark,
        FACT_SCHEMA,
        [
            (*grain, count)
            for grain in counts_by_grain
            for count in counts_by_grain[grain]
        ],
    )
    expected = [
        ("FER", DAY, "1", "NAVIGO", 5, 2, 23),
        ("FER", DAY, "1", None, 2, 0, 0),
        ("FER", DAY, "1", "", 3, 2, -3),
        ("FER", DAY, "", "NAVIGO", 2, 2, 3),
        ("SURFACE", DAY, "1", "NAVIGO", 1000, 1, 7000),
    ]
    assert_same_rows(find_grain_duplicates(daily_df), expected)


def test_empty_fact_table_has_no_duplicates(spark):
    assert find_grain_duplicates(table(spark, FACT_SCHEMA, [])).collect() == []


def test_no_aggregate_or_sort_before_first_shuffle(spark):
    assert re.findall(
        r"Aggregate|Sort|Exchange hashpartitioning", get_plan_for_row_count(spark, 10)
    )[-1].startswith("Exchange")


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_shuffle_partitions_scale_with_row_count(spark, tasks_per_core):
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    plan = get_plan_for_row_count(spark, n_tasks * 400_000)
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        == [str(n_tasks)] * 2
    )
