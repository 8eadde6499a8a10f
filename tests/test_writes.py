"""Test that partitioned writes avoid a sort and restore the session configuration."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tapstar.session import tuned
from tapstar.sources.warehouse import SILVER
from tests.support import assert_same_rows, settings, table

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_replacing_table_or_partitions_avoids_sort(spark, warehouse):
    df = table(
        spark, "n int, period string", [(1, "2015S1"), (2, "2015S2"), (3, "2015S1")]
    ).coalesce(1)
    warehouse.replace(SILVER, "probe", df, ["period"])
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(*args, **kwargs):
        insert_sql = f"INSERT INTO {warehouse.identifier(SILVER, 'probe')} SELECT int(id), string(id) FROM range(2)"
        plans.append(spark.sql(f"EXPLAIN {insert_sql}").first()[0])
        original_write(*args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        warehouse.replace(SILVER, "counts", df, ["period"])
        warehouse.replace_partitions(SILVER, "counts", df.where("n = 3"), "period")
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ] * 2
    assert_same_rows(warehouse.read(SILVER, "counts"), [(2, "2015S2"), (3, "2015S1")])
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_tuned_resets_conf_after_outermost_block_and_respects_explicit_setting(spark):
    with pytest.raises(RuntimeError), tuned(spark, MAX_CONCURRENT_WRITERS_KEY, 5):
        with tuned(spark, MAX_CONCURRENT_WRITERS_KEY, 5):
            pass
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "5"
        raise RuntimeError
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    with settings(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        with tuned(spark, MAX_CONCURRENT_WRITERS_KEY, 5):
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == "0"
