"""Test how a rebuild splits its input into tasks and shares data between steps."""

from tapstar.layers.model import Model, PublishedModel
from tapstar.layers.register import OPERATORS
from tapstar.layers.ridership import DATASETS
from tapstar.plans import queries, rebuild
from tapstar.sources.warehouse import BRONZE, SILVER
from tapstar.vocabulary import PERIOD, SOURCE_FILE
from tests.odd_files import parquet_bytes
from tests.support import assert_same_rows, settings, table, write_files


def test_raw_ridership_is_cleaned_in_small_partitions(spark, warehouse, tmp_path):
    for dataset in DATASETS:
        content = parquet_bytes(
            {name: ["1"] for name in (*dataset.columns_read, SOURCE_FILE, PERIOD)}
        )
        write_files(
            tmp_path,
            {
                f"{dataset.input_table}.parquet/{part}.parquet": content
                for part in range(6)
            },
        )
    # Make each file count as 16 MB and keep the partition count independent of the number of cores.
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        rebuild.rebuild_clean_ridership(warehouse, Model(spark, str(tmp_path)))
    silver_dfs = [warehouse.read(SILVER, dataset.clean_table) for dataset in DATASETS]
    assert [(len(df.inputFiles()), df.count()) for df in silver_dfs] == [(3, 6)] * 4


def test_existing_model_reads_new_snapshots_preserving_nulls_and_duplicates(
    spark, warehouse
):
    model = PublishedModel(warehouse)
    bronze_table = warehouse.appended(BRONZE, OPERATORS.raw_table)
    bronze_table.write(1, table(spark, "operatorref string", []))
    assert model.raw(OPERATORS).collect() == []
    rows = [("1", "X"), ("1", "X"), (None, None)]
    bronze_table.write(2, table(spark, "operatorref string, town string", rows))
    assert_same_rows(model.raw(OPERATORS), rows)
