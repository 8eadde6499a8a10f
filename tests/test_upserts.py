"""Test that upserts are idempotent and recover from interruptions without data loss."""

from datetime import date

import pytest

from tapstar.plans import queries
from tapstar.plans.repairs import CorrectedCounts
from tapstar.plans.upserts import merge_line_snapshots
from tapstar.sources.sinks import AppendOnlyTable, VersionedTable
from tapstar.streaming import schemas
from tests.support import (
    assert_defined_as,
    assert_same_rows,
    at,
    interrupted_at,
    get_data_file_mtimes,
    table,
)


def make_rail_batch(spark, source_file, ingestion_date, counts):
    key_values = dict.fromkeys(
        ["code_stif_trns", "code_stif_res", "code_stif_arret", "categorie_titre"], "1"
    )
    lineage = {
        "_source_file": source_file,
        "_period_label": "2024S1",
        "_ingested_at": at(ingestion_date),
    }
    return table(
        spark,
        schemas.RAIL_DAILY_SCHEMA,
        [{**key_values, **lineage, "jour": day, "nb_vald": n} for day, n in counts],
    )


def test_uncommitted_batch_is_not_read(spark, output):
    sink = AppendOnlyTable(spark, output)
    sink.write(1, spark.range(1))
    with interrupted_at(output):
        sink.write(sink.next_batch(), spark.range(10, 20))
    assert_same_rows(sink.read(), [(0,)])
    sink.write(sink.next_batch(), spark.range(5, 6))
    assert_same_rows(sink.read(), [(0,), (5,)])


def test_uncommitted_version_does_not_replace_current_version(spark, output):
    sink = VersionedTable(spark, output)
    for row_count in (1, 2):
        sink.write(spark.range(row_count))
    with interrupted_at(output):
        sink.write(spark.range(3))
    assert (sink.version(), sink.read().count()) == (2, 2)
    with pytest.raises(ValueError, match="already at version 2"):
        sink.write(spark.range(4), 2)


def test_snapshot_upsert_is_idempotent(spark, dirty_tables, output):
    with interrupted_at("_VERSION_2"):
        queries.stop_snapshot_upsert(spark, dirty_tables, output)
    assert_defined_as(
        queries.stop_snapshot_upsert(spark, dirty_tables, output),
        "stop_snapshot_upsert",
        dirty_tables,
    )

    rerun_df = queries.stop_snapshot_upsert(spark, dirty_tables, output)
    assert_same_rows(rerun_df.select("action").distinct(), [("UNCHANGED",)])
    assert_defined_as(rerun_df.drop("action"), "silver_reference_stops", dirty_tables)


def test_line_history_resumes_after_last_merged_snapshot(
    spark, dirty_tables, warehouse
):
    with interrupted_at("ligne_historique/open/b"):
        queries.line_history_merge(spark, dirty_tables, warehouse.root)
    history_df = queries.line_history_merge(spark, dirty_tables, warehouse.root)
    assert_defined_as(history_df, "line_history_merge", dirty_tables)

    mtimes_before = get_data_file_mtimes(warehouse)
    queries.line_history_merge(spark, dirty_tables, warehouse.root)
    assert get_data_file_mtimes(warehouse) == mtimes_before


def test_closed_line_history_rows_are_written_once(spark, given_tables, warehouse):
    lines_df = spark.read.parquet(f"{given_tables}/transit_lines.parquet")
    name_by_ts = {at(f"2024-01-0{day}"): name for day, name in enumerate("ABBC", 1)}
    snapshots = [
        {"id_line": "L", "name_line": name, "_ingested_at": ts}
        for ts, name in name_by_ts.items()
    ]
    for snapshot_count in (2, 4):
        history_df = merge_line_snapshots(
            warehouse.root,
            table(spark, lines_df.schema.toDDL(), snapshots[:snapshot_count]),
        )
    expected = [("A", at("2024-01-02")), ("B", at("2024-01-04")), ("C", None)]
    assert_same_rows(history_df.select("nom", "valid_to"), expected)
    on_disk_df = spark.read.schema(history_df.schema).parquet(
        *get_data_file_mtimes(warehouse)
    )
    assert_same_rows(
        on_disk_df.where("NOT is_current").select("nom", "valid_to"), expected[:2]
    )


def test_corrections_merge_reads_each_raw_row_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    raw_df = make_rail_batch(
        spark,
        "first",
        "2024-07-01",
        [("01/01/24", "10"), ("01/04/24", "20"), ("ND", "30")],
    )
    CorrectedCounts(spark, warehouse.root).merge(
        raw_df.mapInArrow(count_rows, raw_df.schema)
    )
    assert rows_read.value == 3


def test_corrections_merge_is_independent_of_batch_boundaries_and_restarts(
    spark, given_tables, output
):
    with interrupted_at("loads/_batch=2"):
        queries.merge_rail_corrections(
            spark, given_tables, output, first_merge_until=at("2020-01-01")
        )
    merged_df = queries.merge_rail_corrections(spark, given_tables, output)
    assert_defined_as(merged_df, "merge_rail_corrections", given_tables)


def test_correction_rewrites_only_affected_quarter(spark, warehouse):
    counts_table = CorrectedCounts(spark, warehouse.root)
    counts_table.merge(
        make_rail_batch(
            spark,
            "first",
            "2024-07-01",
            [("01/01/24", "10"), ("01/04/24", "20"), ("ND", "30")],
        )
    )
    counts_table.merge(
        make_rail_batch(spark, "correction", "2024-08-01", [("01/04/24", "Moins de 5")])
    )

    assert_same_rows(
        counts_table.read().select("jour", "nb_validations", "_source_file", "n_rows"),
        [(date(2024, 1, 1), 10, "first", 1), (date(2024, 4, 1), None, "correction", 2)],
    )
    assert_same_rows(
        counts_table.quarantined().select("raw_jour", "nb_validations", "_source_file"),
        [("ND", 30, "first")],
    )
    assert sum("2024T1" in path for path in get_data_file_mtimes(warehouse)) == 1


def test_drop_reloaded_files_is_idempotent(spark, dirty_tables, output):
    first_report_df = queries.drop_reloaded_files(spark, dirty_tables, output)
    assert not first_report_df.where("rows_dropped > 0").isEmpty()
    expected_df = first_report_df.selectExpr(
        "table_name", "_source_file", "1", "kept_load", "rows_kept", "0"
    )
    assert_same_rows(queries.drop_reloaded_files(spark, output), expected_df)
    before_df, after_df = (
        spark.read.parquet(f"{folder}/rail_daily_raw.parquet")
        for folder in (dirty_tables, output)
    )
    assert after_df.schema == before_df.schema


def test_drop_reloaded_files_rejects_in_place_output(spark, dirty_tables):
    with pytest.raises(ValueError, match="another folder"):
        queries.drop_reloaded_files(spark, dirty_tables, dirty_tables + "/")
