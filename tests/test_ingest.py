"""Tests for raw table ingestion: schema evolution, reruns, interrupted loads and redelivered files."""

import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tapstar.layers.raw_ridership import RawRidership
from tapstar.layers.register import OPERATORS
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.operators.frames import union_with_label
from tapstar.plans import queries, redelivery
from tapstar.sources.landing import LandingZone
from tests import by_hand
from tests.odd_files import EDGE_CASE_FILES, TEXT, parquet_bytes
from tests.support import (
    assert_same_rows,
    at,
    executed_plan,
    settings,
    table,
    write_files,
)


def make_landing(spark, files):
    return LandingZone(
        table(
            spark,
            "file_path string, content binary",
            [(TEXT + name, files[name]) for name in files],
        )
    )


def read_rail_rows(warehouse, *columns):
    return RawRidership(warehouse).tables()[RAIL_DAILY].read().select(*columns)


def test_redelivered_files_replace_their_rows_in_imported_tables(
    spark, dirty_tables, warehouse
):
    raw_rows = by_hand.raw_rows(dirty_tables)
    row_sources = [
        (name, row["_period_label"], row["_source_file"])
        for name, rows in raw_rows.items()
        for row in rows
    ]
    loaded = {(dataset, name) for dataset, _, name in row_sources}
    files = by_hand.read_landing_files(dirty_tables)
    accepted = {
        (file.dataset, file.name): file for file in files if file.status == "ACCEPTED"
    }
    initial = Counter((dataset, period) for dataset, period, _ in row_sources)
    removed = Counter(
        (dataset, period)
        for dataset, period, name in row_sources
        if (dataset, name) in accepted
    )
    added = Counter(
        (file.dataset, file.period)
        for key, file in accepted.items()
        if key in loaded
        for _ in file.rows
    )
    expected = [
        (*k, initial[k], removed[k], added[k], initial[k] - removed[k] + added[k])
        for k in removed + added
    ]

    assert expected
    assert_same_rows(
        queries.reload_redelivered_files(spark, dirty_tables, warehouse.root), expected
    )
    raw_dfs = {
        dataset.name: raw_table.read()
        for dataset, raw_table in RawRidership(warehouse).tables().items()
    }
    counts_df = (
        union_with_label(raw_dfs, "table_name")
        .groupBy("table_name", "_period_label")
        .count()
    )
    assert_same_rows(
        counts_df,
        [(*key, n_rows) for key, n_rows in (initial - removed + added).items()],
    )
    retained_ids = [
        row["id_lieu"]
        for row in raw_rows["NB_FER"]
        if ("NB_FER", row["_source_file"]) not in accepted
    ]
    assert_same_rows(
        read_rail_rows(warehouse, "id_lieu").dropna(),
        [(value,) for value in retained_ids if value is not None],
    )


def test_manifest_and_block_sizes_use_cache_without_content_columns(spark):
    with make_landing(spark, {"2015S1_NB_FER.csv": b"NB_VALD\n7\n"}).open() as delivery:
        for summary_df in (delivery.manifest(), delivery.block_sizes()):
            leaf_node = (
                summary_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
            )
            assert leaf_node.nodeName() == "InMemoryRelation"
            assert not {"text", "records"} & set(leaf_node.schema().fieldNames())


def test_reload_preserves_imported_rows_whose_period_is_not_path_safe(
    spark, warehouse, tmp_path
):
    rows = [
        ("1", "2015S1_NB_FER.csv", "n/a ?"),
        ("2", "other", "n/a ?"),
        ("3", "other", "2016S1"),
    ]
    existing_df = table(
        spark, "nb_vald string, _source_file string, _period_label string", rows
    )
    existing_df.selectExpr("*", "now() AS _ingested_at").write.parquet(
        str(tmp_path / "adopted")
    )
    RawRidership(warehouse).adopt({RAIL_DAILY: str(tmp_path / "adopted")})
    redelivery.reload_redelivered(
        warehouse, make_landing(spark, {"2015S1_NB_FER.csv": b"NB_VALD\n9\n"})
    )
    RawRidership(warehouse).publish()
    for stored_df in (
        read_rail_rows(warehouse, "*"),
        warehouse.view("bronze", RAIL_DAILY.raw_table),
    ):
        assert_same_rows(
            stored_df.select("nb_vald", "_period_label"),
            [("9", "2015S1"), ("2", "n/a ?"), ("3", "2016S1")],
        )


def create_landing_table(spark, table_dir, **options):
    """Create a landing zone of twelve files, backed by a table of four Parquet part files."""
    for part in range(4):
        paths = [f"{TEXT}2015S1_NB_FER_{part}_{i}.csv" for i in range(3)]
        write_files(
            table_dir,
            {
                f"{part}.parquet": parquet_bytes(
                    {"file_path": paths, "content": [b"NB_VALD\n1"] * 3}
                )
            },
        )
    return LandingZone.of_table(spark.read.parquet(str(table_dir)), **options)


def test_selecting_new_files_avoids_content_shuffle_and_skips_loaded_files(
    spark, tmp_path
):
    landing = create_landing_table(spark, tmp_path)
    loaded_df = landing.manifest().where("file_name NOT RLIKE '_0_[12]'")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (batch,) = landing.without(loaded_df).portions()
        # Deliberately corrupt the fully loaded part files so that the read fails if they are reopened.
        write_files(tmp_path, {f"{part}.parquet": b"junk" for part in (1, 2, 3)})
        blocks_df = batch.open().blocks
        assert (
            "Exchange hashpartitioning" not in executed_plan(blocks_df)
            and blocks_df.count() == 2
        )
