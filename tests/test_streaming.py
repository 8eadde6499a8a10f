"""Test that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import os
import shutil
from pathlib import Path
from unittest import mock

import pytest

from tapstar import cli
from tapstar.layers.raw_ridership import RawRidership
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.sources.sinks import AppendOnlyTable
from tapstar.streaming import queries, schemas
from tests import by_hand
from tests.odd_files import RECENT_PREFIX, TEXT, parquet_bytes
from tests.support import (
    assert_same_rows,
    at,
    interrupted_at,
    physical_plan,
    get_data_file_mtimes,
    table,
    write_files,
)


def run_stream_with_restart(spark, query, source_dir, input_dir, output_dir, committed):
    """Stream half of the files, then the rest with backdated mtimes, interrupting and restarting the second run."""

    def copy_files(pattern):
        for file in Path(source_dir).glob(pattern):
            (input_dir / file.parent.name).mkdir(parents=True, exist_ok=True)
            yield shutil.copy(file, input_dir / file.parent.name)

    assert [*copy_files("*/part-0.parquet"), *copy_files("transit_lines.parquet/*")]
    query(spark, str(input_dir), output_dir)
    for late_file in copy_files("*/part-1.parquet"):
        os.utime(late_file, (0, 0))
    with interrupted_at(output_dir, marked=committed):
        query(spark, str(input_dir), output_dir)
    return query(spark, str(input_dir), output_dir)


@pytest.mark.parametrize(
    "marked",
    [False, True],
    ids=["before the ledger commits", "after the ledger commits"],
)
def test_landing_stream_ingests_each_file_exactly_once(
    spark, dirty_tables, output, marked
):
    with interrupted_at("ridership_files", marked=marked):
        queries.stream_landing_ingest(spark, dirty_tables, output)
    files = by_hand.read_landing_files(dirty_tables)
    expected = [
        (file.path, file.status, file.dataset, file.period, len(file.rows))
        for file in files
    ]
    assert_same_rows(
        queries.stream_landing_ingest(spark, dirty_tables, output), expected
    )


def test_deduplication_reads_only_periods_in_incoming_batch(spark, warehouse, tmp_path):
    def ingest_batch(ingestion_date, rows):
        records = [
            {
                "nb_vald": count,
                "_source_file": f"{period}.csv",
                "_period_label": period,
                "_ingested_at": at(ingestion_date),
            }
            for period, count in rows
        ]
        raw_df = table(spark, schemas.SURFACE_DAILY_SCHEMA, records)
        raw_df.write.mode("append").parquet(str(tmp_path / "surface_daily_raw.parquet"))
        return queries.stream_clean_surface_rows(spark, str(tmp_path), warehouse.root)

    ingest_batch("2024-01-01", [("2015S1", "7"), ("2016S1", "7"), ("", "7")])
    other_period_files = {
        path: Path(path).read_bytes()
        for path in get_data_file_mtimes(warehouse)
        if "2015S1" in path
    }
    # Deliberately corrupt the other period's files so that any attempt to read them fails.
    write_files(
        tmp_path,
        {path: bytes(len(content)) for path, content in other_period_files.items()},
    )
    result_df = ingest_batch(
        "2025-01-01", [("2016S1", "7"), ("2016S1", "7.0"), ("2016S1", None), ("", "7")]
    )
    write_files(tmp_path, other_period_files)
    expected = [("2015S1", 7), ("2016S1", 7), ("2016S1", 7), ("2016S1", None), ("", 7)]
    assert other_period_files
    assert_same_rows(result_df.select("_period_label", "nb_validations"), expected)


def test_deduplicates_on_raw_values_with_one_shuffle(spark, output, tmp_path):
    def ingest_batch(ingestion_date, rows):
        lineage = {
            "_source_file": "2015S1.csv",
            "_period_label": "2015S1",
            "_ingested_at": at(ingestion_date),
        }
        records = [
            dict(zip(("jour", "libelle_ligne", "nb_vald"), row, strict=True)) | lineage
            for row in rows
        ]
        table(spark, schemas.SURFACE_DAILY_SCHEMA, records).write.parquet(
            str(tmp_path / "surface_daily_raw.parquet"), "append"
        )
        return queries.stream_clean_surface_rows(spark, str(tmp_path), output).select(
            "ligne_libelle", "nb_validations"
        )

    rows = [
        ("05/02/2015", "A", "7"),
        ("2015-02-05", " A ", "7.0"),
        ("ND", None, "Moins de 5"),
        (None, None, None),
    ]
    with mock.patch.object(
        AppendOnlyTable, "write", autospec=True, side_effect=AppendOnlyTable.write
    ) as write_spy:
        ingest_batch("2024-01-01", rows * 2)
    assert physical_plan(write_spy.call_args.args[2]).count("Exchange") == 1
    result_df = ingest_batch("2025-01-01", [*rows, ("05/02/15", "A", "7")])
    assert_same_rows(result_df, [("A", 7)] * 3 + [(None, None)] * 2)


def test_watch_command_ingests_new_files_incrementally(warehouse, tmp_path):
    files = {
        TEXT + "2015S1_NB_FER (été+1) 100% [x].csv": b"NB_VALD\n1\n",
        TEXT + "2015S2_NB_FER.csv": b"",
    }
    files[RECENT_PREFIX + "ferre-1er-trimestre.parquet"] = parquet_bytes(
        {"nb_vald": [2]}
    )
    for path, content in files.items():
        landing_dir = write_files(tmp_path / "landing", {path: content})
        cli.main(
            [
                "watch",
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse.root,
                "--default-year",
                "2026",
            ]
        )
    raw_df = RawRidership(warehouse).tables()[RAIL_DAILY].read()
    assert_same_rows(
        raw_df.select("nb_vald", "_period_label"), [("1", "2015S1"), ("2", "2026T1")]
    )
