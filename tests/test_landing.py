"""Tests for reading landing files, checked against a file-by-file reference parser in plain Python."""

import random
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tapstar.sources import queries
from tapstar.sources.landing import LandingZone
from tapstar.sources.records import UnifiedRecordLayout
from tapstar.sources.unpack import format_java_double
from tests import by_hand, odd_files
from tests.odd_files import RECENT_PREFIX, TEXT, parquet_bytes
from tests.support import assert_same_rows, data_folder, settings, table

PARSED_EDGE_CASE_FILES = [
    by_hand.read_file(*file) for file in odd_files.EDGE_CASE_FILES.items()
]


def make_landing(spark, files, **options):
    return LandingZone(
        table(spark, "file_path string, content binary", files.items()), **options
    )


@pytest.fixture(params=["sf0.01", "dirty"])
def folder(request, dirty_tables):
    return dirty_tables if request.param == "dirty" else data_folder(request.param)


def test_manifest_matches_reference(spark, folder):
    expected = [file.manifest_row() for file in by_hand.read_landing_files(folder)]
    assert_same_rows(queries.landing_manifest(spark, folder), expected)


@pytest.mark.parametrize(
    "scan, prefix",
    [(queries.scan_delimited_files, TEXT), (queries.scan_parquet_files, RECENT_PREFIX)],
)
def test_scan_matches_reference(spark, folder, scan, prefix):
    files = [
        file
        for file in by_hand.read_landing_files(folder)
        if file.path.startswith(prefix)
    ]
    assert_same_rows(
        scan(spark, folder), [row for file in files for row in file.scanned_rows()]
    )


def test_manifest_reports_status_of_edge_case_files(spark):
    status_by_path = dict(
        make_landing(spark, odd_files.EDGE_CASE_FILES)
        .manifest()
        .select("file_path", "status")
        .collect()
    )
    assert status_by_path[TEXT + "2019_S2_PROFIL_FER_header_only.txt"] == "ACCEPTED"
    assert (
        status_by_path[TEXT + "old/2015S1_NB_FER.csv"]
        == status_by_path[RECENT_PREFIX + "2025_T1_NB_FER.csv"]
        == "IGNORED"
    )
    assert status_by_path[TEXT + "surface-3eme-trimestre.txt"] == "NO_PERIOD"
    assert status_by_path[TEXT + "2019_S2_NB_FER_twice.txt"] == "UNREADABLE"
    assert (
        status_by_path[RECENT_PREFIX + "ferre-damaged-1er-trimestre.parquet"]
        == "UNREADABLE"
    )


def test_block_size_does_not_affect_parsed_rows(spark):
    rows_df = (
        make_landing(spark, odd_files.EDGE_CASE_FILES, block_size=3)
        .open()
        .rows(UnifiedRecordLayout())
    )
    assert_same_rows(
        rows_df, [row for file in PARSED_EDGE_CASE_FILES for row in file.scanned_rows()]
    )


def test_large_file_is_split_across_partitions(spark):
    content = b"nb_vald\n" + b"".join(b"%d\n" % i for i in range(5000))
    rows_df = (
        make_landing(spark, {TEXT + "2020S1_NB_FER.txt": content}, block_size=500)
        .open()
        .rows(UnifiedRecordLayout())
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows_df.select(
                F.spark_partition_id(), "nb_vald"
            ).collect()
        )
    assert partition_sizes.total() == 5000
    assert max(partition_sizes.values()) < 5000 / 3


def test_parquet_columns_of_any_type_are_cast_to_string(spark):
    columns = {"a": [True], "b": [[1, 2]], "c": [b"\xff"], "d": [Decimal("1.50")]}
    columns["e"] = pa.array(["x"]).dictionary_encode()
    landing = make_landing(
        spark,
        {RECENT_PREFIX + "ferre-1er-trimestre.parquet": parquet_bytes(columns)},
        default_year=2031,
    )
    row = landing.open().tables()["NB_FER"].drop("_source_file").first().asDict()
    assert row.pop("_period_label") == "2031T1"
    assert row == {"a": "true", "b": "[1, 2]", "c": "b'\\xff'", "d": "1.50", "e": "x"}


@pytest.mark.parametrize(
    "value, text",
    [
        (71.0, "71.0"),
        (0.14, "0.14"),
        (1e7, "1.0E7"),
        (200100411.0, "2.00100411E8"),
        (-9e-4, "-9.0E-4"),
        (2e23, "2.0E23"),
    ],
)
def test_format_java_double(value, text):
    assert format_java_double(value) == text
