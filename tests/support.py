"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapstar import definitions
from tapstar.operators.frames import create_literal_df
from tapstar.sources import folders
from tapstar.sources.warehouse import Warehouse


def data_folder(scale_factor: str) -> str:
    """Return the input table directory for a scale factor, such as ``sf0.001``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts; columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    full_rows = (
        [row.get(name) for name in column_names] if isinstance(row, dict) else row
        for row in rows
    )
    return create_literal_df(spark, full_rows, schema)


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files under ``root`` and return its path."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def get_data_file_mtimes(warehouse: Warehouse) -> dict[str, int]:
    """Map each data file in the warehouse to its modification time."""
    files = Path(warehouse.root.removeprefix("file:")).rglob("part-*.parquet")
    return {str(path): path.stat().st_mtime_ns for path in files}


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect a result's rows in a canonical order, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, input_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as a DuckDB statement run on ``input_dir``."""
    actual = df.toArrow()
    expected = run_sql(statement, input_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)


def assert_defined_as(df: DataFrame, name: str, input_dir: str) -> None:
    """Assert that ``df`` matches the SQL definition called ``name`` run on ``input_dir``."""
    assert_matches_sql(df, definitions.statement(name, definitions.load()), input_dir)


def query_definitions(statement: str, input_dir: str) -> pd.DataFrame:
    """Run a statement that may use the SQL definitions as tables."""
    return run_sql(
        definitions.statement("asked", {**definitions.load(), "asked": statement}),
        input_dir,
    ).to_pandas()


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a statement in an in-process DuckDB, with the input tables as views."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def interrupted_at(table_path: str, marked: bool = False):
    """Inject a failure after a table's data files are written, and expect the block to raise it.

    The failure occurs just before the marker file is created, or just after if ``marked`` is true.
    """
    original_touch = folders.touch

    def failing_touch(spark: SparkSession, path: str) -> None:
        if marked or table_path not in path:
            original_touch(spark, path)
        if table_path in path:
            raise RuntimeError("interrupted by the test")

    with mock.patch.object(folders, "touch", failing_touch), pytest.raises(
        Exception, match="interrupted by the test"
    ):
        yield


def _columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
