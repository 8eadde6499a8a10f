"""Check that queries match their SQL definitions and use no cross joins or row-at-a-time Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tapstar import definitions
from tapstar.catalogue import discover_queries
from tests.dirty_tables import TABLES
from tests.support import assert_defined_as, physical_plan

DEFINITIONS = definitions.load()
QUERIES = discover_queries()
# Queries without a SQL definition have their own tests; here they only run against empty tables.
CASES = [
    (name, variant)
    for name in QUERIES
    for variant in (["given", "dirty", "empty"] if name in DEFINITIONS else ["empty"])
]


def check(spark, name, input_dir):
    result_df = QUERIES[name](spark, input_dir)
    if name in DEFINITIONS:
        assert_defined_as(result_df, name, input_dir)
    else:
        assert result_df.collect() == []
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, given_tables):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{given_tables}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, given_tables, dirty_tables, empty_tables):
    """Run the selected cases in a thread pool, since a single query on tables this small leaves most cores idle."""
    input_dirs = {"given": given_tables, "dirty": dirty_tables, "empty": empty_tables}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, variant): pool.submit(check, spark, name, input_dirs[variant])
        for name, variant in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()


def test_statement_includes_only_referenced_definitions_in_dependency_order():
    sql_by_name = {
        "top": "SELECT 'unused' FROM middle",
        "middle": "FROM bottom",
        "bottom": "SELECT 1",
        "unused": "SELECT 2",
    }
    sql = definitions.statement("top", sql_by_name)
    assert sql.index("bottom AS") < sql.index("middle AS") < sql.index("top AS")
    assert "unused AS" not in sql
