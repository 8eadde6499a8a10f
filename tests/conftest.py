import uuid

import pytest

from tapstar.session import build_session
from tapstar.sources.warehouse import Warehouse
from tests.dirty_tables import write_dirty_copy
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler, which is not worth its overhead on small test tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory, given_tables):
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(given_tables, folder)
    return str(folder)


@pytest.fixture
def output(tmp_path):
    """Return a uniquely named output path, so that catalog namespaces do not collide between tests."""
    return str(tmp_path / f"w{uuid.uuid4().hex[:8]}")


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)
