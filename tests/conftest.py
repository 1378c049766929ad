from __future__ import annotations

import os

import pytest

from strongroom import Vault, build_session, settings
from tests import odd_tables

# Tests run thousands of tiny query plans, which don't benefit from the optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "4g",
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def vault(spark):
    return Vault.scratch(spark)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_folder(data_folder):
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), rows_each=400)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), rows_each=0)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_plans(configure):
    """Force small tables to use the query plans intended for large, skewed tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.HOT_KEY_ROWS.name, 8)
    configure(settings.BRIDGE_TILE_ROWS.name, 3)
    configure(settings.LARGE_TABLE_BYTES.name, 0)
    configure(settings.IDS_PER_PARTITION.name, 8)
    configure(settings.REMAINING_EDGES.name, 2)
