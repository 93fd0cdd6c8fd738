"""Shared fixtures for Spark sessions and input directories."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peershelf.plans.flow import Peers, SalesPipeline
from peershelf.session import start_session
from tests.compare import SqlResults
from tests.made_up import write_dirty_copy

# Limits low enough for a hundred stores to exercise the code paths meant for very large inputs.
LOW_TUNING_LIMITS = {
    "taskBytes": 0,
    "taskRows": 300,
    "broadcastRows": 0,
    "blockStores": 12,
    "pilotRows": 150,
}


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """Return a session with low tuning limits that force the large-input code paths."""
    session = spark.newSession()
    for name, value in LOW_TUNING_LIMITS.items():
        session.conf.set(f"spark.peershelf.{name}", value)
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(data_dir, tmp_path_factory) -> str:
    return write_dirty_copy(data_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def tiny_sql(tiny_dir) -> SqlResults:
    return SqlResults(tiny_dir)


@pytest.fixture(scope="session")
def sql(data_dir) -> SqlResults:
    return SqlResults(data_dir)


@pytest.fixture(scope="session")
def dirty_sql(dirty_dir) -> SqlResults:
    return SqlResults(dirty_dir)


@pytest.fixture(scope="session")
def _prepared() -> dict:
    return {}


@pytest.fixture(scope="module")
def shared_preparation(_prepared):
    """Cache materialized item totals and vectors across jobs with the same session, input, periods and rules.

    Most jobs start with these steps, and recomputing them would dominate the test suite's runtime.
    """

    def get_cache_key(sales: SalesPipeline) -> tuple:
        chain = sales.chain
        return (
            type(sales),
            id(chain.spark),
            chain.folder,
            str((chain.selection, sales.periods)),
            sales.rules,
        )

    def memoize_property(cls: type, name: str, key_fn) -> None:
        compute = getattr(cls, name).func

        def get_or_compute(stage):
            key = name, key_fn(stage)
            return (
                _prepared[key]
                if key in _prepared
                else _prepared.setdefault(key, compute(stage))
            )

        patch.setattr(cls, name, property(get_or_compute))

    with pytest.MonkeyPatch.context() as patch:
        memoize_property(SalesPipeline, "frequencies", get_cache_key)
        memoize_property(SalesPipeline, "rarity", get_cache_key)
        memoize_property(
            Peers,
            "vectors",
            lambda peers: (get_cache_key(peers.sales), str(peers.periods)),
        )
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows, session: SparkSession = spark):
        struct = StructType.fromDDL(schema)
        table = pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        )
        return session.createDataFrame(table, struct)

    return create_df
