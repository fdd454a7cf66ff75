import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from reelworks.operators import joins, ordering
from reelworks.session import build_session
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.lifelike import generate_realistic_films
from tests.plain import ReferenceTables
from tests.rows import GENRES, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session with task retries and a time zone that observes daylight saving time."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of sample snapshots", False
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write an edge-case snapshot with many nulls, ties, duplicates and malformed values."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_result(spark, awkward) -> Callable[[Callable], pa.Table]:
    """Return a function that runs a query on the edge-case snapshot and caches the result across tests."""
    return cache(lambda query: query(spark, awkward).toArrow())


@pytest.fixture(scope="session")
def plain_tables(awkward) -> ReferenceTables:
    """Load the edge-case snapshot as lists of rows."""
    return ReferenceTables(awkward)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path of the largest sample snapshot."""
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def lifelike(tmp_path_factory) -> str:
    """Write a snapshot of synthetic films with a signal that models can learn."""
    return write_snapshot(
        tmp_path_factory.mktemp("lifelike"),
        movie=generate_realistic_films(),
        genres=GENRES,
    )


@pytest.fixture(params=["lifelike", "sf0.01", "sf0.1"])
def learnable(request, lifelike, data_dir) -> str:
    """Parametrize a test over the snapshots that are large enough for model evaluation."""
    return lifelike if request.param == "lifelike" else f"{data_dir}/{request.param}"


@pytest.fixture
def snapshot_of(spark, tmp_path) -> Callable[..., Snapshot]:
    """Return a factory that builds a snapshot from lists of rows. Omitted tables are empty."""
    counter = count()
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path / f"snapshot-{next(counter)}", **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths on small inputs: many slices, no broadcasts and salted joins."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_ONE_IN", 20)
    monkeypatch.setattr(joins, "SALTS", 8)
    monkeypatch.setattr(ordering, "SLICE_BITS", 2)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
