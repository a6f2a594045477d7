import os

import pytest

from staycast.models.forest import Forest
from staycast.session import build_session, scoped_settings
from staycast.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tables_dir():
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables_dir():
    return sample_tables_dir("sf0.001")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(params=["one group", "several groups"])
def either_forest_size(request, monkeypatch):
    """Run a test with the defaults, then again simulating forests too large for a single broadcast."""
    if request.param == "several groups":
        monkeypatch.setattr(
            Forest, "nodes_per_group", property(lambda forest: forest.n_nodes // 3 + 1)
        )
