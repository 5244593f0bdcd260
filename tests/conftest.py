import pytest

from tallyweave.operators.vectors.comparison import BLOCK_SETTING
from tallyweave.plans import joins
from tallyweave.session import build_session
from tests.compare import data_folder
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests repeat many tiny queries; a larger codegen cache keeps recompilation from dominating the runtime.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, tmp_path_factory):
    """Provide a data directory, parametrized over generated tables and small handwritten edge-case tables."""
    return (
        write_tables(tmp_path_factory.mktemp("odd"))
        if request.param == "odd"
        else data_folder(request.param)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_size(request, configure, monkeypatch):
    """Run a test twice: with default settings, and with thresholds lowered to force the large-table query plans."""
    if request.param == "large":
        configure(joins.BROADCAST_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        configure(BLOCK_SETTING, 2048)
        monkeypatch.setattr(joins, "HOT_KEYS", 10)
    return request.param
