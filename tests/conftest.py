import os
from contextlib import nullcontext

import pytest

from aerogrid.session import build_session
from tests.limits import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that retries a failed task once.

    The session time zone has a DST transition within the test data, which must not affect results.
    """
    session = build_session(
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Helsinki",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test against both the small-input and large-input code paths."""
    with as_if_large(spark) if request.param == "large" else nullcontext():
        yield
