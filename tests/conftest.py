import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from hashmark import build_session
from hashmark.storage import Location
from tests.scrambled import write_fuzzed_feeds

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            # Use an unusual offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def scrambled_data(small_data, tmp_path_factory) -> str:
    return write_fuzzed_feeds(small_data, tmp_path_factory.mktemp("scrambled"))


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "tables"))
