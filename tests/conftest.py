import os
from pathlib import Path

import pytest

from entrepot.session import build_session
from entrepot.sources.folder import ReleaseFolder
from tests.datasets import write_edge_case_dataset, write_empty_dataset
from tests.folders import write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the optimizing JIT would only slow down.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, so that tests can inject a failure into the first attempt.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def release_folder(spark, tmp_path):
    """Return a factory that writes input files and wraps their folder in a ReleaseFolder."""
    return lambda files: ReleaseFolder(spark, write_files(tmp_path / "in", files))


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Expose ``tmp_path`` under a ViewFS URI that only Hadoop can resolve, as on a cluster."""
    mount_table = tmp_path.name.replace("_", "")
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
