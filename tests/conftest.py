import os

import pytest

from termweave.session import build_session
from tests.crawls import make_skewed_tables, make_tables_without_terms, write_crawl


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries each failed task once, to mimic task retries on a cluster."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*,2]", conf)


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample crawls sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_crawl(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_crawl(spark, tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("awkward"), **make_skewed_tables())


@pytest.fixture(scope="session")
def wordless_crawl(spark, tmp_path_factory):
    return write_crawl(
        tmp_path_factory.mktemp("wordless"), **make_tables_without_terms()
    )


@pytest.fixture(scope="session")
def empty_crawl(spark, tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("empty"))
