import pytest

from wardhouse.jobs.store import Store
from wardhouse.session import build_session

pytest.register_assert_rewrite("tests.support")

# The suite runs thousands of tiny Spark jobs, so per-job overhead dominates its runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    # Deliberately not UTC: results must not depend on the session time zone.
    session = build_session(
        "local[*]",
        {**TEST_SPARK_CONF, "spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    tmp_store = Store(spark, str(tmp_path / "store"))
    tmp_store.staging.create()
    return tmp_store
