import os
import uuid
from pathlib import Path

import pytest

from taxloom.session import session_builder
from taxloom.sources.catalog import Database

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "2m",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep multiple shuffle partitions so that small inputs behave like large ones.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Timestamps are timezone-naive, so a zone with DST must not affect results.
        "spark.sql.session.timeZone": "America/Mexico_City",
    }
    session = (
        session_builder("tests").master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark, tmp_path):
    return Database(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables")
    ).create()
