import os
from pathlib import Path

import pytest

from gradeloom.operators import ordering
from gradeloom.session import build_session
from gradeloom.sources import uploads
from tests.support.odd_records import generate_edge_case_records
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow one retry per task, as needed after an executor loss.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1"
            " -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_blocks():
    """Reduce block sizes so small test groups span multiple blocks, as a large course would."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "ROWS_PER_BLOCK", 4)
        patch.setattr(uploads, "ROWS_PER_BLOCK", 7)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_records())
