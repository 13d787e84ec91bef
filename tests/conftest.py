import os
from pathlib import Path

import pytest

from pickpace import StoredTable, build_session
from pickpace.sources.schemas import TABLE_SCHEMAS
from tests.extracts import write_extract
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving exposes any expression that interprets a wall-clock time in the session time zone.
        "spark.sql.session.timeZone": "Australia/Melbourne",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Path to a typical extract."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Path to a small extract with many edge cases."""
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to an extract in which every table is empty."""
    return write_extract(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def extract(tmp_path_factory):
    """Factory that writes an extract from the given tables and returns its path."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure just before or just after the given commit to the named table."""
    original_commit = StoredTable._commit

    def inject_failure(table_name, commit_number, *, after=False):
        def failing_commit(table, *args):
            if (
                not table.path.endswith(f"/{table_name}")
                or table._last.number + 1 != commit_number
            ):
                return original_commit(table, *args)
            if after:
                original_commit(table, *args)
            monkeypatch.setattr(StoredTable, "_commit", original_commit)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(StoredTable, "_commit", failing_commit)

    return inject_failure
