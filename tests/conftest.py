import os
from itertools import count
from pathlib import Path

import pytest

from stockwright import build_session
from stockwright.sources.files import HadoopFolder
from tests.warehouse import DirtyWarehouseGenerator, RowsByTable, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny jobs, which don't benefit from the optimising JIT compiler or large sort buffers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> RowsByTable:
    return DirtyWarehouseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_rows) -> Path:
    """Return a folder of small synthetic tables with nulls, duplicates and misspellings."""
    return write_warehouse(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def undated_dir(tmp_path_factory) -> Path:
    """Return a folder of dirty tables in which no stock count has a parseable date and some sources are empty."""
    tables = DirtyWarehouseGenerator(seed=2).tables()
    undated_counts = [{**row, "count_date": "TBA"} for row in tables["stock_counts"]]
    overrides = {"stock_counts": undated_counts, "targets": [], "po_shipments": []}
    return write_warehouse(tmp_path_factory.mktemp("undated"), {**tables, **overrides})


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure into the n-th upcoming commit, after its data is written but before it is published."""

    def inject_failure(commit_number: int) -> None:
        original_publish = HadoopFolder.publish_text
        call_counter = count(1)

        def publish_or_fail(folder, name, text):
            if next(call_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(HadoopFolder, "publish_text", publish_or_fail)

    return inject_failure
