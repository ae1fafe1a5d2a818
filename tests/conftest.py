from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fillbook import build_session
from fillbook.operators.slices import SLICE_ROWS_SETTING
from tests.builders import setting, write_inputs
from tests.odd_rows import generate_edge_case_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone with DST, as no result may depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that groups of more than a few dozen rows count as oversized."""
    with setting(spark, SLICE_ROWS_SETTING, "9"):
        yield


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"Set TEST_DATA_DIR to the folder that holds the sample inputs {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_inputs())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
