"""Shared Spark session and case fixtures."""

import os
from pathlib import Path

import pytest

from gridloom.session import build_session, run_concurrently
from gridloom.sources.case import Case, open_case
from tests.cases import (
    generate_dirty_case_lines,
    generate_dirty_tables,
    write_case,
    write_csv_case,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(data_dir) -> str:
    """Return the path to a realistic 50-bus case."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_case(tmp_path_factory) -> str:
    return write_case(
        tmp_path_factory.mktemp("odd"),
        generate_dirty_case_lines(seed=1),
        **generate_dirty_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_case(tmp_path_factory) -> str:
    return write_case(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def handwritten(spark, tmp_path_factory) -> Case:
    return open_case(spark, write_csv_case(tmp_path_factory.mktemp("handwritten")))


@pytest.fixture(scope="session")
def on_every_case(spark, study, odd_case, empty_case):
    """Return a function that runs `check(session, folder)` concurrently on the realistic, dirty and empty cases."""
    sessions = {folder: spark.newSession() for folder in (study, odd_case, empty_case)}

    def run_on_all_cases(check):
        def run_on_case(folder):
            try:
                check(sessions[folder], folder)
            except Exception as error:
                error.add_note(f"on the case in {folder}")
                raise

        run_concurrently(spark, run_on_case, sessions)

    return run_on_all_cases


@pytest.fixture
def configured(spark):
    """Return a factory for Spark sessions with isolated config overrides."""

    def create_session(settings: dict[str, str]):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return session

    return create_session
